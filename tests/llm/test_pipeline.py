"""The stages keep clean documents and take out what they are for."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_on_small_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns[: len(docs.columns)] == docs.columns
    kept = out.select("doc_id")
    assert kept.distinct().count() == kept.count()
    counts = {(q, t): n for q, t, n in labels.join(kept, "doc_id").groupBy("quality", "toxic").count().collect()}
    total = {(q, t): n for q, t, n in labels.groupBy("quality", "toxic").count().collect()}
    assert counts[1, 0] >= 0.85 * total[1, 0]  # the rest are copies
    assert counts.get((0, 0), 0) <= 0.3 * total[0, 0]

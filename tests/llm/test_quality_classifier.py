"""The network's gradients are right, and it separates junk in documents it has not seen."""

from __future__ import annotations

import random

import numpy as np

from hintlab.llm import quality_classifier as qc


def test_gradients_equal_finite_differences(monkeypatch):
    monkeypatch.setattr(qc, "STEPS", 0)
    w = {k: v.astype(np.float64) for k, v in qc.train([b"text"], [1]).items()}
    rnd = np.random.default_rng(2)
    texts = [rnd.integers(97, 123, n).astype(np.uint8) for n in (0, 3, 400, 1500)]
    labels = np.array([0.0, 1.0, 1.0, 0.0])

    def loss():
        p = qc.predict(w, texts)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, slope in qc.gradients(w, texts, labels).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        w[name][at] += 1e-5
        high = loss()
        w[name][at] -= 2e-5
        assert abs((high - loss()) / 2e-5 - slope[at]) < 1e-4 * max(1, abs(slope[at]))
        w[name][at] += 1e-5


def made_up_rows(rnd, count):
    """Invented prose (1), and the same with symbols after its words or in capitals (0)."""
    rows = []
    for k in range(count):
        words = ["".join(rnd.choices("aeioudnrst", k=rnd.randint(2, 8))) for _ in range(rnd.randint(40, 400))]
        bad = k % 3 == 0
        text = " ".join(w + "$$$" if bad and k % 2 else w.upper() if bad else w for w in words)
        rows.append((k, text, int(not bad)))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = made_up_rows(random.Random(1), 400)
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = docs.selectExpr("doc_id", "score AS quality", "'x' AS text").where("doc_id < 300")
    weights = qc.fit(docs, labels.union(spark.sql("SELECT null, 1, 'x'")))
    got = {r.doc_id: r.p for r in qc.quality_scores(docs, weights, "p").collect()}
    assert np.mean([(got[k] > 0.5) == (good == 1) for k, _, good in rows[300:]]) > 0.97
    odd = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "é" * 100_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in qc.quality_scores(odd, weights).collect())
    assert [r.score > 0.99 for r in qc.quality_scores(odd, qc.fit(odd.limit(0), labels)).collect()] == [True] * 4


def test_learns_from_documents_that_are_left_and_from_whole_texts(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(qc, "train", lambda texts, labels: learned.extend(zip(texts, labels)))
    docs = spark.createDataFrame([(k, "ab" * 20_000 if k % 2 else "cd") for k in range(20)], "doc_id long, text string")
    labels = spark.range(10_000).selectExpr("id AS doc_id", "CAST(id % 2 AS INT) AS quality")
    qc.fit(docs, labels)
    assert len(learned) == 20
    assert {len(text) for text, quality in learned if quality} == {qc.SAMPLE_CHARS}

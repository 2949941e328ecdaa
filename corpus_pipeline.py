"""Turns raw documents into a training corpus, stage by stage.

Junk is rejected, near-duplicates and repeated passages are removed, passages of
benchmarks are cut out, and what remains is mixed. Every stage is written as Parquet, and
the next one works on what it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hintlab.llm.decontamination import remove_benchmark
from hintlab.llm.mixing import TARGETS, kind_labels, mix_to_targets
from hintlab.llm.near_duplicates import drop_near_duplicates
from hintlab.llm.quality_classifier import fit, quality_scores
from hintlab.llm.repeated_passages import remove_repeats
from hintlab.llm.tables import saved

#: Documents below this probability of being good are rejected.
GOOD = 0.5
#: Passages from this many bytes on, some 40 words, are cut where they repeat.
PASSAGE = 250
#: Documents to be read more seldom than this are left out of the mix.
LEAST_RATE = 0.05
#: So are documents that are toxic with at least this probability.
TOXIC = 0.5


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, learned from ``labels``, finds good."""
    weights = fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_scores(docs, weights, "_good").where(F.col("_good") >= GOOD).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that others repeat."""
    return remove_repeats(docs, PASSAGE)


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of ``benchmark``."""
    return remove_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the rate at which to read them; toxic ones are left out."""
    labels = kind_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    mixed = mix_to_targets(docs, labels, TARGETS)
    return mixed.where((F.col("rate") >= LEAST_RATE) & (F.col("domains")["toxic"] < TOXIC))


STAGES = [
    ("quality classifier", reject_junk),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", cut_benchmark),
    ("mixing to target weights", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus made from ``documents``, with ``labels`` and ``benchmark`` of the same folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

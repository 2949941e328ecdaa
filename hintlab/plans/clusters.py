"""Jobs of the answer-clustering analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hintlab.operators import clustering, mistakes
from hintlab.session import new_run_dir
from hintlab.sources import clusters
from hintlab.sources.tables import read_table


def _subs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "submissions")


def _export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cluster_export")


def match_subexpressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.match_subexpressions(_subs(spark, data_dir))


def label_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.label_attempts(_subs(spark, data_dir))


def build_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the cluster table, stores it by week and problem, returns the stored rows."""
    out = new_run_dir(spark, "build_clusters")
    clustering.write_clusters(clustering.build_clusters(_subs(spark, data_dir)), out)
    stored = spark.read.parquet(out)
    return stored.select(
        "week", "problem", "part", "label", "submission_id", "username", "solution", "attempt",
        "ts", "pos", "cluster_size",
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.label_distribution(_subs(spark, data_dir))


def student_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.student_label_profile(_subs(spark, data_dir))


def flatten_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattens the export, stores it by part, returns the stored rows."""
    out = new_run_dir(spark, "flatten_clusters")
    clusters.write_flat_clusters(clusters.flatten_clusters(_export(spark, data_dir)), out)
    stored = spark.read.parquet(out)
    return stored.select(
        "export_id", "week", "problem", "part", "label", "pos", "solution", "attempt", "matches",
        "username", "ts",
    )


def cluster_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.cluster_lookup(_export(spark, data_dir))


def list_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.list_clusters(_export(spark, data_dir))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.cluster_sizes(_export(spark, data_dir))


def mistake_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return mistakes.mistake_transitions(_subs(spark, data_dir))


def cluster_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return mistakes.cluster_label_audit(_export(spark, data_dir), _subs(spark, data_dir))

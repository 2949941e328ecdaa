"""Locating and reading the course tables inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hintlab import schema

SCHEMAS = {
    "attempt_log": schema.ATTEMPT_LOG,
    "attempt_dump": schema.ATTEMPT_DUMP,
    "submissions": schema.SUBMISSIONS,
    "cluster_export": schema.CLUSTER_EXPORT,
    "grader_log": schema.GRADER_LOG,
    "practice_log": schema.ATTEMPT_LOG,
}


def table_path(data_dir: str, name: str) -> str:
    """The Parquet location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads a course table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))

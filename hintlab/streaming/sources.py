"""Streaming sources and restart-safe sinks.

Every streaming job checkpoints to a folder the caller names, so a restart
resumes where the last committed micro-batch ended.  Sinks are either Spark's
exactly-once file sink (append) or ``foreachBatch`` writers that replace the
folder of their own batch id, so a batch replayed after a failure overwrites
its earlier partial output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hintlab import schema


def watch_path(path: str) -> str:
    """``path`` as a glob that matches it alone, since streams can't watch a single file.

    A glob also matches a folder, so files and folders are read alike on any storage.
    """
    return path if path.endswith(("]", "*", "}")) else f"{path[:-1]}[{path[-1]}]"


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The attempt log as a stream of new files, in file order, with the declared schema."""
    reader = spark.readStream.schema(schema.ATTEMPT_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(watch_path(path))


def read_dump_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Export chunks as a stream of new files, with the declared schema."""
    reader = spark.readStream.schema(schema.ATTEMPT_DUMP)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(watch_path(path))


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Writes one micro-batch below ``path/batch_id=N``; a replay of N replaces it."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *partition_by)
        .parquet(path)
    )


def latest_rows(changelog: DataFrame, key: list[str], version: str = "batch_id") -> DataFrame:
    """The newest version of each key in a changelog, by default one written by ``write_batch``.

    A keyed table kept as a changelog: each batch appends the new versions of
    the keys it changed, and readers take the one of the highest ``version``.
    Spark aggregates this per key with a partial step, so no key's history is
    gathered in one task.
    """
    values = [c for c in changelog.columns if c not in key and c != version]
    latest = changelog.groupBy(*key).agg(
        F.max_by(F.struct(*values), F.col(version)).alias("row")
    )
    return latest.select(*key, *[F.col(f"row.{c}").alias(c) for c in values])

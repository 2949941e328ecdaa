"""The flat attempt log: reading with a declared schema, replay removal, storage.

One row is one logged event.  A replayed delivery repeats a record verbatim
(same ``event_id``, identical row), so removing replays is a ``distinct`` over
the columns a job needs: Spark runs it as a hash aggregate with a map-side
partial step, so even a huge group of copies collapses before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hintlab import schema


def read_attempt_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reads the flat log (Parquet or JSON Lines) with the declared column types."""
    return spark.read.schema(schema.ATTEMPT_LOG).format(fmt).load(path)


def distinct_records(log: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``event_id``, keeping ``columns`` (all by default).

    Copies of a record are identical, so the distinct rows over any column set
    that includes ``event_id`` are exactly one per record.
    """
    cols = list(columns) if columns is not None else list(log.columns)
    if "event_id" not in cols:
        cols = ["event_id", *cols]
    return log.select(*cols).distinct()


def write_attempt_log(log: DataFrame, path: str) -> None:
    """Stores the log as Parquet partitioned by ``week``.

    Dynamic partition overwrite makes a rerun replace exactly the weeks it
    writes, so output left by a stopped run is replaced, never duplicated.
    The data is not repartitioned by week first: a week is far too large for
    one task, so every task writes its own files into each week folder.
    """
    (
        log.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("week")
        .parquet(path)
    )


def load_attempt_log(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Reads the raw log, drops replayed records and stores it by week.

    Returns the stored table, read back from ``target``.
    """
    log = read_attempt_log(spark, source, fmt)
    write_attempt_log(distinct_records(log, schema.ATTEMPT_LOG_COLUMNS), target)
    return spark.read.schema(schema.ATTEMPT_LOG).parquet(target).select(*schema.ATTEMPT_LOG_COLUMNS)

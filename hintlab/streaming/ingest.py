"""Incremental ingest of export chunks, and the nightly per-day episode merge."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hintlab.operators.keys import EPISODE
from hintlab.sources import attempt_dump
from hintlab.sources.attempt_log import distinct_records
from hintlab.streaming.live import episode_status
from hintlab.streaming.sources import latest_rows, write_batch


def incremental_dump_ingest(
    stream: DataFrame, log: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Flattens and validates chunks as they land.

    ``dropDuplicates`` on ``chunk_id`` keeps processed ids in checkpointed
    state, so a re-sent chunk is ingested once.  Each micro-batch writes its
    valid rows (partitioned by week) and its quarantine below its own batch id,
    so replaying a batch after a failure replaces its output.
    """
    chunks = stream.dropDuplicates(["chunk_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        exploded = attempt_dump.explode_records(batch).persist()
        write_batch(attempt_dump.valid_records(exploded), log, batch_id, ("week",))
        write_batch(attempt_dump.quarantine(exploded), quarantine, batch_id)
        exploded.unpersist()

    writer = chunks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()


def read_ingested(spark: SparkSession, log: str) -> DataFrame:
    return spark.read.parquet(log).select(
        "week", "problem", "part", "student_id", "username", "seq", "ts", "attempt", "score",
        "answer",
    )


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return spark.read.parquet(quarantine).drop("batch_id")


STATUS = {
    "records": F.sum, "hints": F.sum, "first_ts": F.min, "first_correct_ts": F.min, "solved": F.bool_or, "last_received_at": F.max,
}


def days_of(log: DataFrame) -> list[str]:
    """The calendar days of ``received_at``, in order (one entry a day)."""
    days = log.select(F.to_date("received_at").alias("day")).distinct().collect()
    return sorted(str(r.day) for r in days)


def merge_days(log: DataFrame, days: list[str], table: str, done: str) -> None:
    """Merges the records received on ``days`` into the per-episode table, in date order.

    The table is keyed by episode and kept by day: a day's partition holds the merged row
    of every episode that changed on it, and the newest row of an episode counts. ``days``
    must be the last ones of the table, since each row builds on the earlier ones. Merging
    them again starts from the row before them, so it changes nothing. The days are then
    recorded as done.

    Copies of a record share their ``received_at``, so removing them within a day removes
    them for good.
    """
    if not days:
        return
    spark = log.sparkSession
    # The range on received_at itself reaches the Parquet scan.
    first, last = (F.lit(d).cast("timestamp_ntz") for d in (min(days), max(days)))
    near = (F.col("received_at") >= first) & (F.col("received_at") < F.timestamp_add("DAY", F.lit(1), last))
    records = distinct_records(log.where(near)).withColumn("day", F.to_date("received_at"))
    rows = episode_status(records, "day").select("day", *EPISODE, *STATUS)
    if any(d < min(days) for d in done_days(spark, done)):
        before = latest_rows(spark.read.parquet(table).where(F.col("day") < F.lit(min(days)).cast("date")), EPISODE, "day")
        rows = rows.unionByName(before.withColumn("day", F.lit(None).cast("date")))
    so_far = Window.partitionBy(*EPISODE).orderBy(F.col("day").asc_nulls_first())
    merged = rows.select("day", *EPISODE, *(merge(name).over(so_far).alias(name) for name, merge in STATUS.items()))
    _replace_days(merged.where("day IS NOT NULL"), table)
    marks = spark.createDataFrame([(d, "merged") for d in days], "day string, status string")
    _replace_days(marks.withColumn("day", F.col("day").cast("date")), done)


def _replace_days(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def merge_day(log: DataFrame, day: str, table: str, done: str) -> None:
    """Merges one ``received_at`` day (``yyyy-MM-dd``), and again the days after it that are done."""
    merge_days(log, [day, *(d for d in done_days(log.sparkSession, done) if d > day)], table, done)


def done_days(spark: SparkSession, done: str) -> list[str]:
    """The days already merged (a small list: one entry per calendar day)."""
    try:
        rows = spark.read.parquet(done).select("day").distinct().collect()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":  # no day is done yet
            return []
        raise
    return sorted(str(r.day) for r in rows)


def daily_episode_merge(log: DataFrame, table: str, done: str, through: str | None = None) -> None:
    """Merges every day from the first one not yet done; a stopped run resumes there.

    ``through`` names the last day to merge; a nightly run passes yesterday, since a day
    that is still filling up would be marked as done.
    """
    finished = set(done_days(log.sparkSession, done))
    days = [d for d in days_of(log) if through is None or d <= through]
    missing = [d for d in days if d not in finished]
    merge_days(log, [d for d in days if d >= missing[0]] if missing else [], table, done)


def read_episode_table(spark: SparkSession, table: str) -> DataFrame:
    """The newest row of every episode."""
    return latest_rows(spark.read.parquet(table), EPISODE, "day").select(*EPISODE, *STATUS)

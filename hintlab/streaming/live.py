"""Streaming jobs over the attempt log.

Each job reads the log as a stream (new files as they land), counts replayed
deliveries once, by ``event_id``, and keeps its progress in a checkpoint folder,
so a restarted job neither loses nor double-counts records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hintlab.functions.predicates import is_correct, is_hint, is_submission, with_flags
from hintlab.functions.timeutil import ratio
from hintlab.operators.episodes import attempts_of_flagged
from hintlab.operators.keys import EPISODE, key_struct, unpack
from hintlab.streaming.sources import latest_rows, write_batch

STUCK_HINTS = 3
# A record may arrive two hours after its hour has ended, when records of the next hour
# but two are already there; one second more keeps the hour open until then.
HOUR_CLOSE_DELAY = "3 hours 1 second"


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds"
    )
    return writer.start()


def dedupe_event_stream(
    stream: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Emits each ``event_id`` once, at its first arrival, to an append-only Parquet sink."""
    unique = stream.dropDuplicates(["event_id"])
    writer = (
        unique.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .option("path", out)
    )
    return _run(writer, available_now)


EPISODE_STATE_COLUMNS = [
    "records", "hints", "first_ts", "first_correct_ts", "solved", "last_received_at",
]


def episode_status(unique: DataFrame, *more: str) -> DataFrame:
    """Status of each episode, by the columns ``more`` as well."""
    return unique.groupBy(*more, *EPISODE).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(is_hint()).alias("hints"),
        F.min("ts").alias("first_ts"),
        F.min(F.when(is_correct(), F.col("ts"))).alias("first_correct_ts"),
        F.bool_or(is_correct()).alias("solved"),
        F.max("received_at").alias("last_received_at"),
    )


def live_episode_state(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps a per-episode status table current; changed episodes are upserted per batch.

    The table is a changelog keyed by episode (see ``latest_rows``); each
    micro-batch writes the new versions of the episodes it changed.
    """
    status = episode_status(stream.dropDuplicates(["event_id"]))
    writer = (
        status.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, table, batch_id))
    )
    return _run(writer, available_now)


def read_episode_state(spark: SparkSession, table: str) -> DataFrame:
    """The current per-episode status table."""
    return latest_rows(spark.read.parquet(table), EPISODE).select(*EPISODE, *EPISODE_STATE_COLUMNS)


def live_stuck_students(
    stream: DataFrame, alerts: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per-episode hint, correct and activity counters, upserted per batch."""
    unique = stream.dropDuplicates(["event_id"])
    counters = unique.groupBy(*EPISODE).agg(
        F.count_if(is_hint()).alias("hints"),
        F.count(F.lit(1)).alias("records"),
        F.max("ts").alias("last_ts"),
        F.bool_or(is_correct()).alias("solved"),
    )
    writer = (
        counters.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, alerts, batch_id))
    )
    return _run(writer, available_now)


def read_stuck_students(spark: SparkSession, alerts: str, min_hints: int = STUCK_HINTS) -> DataFrame:
    """Episodes with at least ``min_hints`` hints and still no correct answer."""
    current = latest_rows(spark.read.parquet(alerts), EPISODE)
    stuck = current.where((F.col("hints") >= min_hints) & ~F.col("solved"))
    return stuck.select(*EPISODE, "hints", "records", "last_ts")


def hour_start(ts: str) -> Column:
    """The full hour at or before a wall-clock time, whatever the session's time zone."""
    return F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))


def hourly_submissions_watermarked(
    stream: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Hourly event-time counts, each hour emitted once when it closes.

    A record counts only if it was received within two hours after its hour
    ended. The watermark runs on the end of each record's hour, so that no record
    that counts is ever too late for it.
    """
    # Watermarks need an instant (TIMESTAMP); the wall-clock time is read as UTC.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    instant = F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, hour_start("ts")) + 3_600_000_000)
    timed = (
        stream.where(F.col("ts").isNotNull())
        .withColumn("event_time", instant)
        .withWatermark("event_time", HOUR_CLOSE_DELAY)
    )
    unique = timed.dropDuplicates(["event_id", "event_time"])

    def wall_clock(c):
        return F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch)

    on_time = unique.where(
        F.col("received_at") <= F.timestamp_add("HOUR", F.lit(2), wall_clock(F.col("event_time")))
    )
    counts = on_time.groupBy("event_time").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(is_submission()).alias("submissions"),
        F.count_if(is_hint()).alias("hints"),
    )
    flat = counts.select(
        F.timestamp_add("HOUR", F.lit(-1), wall_clock(F.col("event_time"))).alias("window_start"),
        wall_clock(F.col("event_time")).alias("window_end"),
        "records", "submissions", "hints",
    )
    writer = (
        flat.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", out)
    )
    return _run(writer, available_now)


def hourly_counts(log: DataFrame) -> DataFrame:
    """Batch form of the hourly counts, with the same on-time rule.

    A finite input ends with its last hours still open (the watermark never
    passes them); ``final_hourly_counts`` reports those from this batch form.
    """
    recs = log.where(F.col("ts").isNotNull()).dropDuplicates(["event_id"])
    start = hour_start("ts")
    end = F.timestamp_add("HOUR", F.lit(1), start)
    on_time = recs.withColumns({"window_start": start, "window_end": end}).where(
        F.col("received_at") <= F.timestamp_add("HOUR", F.lit(2), F.col("window_end"))
    )
    return on_time.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(is_submission()).alias("submissions"),
        F.count_if(is_hint()).alias("hints"),
    )


def final_hourly_counts(spark: SparkSession, out: str, log: DataFrame) -> DataFrame:
    """Closed hours as the stream emitted them, plus the hours still open at the end."""
    closed = spark.read.parquet(out).select(
        "window_start", "window_end", "records", "submissions", "hints"
    )
    still_open = hourly_counts(log).join(closed.select("window_start"), "window_start", "left_anti")
    return closed.unionByName(still_open)


_FLAGS = ["is_hint", "is_submission", "is_wrong", "is_correct"]
_RECORDS = (
    "week int, problem int, part int, student_id string, username string, event_id long, seq long, ts timestamp_ntz, "
    "is_hint boolean, is_submission boolean, is_wrong boolean, is_correct boolean, batch_id long"
)
_ATTEMPTS = (
    "week int, problem int, part int, student_id string, username string, cohort string, attempts long, batch_id long"
)


def _changed_attempts(spark: SparkSession, records: str, batch_id: int) -> DataFrame:
    """Tries of each episode that a batch added records to; NULL if the episode is not kept."""
    known = spark.read.schema(_RECORDS).parquet(records).where(F.col("batch_id") <= batch_id)
    if batch_id == 0:  # every record is new
        return attempts_of_flagged(known)
    added = known.where(F.col("batch_id") == batch_id)
    weeks = [row.week for row in added.select("week").distinct().collect()]
    changed = added.select(key_struct(EPISODE).alias("episode")).distinct()
    whole = known.where(F.col("week").isin(weeks) | F.col("week").isNull())
    whole = whole.withColumn("episode", key_struct(EPISODE)).join(changed, "episode", "left_semi")
    tries = attempts_of_flagged(whole).select(key_struct(EPISODE).alias("episode"), "cohort", "attempts")
    return changed.join(tries, "episode", "left").select(*unpack("episode", EPISODE), "cohort", "attempts")


def live_attempts_report(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps the attempts report current as records arrive.

    Each micro-batch adds its records to ``table/records``, stored by week, and counts the
    tries of the episodes it changed anew, from all of their records.  A late record that
    moves an anchor therefore corrects the report, and a replayed one changes nothing.
    The counts are upserted into ``table/attempts``; ``read_live_attempts_report`` sums them.
    No episode is held in memory as a whole, however many records it has.
    """
    spark = stream.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{table}/records", batch_id, ("week",))
        write_batch(_changed_attempts(spark, f"{table}/records", batch_id), f"{table}/attempts", batch_id)

    writer = (
        with_flags(stream)
        .select(*EPISODE, "event_id", "seq", "ts", *_FLAGS)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(update)
    )
    return _run(writer, available_now)


def read_live_attempts_report(spark: SparkSession, table: str) -> DataFrame:
    """The current attempts report: the latest count of each episode, summed by cohort."""
    current = latest_rows(spark.read.schema(_ATTEMPTS).parquet(f"{table}/attempts"), EPISODE)
    totals = current.where(F.col("attempts").isNotNull()).groupBy("cohort").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.sum("attempts").alias("total_attempts"),
    )
    return totals.withColumn("mean_attempts", ratio("total_attempts", "episodes"))


# Reference SQL of the final tables above, for the DuckDB cross-check.
DEDUPE_EVENT_STREAM_SQL = "SELECT DISTINCT * FROM attempt_log"

_SQL_NUMBER = "regexp_full_match(trim(score), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
_SQL_CORRECT = f"coalesce({_SQL_NUMBER} AND TRY_CAST(trim(score) AS DOUBLE) <> 0, false)"

LIVE_EPISODE_STATE_SQL = f"""WITH recs AS (SELECT DISTINCT * FROM attempt_log)
SELECT week, problem, part, student_id, username, count(*)::BIGINT AS records,
  count(*) FILTER (WHERE answer = 'Hint')::BIGINT AS hints, min(ts) AS first_ts,
  min(ts) FILTER (WHERE {_SQL_CORRECT}) AS first_correct_ts, bool_or({_SQL_CORRECT}) AS solved,
  max(received_at) AS last_received_at
FROM recs GROUP BY week, problem, part, student_id, username"""

LIVE_STUCK_STUDENTS_SQL = f"""WITH recs AS (SELECT DISTINCT * FROM attempt_log)
SELECT week, problem, part, student_id, username,
  count(*) FILTER (WHERE answer = 'Hint')::BIGINT AS hints, count(*)::BIGINT AS records,
  max(ts) AS last_ts
FROM recs GROUP BY week, problem, part, student_id, username
HAVING count(*) FILTER (WHERE answer = 'Hint') >= 3 AND NOT bool_or({_SQL_CORRECT})"""

HOURLY_SUBMISSIONS_WATERMARKED_SQL = """WITH recs AS (SELECT DISTINCT * FROM attempt_log WHERE ts IS NOT NULL),
w AS (SELECT *, date_trunc('hour', ts) AS window_start FROM recs)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*)::BIGINT AS records,
  count(*) FILTER (WHERE answer IS NOT NULL AND answer <> 'Hint')::BIGINT AS submissions,
  count(*) FILTER (WHERE answer = 'Hint')::BIGINT AS hints
FROM w WHERE received_at <= window_start + INTERVAL 3 HOUR
GROUP BY window_start"""

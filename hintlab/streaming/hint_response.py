"""Whether each hint leads to a right answer within half an hour, live.

Hints and right answers are two streams joined on episode and time. A hint closes two hours
after its half hour: records received later don't count for it. The watermarks wait as
long, so no record that counts is ever dropped and each hint comes out once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hintlab.functions.predicates import is_correct, is_hint, is_submission
from hintlab.functions.timeutil import add_seconds, seconds_between
from hintlab.operators.keys import EPISODE, key_struct, unpack
from hintlab.operators.sql_common import EPISODE_JOIN, FLAGGED_RECORDS

#: Seconds in which an answer counts for a hint, and after which the hint closes.
WITHIN, CLOSES = 1800, 9000
COLUMNS = ["event_id", *EPISODE, "hint_ts", "answer_id", "answer_ts", "seconds"]


def instant(ts: str) -> Column:
    """A wall-clock time read as UTC, since watermarks need an instant."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ts))


def hints_of(log: DataFrame) -> DataFrame:
    """Hints that arrived before they closed."""
    hints = log.where(is_hint() & (F.col("received_at") <= add_seconds("ts", F.lit(CLOSES))))
    return hints.select("event_id", key_struct(EPISODE).alias("episode"), F.col("ts").alias("hint_ts"), instant("ts").alias("hint_time"))


def answers_of(log: DataFrame) -> DataFrame:
    """Right answers with a time."""
    right = log.where(is_submission() & is_correct() & F.col("ts").isNotNull())
    return right.select(
        key_struct(EPISODE).alias("answered"), F.struct("ts", "event_id").alias("answer"), F.col("received_at").alias("answer_received"), instant("ts").alias("answer_time")
    )


def counts_for() -> Column:
    """Whether an answer counts for a hint of the same episode."""
    within = F.expr(f"answer_time >= hint_time AND answer_time <= hint_time + INTERVAL {WITHIN} SECONDS")
    return (F.col("episode") == F.col("answered")) & within & (F.col("answer_received") <= add_seconds("hint_ts", F.lit(CLOSES)))


def first_answers(joined: DataFrame) -> DataFrame:
    """One row per hint with its earliest answer, the smallest id first."""
    first = joined.groupBy("hint_time", "event_id", "episode", "hint_ts").agg(F.min("answer").alias("answer"))
    return first.select(
        "event_id", *unpack("episode", EPISODE), "hint_ts",
        F.col("answer.event_id").alias("answer_id"), F.col("answer.ts").alias("answer_ts"),
        seconds_between("hint_ts", "answer.ts").alias("seconds"),
    )


def live_hint_response(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Appends one row per hint to ``out`` once it has closed; a restart goes on where it stopped."""
    wait = f"{CLOSES} seconds"
    hints, answers = hints_of(stream).withWatermark("hint_time", wait), answers_of(stream).withWatermark("answer_time", wait)
    writer = first_answers(hints.join(answers, counts_for(), "leftOuter")).writeStream.format("parquet").outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint).option("path", out)
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return writer.trigger(**trigger).start()


def hint_responses(log: DataFrame) -> DataFrame:
    """Batch form: every hint of ``log`` as if all had closed.

    Answers are sought in the hint's half hour of the day and the next one, so a busy
    episode doesn't compare all its hints with all its answers.
    """
    slot = F.floor(F.unix_seconds("hint_time") / WITHIN)
    hints = hints_of(log).distinct().withColumn("slot", F.explode(F.array(slot, slot + 1)))
    answers = answers_of(log).distinct().withColumn("answer_slot", F.floor(F.unix_seconds("answer_time") / WITHIN))
    return first_answers(hints.join(answers, counts_for() & (F.col("slot") == F.col("answer_slot")), "left"))


def final_hint_responses(spark: SparkSession, out: str, log: DataFrame) -> DataFrame:
    """Closed hints as the stream emitted them, plus those that the end of the input closes."""
    closed = spark.read.parquet(out).select(*COLUMNS)
    return closed.unionByName(hint_responses(log).join(closed.select("event_id"), "event_id", "left_anti").select(*COLUMNS))


LIVE_HINT_RESPONSE_SQL = f"""WITH {FLAGGED_RECORDS}
SELECT a.event_id, a.week, a.problem, a.part, a.student_id, a.username, a.ts AS hint_ts, b.event_id AS answer_id, b.ts AS answer_ts,
  (epoch(b.ts) - epoch(a.ts))::BIGINT AS seconds
FROM flagged a LEFT JOIN flagged b ON {EPISODE_JOIN} AND b.is_submission AND b.is_correct
  AND b.ts BETWEEN a.ts AND a.ts + INTERVAL {WITHIN} SECONDS AND b.received_at <= a.ts + INTERVAL {CLOSES} SECONDS
WHERE a.is_hint AND a.ts IS NOT NULL AND a.received_at <= a.ts + INTERVAL {CLOSES} SECONDS
QUALIFY row_number() OVER (PARTITION BY a.event_id ORDER BY b.ts, b.event_id) = 1"""

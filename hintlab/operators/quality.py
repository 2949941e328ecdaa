"""Data-quality checks of the raw attempt log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hintlab.functions.predicates import NUMBER_PATTERN, is_hint, log_position
from hintlab.functions.timeutil import seconds_between
from hintlab.operators.keys import EPISODE
from hintlab.operators.sql_common import EPISODE_COLS, NUMBER_REGEX
from hintlab.schema import ATTEMPT_LOG_COLUMNS
from hintlab.sources.attempt_log import distinct_records

LATE_AFTER_SECONDS = 3600
VERY_LATE_AFTER_SECONDS = 86400
#: Log positions of an episode that one task puts in order.
STRETCH = 10_000


def _inversions(recs: DataFrame) -> DataFrame:
    """Per episode (NULL-ts records skipped): records with ts and log-order inversions.

    Episodes are cut into stretches of log positions, so that no task sorts an account that
    never stops submitting. Each stretch is then compared with the one before.
    """
    timed = recs.where(F.col("ts").isNotNull()).withColumns(
        {"stretch": F.expr(f"seq div {STRETCH}"), "position": log_position()}
    )
    w = Window.partitionBy(*EPISODE, "stretch").orderBy("position")
    marked = timed.withColumn("inverted", F.col("ts") < F.lag("ts").over(w))
    stretches = marked.groupBy(*EPISODE, "stretch").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if("inverted").alias("inside"),
        F.min_by("ts", "position").alias("first_ts"),
        F.max_by("ts", "position").alias("last_ts"),
    )
    before = F.lag("last_ts").over(Window.partitionBy(*EPISODE).orderBy("stretch"))
    return stretches.withColumn("inverted", F.col("first_ts") < before).groupBy(*EPISODE).agg(
        F.sum("events").alias("events"), (F.sum("inside") + F.count_if("inverted")).alias("inversions")
    )


def out_of_order_episodes(log: DataFrame) -> DataFrame:
    """Episodes whose log order disagrees with their time order."""
    recs = distinct_records(log, [*EPISODE, "event_id", "seq", "ts"])
    return _inversions(recs).where(F.col("inversions") > 0)


def log_quality_report(log: DataFrame) -> DataFrame:
    """Ten data-quality counts, one row per check, zeros included."""
    recs = distinct_records(log, ATTEMPT_LOG_COLUMNS)
    raw = log.agg(F.count(F.lit(1)).alias("rows"))
    score = F.trim(F.col("score"))
    answer_not_hint = F.col("answer").isNull() | (F.col("answer") != "Hint")
    counts = recs.agg(
        F.count(F.lit(1)).alias("distinct_records"),
        F.count_if(F.col("ts").isNull()).alias("null_ts"),
        F.count_if(F.col("username").isNull()).alias("null_username"),
        F.count_if(F.col("attempt").isNull()).alias("null_attempt"),
        F.count_if(F.col("score").isNull()).alias("null_score"),
        F.count_if(F.col("answer").isNull()).alias("null_answer"),
        F.count_if(
            (F.col("answer") != "Hint") & (F.lower(F.trim(F.col("answer"))) == "hint")
        ).alias("hint_marker_variants"),
        F.count_if(
            F.col("score").isNotNull() & answer_not_hint & ~score.rlike(NUMBER_PATTERN)
        ).alias("unreadable_scores"),
        F.count_if(
            F.col("ts").isNotNull()
            & (seconds_between("ts", "received_at") > LATE_AFTER_SECONDS)
        ).alias("late_records"),
    )
    inv = _inversions(recs.select(*EPISODE, "event_id", "seq", "ts")).agg(
        F.coalesce(F.sum("inversions"), F.lit(0)).cast("long").alias("order_inversions")
    )
    wide = raw.crossJoin(counts).crossJoin(inv).withColumn(
        "replayed_rows", F.col("rows") - F.col("distinct_records")
    )
    checks = [
        "rows", "replayed_rows", "null_ts", "null_username", "null_attempt", "null_score",
        "null_answer", "hint_marker_variants", "unreadable_scores", "late_records",
        "order_inversions",
    ]
    return wide.select(*[F.col(c).cast("long") for c in checks]).unpivot(
        [], checks, "check", "n"
    )


def duplicate_events(log: DataFrame) -> DataFrame:
    """Event ids delivered more than once, and whether all their copies agree."""
    variants = log.groupBy(*ATTEMPT_LOG_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = variants.groupBy("event_id").agg(
        F.sum("n").cast("long").alias("copies"), F.count(F.lit(1)).alias("variants")
    )
    return per_id.where(F.col("copies") > 1).select(
        "event_id", "copies", (F.col("variants") == 1).alias("identical")
    )


def late_arrivals(log: DataFrame) -> DataFrame:
    """Per week: records, late (> 1 h) and very late (> 1 day) arrivals, largest delay."""
    recs = distinct_records(log, ["event_id", "week", "ts", "received_at"]).where(
        F.col("ts").isNotNull()
    )
    delay = seconds_between("ts", "received_at")
    return recs.groupBy("week").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(delay > LATE_AFTER_SECONDS).alias("late"),
        F.count_if(delay > VERY_LATE_AFTER_SECONDS).alias("very_late"),
        F.max(delay).alias("max_delay_s"),
    )


# Reference SQL of the checks above, for the DuckDB cross-check.
_INVERSIONS_SQL = f"""recs AS (SELECT DISTINCT * FROM attempt_log),
timed AS (
  SELECT *, ts < lag(ts) OVER (PARTITION BY {EPISODE_COLS} ORDER BY seq, event_id) AS inverted
  FROM recs WHERE ts IS NOT NULL),
inv AS (
  SELECT {EPISODE_COLS}, count(*)::BIGINT AS events,
    count(*) FILTER (WHERE inverted)::BIGINT AS inversions
  FROM timed GROUP BY {EPISODE_COLS})"""

OUT_OF_ORDER_EPISODES_SQL = f"""WITH {_INVERSIONS_SQL}
SELECT * FROM inv WHERE inversions > 0"""

LOG_QUALITY_REPORT_SQL = f"""WITH {_INVERSIONS_SQL},
c AS (
  SELECT
    (SELECT count(*) FROM attempt_log) AS "rows",
    (SELECT count(*) FROM attempt_log) - count(*) AS replayed_rows,
    count(*) FILTER (WHERE ts IS NULL) AS null_ts,
    count(*) FILTER (WHERE username IS NULL) AS null_username,
    count(*) FILTER (WHERE attempt IS NULL) AS null_attempt,
    count(*) FILTER (WHERE score IS NULL) AS null_score,
    count(*) FILTER (WHERE answer IS NULL) AS null_answer,
    count(*) FILTER (WHERE answer <> 'Hint' AND lower(trim(answer)) = 'hint') AS hint_marker_variants,
    count(*) FILTER (WHERE score IS NOT NULL AND answer IS DISTINCT FROM 'Hint'
      AND NOT regexp_full_match(trim(score), '{NUMBER_REGEX}')) AS unreadable_scores,
    count(*) FILTER (WHERE ts IS NOT NULL AND epoch(received_at) - epoch(ts) > 3600) AS late_records,
    (SELECT coalesce(sum(inversions), 0) FROM inv) AS order_inversions
  FROM recs)
SELECT "check", n::BIGINT AS n FROM c UNPIVOT (n FOR "check" IN (
  "rows", replayed_rows, null_ts, null_username, null_attempt, null_score, null_answer,
  hint_marker_variants, unreadable_scores, late_records, order_inversions))"""

DUPLICATE_EVENTS_SQL = """SELECT event_id, count(*)::BIGINT AS copies,
  count(DISTINCT (week, problem, part, student_id, username, seq, ts, attempt, score, answer,
    received_at)) = 1 AS identical
FROM attempt_log GROUP BY event_id HAVING count(*) > 1"""

LATE_ARRIVALS_SQL = """WITH recs AS (SELECT DISTINCT * FROM attempt_log WHERE ts IS NOT NULL)
SELECT week, count(*)::BIGINT AS records,
  count(*) FILTER (WHERE epoch(received_at) - epoch(ts) > 3600)::BIGINT AS late,
  count(*) FILTER (WHERE epoch(received_at) - epoch(ts) > 86400)::BIGINT AS very_late,
  max(epoch(received_at) - epoch(ts))::BIGINT AS max_delay_s
FROM recs GROUP BY week"""

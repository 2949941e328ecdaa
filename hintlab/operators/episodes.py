"""Episode operators: cohorts, log-order anchors and attempts to solve.

The attempts analysis works per episode.  An episode with a hint is in cohort
``hint``; its count starts at its first hint.  Otherwise it is ``no_hint`` and
starts at its first wrong try.  Both end at the first correct answer, all in
log order (``seq``, ties by ``event_id``).  Records whose ``ts`` lies between
the two anchors' times, inclusive, are the tries; a hinted episode counts only
submissions.  Note that the cohorts start counting at different points, so
the gap between them is not a causal effect of the hint.

Plan shape: replays are removed by one map-side-combined ``distinct``; anchors
are a hash aggregate with partial aggregation; the tries come from one
shuffle join of the records to their episode's anchors, and the count reuses
that join's partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hintlab.functions.predicates import (
    is_correct,
    is_hint,
    is_submission,
    is_wrong,
    log_position,
    with_flags,
)
from hintlab.operators.keys import EPISODE, key_struct, unpack
from hintlab.operators.sql_common import ATTEMPTS_PER_EPISODE, EPISODE_COLS, FLAGGED_RECORDS
from hintlab.sources.attempt_log import distinct_records

ANCHOR_KINDS = (("hint", is_hint), ("wrong", is_wrong), ("correct", is_correct))


def classify_events(log: DataFrame) -> DataFrame:
    """One row per record with its four independent, never-NULL flags."""
    recs = distinct_records(log, ["event_id", "answer", "score"])
    return recs.select(
        "event_id",
        is_hint().alias("is_hint"),
        is_submission().alias("is_submission"),
        is_correct().alias("is_correct"),
        is_wrong().alias("is_wrong"),
    )


def assign_cohort(log: DataFrame) -> DataFrame:
    """Per episode: cohort (``hint`` if any hint record), records and hint records."""
    recs = distinct_records(log, [*EPISODE, "event_id", "answer"])
    return recs.groupBy(*EPISODE).agg(
        F.when(F.bool_or(is_hint()), F.lit("hint")).otherwise(F.lit("no_hint")).alias("cohort"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_hint()).alias("hints"),
    )


def episode_anchors(log: DataFrame) -> DataFrame:
    """Per episode, seq and ts of the first hint, first wrong and first correct record.

    Replays repeat a record exactly, so they cannot change a minimum and need
    no removal here.
    """
    pos = log_position()
    aggs = []
    for kind, predicate in ANCHOR_KINDS:
        order = F.when(predicate(), pos)
        aggs.append(F.min_by("seq", order).alias(f"{kind}_seq"))
        aggs.append(F.min_by("ts", order).alias(f"{kind}_ts"))
    return log.groupBy(*EPISODE).agg(*aggs)


def _attempt_anchors(recs: DataFrame) -> DataFrame:
    """Per episode: cohort, start time and end time; only episodes with both."""
    pos = log_position()
    first_ts = {kind: F.min_by("ts", F.when(F.col(f"is_{kind}"), pos)) for kind, _ in ANCHOR_KINDS}
    hinted = F.bool_or("is_hint")
    anchors = recs.groupBy("episode").agg(
        F.when(hinted, F.lit("hint")).otherwise(F.lit("no_hint")).alias("cohort"),
        F.when(hinted, first_ts["hint"]).otherwise(first_ts["wrong"]).alias("start_ts"),
        first_ts["correct"].alias("end_ts"),
    )
    return anchors.where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())


def events_between_anchors(log: DataFrame) -> DataFrame:
    """The records the attempts report counts, each with its episode's cohort."""
    return _counted(with_flags(log))


def _counted(flagged: DataFrame) -> DataFrame:
    flags = ("is_hint", "is_submission", "is_wrong", "is_correct")
    recs = distinct_records(flagged, [*EPISODE, "event_id", "seq", "ts", *flags]).withColumn(
        "episode", key_struct(EPISODE)
    )
    anchors = _attempt_anchors(recs)
    counted = (
        recs.select("episode", "event_id", "ts", "is_submission")
        .join(anchors, "episode")
        # Inside coalesce() the test isn't pushed to one side of the join, so both sides
        # share one scan and one removal of replays.
        .where(
            F.coalesce(
                F.col("ts").between(F.col("start_ts"), F.col("end_ts"))
                & ((F.col("cohort") == "no_hint") | F.col("is_submission")),
                F.lit(False),
            )
        )
    )
    return counted.select("event_id", "episode", "cohort", "ts")


def attempts_to_solve(log: DataFrame) -> DataFrame:
    """Per kept episode: its key, cohort and number of tries."""
    return attempts_of_flagged(with_flags(log))


def attempts_of_flagged(flagged: DataFrame) -> DataFrame:
    """``attempts_to_solve`` for records that already have the flags of ``with_flags``."""
    counted = _counted(flagged)
    per_episode = counted.groupBy("episode", "cohort").agg(F.count(F.lit(1)).alias("attempts"))
    return per_episode.select(*unpack("episode", EPISODE), "cohort", "attempts")


def events_between_anchors_flat(log: DataFrame) -> DataFrame:
    """``events_between_anchors`` with the episode key as plain columns."""
    return events_between_anchors(log).select(
        "event_id", *unpack("episode", EPISODE), "cohort", "ts"
    )


# Reference SQL of the operators above, for the DuckDB cross-check.
CLASSIFY_EVENTS_SQL = f"""WITH {FLAGGED_RECORDS}
SELECT event_id, is_hint, is_submission, is_correct, is_wrong FROM flagged"""

ASSIGN_COHORT_SQL = f"""WITH {FLAGGED_RECORDS}
SELECT {EPISODE_COLS},
  CASE WHEN bool_or(is_hint) THEN 'hint' ELSE 'no_hint' END AS cohort,
  count(*)::BIGINT AS events,
  count(*) FILTER (WHERE is_hint)::BIGINT AS hints
FROM flagged GROUP BY {EPISODE_COLS}"""

EPISODE_ANCHORS_SQL = f"""WITH {FLAGGED_RECORDS}
SELECT {EPISODE_COLS},
  first(seq ORDER BY seq, event_id) FILTER (WHERE is_hint) AS hint_seq,
  first(ts ORDER BY seq, event_id) FILTER (WHERE is_hint) AS hint_ts,
  first(seq ORDER BY seq, event_id) FILTER (WHERE is_wrong) AS wrong_seq,
  first(ts ORDER BY seq, event_id) FILTER (WHERE is_wrong) AS wrong_ts,
  first(seq ORDER BY seq, event_id) FILTER (WHERE is_correct) AS correct_seq,
  first(ts ORDER BY seq, event_id) FILTER (WHERE is_correct) AS correct_ts
FROM flagged GROUP BY {EPISODE_COLS}"""

EVENTS_BETWEEN_ANCHORS_SQL = f"""WITH {ATTEMPTS_PER_EPISODE}
SELECT event_id, week, problem, part, student_id, username, cohort, ts FROM counted"""

ATTEMPTS_TO_SOLVE_SQL = f"""WITH {ATTEMPTS_PER_EPISODE}
SELECT {EPISODE_COLS}, cohort, attempts FROM attempts"""

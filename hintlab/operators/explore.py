"""Cuts of the log for exploration: scopes, one part, first records, samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hintlab.functions.predicates import log_position
from hintlab.operators.keys import EPISODE
from hintlab.operators.sql_common import EPISODE_COLS
from hintlab.sources.attempt_log import distinct_records

# The scope the original time-to-solve analysis was committed with.
DEFAULT_WEEKS = (6,)
DEFAULT_PROBLEMS = (1,)
DEFAULT_PARTS = tuple(range(1, 10))


def select_scope(
    log: DataFrame,
    weeks: Sequence[int] = DEFAULT_WEEKS,
    problems: Sequence[int] = DEFAULT_PROBLEMS,
    parts: Sequence[int] = DEFAULT_PARTS,
) -> DataFrame:
    """Rows whose week, problem and part are all listed; absent keys are skipped.

    The filter reaches the Parquet scan (and prunes ``week`` partitions when the
    log is stored partitioned by week).
    """
    return log.where(
        F.col("week").isin(list(weeks))
        & F.col("problem").isin(list(problems))
        & F.col("part").isin(list(parts))
    )


def lookup_part(log: DataFrame, week: int = 5, problem: int = 2, part: int = 1) -> DataFrame:
    """All logged events of one part, replays included."""
    return select_scope(log, [week], [problem], [part])


def first_record_per_student(log: DataFrame) -> DataFrame:
    """Each episode's first listed record, with the student key as a two-item array."""
    first = log.groupBy(*EPISODE).agg(
        F.min_by(F.struct("ts", "attempt", "score", "answer"), log_position()).alias("r")
    )
    return first.select(
        F.array("student_id", "username").alias("student"),
        "week", "problem", "part",
        F.col("r.ts").alias("ts"),
        F.col("r.attempt").alias("attempt"),
        F.col("r.score").alias("score"),
        F.col("r.answer").alias("answer"),
    )


def limit_units(log: DataFrame, n: int = 9) -> DataFrame:
    """All records of the first ``n`` episodes in key order (NULL username first).

    The ``n`` keys come from a distributed top-k; the semi join broadcasts at
    most ``n`` rows.
    """
    keys = log.select(*EPISODE).distinct()
    first = keys.orderBy(*[F.col(c).asc_nulls_first() for c in EPISODE]).limit(n)
    recs = distinct_records(log)
    cond = [recs[c].eqNullSafe(first[c]) for c in EPISODE]
    return recs.join(F.broadcast(first), cond, "left_semi")


def episode_sample(log: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A reproducible sample of whole episodes.

    Each episode is kept when a seeded 64-bit hash of its key falls below
    ``fraction``, so the choice is independent per episode, needs no shuffle
    to keep episodes whole, and is the same on every rerun with the same seed.
    """
    buckets = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in EPISODE]), F.lit(buckets))
    return distinct_records(log).where(u < F.lit(int(fraction * buckets)))


# Reference SQL of the operators above, for the DuckDB cross-check.
SELECT_SCOPE_SQL = """SELECT * FROM attempt_log
WHERE week IN (6) AND problem IN (1) AND part IN (1, 2, 3, 4, 5, 6, 7, 8, 9)"""

LOOKUP_PART_SQL = "SELECT * FROM attempt_log WHERE week = 5 AND problem = 2 AND part = 1"

FIRST_RECORD_PER_STUDENT_SQL = f"""SELECT [student_id, username] AS student, week, problem, part,
  first(ts ORDER BY seq, event_id) AS ts, first(attempt ORDER BY seq, event_id) AS attempt,
  first(score ORDER BY seq, event_id) AS score, first(answer ORDER BY seq, event_id) AS answer
FROM attempt_log GROUP BY {EPISODE_COLS}"""

LIMIT_UNITS_SQL = f"""WITH recs AS (SELECT DISTINCT * FROM attempt_log),
k AS (SELECT DISTINCT {EPISODE_COLS} FROM recs
      ORDER BY week, problem, part, student_id, username NULLS FIRST LIMIT 9)
SELECT a.* FROM recs a WHERE EXISTS (
  SELECT 1 FROM k b WHERE a.week = b.week AND a.problem = b.problem AND a.part = b.part
    AND a.student_id = b.student_id AND a.username IS NOT DISTINCT FROM b.username)"""

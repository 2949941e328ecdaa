"""Jobs over the nested raw export of the earlier term."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hintlab.operators import difficulty
from hintlab.operators.attempt_reports import attempt_summary
from hintlab.operators.episodes import attempts_to_solve
from hintlab.operators.sql_common import ATTEMPTS_PER_EPISODE, EPISODE_COLS, FLAGGED_RECORDS
from hintlab.session import new_run_dir
from hintlab.sources import attempt_dump
from hintlab.sources.tables import read_table


def _exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    return attempt_dump.explode_records(read_table(spark, data_dir, "attempt_dump"))


def ingest_attempt_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingests the export into a week-partitioned log plus quarantine; returns the log rows."""
    run = new_run_dir(spark, "ingest_attempt_dump")
    attempt_dump.write_ingest(_exploded(spark, data_dir), f"{run}/log", f"{run}/quarantine")
    return spark.read.parquet(f"{run}/log").select(
        "week", "problem", "part", "student_id", "username", "seq", "ts", "attempt", "score",
        "answer",
    )


def dump_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return attempt_dump.quarantine(_exploded(spark, data_dir))


def dump_attempts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attempts report straight from the nested export."""
    log = attempt_dump.as_attempt_log(_exploded(spark, data_dir))
    return attempt_summary(attempts_to_solve(log))


def term_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested export's term against that of the current log."""
    last_term = attempt_dump.as_attempt_log(_exploded(spark, data_dir))
    return difficulty.term_comparison(last_term, read_table(spark, data_dir, "attempt_log"))


# Reference SQL of the reports above, for the DuckDB cross-check.
DUMP_ATTEMPTS_REPORT_SQL = f"""WITH {attempt_dump.DUMP_AS_LOG_CTE}, {ATTEMPTS_PER_EPISODE}
SELECT cohort, count(*)::BIGINT AS episodes, sum(attempts)::BIGINT AS total_attempts,
  sum(attempts) / count(*) AS mean_attempts
FROM attempts GROUP BY cohort"""


_SOLVED_BY_PART = f"""SELECT week, problem, part, count(*) AS n, count(*) FILTER (WHERE s) AS k
  FROM (SELECT {EPISODE_COLS}, bool_or(is_correct) AS s FROM flagged GROUP BY ALL) GROUP BY ALL"""

TERM_COMPARISON_SQL = f"""WITH l AS (WITH {attempt_dump.DUMP_AS_LOG_CTE}, {FLAGGED_RECORDS} {_SOLVED_BY_PART}),
t AS (WITH {FLAGGED_RECORDS} {_SOLVED_BY_PART})
SELECT week, problem, part, coalesce(l.n, 0)::BIGINT AS last_episodes, coalesce(l.k, 0)::BIGINT AS last_solved,
  coalesce(t.n, 0)::BIGINT AS this_episodes, coalesce(t.k, 0)::BIGINT AS this_solved, t.k / t.n - l.k / l.n AS change,
  CASE WHEN l.k + t.k NOT IN (0, l.n + t.n) THEN (t.k / t.n - l.k / l.n)
    / sqrt((l.k + t.k) / (l.n + t.n) * (1 - (l.k + t.k) / (l.n + t.n)) * (1 / l.n + 1 / t.n)) END AS z
FROM l FULL JOIN t USING (week, problem, part)"""

"""Time-to-solve reports and result tables built on ``solved_timelines``.

Buckets are whole seconds: 0-300, 301-600, 601-1200, 1201-1800 and 1801-3599,
with 0-3599 as the in-range total; exactly one hour falls in none.  Shares
divide by all timelines of the cohort (negative and long durations included),
while the mean covers in-range durations only, so shares need not sum to one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hintlab.functions.timeutil import format_duration, format_timestamp, ratio
from hintlab.operators.keys import TIMELINE
from hintlab.operators.ranking import global_rank
from hintlab.operators.sql_common import duration_report_sql, solved_timelines_sql
from hintlab.operators.timeline import ORIGIN, solved_durations, solved_timelines

BUCKETS = (
    ("0_300", 0, 300),
    ("301_600", 301, 600),
    ("601_1200", 601, 1200),
    ("1201_1800", 1201, 1800),
    ("1801_3599", 1801, 3599),
)
IN_RANGE = (0, 3599)


def in_range(col: str = "length_s", lo: int = IN_RANGE[0], hi: int = IN_RANGE[1]):
    """Inclusive duration filter."""
    return F.col(col).between(lo, hi)


def duration_report(solved: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cohort sizes, bucket counts, shares and the in-range mean in one aggregate."""
    d = F.col("length_s")
    counts = [F.count_if(d.between(lo, hi)).alias(f"n_{name}") for name, lo, hi in BUCKETS]
    grouped = solved.groupBy(*by, "cohort").agg(
        F.count(F.lit(1)).alias("timelines"),
        *counts,
        F.count_if(in_range()).alias("n_in_range"),
        F.count_if(d < 0).alias("n_negative"),
        F.avg(F.when(in_range(), d)).alias("mean_seconds"),
    )
    shares = [
        ratio(f"n_{name}", "timelines").alias(f"share_{name}") for name, _, _ in BUCKETS
    ]
    return grouped.select(
        *by,
        "cohort",
        "timelines",
        *[f"n_{name}" for name, _, _ in BUCKETS],
        "n_in_range",
        "n_negative",
        *shares,
        ratio("n_in_range", "timelines").alias("share_in_range"),
        "mean_seconds",
    )


def time_to_solve_report(
    log: DataFrame,
    by: Sequence[str] = (),
    anchor: str = "latest",
    rebase: bool = True,
    origin: str = ORIGIN,
) -> DataFrame:
    """Histogram, shares and mean of time to solve, hinted against unhinted timelines."""
    return duration_report(solved_durations(log, anchor, rebase, origin), by)


def hinted_solve_times(log: DataFrame, anchor: str = "latest") -> DataFrame:
    """Hinted timelines: the hint, the correct answer and the time between them."""
    s = solved_timelines(log, anchor).where(F.col("cohort") == "hint")
    return s.select(
        *TIMELINE,
        F.col("start.ts").alias("hint_ts"),
        F.col("start.score").alias("hint_content"),
        F.col("start.attempt").alias("wrong_attempt"),
        F.col("end.answer").alias("answer"),
        F.col("end.ts").alias("correct_ts"),
        "length_s",
        format_duration("length_s").alias("length_text"),
    )


def unhinted_solve_times(log: DataFrame, anchor: str = "latest") -> DataFrame:
    """Unhinted timelines: the wrong try, the correct answer and the time between them."""
    s = solved_timelines(log, anchor).where(F.col("cohort") == "no_hint")
    return s.select(
        *TIMELINE,
        F.col("start.ts").alias("wrong_ts"),
        F.col("start.attempt").alias("wrong_attempt"),
        F.col("start.answer").alias("answer"),
        F.col("end.ts").alias("correct_ts"),
        "length_s",
        format_duration("length_s").alias("length_text"),
    )


def solve_times_table(log: DataFrame) -> DataFrame:
    """In-range solve times of both cohorts in the all-string export layout."""
    s = solved_timelines(log).where(in_range())
    hinted = F.col("cohort") == "hint"
    return s.select(
        F.when(hinted, F.lit("hint")).otherwise(F.lit("without_hint")).alias("table"),
        F.col("student_id").alias("id"),
        "username",
        format_timestamp("start.ts").alias("start_timestamp"),
        F.when(hinted, F.col("start.score")).alias("hint_content"),
        F.col("start.attempt").alias("wrong_attempt"),
        F.when(hinted, F.col("end.answer")).otherwise(F.col("start.answer")).alias("answer"),
        format_timestamp("end.ts").alias("first_correct_timestamp"),
        format_duration("length_s").alias("length"),
    )


HINT_EXPORT_COLUMNS = [
    "id", "username", "hint_timestamp", "hint_content", "wrong_attempt", "answer",
    "first_correct_timestamp", "length",
]
WITHOUT_HINT_EXPORT_COLUMNS = [
    "id", "username", "first_wrong_timestamp", "wrong_attempt", "answer",
    "first_correct_timestamp", "length",
]


def write_results_json(table: DataFrame, path: str) -> None:
    """Writes a result table as JSON Lines with every field, NULL or not; a rerun replaces it."""
    table.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def export_solve_times(table: DataFrame, hint_path: str, without_hint_path: str) -> None:
    """Writes the ``hint`` and ``without_hint`` result files of ``solve_times_table``."""
    hint = table.where(F.col("table") == "hint").select(
        F.col("start_timestamp").alias("hint_timestamp"), *[c for c in table.columns if c != "start_timestamp"]
    ).select(*HINT_EXPORT_COLUMNS)
    without = table.where(F.col("table") == "without_hint").select(
        F.col("start_timestamp").alias("first_wrong_timestamp"), *[c for c in table.columns if c != "start_timestamp"]
    ).select(*WITHOUT_HINT_EXPORT_COLUMNS)
    write_results_json(hint, hint_path)
    write_results_json(without, without_hint_path)


def size_matched_mean(log: DataFrame) -> DataFrame:
    """Mean in-range time to solve, with the unhinted cohort cut to the hinted size.

    The unhinted rows kept are the first ``h`` in key order, ``h`` being the
    number of in-range hinted timelines.
    """
    s = solved_durations(log).where(in_range())
    hint = s.where(F.col("cohort") == "hint")
    h = hint.agg(F.count(F.lit(1)).alias("h"))
    ranked = global_rank(s.where(F.col("cohort") == "no_hint"), TIMELINE, "rank")
    kept = ranked.crossJoin(F.broadcast(h)).where(F.col("rank") <= F.col("h"))
    used = hint.unionByName(kept.select(*TIMELINE, "cohort", "length_s"))
    return used.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("rows_used"), F.avg("length_s").alias("mean_seconds")
    )


def preview_results(log: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` in-range solve times of each cohort, in key order."""
    from pyspark.sql import Window

    s = solved_durations(log).where(in_range())
    w = Window.partitionBy("cohort").orderBy(*[F.col(c).asc_nulls_first() for c in TIMELINE])
    ranked = s.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "cohort", "rank", *TIMELINE, "length_s", format_duration("length_s").alias("length_text")
    )


# Reference SQL of the reports above, for the DuckDB cross-check.
TIME_TO_SOLVE_REPORT_SQL = duration_report_sql()
TIME_TO_SOLVE_REPORT_EARLIEST_SQL = duration_report_sql(anchor="earliest")
TIME_TO_SOLVE_REPORT_WALLCLOCK_SQL = duration_report_sql(rebase=False)
TIME_TO_SOLVE_REPORT_BY_PROBLEM_SQL = duration_report_sql(by="week, problem")

_DURATION_TEXT = """CASE WHEN floor(d / 86400) = 0 THEN '' 
  WHEN abs(floor(d / 86400)) = 1 THEN CAST(floor(d / 86400)::BIGINT AS VARCHAR) || ' day, '
  ELSE CAST(floor(d / 86400)::BIGINT AS VARCHAR) || ' days, ' END
  || CAST((((d % 86400) + 86400) % 86400) // 3600 AS VARCHAR) || ':'
  || lpad(CAST(((((d % 86400) + 86400) % 86400) % 3600) // 60 AS VARCHAR), 2, '0') || ':'
  || lpad(CAST((((d % 86400) + 86400) % 86400) % 60 AS VARCHAR), 2, '0')"""

HINTED_SOLVE_TIMES_SQL = f"""WITH {solved_timelines_sql()}
SELECT week, problem, student_id, username, (s).rts AS hint_ts, (s).score AS hint_content,
  (s).attempt AS wrong_attempt, (e).answer AS answer, (e).rts AS correct_ts, d AS length_s,
  {_DURATION_TEXT} AS length_text
FROM solved WHERE cohort = 'hint'"""

UNHINTED_SOLVE_TIMES_SQL = f"""WITH {solved_timelines_sql()}
SELECT week, problem, student_id, username, (s).rts AS wrong_ts, (s).attempt AS wrong_attempt,
  (s).answer AS answer, (e).rts AS correct_ts, d AS length_s, {_DURATION_TEXT} AS length_text
FROM solved WHERE cohort = 'no_hint'"""

SOLVE_TIMES_EXPORT_SQL = f"""WITH {solved_timelines_sql()}
SELECT CASE WHEN cohort = 'hint' THEN 'hint' ELSE 'without_hint' END AS "table",
  student_id AS id, username, strftime((s).rts, '%Y-%m-%d %H:%M:%S') AS start_timestamp,
  CASE WHEN cohort = 'hint' THEN (s).score END AS hint_content,
  (s).attempt AS wrong_attempt,
  CASE WHEN cohort = 'hint' THEN (e).answer ELSE (s).answer END AS answer,
  strftime((e).rts, '%Y-%m-%d %H:%M:%S') AS first_correct_timestamp,
  {_DURATION_TEXT} AS length
FROM solved WHERE d BETWEEN 0 AND 3599"""

SIZE_MATCHED_MEAN_SQL = f"""WITH {solved_timelines_sql()},
inr AS (SELECT * FROM solved WHERE d BETWEEN 0 AND 3599),
h AS (SELECT count(*) AS h FROM inr WHERE cohort = 'hint'),
nh AS (
  SELECT d, row_number() OVER (ORDER BY week, problem, student_id, username NULLS FIRST) AS r
  FROM inr WHERE cohort = 'no_hint'),
used AS (
  SELECT 'hint' AS cohort, d FROM inr WHERE cohort = 'hint'
  UNION ALL
  SELECT 'no_hint', d FROM nh, h WHERE r <= h.h)
SELECT cohort, count(*)::BIGINT AS rows_used, avg(d) AS mean_seconds FROM used GROUP BY cohort"""

PREVIEW_RESULTS_SQL = f"""WITH {solved_timelines_sql()},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cohort
    ORDER BY week, problem, student_id, username NULLS FIRST)::INTEGER AS rank
  FROM solved WHERE d BETWEEN 0 AND 3599)
SELECT cohort, rank, week, problem, student_id, username, d AS length_s,
  {_DURATION_TEXT} AS length_text
FROM ranked WHERE rank <= 100"""

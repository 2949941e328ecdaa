"""Reports over attempts to solve: per cohort, per part, rolled up, side by side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hintlab.functions.timeutil import ratio
from hintlab.operators.episodes import attempts_to_solve
from hintlab.operators.sql_common import ATTEMPTS_PER_EPISODE


def attempt_summary(attempts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per ``by`` group and cohort: episodes, total attempts and their mean."""
    return attempts.groupBy(*by, "cohort").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.sum("attempts").cast("long").alias("total_attempts"),
    ).withColumn("mean_attempts", ratio("total_attempts", "episodes"))


def attempts_report(log: DataFrame) -> DataFrame:
    """Hinted against unhinted episodes: how many tries reaching a correct answer takes."""
    return attempt_summary(attempts_to_solve(log))


def attempts_report_by_part(log: DataFrame) -> DataFrame:
    """The attempts report per week, problem and part."""
    return attempt_summary(attempts_to_solve(log), ["week", "problem", "part"])


def attempt_rollup(log: DataFrame) -> DataFrame:
    """The attempts report at week, problem and part level in one grouping-sets pass."""
    attempts = attempts_to_solve(log)
    w, p, q, c = (F.col(n) for n in ("week", "problem", "part", "cohort"))
    grouped = attempts.groupingSets(
        [[w, c], [w, p, c], [w, p, q, c]], "week", "problem", "part", "cohort"
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("episodes"),
        F.sum("attempts").cast("long").alias("total_attempts"),
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("part"))
        .when(F.col("gid") == 2, F.lit("problem"))
        .otherwise(F.lit("week"))
    )
    return grouped.select(
        level.alias("level"),
        "week",
        "problem",
        "part",
        "cohort",
        "episodes",
        "total_attempts",
        ratio("total_attempts", "episodes").alias("mean_attempts"),
    )


def hint_effect_by_part(log: DataFrame) -> DataFrame:
    """Per part, mean tries of hinted and unhinted episodes side by side."""
    attempts = attempts_to_solve(log)
    hinted = F.col("cohort") == "hint"
    out = attempts.groupBy("week", "problem", "part").agg(
        F.count_if(hinted).alias("hint_episodes"),
        F.avg(F.when(hinted, F.col("attempts"))).alias("hint_mean_attempts"),
        F.count_if(~hinted).alias("no_hint_episodes"),
        F.avg(F.when(~hinted, F.col("attempts"))).alias("no_hint_mean_attempts"),
    )
    return out.withColumn(
        "difference", F.col("hint_mean_attempts") - F.col("no_hint_mean_attempts")
    )


# Reference SQL of the reports above, for the DuckDB cross-check.
ATTEMPTS_REPORT_SQL = f"""WITH {ATTEMPTS_PER_EPISODE}
SELECT cohort, count(*)::BIGINT AS episodes, sum(attempts)::BIGINT AS total_attempts,
  sum(attempts) / count(*) AS mean_attempts
FROM attempts GROUP BY cohort"""

ATTEMPTS_REPORT_BY_PART_SQL = f"""WITH {ATTEMPTS_PER_EPISODE}
SELECT week, problem, part, cohort, count(*)::BIGINT AS episodes,
  sum(attempts)::BIGINT AS total_attempts, sum(attempts) / count(*) AS mean_attempts
FROM attempts GROUP BY week, problem, part, cohort"""

ATTEMPT_ROLLUP_SQL = f"""WITH {ATTEMPTS_PER_EPISODE}
SELECT 'week' AS level, week, NULL::INTEGER AS problem, NULL::INTEGER AS part, cohort,
  count(*)::BIGINT AS episodes, sum(attempts)::BIGINT AS total_attempts,
  sum(attempts) / count(*) AS mean_attempts
FROM attempts GROUP BY week, cohort
UNION ALL
SELECT 'problem', week, problem, NULL::INTEGER, cohort, count(*)::BIGINT,
  sum(attempts)::BIGINT, sum(attempts) / count(*)
FROM attempts GROUP BY week, problem, cohort
UNION ALL
SELECT 'part', week, problem, part, cohort, count(*)::BIGINT,
  sum(attempts)::BIGINT, sum(attempts) / count(*)
FROM attempts GROUP BY week, problem, part, cohort"""

HINT_EFFECT_BY_PART_SQL = f"""WITH {ATTEMPTS_PER_EPISODE}
SELECT week, problem, part,
  count(*) FILTER (WHERE cohort = 'hint')::BIGINT AS hint_episodes,
  avg(attempts) FILTER (WHERE cohort = 'hint') AS hint_mean_attempts,
  count(*) FILTER (WHERE cohort = 'no_hint')::BIGINT AS no_hint_episodes,
  avg(attempts) FILTER (WHERE cohort = 'no_hint') AS no_hint_mean_attempts,
  avg(attempts) FILTER (WHERE cohort = 'hint')
    - avg(attempts) FILTER (WHERE cohort = 'no_hint') AS difference
FROM attempts GROUP BY week, problem, part"""

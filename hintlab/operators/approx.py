"""Approximate reports for very large logs, each with a stated error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hintlab.functions.predicates import is_wrong
from hintlab.operators.keys import PART, STUDENT
from hintlab.operators.solve_times import in_range
from hintlab.operators.timeline import solved_durations
from hintlab.sources.attempt_log import distinct_records

# HyperLogLog++ relative standard deviation; 5% is the allowed error, so 1%
# keeps every week well inside it.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Texts a frequent-items sketch keeps; a count is off by less than 0.1% of all.
TRACKED_ANSWERS = 4096


def approx_distinct_students(log: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per week, a HyperLogLog++ estimate of the distinct active students.

    The sketch is merged map-side, so replayed records and busy students cost
    nothing extra; no de-duplication pass is needed.
    """
    return log.groupBy("week").agg(
        F.approx_count_distinct(F.struct(*STUDENT), rsd).cast("double").alias("students_estimate")
    )


def approx_duration_quantiles(log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per cohort: exact count and approximate median and 90th percentile of in-range durations."""
    solved = solved_durations(log).where(in_range())
    q = F.percentile_approx("length_s", [0.5, 0.9], accuracy)
    out = solved.groupBy("cohort").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "cohort", "n", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90")
    )


def approx_top_wrong_answers(log: DataFrame, n: int = 10, tracked: int = TRACKED_ANSWERS) -> DataFrame:
    """Per part, about the ``n`` most frequent wrong answers, from sketches of bounded size.

    Counts are exact for parts with fewer than ``tracked`` different wrong answers.
    """
    wrong = distinct_records(log.where(is_wrong() & F.col("attempt").isNotNull()), [*PART, "event_id", "attempt"])
    top = wrong.groupBy(*PART).agg(F.expr(f"approx_top_k(attempt, {n}, {tracked})").alias("top"))
    return top.select(*PART, F.inline("top").alias("attempt", "records_estimate")).withColumn(
        "records_estimate", F.col("records_estimate").cast("double")
    )

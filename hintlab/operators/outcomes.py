"""Predicts early in an episode whether the student will solve it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hintlab.functions.timeutil import add_seconds
from hintlab.operators.covariates import episodes_at, log_odds
from hintlab.operators.keys import EPISODE, STUDENT
from hintlab.session import stored

#: The prediction is made so many seconds after an episode's first record.
CUTOFF = 600
#: One student in so many is held out to judge the predictions.
HELD_OUT = 5


def solve_outcomes(log: DataFrame, cutoff: int = CUTOFF) -> DataFrame:
    """Chance that each episode still unsolved after ``cutoff`` seconds will be solved.

    The chance is learned from other students than the ``held_out`` ones. No record after the
    cutoff, and none of the same day outside the episode, enters an episode's prediction.
    """
    moment = add_seconds("first_ts", F.lit(cutoff))
    episodes = episodes_at(log, moment, F.expr("right_ts IS NULL OR right_ts > moment"))
    held_out = F.pmod(F.xxhash64(*STUDENT), F.lit(HELD_OUT)) == 0
    episodes = stored(episodes.withColumn("held_out", held_out), "early-episodes")
    odds = log_odds(episodes.where("NOT held_out"), "solved")
    return episodes.select(*EPISODE, "held_out", (1 / (1 + F.exp(-odds))).alias("chance"), "solved")


def calibration(outcomes: DataFrame, bins: int = 10) -> DataFrame:
    """For held-out students, the predicted against the actual share of solved episodes, by predicted chance."""
    lowest = F.least(F.floor(F.col("chance") * bins), F.lit(bins - 1)) / bins
    return outcomes.where("held_out").groupBy(lowest.alias("chance_from")).agg(
        F.count(F.lit(1)).alias("episodes"),
        F.avg("chance").alias("predicted"),
        F.avg(F.col("solved").cast("double")).alias("solved"),
    )

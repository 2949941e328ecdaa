"""What is known about an episode at one moment, and chances learned from it.

Models that compare or predict episodes must not see the future. Everything here is taken
from the episode's records up to the moment, and from what the student and the part had
shown on days before the episode began.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hintlab.functions.predicates import with_flags
from hintlab.functions.timeutil import seconds_between
from hintlab.operators.context import with_episode_key
from hintlab.operators.keys import EPISODE, PART, STUDENT, unpack
from hintlab.sources.attempt_log import distinct_records

COVARIATES = ["tries", "hints", "minutes", "student_right", "student_hints", "part_right", "part_hints"]


def earlier_days(recs: DataFrame, of: str) -> DataFrame:
    """Shares of right tries and of hints on all days before each day with records of ``of``."""
    daily = recs.groupBy(of, "day").agg(
        F.count_if("is_submission").alias("tries"), F.count_if("is_correct").alias("right"), F.count_if("is_hint").alias("hints")
    )
    past = Window.partitionBy(of).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    tries, right, hints = (F.coalesce(F.sum(c).over(past), F.lit(0)) for c in ("tries", "right", "hints"))
    # Before any record, two tries in five are assumed right, and one record in eight a hint.
    return daily.select(of, "day", ((right + 2) / (tries + 5)).alias(f"{of}_right"), ((hints + 1) / (tries + hints + 8)).alias(f"{of}_hints"))


def episodes_at(log: DataFrame, moment: Column, keep: Column) -> DataFrame:
    """One row per episode that ``keep`` selects, with ``COVARIATES`` as known at ``moment``.

    Both are stated over the episode's ``first_ts`` and its earliest ``wrong_ts``, ``hint_ts`` and
    ``right_ts``. ``hinted`` and ``solved`` tell what happened in the end, ``further_tries`` counts the
    submissions after the moment up to the first correct one. Records without a time are left out.
    """
    recs = with_flags(distinct_records(log, [*EPISODE, "event_id", "ts", "answer", "score"]).where("ts IS NOT NULL"))
    recs = with_episode_key(recs).select(
        "episode", "ts", "is_hint", "is_submission", "is_correct", "is_wrong",
        F.struct(*STUDENT).alias("student"), F.struct(*PART).alias("part"), F.to_date("ts").alias("day"),
    )
    facts = recs.groupBy("episode").agg(
        F.min("ts").alias("first_ts"),
        *(F.min(F.when(F.col(flag), F.col("ts"))).alias(name) for flag, name in (("is_wrong", "wrong_ts"), ("is_hint", "hint_ts"), ("is_correct", "right_ts"))),
    )
    facts = facts.withColumn("moment", moment).where(keep)
    known = F.col("ts") <= F.col("moment")
    further = ~known & F.col("is_submission") & F.coalesce(F.col("ts") <= F.col("right_ts"), F.lit(True))
    own = recs.join(facts, "episode").groupBy("episode", "student", "part", "first_ts", "hint_ts", "right_ts").agg(
        F.count_if(known & F.col("is_submission")).alias("tries"),
        F.count_if(known & F.col("is_hint")).alias("hints"),
        (seconds_between("first_ts", F.max(F.when(known, F.col("ts")))) / 60).alias("minutes"),
        F.count_if(further).alias("further_tries"),
    )
    own = own.withColumn("day", F.to_date("first_ts"))
    for of in ("student", "part"):
        own = own.join(earlier_days(recs, of), [of, "day"])
    return own.select(
        *unpack("episode", EPISODE),
        F.col("hint_ts").isNotNull().alias("hinted"), F.col("right_ts").isNotNull().alias("solved"), "further_tries",
        *(F.log1p(c).alias(c) if c in ("tries", "hints", "minutes") else F.col(c) for c in COVARIATES),
    )


def log_odds(learn_from: DataFrame, label: str) -> Column:
    """The log odds of ``label`` given ``COVARIATES``, by a logistic regression over ``learn_from``.

    If all rows agree or none is there, the odds are those of the label alone, with one
    made-up row of each kind.
    """
    rows, yes = learn_from.agg(F.count(F.lit(1)), F.count_if(label)).first()
    if yes in (0, rows):
        return F.log(F.lit((yes + 1) / (rows - yes + 1)))
    vectors = VectorAssembler(inputCols=COVARIATES, outputCol="features").transform(learn_from)
    target = vectors.select("features", F.col(label).cast("double").alias("label"))
    model = LogisticRegression(regParam=1e-4, maxIter=100).fit(target)
    terms = (F.col(name) * float(weight) for name, weight in zip(COVARIATES, model.coefficients))
    return reduce(Column.__add__, terms, F.lit(float(model.intercept)))

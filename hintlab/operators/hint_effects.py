"""What hints do for students: on the next part, over time, text by text and overall."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hintlab.functions.predicates import is_correct, is_hint, is_submission, is_wrong, log_position, with_flags
from hintlab.functions.timeutil import ratio, seconds_between
from hintlab.operators.activity import HINT_TEXT_BLANKS
from hintlab.operators.episodes import attempts_to_solve
from hintlab.operators.keys import EPISODE, PART, TIMELINE
from hintlab.operators.sql_common import ATTEMPTS_PER_EPISODE, EPISODE_COLS, FLAGGED_RECORDS
from hintlab.sources.attempt_log import distinct_records

#: Resamples of the bootstrap; its limits then vary by about 2 % of a standard error.
RESAMPLES = 20_000


def hint_carryover(log: DataFrame) -> DataFrame:
    """Per part and cohort: how often students who went on to the next part got it right at once.

    A student went on if their first submission there is later than their first hint, or
    first wrong try, here. Replays can't change the minima used, so they stay in.
    """
    first = F.when(is_submission(), log_position())
    episodes = log.groupBy(*EPISODE).agg(
        F.bool_or(is_hint()).alias("hinted"),
        F.bool_or(is_wrong()).alias("missed"),
        F.min(F.when(is_hint(), F.col("ts"))).alias("hint_ts"),
        F.min(F.when(is_wrong(), F.col("ts"))).alias("wrong_ts"),
        F.min_by("ts", first).alias("try_ts"),
        F.min_by(is_correct(), first).alias("try_right"),
    )
    by_part = Window.partitionBy(*TIMELINE).orderBy("part")
    start = F.when(F.col("hinted"), F.col("hint_ts")).otherwise(F.col("wrong_ts"))
    went_on = (F.lead("part").over(by_part) == F.col("part") + 1) & (F.lead("try_ts").over(by_part) > start)
    out = (
        episodes.withColumns({"went_on": went_on, "next_right": F.lead("try_right").over(by_part)})
        .where("hinted OR missed")
        .groupBy(*PART, F.when(F.col("hinted"), "hint").otherwise("no_hint").alias("cohort"))
        .agg(
            F.count(F.lit(1)).alias("episodes"),
            F.count_if("went_on").alias("went_on"),
            F.count_if(F.col("went_on") & F.col("next_right")).alias("next_first_try"),
        )
    )
    return out.withColumn("next_first_try_rate", ratio("next_first_try", "went_on"))


def hint_survival_curve(log: DataFrame) -> DataFrame:
    """Per cohort: the Kaplan-Meier share of episodes still unsolved after so many seconds.

    Unsolved episodes count as at risk up to their last record. The running sums go over
    distinct durations, which the length of the course bounds, not over episodes.
    """
    times = log.where("ts IS NOT NULL").groupBy(*EPISODE).agg(
        F.bool_or(is_hint()).alias("hinted"),
        F.min(F.when(is_hint(), F.col("ts"))).alias("hint_ts"),
        F.min(F.when(is_wrong(), F.col("ts"))).alias("wrong_ts"),
        F.min(F.when(is_correct(), F.col("ts"))).alias("solved_ts"),
        F.max("ts").alias("last_ts"),
    )
    start = F.when(F.col("hinted"), F.col("hint_ts")).otherwise(F.col("wrong_ts"))
    ended = (
        times.withColumn("start", start)
        .where("start IS NOT NULL AND coalesce(solved_ts >= start, true)")
        .groupBy(
            F.when(F.col("hinted"), "hint").otherwise("no_hint").alias("cohort"),
            seconds_between("start", F.coalesce("solved_ts", "last_ts")).alias("seconds"),
        )
        .agg(F.count(F.lit(1)).alias("ended"), F.count("solved_ts").alias("solved"))
    )
    cohort = Window.partitionBy("cohort")
    at_risk = ended.withColumn("at_risk", F.sum("ended").over(cohort.orderBy(F.desc("seconds")))).where("solved > 0")
    kept = F.sum(F.log1p(-F.col("solved") / F.col("at_risk"))).over(cohort.orderBy("seconds"))
    survival = F.when(F.col("solved") == F.col("at_risk"), 0.0).otherwise(F.exp(kept))
    return at_risk.select("cohort", "seconds", "at_risk", "solved", survival.alias("survival"))


def hint_text_effect(log: DataFrame) -> DataFrame:
    """Per hint text: how often the next submission is right, and what is usual without a hint.

    Usual is the share of a part's wrong submissions that a right one follows at once,
    averaged over the parts in which the text was shown.
    """
    text = F.when(is_hint(), F.trim(F.col("score"), F.lit(HINT_TEXT_BLANKS)))
    flags = ("is_hint", "is_submission", "is_wrong", "is_correct")
    recs = distinct_records(with_flags(log).withColumn("hint_text", text), [*EPISODE, "event_id", "seq", "hint_text", *flags])
    newest_first = Window.partitionBy(*EPISODE).orderBy(F.desc("seq"), F.desc("event_id"))
    later = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    steps = recs.withColumns(
        {
            "next_right": F.last(F.when(F.col("is_submission"), F.col("is_correct")), ignorenulls=True).over(later),
            "at_once": F.lag("is_submission").over(newest_first),
        }
    ).where("is_hint OR (is_submission AND is_wrong AND at_once)")
    counts = steps.groupBy(*PART, "is_hint", "hint_text").agg(
        F.count(F.lit(1)).alias("shown"), F.count("next_right").alias("followed"), F.count_if("next_right").alias("next_correct")
    )
    usual = F.max(F.when(~F.col("is_hint"), ratio("next_correct", "followed"))).over(Window.partitionBy(*PART))
    compared = F.when(F.col("usual").isNotNull(), F.col("followed"))
    out = counts.withColumn("usual", usual).where("is_hint").groupBy("hint_text").agg(
        *(F.sum(name).alias(name) for name in ("shown", "followed", "next_correct")),
        ratio(F.sum(compared * F.col("usual")), F.sum(compared)).alias("usual_rate"),
    )
    return out.select("hint_text", "shown", "followed", "next_correct", ratio("next_correct", "followed").alias("correct_rate"), "usual_rate")


def bootstrap_hint_effect(log: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """Mean tries to solve with a hint minus without, and its 95 % bootstrap interval.

    Drawing episodes with replacement is drawing counts of the histogram of tries, which
    has one row for each number of tries. All three are NULL if a cohort is empty.
    """
    histogram = attempts_to_solve(log).groupBy("cohort", "attempts").agg(F.count(F.lit(1)).alias("episodes"))
    whole = histogram.agg(F.sort_array(F.collect_list(F.struct("cohort", "attempts", "episodes"))).alias("rows"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng(0)
        for batch in batches:
            for rows in batch.column("rows").to_pylist():
                found: list[float | None] = [None] * 3
                if len({x["cohort"] for x in rows}) == 2:
                    estimate, effects = 0.0, np.zeros(resamples)
                    for cohort, sign in (("hint", 1), ("no_hint", -1)):
                        tries, n = np.array([(x["attempts"], x["episodes"]) for x in rows if x["cohort"] == cohort]).T
                        estimate += sign * float(tries @ n / n.sum())
                        for at in range(0, resamples, 1000):
                            some = effects[at : at + 1000]
                            some += sign * (draw.multinomial(n.sum(), n / n.sum(), len(some)) @ tries) / n.sum()
                    low, high = np.quantile(effects, (0.025, 0.975))
                    found = [estimate, min(low, estimate), max(high, estimate)]
                yield pa.record_batch([pa.array([x], pa.float64()) for x in found], ["estimate", "ci_low", "ci_high"])

    return whole.mapInArrow(run, "estimate double, ci_low double, ci_high double")


# Reference SQL of the operators above, for the DuckDB cross-check.
HINT_CARRYOVER_SQL = f"""WITH {FLAGGED_RECORDS},
ep AS (
  SELECT {EPISODE_COLS}, bool_or(is_hint) AS hinted, bool_or(is_wrong) AS missed,
    CASE WHEN bool_or(is_hint) THEN min(ts) FILTER (WHERE is_hint) ELSE min(ts) FILTER (WHERE is_wrong) END AS start_ts
  FROM flagged GROUP BY {EPISODE_COLS}),
tries AS (
  SELECT *, row_number() OVER (PARTITION BY {EPISODE_COLS} ORDER BY seq, event_id) AS r
  FROM flagged WHERE is_submission),
j AS (
  SELECT a.*, b.is_correct AS next_right FROM ep a LEFT JOIN tries b
    ON b.r = 1 AND a.week = b.week AND a.problem = b.problem AND b.part = a.part + 1 AND a.student_id = b.student_id
    AND a.username IS NOT DISTINCT FROM b.username AND b.ts > a.start_ts
  WHERE hinted OR missed)
SELECT week, problem, part, CASE WHEN hinted THEN 'hint' ELSE 'no_hint' END AS cohort, count(*)::BIGINT AS episodes,
  count(next_right)::BIGINT AS went_on, count(*) FILTER (WHERE next_right)::BIGINT AS next_first_try,
  CASE WHEN count(next_right) > 0 THEN count(*) FILTER (WHERE next_right) / count(next_right) END AS next_first_try_rate
FROM j GROUP BY week, problem, part, hinted"""

HINT_SURVIVAL_CURVE_SQL = f"""WITH {FLAGGED_RECORDS},
ep AS (
  SELECT CASE WHEN bool_or(is_hint) THEN 'hint' ELSE 'no_hint' END AS cohort,
    CASE WHEN bool_or(is_hint) THEN min(ts) FILTER (WHERE is_hint) ELSE min(ts) FILTER (WHERE is_wrong) END AS start_ts,
    min(ts) FILTER (WHERE is_correct) AS solved_ts, max(ts) AS last_ts
  FROM flagged WHERE ts IS NOT NULL GROUP BY {EPISODE_COLS}),
d AS (
  SELECT cohort, solved_ts IS NOT NULL AS solved,
    trunc(epoch(coalesce(solved_ts, last_ts)) - epoch(start_ts))::BIGINT AS d
  FROM ep WHERE start_ts IS NOT NULL AND (solved_ts IS NULL OR solved_ts >= start_ts)),
steps AS (SELECT cohort, d AS seconds, count(*) AS solved FROM d WHERE solved GROUP BY cohort, d),
risk AS (
  SELECT cohort, seconds, (SELECT count(*) FROM d WHERE d.cohort = steps.cohort AND d.d >= steps.seconds) AS at_risk, solved
  FROM steps)
SELECT cohort, seconds, at_risk::BIGINT AS at_risk, solved::BIGINT AS solved,
  product(1 - solved / at_risk) OVER (PARTITION BY cohort ORDER BY seconds) AS survival
FROM risk"""

HINT_TEXT_EFFECT_SQL = f"""WITH {FLAGGED_RECORDS},
r AS (
  SELECT *, row_number() OVER (PARTITION BY {EPISODE_COLS} ORDER BY seq, event_id) AS r FROM flagged),
n AS (
  SELECT *, lead(is_submission) OVER w AS at_once, lead(is_correct) OVER w AS right_at_once,
    first_value(CASE WHEN is_submission THEN is_correct END IGNORE NULLS)
      OVER (PARTITION BY {EPISODE_COLS} ORDER BY r ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_right
  FROM r WINDOW w AS (PARTITION BY {EPISODE_COLS} ORDER BY r)),
usual AS (
  SELECT week, problem, part, count(*) FILTER (WHERE right_at_once) / count(*) AS rate
  FROM n WHERE is_submission AND is_wrong AND at_once GROUP BY week, problem, part)
SELECT trim(score, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS hint_text, count(*)::BIGINT AS shown,
  count(next_right)::BIGINT AS followed, count(*) FILTER (WHERE next_right)::BIGINT AS next_correct,
  CASE WHEN count(next_right) > 0 THEN count(*) FILTER (WHERE next_right) / count(next_right) END AS correct_rate,
  avg(rate) FILTER (WHERE next_right IS NOT NULL) AS usual_rate
FROM n LEFT JOIN usual USING (week, problem, part) WHERE is_hint GROUP BY 1"""

# Exact estimate and the limits of the normal approximation, which the bootstrap comes close to.
NORMAL_HINT_EFFECT_SQL = f"""WITH {ATTEMPTS_PER_EPISODE},
c AS (SELECT cohort, avg(attempts) AS m, var_samp(attempts) / count(*) AS v FROM attempts GROUP BY cohort)
SELECT h.m - n.m AS estimate, sqrt(h.v + n.v) AS error FROM c h, c n WHERE h.cohort = 'hint' AND n.cohort = 'no_hint'"""

"""How much a hint speeds up solving: a proportional-hazards model with parts as strata."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hintlab.functions.predicates import with_flags
from hintlab.functions.timeutil import seconds_between
from hintlab.operators.keys import EPISODE, PART
from hintlab.session import stored

MOST_ROUNDS = 100
COUNTS = ["left", "hinted_left", "hints", "solved", "solved_hinted"]


def risk_sets(log: DataFrame) -> DataFrame:
    """Per part and second in which episodes were solved: ``solved``, ``solved_hinted``, and who was still at it.

    An episode's clock starts at its earliest wrong submission. ``hinted`` and ``unhinted`` count
    the part's episodes that lasted at least that long, by whether they had a hint by then. Running
    sums go over the seconds of a part's clock, whose number the length of the course bounds.
    """

    def earliest(flags: str) -> Column:
        return F.min(F.when(F.expr(flags), F.col("ts")))

    times = with_flags(log.where("ts IS NOT NULL")).groupBy(*EPISODE).agg(
        earliest("is_wrong AND is_submission").alias("start"), earliest("is_correct AND is_submission").alias("right"),
        earliest("is_hint").alias("hint"), F.max("ts").alias("latest"),
    )
    clocks = times.where("start IS NOT NULL AND coalesce(right >= start, true)").select(
        *PART, seconds_between("start", F.coalesce("right", "latest")).alias("lasted"), F.col("right").isNotNull().alias("solved"),
        seconds_between("start", "hint").alias("hint"),
    )
    # A hint before the clock starts counts from its first second on.
    clocks = clocks.withColumn("hint", F.when(F.col("hint") <= F.col("lasted"), F.greatest("hint", F.lit(0))))
    hinted = F.col("hint").isNotNull()

    def step(at: str, **counts: Column) -> Column:
        return F.struct(F.col(at).alias("at"), *(counts.get(c, F.lit(False)).cast("int").alias(c) for c in COUNTS))

    ends = step("lasted", left=F.lit(True), hinted_left=hinted, solved=F.col("solved"), solved_hinted=F.col("solved") & hinted)
    steps = clocks.select(*PART, F.explode(F.array(ends, step("hint", hints=F.lit(True)))).alias("x")).select(*PART, "x.*")
    seconds = steps.where("at IS NOT NULL").groupBy(*PART, "at").agg(*(F.sum(c).alias(c) for c in COUNTS))
    part = Window.partitionBy(*PART)
    so_far = part.orderBy("at")
    return seconds.withColumns(
        {
            "hinted": F.sum("hints").over(so_far) - F.sum("hinted_left").over(so_far) + F.col("hinted_left"),
            "all": F.sum("left").over(part) - F.sum("left").over(so_far) + F.col("left"),
        }
    ).select(*PART, F.col("at").alias("second"), "solved", "solved_hinted", "hinted", (F.col("all") - F.col("hinted")).alias("unhinted"), "left")


def hint_hazard_ratio(log: DataFrame) -> DataFrame:
    """One row: ``coefficient``, ``hazard_ratio`` and ``std_error`` of having had a hint, ``episodes`` and ``solved``.

    The first three are NULL if the likelihood has no single finite maximum. Newton steps
    find it; each sums over the risk sets in parallel and halves its way back if it overshoots.
    """
    sets = stored(risk_sets(log), "risk-sets")
    episodes, solved = sets.agg(F.coalesce(F.sum("left"), F.lit(0)), F.coalesce(F.sum("solved"), F.lit(0))).first()
    # Where everybody or nobody at risk had a hint, nothing can be learned.
    mixed = sets.where("solved > 0 AND hinted > 0 AND unhinted > 0").groupBy("hinted", "unhinted")
    mixed = stored(mixed.agg(F.sum("solved").alias("solved"), F.sum("solved_hinted").alias("with_hint")), "mixed-risk-sets")
    total, with_hint = mixed.agg(F.sum("solved"), F.sum("with_hint")).first()
    found = [None, None, None]
    if total and 0 < with_hint < total:
        b, low, high = 0.0, -math.inf, math.inf
        for _ in range(MOST_ROUNDS):
            share = F.col("hinted") / (F.col("hinted") + F.col("unhinted") * math.exp(-b))
            slope, bend = mixed.agg(F.sum(F.col("with_hint") - F.col("solved") * share), F.sum(F.col("solved") * share * (1 - share))).first()
            low, high = (b, high) if slope > 0 else (low, b)
            step = max(min(slope / bend, 2.0), -2.0) if bend > 0 else math.copysign(2.0, slope)
            moved = b + step
            if not low <= moved <= high:
                moved = (low + high) / 2
            done, b = abs(moved - b) < 1e-10, moved
            if done:
                break
        found = [b, math.exp(b), 1 / math.sqrt(bend)]
    schema = "coefficient double, hazard_ratio double, std_error double, episodes long, solved long"
    return log.sparkSession.createDataFrame([(*found, episodes, solved)], schema)

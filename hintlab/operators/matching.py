"""Hinted episodes against similar unhinted ones, matched on their propensity to receive a hint.

Matching takes the closest pair that is left, again and again. On a sorted line such a pair always
stands side by side, so ranges of the line can be matched in parallel. Close to a range's
border a partner beyond it might be closer; those episodes stay open, and the next round
deals them to other, fewer ranges.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hintlab.operators.covariates import COVARIATES, episodes_at, log_odds
from hintlab.session import stored

#: Episodes that one task matches, about.
RANGE = 200_000
#: Partners differ by at most this part of the score's standard deviation.
CALIPER = 0.2


def match_range(score: np.ndarray, treated: np.ndarray, caliper: float, bordered: bool) -> tuple[np.ndarray, np.ndarray]:
    """Each row's partner in a sorted range, or -1, and which of the others are still open.

    If ``bordered``, more rows may lie on both sides. Two parts at the range's ends then
    hold the rows whose partner may be outside; they grow as far as that reaches.
    """
    n = len(score)
    partner, before, after = np.full(n, -1), np.arange(-1, n - 1), np.arange(1, n + 1)
    left, right = (0, n - 1) if bordered else (-1, n)  # the last row of the left part, the first of the right one
    near = np.flatnonzero((treated[1:] != treated[:-1]) & (np.diff(score) <= caliper))
    pairs = [(score[k + 1] - score[k], -k, k + 1) for k in near.tolist()]
    heapq.heapify(pairs)
    while pairs:
        gap, i, j = heapq.heappop(pairs)
        i = -i
        if partner[i] >= 0 or partner[j] >= 0:
            continue
        open_left = left >= 0 and (i <= left or gap > score[i] - score[left])
        open_right = right < n and (j >= right or gap >= score[right] - score[j])
        if open_left or open_right:
            left, right = max(left, j) if open_left else left, min(right, i) if open_right else right
            continue
        partner[i], partner[j] = j, i
        a, b = before[i], after[j]
        if a >= 0:
            after[a] = b
        if b < n:
            before[b] = a
        if a >= 0 and b < n and treated[a] != treated[b] and score[b] - score[a] <= caliper:
            heapq.heappush(pairs, (score[b] - score[a], -a, b))
    if not bordered or not n:
        return partner, np.zeros(n, bool)
    reachable = (score <= score[left] + caliper) | (score >= score[right] - caliper)
    return partner, (partner < 0) & reachable


def match_pairs(rows: DataFrame, caliper: float, size: int = RANGE) -> DataFrame:
    """``(treated_id, control_id)``: one-to-one partners among ``rows(id, score, treated)``.

    Equals taking the closest pair within ``caliper`` until none is left. Ids are unique longs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema)
        ids, treated = table["id"].to_numpy(), table["treated"].to_numpy()
        partner, open_ = match_range(table["score"].to_numpy(), treated, caliper, bordered)
        told = np.flatnonzero(open_ | treated & (partner >= 0))
        other = pa.array(ids[partner[told]], mask=partner[told] < 0)
        yield from table.take(told).append_column("partner", other).combine_chunks().to_batches()

    schema = pa.schema([("id", pa.int64()), ("score", pa.float64()), ("treated", pa.bool_())])
    pool, found, ranges = stored(rows.select("id", "score", "treated"), "to-match"), None, None
    while True:
        wanted = pool.count() // size + 1
        ranges = wanted if ranges is None else max(min(wanted, ranges // 2), 1)
        bordered = ranges > 1
        dealt = pool.repartitionByRange(ranges, "score", "id").sortWithinPartitions("score", "id")
        done = stored(dealt.mapInArrow(run, "id long, score double, treated boolean, partner long"), "matched")
        pairs = done.where("partner IS NOT NULL").select(F.col("id").alias("treated_id"), F.col("partner").alias("control_id"))
        found = pairs if found is None else found.union(pairs)
        if not bordered:
            return found
        pool = done.where("partner IS NULL").drop("partner")


def hint_propensity_matching(log: DataFrame) -> DataFrame:
    """Hinted against unhinted episodes, all of them and only matched ones, measure by measure.

    An episode counts from its first wrong try, if neither a hint nor a correct answer came
    before. The chance of a hint is learned from what was known then. ``kind`` is covariate for what
    partners should agree on, with ``apart`` and ``matched_apart`` as the difference in standard
    deviations, or outcome for what the hint may have changed. Students who give up at once
    never get a hint, so outcomes still favour hinted episodes somewhat.
    """
    first = F.expr("wrong_ts IS NOT NULL AND coalesce(hint_ts > wrong_ts, true) AND coalesce(right_ts > wrong_ts, true)")
    episodes = stored(episodes_at(log, F.col("wrong_ts"), first).withColumn("id", F.monotonically_increasing_id()), "first-misses")
    # Equal scores are told apart by a tiny random part, so that equals are matched at random.
    chance = log_odds(episodes, "hinted") + F.xxhash64("id") / 2.0**63 * 1e-6
    scored = episodes.select("id", chance.alias("score"), F.col("hinted").alias("treated"))
    spread = scored.agg(F.stddev("score")).first()[0] or 0.0
    pairs = stored(match_pairs(scored, CALIPER * spread), "pairs")
    matched = pairs.select(F.explode(F.array("treated_id", "control_id")).alias("id")).withColumn("matched", F.lit(True))
    both = episodes.join(matched, "id", "left")

    measures = [(name, "covariate", F.col(name)) for name in COVARIATES if name != "hints"]
    measures += [("solved", "outcome", F.col("solved").cast("double")), ("further_tries", "outcome", F.col("further_tries").cast("double"))]
    values = F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), F.lit(name).alias("measure"), value.alias("value")) for name, kind, value in measures)))
    long = both.select("hinted", "matched", values.alias("x")).select("hinted", "matched", "x.*")
    hinted, kept = F.col("hinted"), F.coalesce("matched", F.lit(False))

    def mean(which: Column) -> Column:
        return F.avg(F.when(which, F.col("value")))

    spread = F.sqrt((F.var_samp(F.when(hinted, F.col("value"))) + F.var_samp(F.when(~hinted, F.col("value")))) / 2)
    out = long.groupBy("kind", "measure").agg(
        F.count_if(hinted).alias("hinted_episodes"), F.count_if(~hinted).alias("unhinted_episodes"), F.count_if(hinted & kept).alias("pairs"),
        mean(hinted).alias("hinted"), mean(~hinted).alias("unhinted"),
        mean(hinted & kept).alias("matched_hinted"), mean(~hinted & kept).alias("matched_unhinted"), spread.alias("_spread"),
    )
    return out.withColumns(
        {
            "apart": F.try_divide(F.col("hinted") - F.col("unhinted"), F.col("_spread")),
            "matched_apart": F.try_divide(F.col("matched_hinted") - F.col("matched_unhinted"), F.col("_spread")),
        }
    ).drop("_spread")

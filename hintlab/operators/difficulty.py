"""Difficulty of parts over time, against the last term and against each other, from first tries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hintlab.functions.predicates import is_correct, is_submission, is_wrong, log_position
from hintlab.functions.timeutil import ratio
from hintlab.operators.keys import EPISODE, PART, STUDENT
from hintlab.operators.sql_common import EPISODE_COLS, FLAGGED_RECORDS

#: What one more run of days costs, times the logarithm of a part's first tries.
PENALTY = 3


def first_tries(log: DataFrame) -> DataFrame:
    """Each episode's first submission in log order, if it was graded: its ``ts`` and whether it was ``right``."""
    place = F.when(is_submission(), log_position())
    first = log.groupBy(*EPISODE).agg(
        F.min_by("ts", place).alias("ts"), F.min_by(is_correct(), place).alias("right"), F.min_by(is_wrong(), place).alias("wrong")
    )
    return first.where("right OR wrong").drop("wrong")


def best_runs(tries: np.ndarray, right: np.ndarray) -> list[int]:
    """Where runs of days with a steady share of right tries begin, at the least total cost."""
    n, k = np.concatenate(([0], tries.cumsum())), np.concatenate(([0], right.cumsum()))
    cost, begin = np.zeros(len(n)), np.zeros(len(n), int)
    for end in range(1, len(n)):
        total, good = n[end] - n[:end], k[end] - k[:end]
        with np.errstate(divide="ignore", invalid="ignore"):
            own = -(np.where(good > 0, good * np.log(good / total), 0) + np.where(total > good, (total - good) * np.log(1 - good / total), 0))
        options = cost[:end] + own + PENALTY * np.log(n[-1]) * (np.arange(end) > 0)
        begin[end], cost[end] = options.argmin(), options.min()
    starts, end = [], len(n) - 1
    while end > 0:
        end = int(begin[end])
        starts.append(end)
    return starts[::-1]


def difficulty_changes(log: DataFrame) -> DataFrame:
    """Per part, its days split into runs between which the share of right first tries changed.

    The split is the likeliest one, less a charge for each further run. It is sought part by part
    over counts by day, whose number the length of the course bounds.
    """
    daily = first_tries(log).where("ts IS NOT NULL").groupBy(*PART, F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("first_tries"), F.count_if("right").alias("correct")
    )
    parts = daily.groupBy(*PART).agg(F.array_sort(F.collect_list(F.struct("day", "first_tries", "correct"))).alias("days"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            days = batch.column("days")
            tries, right = (days.flatten().field(c).to_numpy() for c in ("first_tries", "correct"))
            ends = days.value_lengths().to_numpy().cumsum()
            starts = [best_runs(tries[a:b], right[a:b]) for a, b in zip([0, *ends], ends)]
            yield batch.append_column("starts", pa.array(starts, pa.list_(pa.int32())))

    found = parts.mapInArrow(split, f"{', '.join(f'{c} int' for c in PART)}, days array<struct<day date, first_tries long, correct long>>, starts array<int>")
    day = found.select(*PART, "starts", F.posexplode("days").alias("at", "day")).select(
        *PART, F.size(F.filter("starts", lambda start: start <= F.col("at"))).alias("run"), "day.*"
    )
    runs = day.groupBy(*PART, "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("first_tries").alias("first_tries"), F.sum("correct").alias("correct")
    )
    return runs.withColumn("rate", ratio("correct", "first_tries"))


def term_comparison(last_term: DataFrame, this_term: DataFrame) -> DataFrame:
    """Per part, how many episodes were solved in either term, and the change in standard errors."""

    def solved(log: DataFrame, term: str) -> DataFrame:
        episodes = log.groupBy(*EPISODE).agg(F.bool_or(is_correct()).alias("solved"))
        return episodes.groupBy(*PART).agg(F.count(F.lit(1)).alias(f"{term}_episodes"), F.count_if("solved").alias(f"{term}_solved"))

    both = solved(last_term, "last").join(solved(this_term, "this"), PART, "full")
    counts = ["last_episodes", "last_solved", "this_episodes", "this_solved"]
    both = both.select(*PART, *(F.coalesce(c, F.lit(0)).alias(c) for c in counts))
    share = (F.col("last_solved") + F.col("this_solved")) / (F.col("last_episodes") + F.col("this_episodes"))
    error = F.sqrt(share * (1 - share) * (ratio(F.lit(1), "last_episodes") + ratio(F.lit(1), "this_episodes")))
    change = ratio("this_solved", "this_episodes") - ratio("last_solved", "last_episodes")
    return both.withColumn("change", change).withColumn("z", ratio("change", error))


def part_links(log: DataFrame) -> DataFrame:
    """Per two parts, how being right first time on one goes with being so on the other.

    ``students`` tried both, ``both_right`` were right on both, and ``link`` is the correlation, NULL if all
    did equally on either. Each task adds up its students in tables of parts by parts, so that what is
    shuffled depends on the course and not on its students.
    """
    tries = first_tries(log)
    spark = log.sparkSession
    parts = sorted(tuple(r) for r in tries.select(*PART).distinct().collect())  # the course's parts
    numbered = spark.createDataFrame([(*x, k) for k, x in enumerate(parts)], "week int, problem int, part int, part_no int")
    sheets = tries.join(F.broadcast(numbered), PART).groupBy(*STUDENT).agg(F.collect_list(F.struct("part_no", "right")).alias("tries"))
    size = len(parts)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((4, size, size))
        for batch in batches:
            for at in range(0, len(batch), 2000):
                column = batch.column("tries").slice(at, 2000)
                flat, row = column.flatten(), np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())
                tried, right = np.zeros((2, len(column), size), np.float32)
                part = flat.field("part_no").to_numpy()
                tried[row, part] = 1
                right[row, part] = flat.field("right").to_numpy(zero_copy_only=False)
                total += tried.T @ tried, right.T @ tried, tried.T @ right, right.T @ right
        a, b = np.nonzero(np.triu(total[0], 1))
        yield pa.record_batch([a.astype(np.int32), b.astype(np.int32), *(x[a, b].astype(np.int64) for x in total)], ["a", "b", *counts])

    counts = ["students", "right_a", "right_b", "both_right"]
    sums = sheets.select("tries").mapInArrow(add_up, "a int, b int, " + ", ".join(f"{c} long" for c in counts)).groupBy("a", "b").agg(*(F.sum(c).alias(c) for c in counts))
    n, x, y, xy = (F.col(c).cast("double") for c in counts)
    spread = F.sqrt(x * (n - x)) * F.sqrt(y * (n - y))
    for side in "ab":
        names = numbered.toDF(*(f"{c}_{side}" for c in PART), side)
        sums = sums.join(F.broadcast(names), side)
    return sums.select(*(f"{c}_{side}" for side in "ab" for c in PART), "students", "both_right", ratio(n * xy - x * y, spread).alias("link"))


_FIRST_TRIES = f"""{FLAGGED_RECORDS},
tries AS (
  SELECT * FROM (SELECT * FROM flagged WHERE is_submission QUALIFY row_number() OVER (PARTITION BY {EPISODE_COLS} ORDER BY seq, event_id) = 1)
  WHERE is_correct OR is_wrong)"""

PART_LINKS_SQL = f"""WITH {_FIRST_TRIES.replace("FROM attempt_log", "FROM practice_log")}
SELECT a.week AS week_a, a.problem AS problem_a, a.part AS part_a, b.week AS week_b, b.problem AS problem_b, b.part AS part_b,
  count(*)::BIGINT AS students, count(*) FILTER (WHERE a.is_correct AND b.is_correct)::BIGINT AS both_right,
  corr(a.is_correct::INTEGER, b.is_correct::INTEGER) AS link
FROM tries a JOIN tries b ON a.student_id = b.student_id AND a.username IS NOT DISTINCT FROM b.username
  AND (a.week, a.problem, a.part) < (b.week, b.problem, b.part) GROUP BY ALL"""

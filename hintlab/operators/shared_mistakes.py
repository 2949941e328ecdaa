"""Pairs of students who share unusually many rare wrong answers."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hintlab.functions.predicates import is_submission, is_wrong
from hintlab.operators.keys import PART, STUDENT
from hintlab.operators.sql_common import FLAGGED_RECORDS
from hintlab.session import stored

# Blocks are compared in Python workers; shipping this module by value lets executors
# run it without the package installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST = 0.05
#: Mistakes that a block of students has, about, and the fewest blocks.
BLOCK, BLOCKS = 1_500_000, 4
FOUND = "a_block int, a int, b_block int, b int, shared long, similarity double"


class _Block:
    """Who made which mistake, in a block of students."""

    def __init__(self, rows: pa.Table, students: int) -> None:
        rows = rows.sort_by("mistake")
        lists = rows["who"].combine_chunks()
        self.mistakes = rows["mistake"].to_numpy()
        self.weights = np.log(students / rows["m"].to_numpy())
        self.counts = pc.list_value_length(lists).to_numpy().astype(np.int64)
        self.who = lists.flatten().to_numpy().astype(np.int64)
        self.totals = np.bincount(self.who, np.repeat(self.weights, self.counts))


def _compare(students: int, least: float) -> Callable[[pa.Table], pa.Table]:
    """Compares every student of one block with every student of another, or of the same one."""

    def run(table: pa.Table) -> pa.Table:
        first, second = table["first"][0].as_py(), table["second"][0].as_py()
        a = _Block(table.filter(pc.equal(table["block"], first)), students)
        b = a if first == second else _Block(table.filter(pc.equal(table["block"], second)), students)
        found = []
        if len(a.who) and len(b.who):
            lists = np.split(a.who, a.counts.cumsum()[:-1])
            at = np.minimum(np.searchsorted(a.mistakes, b.mistakes), len(a.mistakes) - 1)
            common = np.repeat(a.mistakes[at] == b.mistakes, b.counts)
            owner, made = b.who[common], np.repeat(at, b.counts)[common]
            order = np.argsort(owner, kind="stable")
            made, ends = made[order], np.searchsorted(owner[order], np.arange(len(b.totals) + 1))
            for y in np.flatnonzero(np.diff(ends)):
                own = made[ends[y] : ends[y + 1]]
                who = np.concatenate([lists[k] for k in own])
                both = np.bincount(who, np.repeat(a.weights[own], a.counts[own]), minlength=len(a.totals))
                either = a.totals + b.totals[y] - both
                near = (both > 0) & (both >= least * either)
                if a is b:
                    near[y:] = False
                near = np.flatnonzero(near)
                if len(near):
                    shared = np.bincount(who, minlength=len(a.totals))[near]
                    found.append((near, np.full(len(near), y), shared, both[near] / either[near]))
        x, y, shared, similarity = map(np.concatenate, zip(*found)) if found else (np.zeros(0),) * 4
        blocks = (pa.array(np.full(len(x), k), pa.int32()) for k in (first, second))
        columns = [next(blocks), pa.array(x.astype(np.int32)), next(blocks), pa.array(y.astype(np.int32))]
        columns += [pa.array(shared.astype(np.int64)), pa.array(similarity.astype(np.float64))]
        return pa.table(columns, ["a_block", "a", "b_block", "b", "shared", "similarity"])

    return run


def shared_mistakes(log: DataFrame, least: float = LEAST) -> DataFrame:
    """Pairs whose mistakes have a weighted similarity of ``least`` or more.

    A mistake weighs the more, the fewer students made it. In a large course nearly every two
    students share some mistake, so the pairs that do are never written out. Students are dealt
    into blocks of bounded size instead, and each task compares two blocks, of which it holds
    for every mistake who made it. Only pairs that are similar enough leave the task.
    """
    wrong = log.where(is_submission() & is_wrong() & F.col("attempt").isNotNull())
    made = stored(wrong.select(F.struct(*STUDENT).alias("student"), *PART, "attempt").distinct(), "mistakes")
    blocks = max(-(-made.count() // BLOCK), BLOCKS)
    students = made.select("student").distinct().withColumn("block", F.pmod(F.xxhash64("student"), F.lit(blocks)).cast("int"))
    students = stored(students.withColumn("id", F.row_number().over(Window.partitionBy("block").orderBy("student")) - 1), "students")
    mistakes = made.groupBy(*PART, "attempt").agg(F.count(F.lit(1)).alias("m"))
    mistakes = stored(mistakes.withColumn("mistake", F.monotonically_increasing_id()), "mistake-counts")
    lists = made.join(students, "student").join(mistakes, [*PART, "attempt"]).groupBy("block", "mistake", "m")
    lists = stored(lists.agg(F.sort_array(F.collect_list("id")).alias("who")), "mistakes-by-block")

    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    paired = lists.withColumn("other", other).select(
        F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "mistake", "m", "who"
    )
    paired = paired.repartition(blocks * (blocks + 1) // 2, "first", "second")
    found = paired.groupBy("first", "second").applyInArrow(_compare(students.count(), least), FOUND)
    for side in "ab":
        names = students.select(F.col("block").alias(f"{side}_block"), F.col("id").alias(side), F.col("student").alias(f"student_{side}"))
        found = found.join(names, [f"{side}_block", side])
    ends = {"a": F.least("student_a", "student_b"), "b": F.greatest("student_a", "student_b")}
    return found.select(*(student[c].alias(f"{c}_{side}") for side, student in ends.items() for c in STUDENT), "shared", "similarity")


SHARED_MISTAKES_SQL = f"""WITH {FLAGGED_RECORDS},
d AS (SELECT DISTINCT student_id, username, week, problem, part, attempt FROM flagged WHERE is_submission AND is_wrong AND attempt IS NOT NULL),
w AS (
  SELECT *, ln((SELECT count(DISTINCT (student_id, username)) FROM d) / count(*) OVER (PARTITION BY week, problem, part, attempt)) AS weight FROM d),
t AS (SELECT student_id, username, sum(weight) AS total FROM w GROUP BY ALL),
p AS (
  SELECT a.student_id AS student_id_a, a.username AS username_a, b.student_id AS student_id_b, b.username AS username_b,
    count(*)::BIGINT AS shared, sum(a.weight) AS both_weight
  FROM w a JOIN w b USING (week, problem, part, attempt)
  WHERE a.student_id < b.student_id OR a.student_id = b.student_id AND (a.username < b.username OR a.username IS NULL AND b.username IS NOT NULL)
  GROUP BY ALL)
SELECT student_id_a, username_a, student_id_b, username_b, shared, both_weight / (x.total + y.total - both_weight) AS similarity
FROM p JOIN t x ON x.student_id = student_id_a AND x.username IS NOT DISTINCT FROM username_a
  JOIN t y ON y.student_id = student_id_b AND y.username IS NOT DISTINCT FROM username_b
WHERE x.total + y.total > 0 AND both_weight / (x.total + y.total - both_weight) >= {LEAST}"""

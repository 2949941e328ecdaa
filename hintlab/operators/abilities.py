"""Student ability and part difficulty on one scale, from first tries.

A one-parameter logistic model: the chance of a right first try is the logistic of
ability minus difficulty, with a squared penalty on all estimates. Abilities are solved
exactly for given difficulties, student by student, in parallel. Difficulties then take a
Newton step from sums over all students. Only the parts of the course, whose number does
not grow with its students, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hintlab.functions.predicates import is_correct, is_submission, log_position
from hintlab.operators.keys import EPISODE, PART, STUDENT
from hintlab.session import new_run_dir

#: Rounds end when no difficulty moves by more than this.
TOLERANCE, MOST_ROUNDS = 1e-8, 500


def chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def solve_abilities(difficulty: np.ndarray, right: np.ndarray, student: np.ndarray, n: int) -> np.ndarray:
    """The best ability of each of ``n`` students, by Newton steps kept inside a shrinking bracket."""
    tries = np.bincount(student, minlength=n)
    ability, low, high = np.zeros(n), -tries - 1.0, tries + 1.0
    for _ in range(100):
        p = chance(ability[student] - difficulty)
        slope = np.bincount(student, right - p, n) - ability
        low, high = np.where(slope >= 0, ability, low), np.where(slope <= 0, ability, high)
        moved = ability + slope / (1 + np.bincount(student, p * (1 - p), n))
        moved = np.where((moved > low) & (moved < high), moved, (low + high) / 2)
        done = np.abs(moved - ability).max(initial=0) < 1e-12
        ability = moved
        if done:
            break
    return ability


def unpack_sheets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Part number, outcome and student of every first try in a batch."""
    tries = batch.column("tries")
    flat = tries.flatten()
    student = np.repeat(np.arange(len(batch)), tries.value_lengths().to_numpy())
    return flat.field("part_no").to_numpy(), flat.field("right").to_numpy(zero_copy_only=False).astype(float), student


def rasch_abilities(log: DataFrame) -> DataFrame:
    """``estimate`` per student (``kind`` student: ability) and per part (``kind`` part: difficulty).

    An episode counts if it has a submission; its first one in log order is the try.
    """
    spark = log.sparkSession
    first = F.min_by(is_correct(), F.when(is_submission(), log_position()))
    tries = log.groupBy(*EPISODE).agg(first.alias("right")).where("right IS NOT NULL")
    path = new_run_dir(spark, "first-tries")
    tries.write.parquet(path)
    tries = spark.read.schema(tries.schema).parquet(path)
    parts = sorted(tuple(r) for r in tries.select(*PART).distinct().collect())  # the course's parts
    kinds = "week int, problem int, part int"
    numbered = spark.createDataFrame([(*x, k) for k, x in enumerate(parts)], f"{kinds}, part_no int")
    path = new_run_dir(spark, "first-tries-by-student")
    tries.join(F.broadcast(numbered), PART).groupBy(*STUDENT).agg(
        F.collect_list(F.struct("part_no", "right")).alias("tries")  # at most one a part
    ).write.parquet(path)
    sheets = spark.read.parquet(path)

    def step(difficulty: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(difficulty) + 1, 2))
            for batch in batches:
                part, right, student = unpack_sheets(batch)
                ability = solve_abilities(difficulty[part], right, student, len(batch))
                p = chance(ability[student] - difficulty[part])
                total[:-1, 0] += np.bincount(part, p - right, len(difficulty))
                total[:-1, 1] += np.bincount(part, p * (1 - p), len(difficulty))
                total[-1] += ability.sum(), len(batch)
            yield pa.record_batch({"part_no": np.arange(len(total), dtype=np.int32), "slope": total[:, 0], "weight": total[:, 1]})

        sums = sheets.mapInArrow(run, "part_no int, slope double, weight double").groupBy("part_no").agg(F.sum("slope"), F.sum("weight"))
        slope, weight = np.array([tuple(r)[1:] for r in sums.orderBy("part_no").collect()]).T
        moved = difficulty + np.clip((slope[:-1] - difficulty) / (1 + weight[:-1]), -2, 2)
        # Moving all estimates alike changes no chance, so the penalty alone decides how far.
        return moved - (slope[-1] + moved.sum()) / (weight[-1] + len(moved))

    difficulty = np.zeros(len(parts))
    for _ in range(MOST_ROUNDS if parts else 0):
        before, difficulty = difficulty, step(difficulty)
        if np.abs(difficulty - before).max() < TOLERANCE:
            break

    def abilities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, right, student = unpack_sheets(batch)
            found = solve_abilities(difficulty[part], right, student, len(batch))
            yield batch.select(STUDENT).append_column("estimate", pa.array(found))

    students = sheets.mapInArrow(abilities, "student_id string, username string, estimate double")
    rated = spark.createDataFrame([(*x, float(d)) for x, d in zip(parts, difficulty)], f"{kinds}, estimate double")
    both = students.withColumn("kind", F.lit("student")).unionByName(rated.withColumn("kind", F.lit("part")), allowMissingColumns=True)
    return both.select("kind", *STUDENT, *PART, "estimate")

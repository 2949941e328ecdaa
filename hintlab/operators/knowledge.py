"""Knowledge tracing: what students know of each part, learned from their tries.

Behind a student's tries on a part stands a hidden state: either they know how to solve it or
they don't yet. Four chances describe a part: ``prior``, knowing it from the start;
``learn``, coming to know it after a try; ``guess``, being right without knowing; ``slip``,
being wrong in spite of knowing.

They are fitted by expectation maximisation. Sequences with the same outcomes on the same part are
counted first and then treated as one. Each round passes forwards and backwards over them in
parallel and sums up, part by part; only the parts of the course go through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hintlab.functions.predicates import is_correct, is_submission, is_wrong
from hintlab.operators.keys import EPISODE, PART
from hintlab.session import stored
from hintlab.sources.attempt_log import distinct_records

CHANCES = ["prior", "learn", "guess", "slip"]
#: Where the rounds begin, and made-up cases for and against each chance, which keep parts
#: with few students near plausible values.
START = np.array([0.3, 0.2, 0.2, 0.1])
FOR = np.array([1.0, 1.0, 2.0, 1.0])
AGAINST = np.array([2.0, 4.0, 8.0, 9.0])
#: Rounds end when no chance moves by more than this.
TOLERANCE, MOST_ROUNDS = 2e-4, 50


def outcome_sequences(log: DataFrame) -> DataFrame:
    """Per episode, its graded submissions in log order as text: 1 for right, 0 for wrong.

    An episode's tries must fit into one row. Submissions that the grader failed on are left out.
    """
    tries = distinct_records(log, [*EPISODE, "event_id", "seq", "answer", "score"]).where(is_submission() & (is_correct() | is_wrong()))
    in_order = F.array_sort(F.collect_list(F.struct("seq", "event_id", F.when(is_correct(), "1").otherwise("0").alias("right"))))
    return tries.groupBy(*EPISODE).agg(F.array_join(F.transform(in_order, lambda x: x["right"]), "").alias("outcomes"))


class Tries(NamedTuple):
    """The tries of a batch of sequences one after another, and the hidden state at each."""

    right: np.ndarray
    row: np.ndarray
    last: np.ndarray  # whether it is the sequence's last try
    known: np.ndarray  # chance of knowing at the try, given the whole sequence
    learned: np.ndarray  # chance of coming to know right after it
    ends_known: np.ndarray  # by sequence: chance of knowing after the last try
    likelihood: np.ndarray  # by sequence: log likelihood


def trace(outcomes: pa.Array, chances: np.ndarray) -> Tries:
    """Passes over each sequence forwards, then backwards; ``chances`` has a line for each."""
    texts = outcomes.to_pylist()
    size = np.array([len(x) for x in texts], np.int64)
    right = np.frombuffer("".join(texts).encode(), np.uint8) == ord("1")
    first = size.cumsum() - size
    order = np.argsort(-size, kind="stable")  # longest first, so that those still going on lead
    going = np.searchsorted(-size[order], -np.arange(size.max(initial=0)), "left")
    prior, learn, guess, slip = chances.T
    now, ahead, likelihood = np.zeros(len(right)), np.zeros(len(right)), np.zeros(len(size))
    state = prior.copy()
    for step, count in enumerate(going):
        row = order[:count]
        at = first[row] + step
        if_known = np.where(right[at], 1 - slip[row], slip[row])
        if_not = np.where(right[at], guess[row], 1 - guess[row])
        total = state[row] * if_known + (1 - state[row]) * if_not
        likelihood[row] += np.log(total)
        now[at] = state[row] * if_known / total
        ahead[at] = state[row] = now[at] + (1 - now[at]) * learn[row]
    row = np.repeat(np.arange(len(size)), size)
    last = np.arange(len(right)) == (first + size - 1)[row]
    known, learned = now.copy(), np.zeros(len(right))
    for step in range(len(going) - 2, -1, -1):
        at = first[order[: going[step + 1]]] + step
        known[at] = known[at + 1] * now[at] / ahead[at]
        learned[at] = known[at + 1] - known[at]
    return Tries(right, row, last, known, learned, state, likelihood)


def expected_counts(tries: Tries, part: np.ndarray, students: np.ndarray, parts: int) -> np.ndarray:
    """For each part: cases for and against each chance, and the log likelihood."""
    at, weight = part[tries.row], students[tries.row].astype(float)
    first = np.concatenate(([True], tries.last[:-1])) if len(at) else tries.last
    known, unknown, going_on = tries.known, 1 - tries.known, ~tries.last
    cases = [
        first * known, first * unknown,
        going_on * tries.learned, going_on * (unknown - tries.learned),
        unknown * tries.right, unknown * ~tries.right,
        known * ~tries.right, known * tries.right,
    ]
    sums = [np.bincount(at, weight * case, parts) for case in cases]
    return np.stack([*sums, np.bincount(part, students * tries.likelihood, parts)])


def maximise(patterns: DataFrame, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Better chances for every part, and the penalised log likelihood of the given ones."""
    parts, columns = len(chances), [f"c{k}" for k in range(9)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((9, parts))
        for batch in batches:
            part = batch.column("part_no").to_numpy()
            total += expected_counts(trace(batch.column("outcomes"), chances[part]), part, batch.column("students").to_numpy(), parts)
        seen = np.flatnonzero(total.any(0))
        yield pa.record_batch([seen.astype(np.int32), *total[:, seen]], ["part_no", *columns])

    sums = patterns.mapInArrow(run, "part_no int, " + ", ".join(f"{c} double" for c in columns)).groupBy("part_no").agg(*(F.sum(c) for c in columns))
    found = np.zeros((parts, 9))
    for part_no, *values in sums.collect():  # one row for each part of the course
        found[part_no] = values
    likelihood = found[:, 8] + (FOR * np.log(chances) + AGAINST * np.log(1 - chances)).sum(1)
    yes, no = found[:, 0:8:2] + FOR, found[:, 1:8:2] + AGAINST
    return yes / (yes + no), likelihood


def fitting_rounds(patterns: DataFrame, parts: int) -> Iterator[tuple[np.ndarray, float]]:
    """Chances by part after each round, and the penalised log likelihood before it, which never falls.

    ``patterns(part_no, outcomes, students)`` counts the students with equal outcomes. Plain
    steps are small, so each round takes two and jumps ahead in their direction; a
    part for which that lowers the likelihood goes on from its last plain step.
    """
    chances = np.tile(START, (parts, 1))
    for _ in range(MOST_ROUNDS):
        once, likelihood = maximise(patterns, chances)
        yield once, float(likelihood.sum())
        step = once - chances
        if np.abs(step).max(initial=0) < TOLERANCE:
            return
        twice, plain = maximise(patterns, once)
        bend = twice - once - step
        far = np.maximum(np.linalg.norm(step, axis=1) / np.maximum(np.linalg.norm(bend, axis=1), 1e-12), 1)[:, None]
        jump = np.clip(chances + 2 * far * step + far**2 * bend, 0.001, 0.999)
        ahead, jumped = maximise(patterns, jump)
        chances = np.where((jumped >= plain)[:, None], ahead, twice)


def knowledge_tracing(log: DataFrame) -> DataFrame:
    """The four chances of every part with a graded submission, with its students and submissions."""
    spark = log.sparkSession
    patterns = stored(outcome_sequences(log).groupBy(*PART, "outcomes").agg(F.count(F.lit(1)).alias("students")), "outcome-patterns")
    totals = patterns.groupBy(*PART).agg(F.sum("students"), F.sum(F.col("students") * F.length("outcomes")))
    parts = sorted(map(tuple, totals.collect()))
    numbered = spark.createDataFrame([(*x[:3], k) for k, x in enumerate(parts)], "week int, problem int, part int, part_no int")
    patterns = stored(patterns.join(F.broadcast(numbered), PART).select("part_no", "outcomes", "students"), "numbered-patterns")
    chances = np.zeros((0, 4))
    for chances, _ in fitting_rounds(patterns, len(parts)) if parts else ():
        pass
    schema = "week int, problem int, part int, prior double, learn double, guess double, slip double, students long, submissions long"
    return spark.createDataFrame([(*x[:3], *map(float, c), *x[3:]) for x, c in zip(parts, chances)], schema)


def knowledge_now(log: DataFrame, chances: DataFrame) -> DataFrame:
    """Per episode on a part of ``chances``: how likely the student knows the part by now.

    ``next_right`` is the chance that one more try would be right, ``log_likelihood`` that
    of all tries so far. ``chances`` is a result of ``knowledge_tracing``.
    """
    rows = outcome_sequences(log).join(F.broadcast(chances.select(*PART, *CHANCES)), PART)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.stack([batch.column(c).to_numpy() for c in CHANCES], axis=1)
            tries = trace(batch.column("outcomes"), own)
            known, (_, _, guess, slip) = tries.ends_known, own.T
            yield pa.record_batch([*(batch.column(c) for c in EPISODE), known, known * (1 - slip) + (1 - known) * guess, tries.likelihood], names)

    names = [*EPISODE, "known", "next_right", "log_likelihood"]
    return rows.mapInArrow(
        run, "week int, problem int, part int, student_id string, username string, known double, next_right double, log_likelihood double"
    )

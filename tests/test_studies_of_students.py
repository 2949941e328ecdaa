"""Slips, shared mistakes, load, hazards and difficulty against reference SQL and direct solutions."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hintlab.functions.predicates import is_correct, is_hint, is_submission, is_wrong
from hintlab.operators import concurrency, difficulty, grader_match, hazard, slips
from hintlab.operators import shared_mistakes as sharing
from hintlab.plans import dump, studies
from hintlab.schema import ATTEMPT_LOG
from hintlab.sources.tables import read_table
from hintlab.streaming import hint_response
from hintlab.streaming.sources import read_log_stream
from tests.oracle import assert_same_rows

CASES = [
    (studies.match_grader_log, grader_match.MATCH_GRADER_LOG_SQL),
    (studies.typing_errors, slips.TYPING_ERRORS_SQL),
    (studies.shared_mistakes, sharing.SHARED_MISTAKES_SQL),
    (studies.concurrent_students, concurrency.CONCURRENT_STUDENTS_SQL),
    (studies.part_links, difficulty.PART_LINKS_SQL),
    (dump.term_comparison, dump.TERM_COMPARISON_SQL),
]
DAY = datetime(2016, 10, 3)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def log_of(spark, rows):
    """A log of made-up events: what differs from a wrong answer of student 1 to part 1.1.1."""
    base = dict(week=1, problem=1, part=1, student_id="1", username="a", attempt="1", score="0", answer="2", ts=DAY)
    full = [base | {"event_id": k, "seq": k} | row for k, row in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(f.name, r["ts"]) for f in ATTEMPT_LOG) for r in full], ATTEMPT_LOG)


def test_nearest_event_across_days_and_ties(spark):
    minutes = [-3000, -1, 1, 1, 5000]
    log = log_of(spark, [{"ts": DAY + timedelta(minutes=m)} for m in minutes] + [{"ts": DAY, "attempt": "1 "}])
    times = {0: 0, 1: 2, 2: -1500, 3: 2500, 4: 2501, 5: 9000}
    rows = [(k, DAY + timedelta(minutes=m), 1, 1, 1, "1") for k, m in times.items()] + [(9, DAY, 1, 1, 1, "")]
    records = spark.createDataFrame(rows, "line_id long, ts timestamp_ntz, week int, problem int, part int, attempt string")
    got = {r.line_id: (r.event_id, r.seconds_apart) for r in grader_match.match_grader_log(records, log).collect()}
    assert got == {0: (1, -60), 1: (2, -60), 2: (1, 1499 * 60), 3: (2, -2499 * 60), 4: (4, 2499 * 60), 5: (4, -4000 * 60), 9: (None, None)}


def test_no_event_is_sought_through_the_rest_of_the_day(spark, small_dir):
    """A frame that runs to the end of its group is read anew for every row."""
    plan = studies.match_grader_log(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "unboundedpreceding$" in plan and "unboundedfollowing$" not in plan


def test_students_of_different_blocks_are_compared(spark, small_dir, monkeypatch):
    monkeypatch.setattr(sharing, "BLOCK", 100)
    assert read_table(spark, small_dir, "attempt_log").count() > 10 * sharing.BLOCK
    assert_same_rows(studies.shared_mistakes(spark, small_dir), sharing.SHARED_MISTAKES_SQL, small_dir)


def test_one_edit_in_texts_of_any_length(spark):
    long = "ab" * 3000
    right = ["", "a", "12.5", "né", long]
    wrong = ["b", "ab", "12.55", "2.5", "12,5", "125.", "ne", "n", "né ", long[1:], long + "a", "x" + long[1:-1] + "x", long[:99] + "c" + long[100:]]
    log = log_of(spark, [{"attempt": x, "score": "1"} for x in right] + [{"attempt": x} for x in wrong])
    got = {(r.attempt, r.meant) for r in slips.typing_errors(log).collect()}
    assert got == {
        ("b", ""), ("b", "a"), ("ab", "a"), ("n", "a"), ("n", ""), ("12.55", "12.5"), ("2.5", "12.5"), ("12,5", "12.5"),
        ("ne", "né"), ("n", "né"), ("né ", "né"), (long[1:], long), (long + "a", long), (long[:99] + "c" + long[100:], long),
    }


def test_hazard_ratio_reaches_the_maximum(spark, odd_dir, small_dir):
    for data_dir in (odd_dir, small_dir):
        log = read_table(spark, data_dir, "practice_log")
        flags = {"h": is_hint(), "s": is_submission(), "c": is_correct(), "w": is_wrong()}
        episodes: dict = {}
        for r in log.where("ts IS NOT NULL").withColumns(flags).collect():
            episodes.setdefault((r.week, r.problem, r.part, r.student_id, r.username), []).append(r)
        clocks = []
        for key, rows in episodes.items():
            start = min((r.ts for r in rows if r.s and r.w), default=None)
            right = min((r.ts for r in rows if r.s and r.c), default=None)
            if start and (right is None or right >= start):
                lasted = ((right or max(r.ts for r in rows)) - start).total_seconds()
                hint = min(((r.ts - start).total_seconds() for r in rows if r.h), default=np.inf)
                clocks.append((key[:3], lasted, hint, right is not None))

        def slope(b):
            total = 0.0
            for part, lasted, hint, solved in clocks:
                if solved:
                    risk = [np.exp(b * (h <= lasted)) * np.array([h <= lasted, 1]) for p, d, h, _ in clocks if p == part and d >= lasted]
                    top, bottom = np.sum(risk, axis=0)
                    total += (hint <= lasted) - top / bottom
            return total

        [got] = hazard.hint_hazard_ratio(log).collect()
        assert (got.episodes, got.solved) == (len(clocks), sum(c[3] for c in clocks))
        assert abs(slope(got.coefficient)) < 1e-6
        bend = (slope(got.coefficient - 1e-4) - slope(got.coefficient + 1e-4)) / 2e-4
        assert got.std_error == pytest.approx(bend**-0.5, rel=1e-4) and got.hazard_ratio == pytest.approx(np.exp(got.coefficient))
    [none] = hazard.hint_hazard_ratio(log.limit(0)).collect()
    assert tuple(none) == (None, None, None, 0, 0)


def test_runs_of_days_cost_least():
    rnd = np.random.default_rng(4)

    def cost(n, k):
        return -sum(x * np.log(x / n) for x in (k, n - k) if x)

    for _ in range(30):
        tries = rnd.integers(1, 40, 8)
        right = rnd.binomial(tries, np.repeat(rnd.random(2), 4))
        charge = 3 * np.log(tries.sum())

        def total(starts):
            ends = [*starts[1:], len(tries)]
            return sum(cost(tries[a:b].sum(), right[a:b].sum()) for a, b in zip(starts, ends)) + charge * (len(starts) - 1)

        least = min(total((0, *cuts)) for size in range(8) for cuts in combinations(range(1, 8), size))
        assert total(difficulty.best_runs(tries, right)) == pytest.approx(least)


def test_planted_change_is_found(spark, small_dir):
    rows = [{"student_id": str(k), "ts": DAY + timedelta(days=k // 20), "score": str(int(k % 10 < (2 if k < 200 else 8)))} for k in range(400)]
    rows += [{"student_id": str(k), "part": 2, "ts": DAY + timedelta(days=k // 20), "score": str(k % 2)} for k in range(400)]
    got = difficulty.difficulty_changes(log_of(spark, rows)).orderBy("part", "run").collect()
    assert [(r.part, r.run, r.first_tries, r.correct) for r in got] == [(1, 1, 200, 40), (1, 2, 200, 160), (2, 1, 400, 200)]
    assert got[1].first_day == (DAY + timedelta(days=10)).date() and got[1].rate == 0.8
    whole = studies.difficulty_changes(spark, small_dir).groupBy("week", "problem", "part").agg(F.sum("first_tries").alias("n"))
    tries = difficulty.first_tries(read_table(spark, small_dir, "attempt_log")).where("ts IS NOT NULL").groupBy("week", "problem", "part").count()
    assert whole.exceptAll(tries).isEmpty() and whole.count() == tries.count()


def test_hints_come_out_once_when_they_close(spark, tmp_path):
    def at(minutes):
        return DAY + timedelta(minutes=minutes)

    hint, right = {"answer": "Hint", "score": "think"}, {"score": "1"}
    rows = [
        hint | {"ts": at(0)}, right | {"ts": at(31)}, hint | {"ts": at(10)}, right | {"ts": at(30), "received_at": at(155)},
        hint | {"ts": at(20), "received_at": at(171)}, {"ts": at(400), "part": 2}, hint | {"ts": at(800)}, right | {"ts": at(830)},
    ]
    for k in range(len(rows)):
        log_of(spark, rows).where(F.col("event_id") == k).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
    emitted = []
    for _ in range(2):  # the second run starts from the checkpoint and finds nothing new
        stream = read_log_stream(spark, f"{tmp_path}/log", max_files_per_trigger=1)
        hint_response.live_hint_response(stream, f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
        emitted.append(sorted((r.event_id, r.answer_id, r.seconds) for r in spark.read.parquet(f"{tmp_path}/out").collect()))
    assert emitted[0] == emitted[1] == [(0, None, None), (2, 3, 1200)]
    final = hint_response.final_hint_responses(spark, f"{tmp_path}/out", log_of(spark, rows)).collect()
    assert sorted((r.event_id, r.answer_id) for r in final) == [(0, None), (2, 3), (6, 7)]

"""Hint studies, mistakes, abilities, the research release and the grader log."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hintlab.operators import abilities, hint_effects, mistakes, release
from hintlab.operators.attempt_reports import attempts_report
from hintlab.plans import clusters as cluster_jobs
from hintlab.plans import studies
from hintlab.sources import grader_log
from hintlab.sources.tables import read_table
from tests.oracle import assert_same_rows, duckdb_result

CASES = [
    (studies.hint_carryover, hint_effects.HINT_CARRYOVER_SQL),
    (studies.hint_survival_curve, hint_effects.HINT_SURVIVAL_CURVE_SQL),
    (studies.hint_text_effect, hint_effects.HINT_TEXT_EFFECT_SQL),
    (studies.parse_grader_log, grader_log.PARSE_GRADER_LOG_SQL),
    (cluster_jobs.mistake_transitions, mistakes.MISTAKE_TRANSITIONS_SQL),
    (cluster_jobs.cluster_label_audit, mistakes.CLUSTER_LABEL_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_grading_lines(spark):
    start = "2016-09-06 03:01:12 INFO grader: Problem 6.2.4 user="
    # Made-up lines, the second half unreadable.
    texts = [
        f"{start}a b attempt='' score=0",
        f"{start}x attempt='1' score=2' attempt='\n' score=0.50",
        f"{start} attempt='1' attempt='2' score=1",
        f"{start}x attempt='1' score=1\n",
        f"{start}x attempt='1' score=.5",
        f"{start}x attempt='1' score=1".replace("09-06", "09-31"),
        "INFO grader: Problem 1.1.1",
    ]
    parsed = grader_log.parsed_lines(spark.createDataFrame(list(enumerate(texts)), "line_id long, value string"))
    got = grader_log.grading_records(parsed).orderBy("line_id").collect()
    assert [tuple(r)[2:] for r in got] == [(6, 2, 4, "a b", "", 0.0), (6, 2, 4, "x", "1' score=2' attempt='\n", 0.5)]
    assert sorted(r.line_id for r in grader_log.unreadable_lines(parsed).collect()) == [2, 3, 4, 5]


def test_bootstrap_is_near_the_normal_interval(spark, small_dir):
    got = studies.bootstrap_hint_effect(spark, small_dir).first()
    _, [(estimate, error)] = duckdb_result(hint_effects.NORMAL_HINT_EFFECT_SQL, small_dir)
    assert got.estimate == pytest.approx(estimate)
    assert abs(got.ci_low - estimate + 1.96 * error) < 0.2 * error
    assert abs(got.ci_high - estimate - 1.96 * error) < 0.2 * error
    empty = read_table(spark, small_dir, "attempt_log").limit(0)
    assert tuple(hint_effects.bootstrap_hint_effect(empty).first()) == (None,) * 3


def test_abilities_reach_the_optimum(spark, odd_dir, small_dir):
    for data_dir in (odd_dir, small_dir):
        log = read_table(spark, data_dir, "attempt_log")
        rows = abilities.rasch_abilities(log).collect()
        ability = {(r.student_id, r.username): r.estimate for r in rows if r.kind == "student"}
        difficulty = {(r.week, r.problem, r.part): r.estimate for r in rows if r.kind == "part"}
        slope = {**{k: -v for k, v in ability.items()}, **{k: -v for k, v in difficulty.items()}}
        episodes: dict = {}
        for r in log.where("answer != 'Hint'").orderBy(F.desc("seq"), F.desc("event_id")).withColumn("right", abilities.is_correct()).collect():
            episodes[(r.student_id, r.username), (r.week, r.problem, r.part)] = r.right
        for (student, part), right in episodes.items():
            miss = right - 1 / (1 + np.exp(difficulty[part] - ability[student]))
            slope[student] += miss
            slope[part] -= miss
        assert len(slope) == len(rows) and max(map(abs, slope.values())) < 1e-5


def test_release_keeps_the_report_and_hides_students(spark, odd_dir):
    log = read_table(spark, odd_dir, "attempt_log")
    shared = release.research_release(log, "made-up secret")
    assert shared.columns == ["student", "week", "problem", "part", "seq", "ts", "attempt", "score", "answer"]
    assert shared.count() == log.select("event_id").distinct().count()
    assert shared.select("student").distinct().count() == log.select("student_id", "username").distinct().count()
    again = release.research_release(log.where("week < 5"), "made-up secret").select("student")
    assert again.subtract(shared.select("student")).isEmpty()
    other = release.research_release(log, "another secret").select("student")
    assert other.intersect(shared.select("student")).isEmpty()
    unique_seq = log.join(
        log.groupBy("week", "problem", "part", "student_id", "username").agg(
            (F.count_distinct("seq") == F.count_distinct("event_id")).alias("ok")
        ).where("ok").drop("username"), ["week", "problem", "part", "student_id"], "left_semi",
    )
    as_log = release.research_release(unique_seq, "made-up secret").select(
        "*", F.monotonically_increasing_id().alias("event_id"), F.col("student").alias("student_id"), F.lit("").alias("username")
    )
    assert sorted(map(str, attempts_report(as_log).collect())) == sorted(map(str, attempts_report(unique_seq).collect()))

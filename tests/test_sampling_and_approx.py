"""Queries without a fixed output, checked against exact or brute-force versions."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from hintlab.operators.keys import EPISODE
from hintlab.operators.solve_times import in_range
from hintlab.operators.timeline import solved_timelines
from hintlab.plans import activity as jobs
from hintlab.sources.tables import read_table


def test_episode_sample_is_whole_reproducible_and_sized(spark, odd_dir):
    log = read_table(spark, odd_dir, "attempt_log")
    sample = jobs.episode_sample(spark, odd_dir)
    again = jobs.episode_sample(spark, odd_dir)
    assert sorted(r.event_id for r in sample.collect()) == sorted(r.event_id for r in again.collect())
    kept = sample.select(*EPISODE).distinct()
    # Whole episodes: every distinct record of a kept episode is in the sample.
    full = log.dropDuplicates(["event_id"]).join(
        kept, [log[c].eqNullSafe(kept[c]) for c in EPISODE], "left_semi"
    )
    assert full.count() == sample.count()
    total = log.select(*EPISODE).distinct().count()
    assert abs(kept.count() - 0.1 * total) <= 4 * math.sqrt(0.09 * total)


def test_approx_distinct_students_within_five_percent(spark, small_dir):
    log = read_table(spark, small_dir, "attempt_log")
    exact = {
        r.week: r.n
        for r in log.groupBy("week").agg(F.count_distinct(F.struct("student_id", "username")).alias("n")).collect()
    }
    est = {r.week: r.students_estimate for r in jobs.approx_distinct_students(spark, small_dir).collect()}
    assert set(est) == set(exact)
    for week, n in exact.items():
        assert abs(est[week] - n) <= 0.05 * n


def test_approx_duration_quantiles_rank_error(spark, small_dir):
    log = read_table(spark, small_dir, "attempt_log")
    durations = {}
    for r in solved_timelines(log).where(in_range()).select("cohort", "length_s").collect():
        durations.setdefault(r.cohort, []).append(r.length_s)
    for r in jobs.approx_duration_quantiles(spark, small_dir).collect():
        values = sorted(durations[r.cohort])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n

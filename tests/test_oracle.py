"""Every query with reference SQL matches it on the small and the odd tables."""

from __future__ import annotations

import pytest

from hintlab.operators import attempt_reports, episodes, solve_times, timeline
from hintlab.plans import attempts as attempt_jobs
from hintlab.plans import solve_times as time_jobs
from tests.oracle import assert_same_rows

CASES = [
    (attempt_jobs.attempts_report, attempt_reports.ATTEMPTS_REPORT_SQL),
    (attempt_jobs.attempts_report_by_part, attempt_reports.ATTEMPTS_REPORT_BY_PART_SQL),
    (attempt_jobs.attempt_rollup, attempt_reports.ATTEMPT_ROLLUP_SQL),
    (attempt_jobs.hint_effect_by_part, attempt_reports.HINT_EFFECT_BY_PART_SQL),
    (attempt_jobs.attempts_to_solve, episodes.ATTEMPTS_TO_SOLVE_SQL),
    (attempt_jobs.events_between_anchors, episodes.EVENTS_BETWEEN_ANCHORS_SQL),
    (attempt_jobs.episode_anchors, episodes.EPISODE_ANCHORS_SQL),
    (attempt_jobs.assign_cohort, episodes.ASSIGN_COHORT_SQL),
    (attempt_jobs.classify_events, episodes.CLASSIFY_EVENTS_SQL),
    (time_jobs.time_to_solve_report, solve_times.TIME_TO_SOLVE_REPORT_SQL),
    (time_jobs.time_to_solve_report_earliest, solve_times.TIME_TO_SOLVE_REPORT_EARLIEST_SQL),
    (time_jobs.time_to_solve_report_wallclock, solve_times.TIME_TO_SOLVE_REPORT_WALLCLOCK_SQL),
    (time_jobs.time_to_solve_report_by_problem, solve_times.TIME_TO_SOLVE_REPORT_BY_PROBLEM_SQL),
    (time_jobs.hinted_solve_times, solve_times.HINTED_SOLVE_TIMES_SQL),
    (time_jobs.unhinted_solve_times, solve_times.UNHINTED_SOLVE_TIMES_SQL),
    (time_jobs.size_matched_mean, solve_times.SIZE_MATCHED_MEAN_SQL),
    (time_jobs.preview_results, solve_times.PREVIEW_RESULTS_SQL),
    (time_jobs.rebase_timestamps, timeline.REBASE_TIMESTAMPS_SQL),
    (time_jobs.timeline_anchors, timeline.TIMELINE_ANCHORS_SQL),
    (time_jobs.student_timeline, timeline.STUDENT_TIMELINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, data_dir), sql, data_dir)

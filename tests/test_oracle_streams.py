"""Streaming and incremental jobs end with the same tables as their reference SQL."""

from __future__ import annotations

import pytest

from hintlab.operators import attempt_reports, solve_times
from hintlab.plans import streams as jobs
from hintlab.sources import attempt_dump
from hintlab.streaming import hint_response, live
from tests.oracle import assert_same_rows

CASES = [
    (jobs.dedupe_event_stream, live.DEDUPE_EVENT_STREAM_SQL),
    (jobs.live_episode_state, live.LIVE_EPISODE_STATE_SQL),
    (jobs.live_stuck_students, live.LIVE_STUCK_STUDENTS_SQL),
    (jobs.hourly_submissions_watermarked, live.HOURLY_SUBMISSIONS_WATERMARKED_SQL),
    (jobs.live_hint_response, hint_response.LIVE_HINT_RESPONSE_SQL),
    (jobs.live_attempts_report, attempt_reports.ATTEMPTS_REPORT_SQL),
    (jobs.incremental_dump_ingest, attempt_dump.INGEST_ATTEMPT_DUMP_SQL),
    (jobs.daily_episode_merge, live.LIVE_EPISODE_STATE_SQL),
    (jobs.load_attempt_log, live.DEDUPE_EVENT_STREAM_SQL),
    (jobs.solve_times_export, solve_times.SOLVE_TIMES_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, data_dir), sql, data_dir)

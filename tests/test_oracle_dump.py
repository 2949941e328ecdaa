"""Ingest of the nested export matches its reference SQL."""

from __future__ import annotations

import pytest

from hintlab.plans import dump as jobs
from hintlab.sources import attempt_dump
from tests.oracle import assert_same_rows

CASES = [
    (jobs.ingest_attempt_dump, attempt_dump.INGEST_ATTEMPT_DUMP_SQL),
    (jobs.dump_quarantine, attempt_dump.DUMP_QUARANTINE_SQL),
    (jobs.dump_attempts_report, jobs.DUMP_ATTEMPTS_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_ingest_accounts_for_every_record(spark, odd_dir):
    exploded = jobs._exploded(spark, odd_dir)
    total = exploded.count()
    assert attempt_dump.valid_records(exploded).count() + attempt_dump.quarantine(exploded).count() == total

"""Hand-made episodes with known answers for both analyses.

The students and events below are made up for the test: week 6, problem 1,
part 1 unless stated, times in seconds after 2016-10-16 00:00:00, listed in
log order.  W is a wrong try (score '0'), C correct ('1'), P partial credit
('0.5'), N a try the grader failed on (NULL score), H a hint.
"""

from __future__ import annotations

import datetime as dt

import pytest

from hintlab.operators.attempt_reports import attempts_report
from hintlab.operators.solve_times import time_to_solve_report
from hintlab.schema import ATTEMPT_LOG

BASE = dt.datetime(2016, 10, 16)
EPISODES = {
    ("s01", 1): "W@0 H@60 W@120 C@360",
    ("s02", 1): "W@0 W@100 C@401",
    ("s03", 1): "C@0",
    ("s04", 1): "W@0 H@30 W@90",
    ("s05", 1): "W@0 C@50 H@60",
    ("s06", 1): "W@0 H@0 H@700 P@1300",
    ("s07", 1): "W@0 C@3600",
    ("s08", 1): "W@0 C@200",
    ("s08", 2): "W@5000 H@5100 C@8699",
    ("s09", 1): "C@0 W@40",
    ("s10", 1): "W@500 W@100 C@900",
    ("s11", 1): "W@0 N@10 C@1800",
    ("s12", 1): "W@0",
}
SCORES = {"W": "0", "C": "1", "P": "0.5", "N": None, "H": "Look at the sign."}


def _rows():
    rows, event_id = [], 0
    for (student, part), events in EPISODES.items():
        for seq, item in enumerate(events.split()):
            kind, secs = item.split("@")
            event_id += 1
            ts = BASE + dt.timedelta(seconds=int(secs))
            answer = "Hint" if kind == "H" else "x"
            rows.append(
                (event_id, 6, 1, part, student, student, seq, ts, "a", SCORES[kind], answer, ts)
            )
    # A replayed copy of one record must not change anything.
    rows.append(rows[0])
    return rows


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(_rows(), ATTEMPT_LOG)


def test_attempts_report(log):
    got = {r.cohort: (r.episodes, r.total_attempts) for r in attempts_report(log).collect()}
    assert got == {"hint": (3, 5), "no_hint": (5, 12)}


@pytest.mark.parametrize(
    "anchor,expected",
    [
        ("latest", {"hint": (4, [1, 1, 0, 0, 1], 3, 4499), "no_hint": (5, [0, 2, 0, 1, 0], 3, 2501)}),
        ("earliest", {"hint": (4, [2, 0, 0, 1, 0], 3, 1700), "no_hint": (5, [0, 1, 1, 1, 0], 3, 3001)}),
    ],
)
def test_time_to_solve_report(log, anchor, expected):
    for r in time_to_solve_report(log, anchor=anchor).collect():
        buckets = [r.n_0_300, r.n_301_600, r.n_601_1200, r.n_1201_1800, r.n_1801_3599]
        total = round(r.mean_seconds * r.n_in_range)
        assert (r.timelines, buckets, r.n_in_range, total) == expected[r.cohort]

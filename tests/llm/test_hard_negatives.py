"""Hard negatives equal those of a comparison of every anchor with every row."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from hintlab.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, windows string, i int, anchor int"


def brute_force(rows, anchors):
    usable = {}
    for vec_id, label, vector in sorted((r for r in rows if None not in r), key=lambda r: r[:2]):
        if all(x is not None and math.isfinite(x) for x in vector):
            usable.setdefault(vec_id, (label, [math.floor(256 * x) for x in vector]))
    out = set()
    for a in filter(anchors, usable):
        label, vector = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), b, lab) for b, (lab, v) in usable.items() if b != a)
        positives = [(-s, b) for s, b, lab in scored if lab == label][:5]
        for p, positive in positives:
            fits = [(-s, b) for s, b, lab in scored if lab != label and 50 * p <= -100 * s <= 95 * p][:3]
            out |= {(a, positive, k, b, p, n) for k, (n, b) in enumerate(fits, 1)}
    return out


def made_up_rows():
    """Invented vectors with many equal scores, a common vector and odd rows."""
    rnd = random.Random(3)
    rows = [(k, rnd.randrange(3), [rnd.choice((-0.25, 0.0, 0.1, 0.5, 1.0)) for _ in range(4)]) for k in range(300)]
    rows += [(k, k % 3, [0.5, 0.5, 0.25, 0.0]) for k in range(300, 420)]
    rows += [(k, 1, [0.0] * 4) for k in range(420, 440)]
    odd = [[None, 1.0], [float("nan")] * 4, [float("inf")] * 4, None, []]
    return [*rows, *rows[:60], *((500 + 10 * k, 1, x) for k, x in enumerate(odd)), (None, 1, [1.0]), (600, None, [1.0]), (610, 2, [1.0, 1.0])]


@pytest.mark.parametrize("sizes", [(8192, 32768, 1 << 22), (7, 50, 200)])
def test_equals_brute_force(spark, monkeypatch, sizes):
    for name, size in zip(("ANCHORS", "ROWS", "SCORES"), sizes):
        monkeypatch.setattr(hn, name, size)
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)
    got = [tuple(r) for r in hn.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    want = brute_force(rows, lambda k: k % 10 == 0)
    assert len(want) > 100 and len(got) == len(want) and set(got) == want


def test_nothing_to_mine(spark):
    table = spark.createDataFrame([(1, 1, [1.0]), (2, 2, [1.0])], "vec_id long, label int, embedding array<float>")
    assert hn.hard_negatives(table, F.lit(False)).count() == 0
    assert hn.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hn.hard_negatives(table, F.lit(True)).count() == 0

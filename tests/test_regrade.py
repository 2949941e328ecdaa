"""Typed arithmetic is read as Python reads it, and wrong grades are found."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from hintlab.functions.arithmetic import evaluate
from hintlab.functions.predicates import is_correct, is_submission, is_wrong
from hintlab.operators.regrade import contested_grades
from hintlab.plans import studies
from hintlab.sources.tables import read_table


@pytest.mark.parametrize(
    "text,value",
    [("5", 5), (" .5 ", 0.5), ("½", 0.5), ("-½*4", -2), ("１．５＋２", 3.5), ("2 − 3 × −4 ÷ 2", 8), ("-(1+2)*+3", -9), ("8/4/2", 1), ("2-3-4", -5)]
    + [("(" * 5000 + "1" + ")" * 5000, 1), ("+".join(["0.1"] * 20_000), 2000), ("1/3*3", 1)]
    + [(x, None) for x in (None, "", "()", "idk", "5.", "1 2", "2½", "--1", "1---1", "1+", "(1", "1)", "1/0", "1/(1/3*3-1)", "2^3", "1e5", "1,5", "9" * 400, "*1", "(*1)", "٣")],
)
def test_values(text, value):
    got = evaluate(text)
    assert (got is None) == (value is None) and (value is None or float(got) == pytest.approx(value, rel=1e-12))


def test_random_expressions_equal_exact_fractions():
    rnd = random.Random(5)

    def write(depth):
        if depth == 0 or rnd.random() < 0.2:
            return rnd.choice(["", "", "-", "+"]) + str(rnd.randint(0, 9))
        text = write(depth - 1) + rnd.choice([" + ", "-", "*", " / "]) + write(depth - 1)
        return f"{rnd.choice(['', '-'])}({text})" if rnd.random() < 0.5 else text

    for _ in range(2000):
        text = write(4)
        try:
            want = eval("".join(f"Fraction({x})" if x.isdecimal() else x for x in text), {"Fraction": Fraction})
        except ZeroDivisionError:
            want = None
        got = evaluate(text)
        assert got == want if want is None else abs(Fraction(got) - want) <= abs(want) * Fraction(1, 10**40), text


def test_disputed_grades(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        log = read_table(spark, folder, "attempt_log")
        want, aside = set(), set()
        for r in log.where(is_submission() & (is_correct() | is_wrong())).withColumn("good", is_correct()).collect():
            a, b = evaluate(r.attempt), evaluate(r.answer)
            if a is None or b is None:
                aside.add(r.event_id)
            elif (abs(Fraction(a) - Fraction(b)) <= Fraction(1, 10_000)) != r.good:
                want.add((r.event_id, r.week, r.problem, r.part, r.student_id, r.username, r.attempt, r.answer, float(a), float(b), r.good))
        got = [tuple(r) for r in studies.regrade_submissions(spark, folder).collect()]
        assert len(got) == len(want) and set(got) == want
        rest = contested_grades(log).where("NOT readable").collect()
        assert aside and len(rest) == len(aside) and {r.event_id for r in rest} == aside


def test_nothing_to_regrade(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "attempt_log").limit(0).write.parquet(f"{tmp_path}/attempt_log.parquet")
    assert studies.regrade_submissions(spark, str(tmp_path)).count() == 0

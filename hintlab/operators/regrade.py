"""Grades that contradict the value of what the student typed."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hintlab.functions.arithmetic import evaluate
from hintlab.functions.predicates import is_correct, is_submission, is_wrong
from hintlab.operators.keys import EPISODE
from hintlab.sources.attempt_log import distinct_records

#: An attempt is right if it differs from the answer by no more than this.
MARGIN = Decimal("0.0001")


def compared(attempt: pd.Series, answer: pd.Series) -> pd.DataFrame:
    """Both texts' values, and whether they agree; NULL where one can't be read."""
    values = {text: evaluate(text) for text in {*attempt, *answer}}
    rows = []
    for a, b in zip(attempt.map(values.get), answer.map(values.get)):
        known = isinstance(a, Decimal) and isinstance(b, Decimal)
        rows.append((float(a), float(b), abs(a - b) <= MARGIN) if known else (None, None, None))
    return pd.DataFrame(rows, columns=["value", "expected", "right"])


def contested_grades(log: DataFrame) -> DataFrame:
    """Graded submissions that recomputing doesn't confirm.

    ``readable`` ones have a grade that contradicts the values of attempt and answer. For the
    others at least one of both isn't arithmetic, so someone has to look at them.
    """
    recs = distinct_records(log, ["event_id", *EPISODE, "attempt", "answer", "score"])
    graded = recs.where(is_submission() & (is_correct() | is_wrong())).withColumn("graded_correct", is_correct())
    compare = F.pandas_udf(compared, "value double, expected double, right boolean")
    found = graded.withColumn("found", compare("attempt", "answer")).where("found.right IS NULL OR found.right <> graded_correct")
    return found.select(
        "event_id", *EPISODE, "attempt", "answer", "found.value", "found.expected", "graded_correct", F.col("found.right").isNotNull().alias("readable")
    )

"""Event predicates shared by every analysis.

A log record is a *hint* when its answer is exactly ``Hint``; its score column
then carries the hint text.  Any other record with an answer is a
*submission*.  The score is text; trimmed of blanks it may read as a decimal
number, and then a non-zero value is *correct* and zero is *wrong*.  Text that
is not a number (hint texts, grader failures) is neither.  The flags are
independent of each other and never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HINT_MARKER = "Hint"

# A decimal number: optional sign, digits with an optional point (or a point
# and digits), optional exponent.  Words such as NaN or Infinity do not count.
# ``\z`` anchors at the very end: ``$`` would also accept a final line break.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_hint(answer: str | Column = "answer") -> Column:
    """True when the answer is exactly ``Hint`` (case and blanks matter)."""
    return F.coalesce(_col(answer) == F.lit(HINT_MARKER), F.lit(False))


def is_submission(answer: str | Column = "answer") -> Column:
    """True when the answer is present and is not the hint marker."""
    return F.coalesce(_col(answer) != F.lit(HINT_MARKER), F.lit(False))


def score_value(score: str | Column = "score") -> Column:
    """The score as a double, or NULL when the trimmed text is not a number."""
    text = F.trim(_col(score))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def is_correct(score: str | Column = "score") -> Column:
    """True when the score reads as a number other than zero."""
    return F.coalesce(score_value(score) != F.lit(0.0), F.lit(False))


def is_wrong(score: str | Column = "score") -> Column:
    """True when the score reads as zero."""
    return F.coalesce(score_value(score) == F.lit(0.0), F.lit(False))


def with_flags(df: DataFrame) -> DataFrame:
    """Adds ``is_hint``, ``is_submission``, ``is_correct`` and ``is_wrong``."""
    return df.withColumns(
        {
            "is_hint": is_hint(),
            "is_submission": is_submission(),
            "is_correct": is_correct(),
            "is_wrong": is_wrong(),
        }
    )


def log_position(seq: str | Column = "seq", event_id: str | Column = "event_id") -> Column:
    """Log order as one number: ``seq``, ties broken by ``event_id``.

    Packing both longs into one DECIMAL(38,0) keeps ``min_by``/``max_by`` on a
    primitive ordering, so Spark plans them as a hash aggregate with a map-side
    partial step instead of a sort aggregate.  The packing is exact for every
    ``seq`` and every non-negative ``event_id``.
    """
    two_63 = F.expr("CAST(9223372036854775808 AS DECIMAL(19,0))")
    return (_col(seq).cast("decimal(19,0)") * two_63).cast("decimal(38,0)") + _col(event_id)

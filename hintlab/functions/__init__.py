"""Column helpers: event predicates and time arithmetic."""

from hintlab.functions.predicates import (
    is_correct,
    is_hint,
    is_submission,
    is_wrong,
    log_position,
    score_value,
    with_flags,
)
from hintlab.functions.timeutil import (
    add_seconds,
    format_duration,
    format_timestamp,
    parse_duration,
    parse_timestamp,
    ratio,
    seconds_between,
)

__all__ = [
    "add_seconds",
    "format_duration",
    "format_timestamp",
    "is_correct",
    "is_hint",
    "is_submission",
    "is_wrong",
    "log_position",
    "parse_duration",
    "parse_timestamp",
    "ratio",
    "score_value",
    "seconds_between",
    "with_flags",
]

"""Unit keys of the analyses.

An *episode* is one student's events on one part; a *timeline* is one
student's events on one problem, pooling its parts.  A student is the pair
``(student_id, username)``; a NULL username is a value of its own.

Joins between per-record and per-unit tables use one struct column holding the
key: struct equality treats NULL fields as equal, and a single column keeps
the join's hash partitioning reusable by the aggregations that follow it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EPISODE = ["week", "problem", "part", "student_id", "username"]
TIMELINE = ["week", "problem", "student_id", "username"]
STUDENT = ["student_id", "username"]
PART = ["week", "problem", "part"]


def key_struct(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def unpack(name: str, cols: list[str]) -> list[Column]:
    return [F.col(f"{name}.{c}").alias(c) for c in cols]

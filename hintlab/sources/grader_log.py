"""The grading service's text log: typed grading records, and lines that can't be read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hintlab.functions.timeutil import parse_timestamp

GRADING = " INFO grader: Problem "
#: Time, week, problem, part, user, attempt and score. The user ends before the first
#: `` attempt='``, the attempt before the last ``' score=``.
LINE = (
    r"(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) INFO grader: "
    r"Problem ([0-9]{1,9})\.([0-9]{1,9})\.([0-9]{1,9}) "
    r"user=(?! attempt=')(.+?) attempt='(.*)' score=([0-9]+(?:\.[0-9]+)?)\z"
)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """The grading lines of ``lines(line_id, value)`` with ``ts``, NULL if a line isn't readable."""
    grading = lines.where(F.contains("value", F.lit(GRADING)))
    return grading.withColumn("ts", parse_timestamp(F.regexp_extract("value", LINE, 1)))


def grading_records(parsed: DataFrame) -> DataFrame:
    """One typed row per readable line."""
    numbers = (F.regexp_extract("value", LINE, k).cast("int").alias(x) for k, x in enumerate(("week", "problem", "part"), 2))
    return parsed.where("ts IS NOT NULL").select(
        "line_id", "ts", *numbers,
        F.regexp_extract("value", LINE, 5).alias("username"),
        F.regexp_extract("value", LINE, 6).alias("attempt"),
        F.regexp_extract("value", LINE, 7).cast("double").alias("score"),
    )


def unreadable_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where("ts IS NULL").select("line_id", "value")


PARSE_GRADER_LOG_SQL = r"""WITH g AS (
  SELECT line_id, regexp_extract(value, '(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) INFO grader: Problem ([0-9]{1,9})\.([0-9]{1,9})\.([0-9]{1,9}) user=(.+?) attempt=''(.*)'' score=([0-9]+(?:\.[0-9]+)?)$',
    ['ts', 'week', 'problem', 'part', 'username', 'attempt', 'score']) AS x
  FROM grader_log WHERE contains(value, ' INFO grader: Problem '))
SELECT line_id, TRY_CAST(x.ts AS TIMESTAMP) AS ts, x.week::INTEGER AS week, x.problem::INTEGER AS problem,
  x.part::INTEGER AS part, x.username AS username, x.attempt AS attempt, x.score::DOUBLE AS score
FROM g WHERE TRY_CAST(x.ts AS TIMESTAMP) IS NOT NULL"""

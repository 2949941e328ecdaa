"""Plain text lines: reading and substring search.

Search keeps lines that contain the needle as a plain, case-sensitive
substring; on Parquet input the condition is pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_NEEDLE = "Problem"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``value``, one row per line."""
    return spark.read.text(path)


def search_lines(lines: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Lines whose ``value`` contains ``needle`` (no case folding or normalisation)."""
    return lines.where(F.col("value").contains(F.lit(needle)))


def search_lines_summary(lines: DataFrame, needle: str = DEFAULT_NEEDLE, n: int = 10) -> DataFrame:
    """Matching-line count, the first match and the ``n`` smallest matching line ids.

    The first ``n`` ids come from a distributed top-k, so no task collects all
    matches.
    """
    hits = search_lines(lines, needle)
    stats = hits.agg(
        F.count(F.lit(1)).alias("matches"),
        F.min("line_id").alias("first_line_id"),
        F.min_by("value", "line_id").alias("first_value"),
    )
    first = hits.select("line_id").orderBy("line_id").limit(n).agg(
        F.array_sort(F.collect_list("line_id")).alias("first_ten")
    )
    return stats.crossJoin(first)


SEARCH_LINES_SQL = "SELECT line_id, value FROM grader_log WHERE contains(value, 'Problem')"

SEARCH_LINES_SUMMARY_SQL = """SELECT
  (SELECT count(*) FROM grader_log WHERE contains(value, 'Problem'))::BIGINT AS matches,
  (SELECT min(line_id) FROM grader_log WHERE contains(value, 'Problem')) AS first_line_id,
  (SELECT arg_min(value, line_id) FROM grader_log WHERE contains(value, 'Problem')) AS first_value,
  (SELECT coalesce(list(line_id ORDER BY line_id), []) FROM (
     SELECT line_id FROM grader_log WHERE contains(value, 'Problem') ORDER BY line_id LIMIT 10))
    AS first_ten"""

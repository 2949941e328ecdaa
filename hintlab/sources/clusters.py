"""The nested answer-cluster export: flattening, lookups and cluster sizes.

An export row covers one part of one problem and maps each cluster label to
its list of entries.  Flattening is ``explode`` over the map and
``posexplode`` over each list: a per-row generator, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hintlab.functions.timeutil import parse_timestamp, ratio

DEFAULT_PART = "9"
DEFAULT_LABEL = "['R.1']"


def _part_number(part: str = "part"):
    return F.trim(F.col(part)).try_cast("int")


def flatten_clusters(export: DataFrame) -> DataFrame:
    """One row per entry of every label's list, with its 0-based position."""
    labels = export.select(
        "export_id", "week", "problem", _part_number().alias("part"),
        F.explode("clusters").alias("label", "entries"),
    )
    entries = labels.select(
        "export_id", "week", "problem", "part", "label",
        F.posexplode("entries").alias("pos", "e"),
    )
    return entries.select(
        "export_id", "week", "problem", "part", "label", F.col("pos").cast("int").alias("pos"),
        F.col("e.solution").alias("solution"),
        F.col("e.attempt").alias("attempt"),
        F.col("e.matches").alias("matches"),
        F.col("e.username").alias("username"),
        parse_timestamp(F.col("e.ts")).alias("ts"),
    )


def write_flat_clusters(flat: DataFrame, path: str) -> None:
    """Stores the flat cluster table as Parquet partitioned by part."""
    (
        flat.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("part")
        .parquet(path)
    )


def cluster_lookup(export: DataFrame, part: str = DEFAULT_PART, label: str = DEFAULT_LABEL) -> DataFrame:
    """Entries of one cluster; part text and label are compared exactly."""
    rows = export.where(F.col("part") == F.lit(part)).select(
        "export_id", "week", "problem",
        F.posexplode(F.try_element_at("clusters", F.lit(label))).alias("pos", "e"),
    )
    return rows.select(
        "export_id", "week", "problem", F.col("pos").cast("int").alias("pos"),
        "e.solution", "e.attempt", "e.matches", "e.username", "e.ts",
    )


def list_clusters(export: DataFrame, part: str = DEFAULT_PART) -> DataFrame:
    """Every label of one part with the length of its entry list."""
    labels = export.where(F.col("part") == F.lit(part)).select(
        "export_id", "week", "problem", F.explode("clusters").alias("label", "entries")
    )
    return labels.select(
        "export_id", "week", "problem", "label",
        F.coalesce(F.size("entries"), F.lit(0)).cast("long").alias("entries"),
    )


def cluster_sizes(export: DataFrame) -> DataFrame:
    """Per week, problem, part and label: exports carrying it, entries and share."""
    labels = export.select(
        "week", "problem", _part_number().alias("part"),
        F.explode("clusters").alias("label", "entries"),
    )
    sizes = labels.groupBy("week", "problem", "part", "label").agg(
        F.count(F.lit(1)).alias("exports"),
        F.sum(F.coalesce(F.size("entries"), F.lit(0))).cast("long").alias("entries"),
    )
    total = F.sum("entries").over(Window.partitionBy("week", "problem", "part"))
    return sizes.withColumn("share", ratio(F.col("entries"), total))


# Reference SQL of the operators above, for the DuckDB cross-check.
FLATTEN_CLUSTERS_SQL = """WITH l AS (
  SELECT export_id, week, problem, TRY_CAST(trim(part) AS INTEGER) AS part,
    unnest(map_entries(clusters)) AS kv FROM cluster_export),
e AS (
  SELECT export_id, week, problem, part, (kv).key AS label,
    unnest(range(len((kv).value)))::INTEGER AS pos, unnest((kv).value) AS e FROM l)
SELECT export_id, week, problem, part, label, pos, (e).solution AS solution, (e).attempt AS attempt, (e).matches AS matches,
  (e).username AS username, TRY_CAST((e).ts AS TIMESTAMP) AS ts FROM e"""

CLUSTER_LOOKUP_SQL = """WITH e AS (
  SELECT export_id, week, problem, clusters['[''R.1'']'] AS entries
  FROM cluster_export WHERE part = '9'),
u AS (
  SELECT export_id, week, problem, unnest(range(len(entries)))::INTEGER AS pos,
    unnest(entries) AS e FROM e WHERE entries IS NOT NULL)
SELECT export_id, week, problem, pos, (e).solution AS solution, (e).attempt AS attempt, (e).matches AS matches, (e).username AS username,
  (e).ts AS ts FROM u"""

LIST_CLUSTERS_SQL = """WITH l AS (
  SELECT export_id, week, problem, unnest(map_entries(clusters)) AS kv
  FROM cluster_export WHERE part = '9')
SELECT export_id, week, problem, (kv).key AS label, coalesce(len((kv).value), 0)::BIGINT AS entries
FROM l"""

CLUSTER_SIZES_SQL = """WITH l AS (
  SELECT week, problem, TRY_CAST(trim(part) AS INTEGER) AS part,
    unnest(map_entries(clusters)) AS kv FROM cluster_export),
s AS (
  SELECT week, problem, part, (kv).key AS label, count(*)::BIGINT AS exports,
    sum(coalesce(len((kv).value), 0))::BIGINT AS entries
  FROM l GROUP BY week, problem, part, (kv).key)
SELECT *, CASE WHEN sum(entries) OVER (PARTITION BY week, problem, part) > 0
  THEN entries / sum(entries) OVER (PARTITION BY week, problem, part) END AS share FROM s"""

"""Mistakes by their cluster labels: what follows what, and how well exported labels hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hintlab.functions.timeutil import ratio, seconds_between
from hintlab.operators.clustering import LABEL_CTES, label_column
from hintlab.operators.keys import PART
from hintlab.sources.clusters import flatten_clusters

UNLABELLED = "unlabelled"
ANSWER = [*PART, "solution", "attempt"]


def mistake_transitions(submissions: DataFrame) -> DataFrame:
    """Per part: steps from one label to that of the student's next submission, or to ``end``.

    Submissions without a username are left out. ``median_seconds`` is the lower median of
    the time until the next submission.
    """
    label = F.coalesce(label_column(), F.lit(UNLABELLED)).alias("from_label")
    tries = submissions.where("username IS NOT NULL").select(*PART, "username", "ts", "submission_id", label)
    order = Window.partitionBy("username", *PART).orderBy("ts", "submission_id")
    steps = tries.select(
        *PART,
        "from_label",
        F.lead("from_label", 1, "end").over(order).alias("to_label"),
        seconds_between(F.col("ts"), F.lead("ts").over(order)).alias("seconds"),
    )
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").cast("long")
    counts = steps.groupBy(*PART, "from_label", "to_label").agg(F.count(F.lit(1)).alias("steps"), median.alias("median_seconds"))
    share = ratio("steps", F.sum("steps").over(Window.partitionBy(*PART, "from_label")))
    return counts.select(*PART, "from_label", "to_label", "steps", share.alias("share"), "median_seconds")


def cluster_label_audit(export: DataFrame, submissions: DataFrame) -> DataFrame:
    """How often exported labels and the labelling rules meet on the same answer.

    An answer is a part with the texts of solution and attempt, and counts once. Only
    answers that both tables have are compared.
    """
    exported = flatten_clusters(export).select(*ANSWER, F.col("label").alias("export_label")).distinct()
    rule = F.coalesce(label_column(), F.lit(UNLABELLED))
    ruled = submissions.groupBy(*ANSWER).agg(F.collect_set(rule).alias("rules"))  # a few labels at most
    answers = exported.join(ruled, ANSWER).groupBy("export_label", "rules").agg(F.count(F.lit(1)).alias("answers"))
    total = F.sum("answers").over(Window.partitionBy("export_label"))
    pairs = answers.withColumn("total", total).select("export_label", F.explode("rules").alias("rule_label"), "answers", "total")
    return pairs.groupBy("export_label", "rule_label").agg(
        F.sum("answers").alias("answers"),
        ratio(F.sum("answers"), F.max("total")).alias("share"),
        (F.col("export_label") == F.col("rule_label")).alias("agree"),
    )


# Reference SQL of the operators above, for the DuckDB cross-check.
MISTAKE_TRANSITIONS_SQL = f"""WITH {LABEL_CTES},
steps AS (
  SELECT week, problem, part, coalesce(label, 'unlabelled') AS from_label,
    coalesce(lead(coalesce(label, 'unlabelled')) OVER w, 'end') AS to_label,
    trunc(epoch(lead(ts) OVER w) - epoch(ts))::BIGINT AS seconds
  FROM labels WHERE username IS NOT NULL
  WINDOW w AS (PARTITION BY username, week, problem, part ORDER BY ts, submission_id))
SELECT week, problem, part, from_label, to_label, count(*)::BIGINT AS steps,
  count(*) / sum(count(*)) OVER (PARTITION BY week, problem, part, from_label) AS share,
  quantile_disc(seconds, 0.5)::BIGINT AS median_seconds
FROM steps GROUP BY week, problem, part, from_label, to_label"""

CLUSTER_LABEL_AUDIT_SQL = f"""WITH {LABEL_CTES},
rules AS (
  SELECT DISTINCT week, problem, part, solution, attempt, coalesce(label, 'unlabelled') AS rule_label FROM labels),
l AS (
  SELECT week, problem, TRY_CAST(trim(part) AS INTEGER) AS part, unnest(map_entries(clusters)) AS kv FROM cluster_export),
e AS (SELECT week, problem, part, (kv).key AS export_label, unnest((kv).value) AS e FROM l),
entries AS (
  SELECT DISTINCT week, problem, part, (e).solution AS solution, (e).attempt AS attempt, export_label FROM e),
both_ AS (SELECT * FROM entries JOIN rules USING (week, problem, part, solution, attempt)),
totals AS (
  SELECT export_label, count(DISTINCT (week, problem, part, solution, attempt)) AS total FROM both_ GROUP BY export_label)
SELECT export_label, rule_label, count(*)::BIGINT AS answers, count(*) / any_value(total) AS share,
  export_label = rule_label AS agree
FROM both_ JOIN totals USING (export_label) GROUP BY export_label, rule_label"""

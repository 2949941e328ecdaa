"""Answer clustering: which pieces of the solution an attempt got right.

Submissions arrive with both expressions already evaluated into node lists:
``path`` names a node of the binary expression tree (``R`` the root, ``.0`` the
left and ``.1`` the right operand), ``value`` is its double value.  Two values
*match* when they agree within a relative tolerance.  A solution node matches
when some attempt node has its value; only matched nodes without a matched
ancestor are kept, as the largest pieces the student got right.

Everything here is a per-row higher-order-function expression (``filter``,
``exists``, ``transform``) evaluated inside whole-stage code generation: no
shuffle, no Python.  Grouping into clusters is an aggregation by part and label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hintlab.functions.timeutil import ratio
from hintlab.operators.ranking import global_rank

TOLERANCE = 1e-9
ROOT = "R"
CORRECT_LABEL = "['R']"
SPECIAL_LABELS = ("Digits", "Wrong_Sign", "Fraction")
CLUSTER_KEY = ["week", "problem", "part", "label"]


def values_match(x: Column, y: Column, tol: float = TOLERANCE) -> Column:
    """Both non-NULL and ``|x - y| <= tol * max(1, |x|, |y|)``."""
    return (
        x.isNotNull()
        & y.isNotNull()
        & (F.abs(x - y) <= F.lit(tol) * F.greatest(F.lit(1.0), F.abs(x), F.abs(y)))
    )


def _root_value(nodes: Column) -> Column:
    roots = F.filter(nodes, lambda n: n["path"] == F.lit(ROOT))
    return F.try_element_at(roots, F.lit(1))["value"]


def kept_matches(tol: float = TOLERANCE) -> Column:
    """Matched solution nodes without a matched ancestor, sorted by path.

    Each item is ``(path, value, attempt_path)``: the solution node's path and
    value, and the smallest attempt path holding a matching value.
    """
    attempt = F.coalesce(F.col("attempt_nodes"), F.array().cast("array<struct<path:string,value:double,text:string>>"))
    candidates = F.transform(
        F.col("solution_nodes"),
        lambda s: F.struct(
            s["path"].alias("path"),
            s["value"].alias("value"),
            F.array_min(
                F.transform(
                    F.filter(attempt, lambda a: values_match(s["value"], a["value"], tol)),
                    lambda a: a["path"],
                )
            ).alias("attempt_path"),
        ),
    )
    matched = F.filter(candidates, lambda m: m["attempt_path"].isNotNull())
    kept = F.filter(
        matched,
        lambda m: ~F.exists(
            matched, lambda o: m["path"].startswith(F.concat(o["path"], F.lit(".")))
        ),
    )
    return F.array_sort(kept)


def match_subexpressions(submissions: DataFrame, tol: float = TOLERANCE) -> DataFrame:
    """Per submission, the largest solution pieces whose values the attempt contains."""
    return submissions.select("submission_id", kept_matches(tol).alias("matches"))


def _is_whole(v: Column, tol: float) -> Column:
    return F.abs(v - F.round(v)) <= F.lit(tol) * F.greatest(F.lit(1.0), F.abs(v))


def label_column(tol: float = TOLERANCE) -> Column:
    """The cluster label of a submission; the first rule that applies wins."""
    sol = _root_value(F.col("solution_nodes"))
    att = _root_value(F.col("attempt_nodes"))
    paths = F.transform(kept_matches(tol), lambda m: F.concat(F.lit("'"), m["path"], F.lit("'")))
    return (
        F.when(values_match(sol, att, tol), F.lit(CORRECT_LABEL))
        .when(((sol > 0) & (att < 0)) | ((sol < 0) & (att > 0)), F.lit("Wrong_Sign"))
        .when(F.col("attempt").rlike(r"^[0-9]+\z"), F.lit("Digits"))
        .when(_is_whole(sol, tol) & att.isNotNull() & ~_is_whole(att, tol), F.lit("Fraction"))
        .when(F.size(paths) > 0, F.concat(F.lit("["), F.array_join(paths, ", "), F.lit("]")))
    )


def label_attempts(submissions: DataFrame, tol: float = TOLERANCE) -> DataFrame:
    """Per submission: its part key and cluster label (NULL when unclustered)."""
    return submissions.select(
        "submission_id", "week", "problem", "part", label_column(tol).alias("label")
    )


def build_clusters(submissions: DataFrame, tol: float = TOLERANCE) -> DataFrame:
    """Labelled submissions grouped into clusters, with 1-based positions and sizes."""
    labelled = submissions.select(
        "week", "problem", "part", label_column(tol).alias("label"),
        "submission_id", "username", "solution", "attempt", "ts",
    ).where(F.col("label").isNotNull())
    ranked = global_rank(labelled, ["ts", "submission_id"], "pos", CLUSTER_KEY, "cluster_size")
    return ranked.withColumn("pos", F.col("pos").cast("int"))


def write_clusters(clusters: DataFrame, path: str) -> None:
    """Stores the cluster table as Parquet partitioned by week and problem."""
    (
        clusters.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("week", "problem")
        .parquet(path)
    )


def label_distribution(submissions: DataFrame, tol: float = TOLERANCE) -> DataFrame:
    """How the submissions of each part spread over labels (NULL included)."""
    counts = label_attempts(submissions, tol).groupBy("week", "problem", "part", "label").agg(
        F.count(F.lit(1)).alias("submissions")
    )
    part_total = F.sum("submissions").over(Window.partitionBy("week", "problem", "part"))
    return counts.withColumn("share", ratio(F.col("submissions"), part_total))


def student_label_profile(submissions: DataFrame, tol: float = TOLERANCE) -> DataFrame:
    """Per username: how often their submissions land in each kind of cluster."""
    label = F.col("label")
    labelled = submissions.select("username", label_column(tol).alias("label"))
    return labelled.groupBy("username").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_if(label == CORRECT_LABEL).alias("correct"),
        F.count_if(label.isNotNull() & (label != CORRECT_LABEL) & ~label.isin(*SPECIAL_LABELS)).alias(
            "partial"
        ),
        F.count_if(label == "Digits").alias("digits"),
        F.count_if(label == "Wrong_Sign").alias("wrong_sign"),
        F.count_if(label == "Fraction").alias("fraction"),
        F.count_if(label.isNull()).alias("unlabelled"),
    )


# Reference SQL of the operators above, for the DuckDB cross-check.
_MATCH_CTES = """s AS (
  SELECT submission_id, week, problem, part, username, attempt,
    unnest(solution_nodes) AS n FROM submissions),
m AS (
  SELECT s.submission_id, (s.n).path AS path, (s.n).value AS value,
    (SELECT min(a.path) FROM (SELECT unnest(coalesce(x.attempt_nodes, [])) AS a FROM submissions x
       WHERE x.submission_id = s.submission_id) q(a)
     WHERE (s.n).value IS NOT NULL AND (a).value IS NOT NULL
       AND abs((s.n).value - (a).value)
           <= 1e-9 * greatest(1.0, abs((s.n).value), abs((a).value))) AS attempt_path
  FROM s),
mm AS (SELECT * FROM m WHERE attempt_path IS NOT NULL),
kept AS (
  SELECT * FROM mm WHERE NOT EXISTS (
    SELECT 1 FROM mm o WHERE o.submission_id = mm.submission_id
      AND starts_with(mm.path, o.path || '.')))"""

MATCH_SUBEXPRESSIONS_SQL = f"""WITH {_MATCH_CTES},
agg AS (
  SELECT submission_id,
    list({{'path': path, 'value': value, 'attempt_path': attempt_path}} ORDER BY path COLLATE "binary")
      AS matches
  FROM kept GROUP BY submission_id)
SELECT x.submission_id, coalesce(agg.matches, []) AS matches
FROM submissions x LEFT JOIN agg ON x.submission_id = agg.submission_id"""

LABEL_CTES = f"""{_MATCH_CTES},
paths AS (
  SELECT submission_id, '[' || string_agg('''' || path || '''', ', ' ORDER BY path COLLATE "binary") || ']'
    AS printed
  FROM kept GROUP BY submission_id),
roots AS (
  SELECT x.*,
    list_filter(x.solution_nodes, lambda n: n.path = 'R')[1].value AS sv,
    list_filter(coalesce(x.attempt_nodes, []), lambda n: n.path = 'R')[1].value AS av
  FROM submissions x),
labels AS (
  SELECT r.*, CASE
    WHEN sv IS NOT NULL AND av IS NOT NULL
         AND abs(sv - av) <= 1e-9 * greatest(1.0, abs(sv), abs(av)) THEN '[''R'']'
    WHEN (sv > 0 AND av < 0) OR (sv < 0 AND av > 0) THEN 'Wrong_Sign'
    WHEN regexp_full_match(attempt, '[0-9]+') THEN 'Digits'
    WHEN abs(sv - round(sv)) <= 1e-9 * greatest(1.0, abs(sv)) AND av IS NOT NULL
         AND NOT abs(av - round(av)) <= 1e-9 * greatest(1.0, abs(av)) THEN 'Fraction'
    ELSE p.printed END AS label
  FROM roots r LEFT JOIN paths p ON r.submission_id = p.submission_id)"""

LABEL_ATTEMPTS_SQL = f"""WITH {LABEL_CTES}
SELECT submission_id, week, problem, part, label FROM labels"""

BUILD_CLUSTERS_SQL = f"""WITH {LABEL_CTES}
SELECT week, problem, part, label, submission_id, username, solution, attempt, ts,
  row_number() OVER (PARTITION BY week, problem, part, label ORDER BY ts, submission_id)::INTEGER AS pos,
  count(*) OVER (PARTITION BY week, problem, part, label)::BIGINT AS cluster_size
FROM labels WHERE label IS NOT NULL"""

LABEL_DISTRIBUTION_SQL = f"""WITH {LABEL_CTES}
SELECT week, problem, part, label, count(*)::BIGINT AS submissions,
  count(*) / sum(count(*)) OVER (PARTITION BY week, problem, part) AS share
FROM labels GROUP BY week, problem, part, label"""

STUDENT_LABEL_PROFILE_SQL = f"""WITH {LABEL_CTES}
SELECT username, count(*)::BIGINT AS submissions,
  count(*) FILTER (WHERE label = '[''R'']')::BIGINT AS correct,
  count(*) FILTER (WHERE label IS NOT NULL AND label <> '[''R'']'
    AND label NOT IN ('Digits', 'Wrong_Sign', 'Fraction'))::BIGINT AS partial,
  count(*) FILTER (WHERE label = 'Digits')::BIGINT AS digits,
  count(*) FILTER (WHERE label = 'Wrong_Sign')::BIGINT AS wrong_sign,
  count(*) FILTER (WHERE label = 'Fraction')::BIGINT AS fraction,
  count(*) FILTER (WHERE label IS NULL)::BIGINT AS unlabelled
FROM labels GROUP BY username"""

"""Shared SQL fragments of the reference queries (ANSI SQL as DuckDB runs it).

The reference queries restate each operator in plain SQL over the raw tables,
registered as views under their own names.  The test suite runs them in an
in-process DuckDB and compares their rows with the Spark results.
"""

NUMBER_REGEX = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"  # matched in full

# Distinct attempt-log records with the four event flags.
FLAGGED_RECORDS = f"""
recs AS (SELECT DISTINCT * FROM attempt_log),
scored AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(score), '{NUMBER_REGEX}')
         THEN TRY_CAST(trim(score) AS DOUBLE) END AS score_num
  FROM recs),
flagged AS (
  SELECT *,
    coalesce(answer = 'Hint', false) AS is_hint,
    coalesce(answer <> 'Hint', false) AS is_submission,
    coalesce(score_num <> 0, false) AS is_correct,
    coalesce(score_num = 0, false) AS is_wrong
  FROM scored)"""

EPISODE_COLS = "week, problem, part, student_id, username"

EPISODE_JOIN = """a.week = b.week AND a.problem = b.problem AND a.part = b.part
  AND a.student_id = b.student_id AND a.username IS NOT DISTINCT FROM b.username"""

# One row per kept episode of the attempts analysis: key, cohort, attempts.
ATTEMPTS_PER_EPISODE = f"""{FLAGGED_RECORDS},
anchors AS (
  SELECT {EPISODE_COLS},
    CASE WHEN bool_or(is_hint) THEN 'hint' ELSE 'no_hint' END AS cohort,
    CASE WHEN bool_or(is_hint)
         THEN first(ts ORDER BY seq, event_id) FILTER (WHERE is_hint)
         ELSE first(ts ORDER BY seq, event_id) FILTER (WHERE is_wrong) END AS start_ts,
    first(ts ORDER BY seq, event_id) FILTER (WHERE is_correct) AS end_ts
  FROM flagged GROUP BY {EPISODE_COLS}),
counted AS (
  SELECT a.event_id, b.week, b.problem, b.part, b.student_id, b.username, b.cohort, a.ts
  FROM flagged a JOIN anchors b ON {EPISODE_JOIN}
  WHERE a.ts BETWEEN b.start_ts AND b.end_ts
    AND (b.cohort = 'no_hint' OR a.is_submission)),
attempts AS (
  SELECT {EPISODE_COLS}, cohort, count(*)::BIGINT AS attempts
  FROM counted GROUP BY {EPISODE_COLS}, cohort)"""


def solved_timelines_sql(anchor: str = "latest", rebase: bool = True) -> str:
    """CTEs ending in ``solved``: timeline key, cohort, start/end rows and ``d``."""
    direction = "DESC" if anchor == "latest" else "ASC"
    order = f"rts {direction}, part {direction}, seq {direction}, event_id {direction}"
    rts = (
        "TIMESTAMP '2016-11-01 00:00:00' + (a.ts - b.first_ts)" if rebase else "a.ts"
    )
    return f"""{FLAGGED_RECORDS},
timed AS (SELECT * FROM flagged WHERE ts IS NOT NULL),
firsts AS (
  SELECT {EPISODE_COLS}, first(ts ORDER BY seq, event_id) AS first_ts
  FROM timed GROUP BY {EPISODE_COLS}),
rebased AS (
  SELECT a.*, {rts} AS rts
  FROM timed a JOIN firsts b ON {EPISODE_JOIN}),
tl AS (
  SELECT week, problem, student_id, username,
    bool_or(is_hint) AS hinted,
    first(struct_pack(rts, score, attempt, answer) ORDER BY {order}) FILTER (WHERE is_hint) AS h,
    first(struct_pack(rts, score, attempt, answer) ORDER BY {order}) FILTER (WHERE is_wrong) AS w,
    first(struct_pack(rts, score, attempt, answer) ORDER BY {order}) FILTER (WHERE is_correct) AS c
  FROM rebased GROUP BY week, problem, student_id, username),
solved AS (
  SELECT week, problem, student_id, username,
    CASE WHEN hinted THEN 'hint' ELSE 'no_hint' END AS cohort,
    CASE WHEN hinted THEN h ELSE w END AS s, c AS e,
    (epoch((c).rts) - epoch((CASE WHEN hinted THEN h ELSE w END).rts))::BIGINT AS d
  FROM tl
  WHERE (CASE WHEN hinted THEN h ELSE w END) IS NOT NULL AND c IS NOT NULL)"""


def duration_report_sql(anchor: str = "latest", rebase: bool = True, by: str = "") -> str:
    """The time-to-solve report over ``solved``, grouped by ``by`` and cohort."""
    keys = f"{by}, cohort" if by else "cohort"
    buckets = [("0_300", 0, 300), ("301_600", 301, 600), ("601_1200", 601, 1200),
               ("1201_1800", 1201, 1800), ("1801_3599", 1801, 3599)]
    counts = ",\n  ".join(
        f"count(*) FILTER (WHERE d BETWEEN {lo} AND {hi})::BIGINT AS n_{n}" for n, lo, hi in buckets
    )
    shares = ",\n  ".join(
        f"count(*) FILTER (WHERE d BETWEEN {lo} AND {hi}) / count(*) AS share_{n}"
        for n, lo, hi in buckets
    )
    return f"""WITH {solved_timelines_sql(anchor, rebase)}
SELECT {keys},
  count(*)::BIGINT AS timelines,
  {counts},
  count(*) FILTER (WHERE d BETWEEN 0 AND 3599)::BIGINT AS n_in_range,
  count(*) FILTER (WHERE d < 0)::BIGINT AS n_negative,
  {shares},
  count(*) FILTER (WHERE d BETWEEN 0 AND 3599) / count(*) AS share_in_range,
  avg(d) FILTER (WHERE d BETWEEN 0 AND 3599) AS mean_seconds
FROM solved GROUP BY {keys}"""

"""Time to solve: rebased clocks, timeline anchors and the solved-timeline table.

Each episode's clock is shifted so its first listed event (lowest ``seq``,
ties by ``event_id``) falls on a common origin; a student's parts of one
problem are then pooled into a *timeline*.  A timeline with a hint is in
cohort ``hint`` and starts at a hint; otherwise it starts at a wrong try.  It
ends at a correct answer.  By default both anchors are the *latest* such
events (greatest rebased time, then part, then seq), as the original reports
chose them; ``anchor="earliest"`` takes the least ones.  The end anchor is
chosen without regard to the start, so a duration may be negative.

Plan shape: no per-record join is needed.  A shift is constant within an
episode, so an episode's latest (or earliest) candidate of each kind on the
raw clock is also its latest on the rebased clock.  The analysis is therefore
two aggregations: per episode (map-side partial, replays harmless), then per
timeline over the already reduced episode rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hintlab.functions.predicates import is_correct, is_hint, is_wrong, log_position
from hintlab.functions.timeutil import seconds_between
from hintlab.operators.keys import EPISODE, TIMELINE, key_struct, unpack
from hintlab.operators.ranking import global_rank
from hintlab.operators.sql_common import (
    EPISODE_COLS,
    EPISODE_JOIN,
    FLAGGED_RECORDS,
    solved_timelines_sql,
)
from hintlab.sources.attempt_log import distinct_records

ORIGIN = "2016-11-01 00:00:00"
KINDS = (("hint", is_hint), ("wrong", is_wrong), ("correct", is_correct))
EVENT_FIELDS = ("score", "attempt", "answer")


def _origin(origin: str) -> Column:
    return F.lit(origin).cast("timestamp_ntz")


def shift(ts: Column, first_ts: Column, origin: str) -> Column:
    """``origin + (ts - first_ts)``, exact to the microsecond."""
    return F.timestamp_add(
        "MICROSECOND", F.timestamp_diff("MICROSECOND", first_ts, ts), _origin(origin)
    )


def rebase_timestamps(log: DataFrame, origin: str = ORIGIN) -> DataFrame:
    """Per record: ``ts`` and ``rebased_ts``, the episode's clock moved to ``origin``."""
    recs = (
        distinct_records(log, [*EPISODE, "event_id", "seq", "ts"])
        .where(F.col("ts").isNotNull())
        .withColumn("episode", key_struct(EPISODE))
    )
    first = recs.groupBy("episode").agg(F.min_by("ts", log_position()).alias("first_ts"))
    return recs.join(first, "episode").select(
        "event_id", "ts", shift(F.col("ts"), F.col("first_ts"), origin).alias("rebased_ts"),
        "episode", "seq",
    )


def _episode_candidates(log: DataFrame, modes: tuple[str, ...]) -> DataFrame:
    """Per episode: hinted flag, first listed ts and the extreme event of each kind."""
    recs = log.where(F.col("ts").isNotNull())
    aggs = [
        F.bool_or(is_hint()).alias("hinted"),
        F.min_by("ts", log_position()).alias("first_ts"),
    ]
    event = F.struct("ts", "seq", "event_id", *EVENT_FIELDS)
    for mode in modes:
        pick = F.max if mode == "latest" else F.min
        for kind, predicate in KINDS:
            aggs.append(pick(F.when(predicate(), event)).alias(f"{mode}_{kind}"))
    return recs.groupBy(*EPISODE).agg(*aggs)


def _rebased_event(name: str, rebase: bool, origin: str) -> Column:
    e = F.col(name)
    ts = shift(e["ts"], F.col("first_ts"), origin) if rebase else e["ts"]
    return F.when(
        e.isNotNull(),
        F.struct(
            ts.alias("ts"),
            F.col("part").alias("part"),
            e["seq"].alias("seq"),
            e["event_id"].alias("event_id"),
            *[e[f].alias(f) for f in EVENT_FIELDS],
        ),
    )


def timeline_events(
    log: DataFrame,
    modes: tuple[str, ...] = ("latest",),
    rebase: bool = True,
    origin: str = ORIGIN,
) -> DataFrame:
    """Per timeline: cohort and, per mode and kind, the chosen event as a struct.

    Event structs hold ``ts`` (rebased unless ``rebase=False``), ``part``,
    ``seq``, ``event_id``, ``score``, ``attempt`` and ``answer``; struct order
    is exactly the tie-breaking order of the anchors.
    """
    episodes = _episode_candidates(log, modes)
    aggs = [F.bool_or("hinted").alias("hinted")]
    for mode in modes:
        pick = F.max if mode == "latest" else F.min
        for kind, _ in KINDS:
            name = f"{mode}_{kind}"
            aggs.append(pick(_rebased_event(name, rebase, origin)).alias(name))
    timelines = episodes.groupBy(*TIMELINE).agg(*aggs)
    return timelines.withColumn(
        "cohort", F.when(F.col("hinted"), F.lit("hint")).otherwise(F.lit("no_hint"))
    ).drop("hinted")


def solved_timelines(
    log: DataFrame, anchor: str = "latest", rebase: bool = True, origin: str = ORIGIN
) -> DataFrame:
    """Timelines with both anchors: key, cohort, ``start`` and ``end`` events, ``length_s``."""
    if anchor not in ("latest", "earliest"):
        raise ValueError("anchor must be 'latest' or 'earliest'")
    t = timeline_events(log, (anchor,), rebase, origin)
    start = F.when(F.col("cohort") == "hint", F.col(f"{anchor}_hint")).otherwise(
        F.col(f"{anchor}_wrong")
    )
    solved = t.select(*TIMELINE, "cohort", start.alias("start"), F.col(f"{anchor}_correct").alias("end"))
    solved = solved.where(F.col("start").isNotNull() & F.col("end").isNotNull())
    return solved.withColumn("length_s", seconds_between(F.col("start.ts"), F.col("end.ts")))


def timeline_times(
    log: DataFrame, modes: tuple[str, ...] = ("latest",), rebase: bool = True, origin: str = ORIGIN
) -> DataFrame:
    """Per timeline: cohort and, per mode, the times of its start and end anchors.

    As ``timeline_events``, but without the events' texts, so that only times are
    read, shuffled and compared.
    """
    picks = {f"{mode}_{kind}": (F.max if mode == "latest" else F.min, test) for mode in modes for kind, test in KINDS}
    episodes = log.where(F.col("ts").isNotNull()).groupBy(*EPISODE).agg(
        F.bool_or(is_hint()).alias("hinted"),
        F.min_by("ts", log_position()).alias("first_ts"),
        *(pick(F.when(test(), F.col("ts"))).alias(name) for name, (pick, test) in picks.items()),
    )
    moved = {name: shift(F.col(name), F.col("first_ts"), origin) if rebase else F.col(name) for name in picks}
    timelines = episodes.groupBy(*TIMELINE).agg(
        F.bool_or("hinted").alias("hinted"), *(pick(moved[name]).alias(name) for name, (pick, _) in picks.items())
    )
    hinted = F.coalesce("hinted", F.lit(False))
    times = []
    for mode in modes:
        start = F.when(hinted, F.col(f"{mode}_hint")).otherwise(F.col(f"{mode}_wrong"))
        times += [start.alias(f"{mode}_start_ts"), F.col(f"{mode}_correct").alias(f"{mode}_correct_ts")]
    return timelines.select(*TIMELINE, F.when(hinted, "hint").otherwise("no_hint").alias("cohort"), *times)


def solved_durations(
    log: DataFrame, anchor: str = "latest", rebase: bool = True, origin: str = ORIGIN
) -> DataFrame:
    """Key, cohort and ``length_s`` of the timelines that have both anchors."""
    if anchor not in ("latest", "earliest"):
        raise ValueError("anchor must be 'latest' or 'earliest'")
    times = timeline_times(log, (anchor,), rebase, origin)
    length = seconds_between(f"{anchor}_start_ts", f"{anchor}_correct_ts").alias("length_s")
    return times.select(*TIMELINE, "cohort", length).where(F.col("length_s").isNotNull())


def timeline_anchors(log: DataFrame, origin: str = ORIGIN) -> DataFrame:
    """Per timeline: rebased times of the latest and earliest start and correct events."""
    return timeline_times(log, ("latest", "earliest"), True, origin)


def student_timeline(log: DataFrame, origin: str = ORIGIN) -> DataFrame:
    """Each timeline's records, newest first on the rebased clock, numbered from 1."""
    rebased = rebase_timestamps(log, origin).select("event_id", *unpack("episode", EPISODE), "rebased_ts", "seq")
    ranked = global_rank(rebased, ["rebased_ts", "part", "seq", "event_id"], "oldest_first", TIMELINE, "records")
    position = (F.col("records") - F.col("oldest_first") + 1).alias("position")
    return ranked.select("event_id", *TIMELINE, "part", "rebased_ts", position)


# Reference SQL of the operators above, for the DuckDB cross-check.
REBASE_TIMESTAMPS_SQL = f"""WITH {solved_timelines_sql()}
SELECT event_id, ts, rts AS rebased_ts FROM rebased"""

TIMELINE_ANCHORS_SQL = f"""WITH {FLAGGED_RECORDS},
timed AS (SELECT * FROM flagged WHERE ts IS NOT NULL),
firsts AS (
  SELECT {EPISODE_COLS}, first(ts ORDER BY seq, event_id) AS first_ts
  FROM timed GROUP BY {EPISODE_COLS}),
rebased AS (
  SELECT a.*, TIMESTAMP '2016-11-01 00:00:00' + (a.ts - b.first_ts) AS rts
  FROM timed a JOIN firsts b ON {EPISODE_JOIN})
SELECT week, problem, student_id, username,
  CASE WHEN bool_or(is_hint) THEN 'hint' ELSE 'no_hint' END AS cohort,
  CASE WHEN bool_or(is_hint)
    THEN first(rts ORDER BY rts DESC, part DESC, seq DESC, event_id DESC) FILTER (WHERE is_hint)
    ELSE first(rts ORDER BY rts DESC, part DESC, seq DESC, event_id DESC) FILTER (WHERE is_wrong)
  END AS latest_start_ts,
  first(rts ORDER BY rts DESC, part DESC, seq DESC, event_id DESC) FILTER (WHERE is_correct)
    AS latest_correct_ts,
  CASE WHEN bool_or(is_hint)
    THEN first(rts ORDER BY rts, part, seq, event_id) FILTER (WHERE is_hint)
    ELSE first(rts ORDER BY rts, part, seq, event_id) FILTER (WHERE is_wrong)
  END AS earliest_start_ts,
  first(rts ORDER BY rts, part, seq, event_id) FILTER (WHERE is_correct) AS earliest_correct_ts
FROM rebased GROUP BY week, problem, student_id, username"""

STUDENT_TIMELINE_SQL = f"""WITH {solved_timelines_sql()}
SELECT event_id, week, problem, student_id, username, part, rts AS rebased_ts,
  row_number() OVER (PARTITION BY week, problem, student_id, username
    ORDER BY rts DESC, part DESC, seq DESC, event_id DESC)::BIGINT AS position
FROM rebased"""

"""Hand-made cases: ranks over many partitions, time zones, late records, sessions, exports."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hintlab.functions import timeutil
from hintlab.functions.predicates import log_position
from hintlab.operators import quality
from hintlab.operators.ranking import global_rank
from hintlab.operators.solve_times import write_results_json
from hintlab.plans import solve_times as solve_time_jobs
from hintlab.schema import ATTEMPT_LOG
from hintlab.sources.tables import read_table
from hintlab.streaming import ingest, live
from hintlab.streaming.sources import read_log_stream
from tests.oracle import assert_same_rows

DAY = datetime(2016, 10, 3)


@pytest.mark.parametrize("merge", ["true", "false"])
def test_ranks_lose_no_row(spark, merge):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, merge)
    try:
        rows = spark.range(150_000, numPartitions=12).select(
            (F.col("id") * 7919 % 150_000).alias("x"), F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("g")
        )
        ranked = global_rank(rows, ["x"])
        assert ranked.where("rank = x + 1").count() == 150_000
        grouped = global_rank(rows, ["x"], "r", ["g"], "n").groupBy("g").agg(
            F.count_distinct("r"), F.min("r"), F.max("r"), F.min("n"), F.max("n")
        )
        assert {tuple(r)[1:] for r in grouped.collect()} == {(50_000, 1, 50_000, 50_000, 50_000)}
    finally:
        spark.conf.unset(key)


def test_inversions_across_stretches(spark, small_dir, odd_dir, monkeypatch):
    monkeypatch.setattr(quality, "STRETCH", 2)
    for folder in (small_dir, odd_dir):
        log = read_table(spark, folder, "attempt_log")
        assert_same_rows(quality.out_of_order_episodes(log), quality.OUT_OF_ORDER_EPISODES_SQL, folder)


def test_times_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")  # skips this hour
    try:
        texts = ["2016-10-16 00:30:00", "2016-10-16 00:30:00\n", "2016-13-01 00:00:00", None]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        ts = timeutil.parse_timestamp("t")
        got = df.select(timeutil.format_timestamp(ts), timeutil.format_timestamp(timeutil.add_seconds(ts, F.lit(-60)))).collect()
        assert [tuple(r) for r in got] == [("2016-10-16 00:30:00", "2016-10-16 00:29:00"), *[(None, None)] * 3]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_durations_round_trip(spark):
    df = spark.createDataFrame([(s,) for s in (0, 59, 3600, -10, 172_805, -86_400)], "s long")
    assert df.where(timeutil.parse_duration(timeutil.format_duration("s")) == F.col("s")).count() == 6
    assert df.where(timeutil.parse_duration(F.lit("0:05:00\n")).isNull()).count() == 6


def test_log_order_holds_for_every_seq(spark):
    top = 2**63 - 1
    rows = [(-top - 1, 0), (-1, top), (0, 0), (0, top), (top, 0), (top, top)]
    df = spark.createDataFrame(rows, "seq long, event_id long").withColumn("at", log_position())
    assert [(r.seq, r.event_id) for r in df.orderBy("at").collect()] == rows


def event(event_id, ts, received=None, **more):
    base = dict(week=1, problem=1, part=1, student_id="1", username="a", seq=event_id, attempt="1", score="0", answer="2")
    return base | {"event_id": event_id, "ts": ts, "received_at": received or ts} | more


def log_frame(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in ATTEMPT_LOG) for r in rows], ATTEMPT_LOG)


def test_late_records_count_however_files_arrive(spark, tmp_path):
    def at(hour, minute):
        return DAY + timedelta(hours=hour, minutes=minute)

    rows = [
        event(1, at(10, 5)), event(2, at(12, 50)), event(3, at(10, 10), at(12, 55)), event(4, at(10, 20), at(13, 1)),
        event(5, at(13, 5)), event(6, at(20, 0)), event(7, at(23, 0)),
    ]
    for row in rows:
        log_frame(spark, [row]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
    stream = read_log_stream(spark, f"{tmp_path}/log", max_files_per_trigger=1)
    live.hourly_submissions_watermarked(stream, f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
    closed = spark.read.parquet(f"{tmp_path}/out")
    assert dict(closed.dtypes)["window_start"] == "timestamp_ntz"
    assert {(r.window_start.hour, r.records) for r in closed.collect()} >= {(10, 2), (12, 1), (13, 1)}
    final = live.final_hourly_counts(spark, f"{tmp_path}/out", log_frame(spark, rows))
    assert sorted((r.window_start.hour, r.records) for r in final.collect()) == [(10, 2), (12, 1), (13, 1), (20, 1), (23, 1)]


def test_live_report_counts_only_changed_episodes_anew(spark, tmp_path):
    def at(second):
        return DAY + timedelta(seconds=second)

    other = {"student_id": "2", "username": None}
    first = [event(1, at(0)), event(2, at(10)), event(3, at(20), score="1"), event(11, at(0), **other), event(12, at(9), score="1", **other)]
    # A replay, and records that were logged before the first ones.
    late = [[first[0], event(4, at(15), seq=0)], [event(5, at(-5), seq=0, score="1", **other)]]
    reports = []
    for rows in (first, *late):  # each run goes on from the checkpoint
        log_frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        stream = read_log_stream(spark, f"{tmp_path}/log")
        live.live_attempts_report(stream, f"{tmp_path}/table", f"{tmp_path}/state").awaitTermination()
        reports.append([tuple(r) for r in live.read_live_attempts_report(spark, f"{tmp_path}/table").collect()])
    assert reports == [[("no_hint", 2, 5, 2.5)], [("no_hint", 2, 4, 2.0)], [("no_hint", 1, 2, 2.0)]]
    counted = spark.read.parquet(f"{tmp_path}/table/attempts").orderBy("batch_id", "student_id").collect()
    assert [(r.batch_id, r.student_id, r.attempts) for r in counted] == [(0, "1", 3), (0, "2", 2), (1, "1", 2), (2, "2", None)]


def test_exported_lines_have_every_key(spark, tmp_path):
    write_results_json(spark.createDataFrame([("1", None)], "id string, username string"), f"{tmp_path}/x")
    lines = [line for f in Path(f"{tmp_path}/x").glob("part-*") for line in f.read_text().splitlines()]
    assert [json.loads(line) for line in lines] == [{"id": "1", "username": None}]


def test_views_hold_what_the_report_counts(spark, small_dir):
    views = {r.view: r for r in solve_time_jobs.register_views(spark, small_dir).collect()}
    report = {r.cohort: r for r in solve_time_jobs.time_to_solve_report(spark, small_dir).collect()}
    for view, cohort in (("hint", "hint"), ("without_hint", "no_hint")):
        assert (views[view].n_rows, views[view].in_range) == (report[cohort].timelines, report[cohort].n_in_range)
    assert spark.sql("SELECT id, username, timestamp, attempt, score, answer FROM student").count() == views["student"].n_rows
    assert views["student"].in_range is None
    spark.sql("SELECT id, username, hint_timestamp, hint_content, wrong_attempt, answer, first_correct_timestamp, length FROM hint")
    spark.sql("SELECT id, username, first_wrong_timestamp, wrong_attempt, answer, first_correct_timestamp, length FROM without_hint")


def test_days_merge_once_in_any_number_of_runs(spark, tmp_path):
    rows = [event(k, DAY + timedelta(days=k // 2), part=k % 3, score=str(k % 2), seq=k) for k in range(12)]
    log = log_frame(spark, rows + rows[:3])
    table, done = f"{tmp_path}/table", f"{tmp_path}/done"

    def merged():
        return sorted(map(tuple, ingest.read_episode_table(spark, table).collect()))

    def expected(of):
        return sorted(map(tuple, live.episode_status(of.distinct()).collect()))

    ingest.daily_episode_merge(log, table, done, through="2016-10-04")
    assert merged() == expected(log.where("event_id < 4"))
    ingest.merge_day(log, "2016-10-03", table, done)
    assert merged() == expected(log.where("event_id < 4"))
    ingest.merge_day(log, "2016-10-05", table, done)
    ingest.daily_episode_merge(log, table, done)
    assert merged() == expected(log)
    # A record that arrived on a day already merged.
    grown = log.union(log_frame(spark, [event(99, DAY + timedelta(days=1), part=1)]))
    ingest.merge_day(grown, "2016-10-04", table, done)
    assert merged() == expected(grown)

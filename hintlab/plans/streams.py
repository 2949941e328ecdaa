"""Jobs that run the streaming and incremental pipelines over a whole table.

Each job runs its pipeline to completion (``availableNow``) in a fresh folder
below the shared checkpoint root and returns the table the pipeline left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hintlab.schema import ATTEMPT_LOG_COLUMNS
from hintlab.session import new_run_dir
from hintlab.sources.tables import read_table, table_path
from hintlab.streaming import hint_response, ingest, live
from hintlab.streaming.sources import read_dump_stream, read_log_stream


def _log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log_stream(spark, table_path(data_dir, "attempt_log"))


def dedupe_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "dedupe_event_stream")
    live.dedupe_event_stream(_log_stream(spark, data_dir), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/out").select(*ATTEMPT_LOG_COLUMNS)


def live_episode_state(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "live_episode_state")
    live.live_episode_state(_log_stream(spark, data_dir), f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return live.read_episode_state(spark, f"{run}/table")


def live_stuck_students(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "live_stuck_students")
    live.live_stuck_students(_log_stream(spark, data_dir), f"{run}/alerts", f"{run}/checkpoint").awaitTermination()
    return live.read_stuck_students(spark, f"{run}/alerts")


def hourly_submissions_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "hourly_submissions_watermarked")
    live.hourly_submissions_watermarked(
        _log_stream(spark, data_dir), f"{run}/out", f"{run}/checkpoint"
    ).awaitTermination()
    return live.final_hourly_counts(spark, f"{run}/out", read_table(spark, data_dir, "attempt_log"))


def live_attempts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "live_attempts_report")
    live.live_attempts_report(_log_stream(spark, data_dir), f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return live.read_live_attempts_report(spark, f"{run}/table")


def live_hint_response(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "live_hint_response")
    hint_response.live_hint_response(_log_stream(spark, data_dir), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return hint_response.final_hint_responses(spark, f"{run}/out", read_table(spark, data_dir, "attempt_log"))


def incremental_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "incremental_dump_ingest")
    stream = read_dump_stream(spark, table_path(data_dir, "attempt_dump"))
    ingest.incremental_dump_ingest(
        stream, f"{run}/log", f"{run}/quarantine", f"{run}/checkpoint"
    ).awaitTermination()
    return ingest.read_ingested(spark, f"{run}/log")


def daily_episode_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "daily_episode_merge")
    ingest.daily_episode_merge(read_table(spark, data_dir, "attempt_log"), f"{run}/table", f"{run}/done")
    return ingest.read_episode_table(spark, f"{run}/table")


def load_attempt_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the raw log with its declared schema, drops replays, stores it by week."""
    from hintlab.sources.attempt_log import load_attempt_log as load

    run = new_run_dir(spark, "load_attempt_log")
    return load(spark, table_path(data_dir, "attempt_log"), f"{run}/attempt_log")


def solve_times_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the ``hint`` and ``without_hint`` JSON Lines files; returns the exported rows."""
    from hintlab.operators import solve_times

    run = new_run_dir(spark, "solve_times_export")
    table = solve_times.solve_times_table(read_table(spark, data_dir, "attempt_log"))
    solve_times.export_solve_times(table, f"{run}/hint", f"{run}/without_hint")
    return table

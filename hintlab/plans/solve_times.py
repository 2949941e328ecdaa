"""Jobs of the time-to-solve analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hintlab.functions.timeutil import parse_duration
from hintlab.operators import solve_times, timeline
from hintlab.sources.attempt_log import distinct_records
from hintlab.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "attempt_log")


def time_to_solve_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return solve_times.time_to_solve_report(_log(spark, data_dir))


def time_to_solve_report_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    return solve_times.time_to_solve_report(_log(spark, data_dir), anchor="earliest")


def time_to_solve_report_wallclock(spark: SparkSession, data_dir: str) -> DataFrame:
    return solve_times.time_to_solve_report(_log(spark, data_dir), rebase=False)


def time_to_solve_report_by_problem(spark: SparkSession, data_dir: str) -> DataFrame:
    return solve_times.time_to_solve_report(_log(spark, data_dir), by=["week", "problem"])


def hinted_solve_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return solve_times.hinted_solve_times(_log(spark, data_dir))


def unhinted_solve_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return solve_times.unhinted_solve_times(_log(spark, data_dir))


def size_matched_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return solve_times.size_matched_mean(_log(spark, data_dir))


def preview_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return solve_times.preview_results(_log(spark, data_dir))


def rebase_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.rebase_timestamps(_log(spark, data_dir)).select("event_id", "ts", "rebased_ts")


def timeline_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.timeline_anchors(_log(spark, data_dir))


def student_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.student_timeline(_log(spark, data_dir))


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opens ``student``, ``hint`` and ``without_hint`` to SQL and reports what they hold.

    ``student`` is the log without replays; the other two are the solve-time tables.
    """
    log = _log(spark, data_dir)
    end = {"student_id": "id", "correct_ts": "first_correct_timestamp", "length_text": "length"}
    views = {
        "student": distinct_records(log).withColumnsRenamed({"student_id": "id", "ts": "timestamp"}),
        "hint": solve_times.hinted_solve_times(log).withColumnsRenamed(end | {"hint_ts": "hint_timestamp"}),
        "without_hint": solve_times.unhinted_solve_times(log).withColumnsRenamed(
            end | {"wrong_ts": "first_wrong_timestamp"}
        ),
    }
    rows = []
    for name, view in views.items():
        view.createOrReplaceTempView(name)
        length = F.lit(None).cast("long") if name == "student" else F.count_if(parse_duration("length").between(0, 3599))
        rows.append(spark.table(name).agg(F.count("*").alias("n_rows"), length.alias("in_range")).select(F.lit(name).alias("view"), "*"))
    return rows[0].union(rows[1]).union(rows[2])

"""Jobs of the activity, exploration and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hintlab.operators import activity, explore, quality
from hintlab.sources import text
from hintlab.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "attempt_log")


def weekly_hint_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.weekly_hint_usage(_log(spark, data_dir))


def part_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.part_difficulty(_log(spark, data_dir))


def student_week_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.student_week_progress(_log(spark, data_dir))


def give_up_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.give_up_rate(_log(spark, data_dir))


def top_wrong_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.top_wrong_answers(_log(spark, data_dir))


def hint_to_next_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.hint_to_next_correct(_log(spark, data_dir))


def study_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.study_sessions(_log(spark, data_dir))


def daily_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_active_students(_log(spark, data_dir))


def hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.hourly_load(_log(spark, data_dir))


def wrong_after_right(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.wrong_after_right(_log(spark, data_dir))


def heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.heavy_accounts(_log(spark, data_dir))


def hint_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.hint_catalog(_log(spark, data_dir))


def repeated_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.repeated_attempts(_log(spark, data_dir))


def select_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.select_scope(_log(spark, data_dir))


def lookup_part(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.lookup_part(_log(spark, data_dir))


def first_record_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.first_record_per_student(_log(spark, data_dir))


def limit_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.limit_units(_log(spark, data_dir))


def episode_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.episode_sample(_log(spark, data_dir))


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.log_quality_report(_log(spark, data_dir))


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_events(_log(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals(_log(spark, data_dir))


def out_of_order_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.out_of_order_episodes(_log(spark, data_dir))


def search_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.search_lines(read_table(spark, data_dir, "grader_log"))


def search_lines_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.search_lines_summary(read_table(spark, data_dir, "grader_log"))


def approx_distinct_students(spark: SparkSession, data_dir: str) -> DataFrame:
    from hintlab.operators import approx

    return approx.approx_distinct_students(_log(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from hintlab.operators import approx

    return approx.approx_duration_quantiles(_log(spark, data_dir))

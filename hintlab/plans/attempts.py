"""Jobs of the attempts-to-solve analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hintlab.operators import attempt_reports, episodes
from hintlab.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "attempt_log")


def attempts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: episodes, total and mean tries to solve, hinted against unhinted."""
    return attempt_reports.attempts_report(_log(spark, data_dir))


def attempts_report_by_part(spark: SparkSession, data_dir: str) -> DataFrame:
    return attempt_reports.attempts_report_by_part(_log(spark, data_dir))


def attempt_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return attempt_reports.attempt_rollup(_log(spark, data_dir))


def hint_effect_by_part(spark: SparkSession, data_dir: str) -> DataFrame:
    return attempt_reports.hint_effect_by_part(_log(spark, data_dir))


def attempts_to_solve(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.attempts_to_solve(_log(spark, data_dir))


def events_between_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.events_between_anchors_flat(_log(spark, data_dir))


def episode_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.episode_anchors(_log(spark, data_dir))


def assign_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.assign_cohort(_log(spark, data_dir))


def classify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.classify_events(_log(spark, data_dir))

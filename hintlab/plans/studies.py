"""Jobs of the hint studies, the ability model, the research release and the grader log."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from hintlab.operators import (
    abilities,
    approx,
    concurrency,
    difficulty,
    grader_match,
    hazard,
    hint_effects,
    regrade,
    release,
    shared_mistakes as sharing,
    slips,
)
from hintlab.session import new_run_dir
from hintlab.sources import grader_log
from hintlab.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "attempt_log")


def hint_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    return hint_effects.hint_carryover(_log(spark, data_dir))


def hint_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return hint_effects.hint_survival_curve(_log(spark, data_dir))


def hint_text_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return hint_effects.hint_text_effect(_log(spark, data_dir))


def bootstrap_hint_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return hint_effects.bootstrap_hint_effect(_log(spark, data_dir))


def approx_top_wrong_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_wrong_answers(_log(spark, data_dir))


def rasch_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return abilities.rasch_abilities(_log(spark, data_dir))


def research_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the shareable copy of the log and returns it.

    The secret of the pseudonyms comes from the environment variable
    ``HINTLAB_RELEASE_SECRET``. Without one, a random secret is used and forgotten, so
    pseudonyms can't be matched with those of another release.
    """
    secret = os.environ.get("HINTLAB_RELEASE_SECRET") or secrets.token_hex(32)
    path = new_run_dir(spark, "research_release")
    released = release.research_release(_log(spark, data_dir), secret)
    released.write.parquet(path)
    return spark.read.schema(released.schema).parquet(path)


def parse_grader_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes typed grading records and, beside them, the grading lines that can't be read."""
    run = new_run_dir(spark, "parse_grader_log")
    parsed = grader_log.parsed_lines(read_table(spark, data_dir, "grader_log"))
    grader_log.unreadable_lines(parsed).write.parquet(f"{run}/quarantine")
    records = grader_log.grading_records(parsed)
    records.write.parquet(f"{run}/records")
    return spark.read.schema(records.schema).parquet(f"{run}/records")


def match_grader_log(spark: SparkSession, data_dir: str) -> DataFrame:
    records = grader_log.grading_records(grader_log.parsed_lines(read_table(spark, data_dir, "grader_log")))
    return grader_match.match_grader_log(records, _log(spark, data_dir))


def regrade_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the disputed grades and, beside them, the submissions that can't be recomputed."""
    path = new_run_dir(spark, "regrade_submissions")
    contested = regrade.contested_grades(_log(spark, data_dir))
    contested.write.partitionBy("readable").parquet(path)
    return spark.read.schema(contested.schema).parquet(path).where("readable").drop("readable")


def typing_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return slips.typing_errors(_log(spark, data_dir))


def shared_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sharing.shared_mistakes(_log(spark, data_dir))


def concurrent_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return concurrency.concurrent_students(_log(spark, data_dir))


def hint_hazard_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the self-paced course, where hints and solving depend on each other."""
    return hazard.hint_hazard_ratio(read_table(spark, data_dir, "practice_log"))


def difficulty_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return difficulty.difficulty_changes(_log(spark, data_dir))


def part_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the self-paced course, where being right depends on skill."""
    return difficulty.part_links(read_table(spark, data_dir, "practice_log"))

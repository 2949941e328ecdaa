"""Jobs that learn from the log: knowledge, outcomes and matched comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hintlab.operators import knowledge, matching, outcomes
from hintlab.sources.tables import read_table


def knowledge_tracing(spark: SparkSession, data_dir: str, table: str = "attempt_log") -> DataFrame:
    return knowledge.knowledge_tracing(read_table(spark, data_dir, table))


def solve_outcome_model(spark: SparkSession, data_dir: str, table: str = "attempt_log") -> DataFrame:
    return outcomes.solve_outcomes(read_table(spark, data_dir, table))


def solve_outcome_calibration(spark: SparkSession, data_dir: str, table: str = "practice_log") -> DataFrame:
    """How well predictions for the self-paced course hold for students the model has not seen."""
    return outcomes.calibration(solve_outcome_model(spark, data_dir, table))


def hint_propensity_matching(spark: SparkSession, data_dir: str, table: str = "attempt_log") -> DataFrame:
    return matching.hint_propensity_matching(read_table(spark, data_dir, table))


def practice_knowledge(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each student of the self-paced course knows of each part by now."""
    log = read_table(spark, data_dir, "practice_log")
    return knowledge.knowledge_now(log, knowledge.knowledge_tracing(log))

"""A copy of the attempt log that can be shared: pseudonyms for students, no real dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hintlab.functions.predicates import log_position
from hintlab.operators.context import join_episode_facts, with_episode_key
from hintlab.operators.keys import EPISODE, STUDENT
from hintlab.operators.timeline import ORIGIN, shift
from hintlab.sources.attempt_log import distinct_records


def pseudonym(secret: str) -> Column:
    """A keyed hash of the student; a NULL username is a value of its own.

    The secret is part of the query plan, so event logs of the job must stay private.
    """
    student = F.to_json(F.struct(*STUDENT), {"ignoreNullFields": "false"})
    return F.sha2(F.concat(F.lit(secret), F.sha2(F.concat(F.lit(secret), student), 256)), 256)


def research_release(log: DataFrame, secret: str) -> DataFrame:
    """Every record once, with ``student`` as pseudonym and times counted from a common origin.

    The same secret gives the same pseudonyms on a later, longer log. Parts, scores, texts
    and the order of an episode's records stay as they are.
    """
    if not secret:
        raise ValueError("a release needs a secret")
    columns = [*EPISODE, "event_id", "seq", "ts", "attempt", "score", "answer"]
    records = with_episode_key(distinct_records(log, columns))
    first = F.min_by("ts", F.when(F.col("ts").isNotNull(), log_position())).alias("first_ts")
    return join_episode_facts(records, first).select(
        pseudonym(secret).alias("student"), "week", "problem", "part", "seq",
        shift(F.col("ts"), F.col("first_ts"), ORIGIN).alias("ts"), "attempt", "score", "answer",
    )

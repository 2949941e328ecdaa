"""Wrong answers that are one keystroke away from a right one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hintlab.functions.predicates import is_correct, is_submission, is_wrong
from hintlab.operators.keys import PART, STUDENT
from hintlab.operators.sql_common import FLAGGED_RECORDS
from hintlab.session import stored
from hintlab.sources.attempt_log import distinct_records

TASK = [*PART, "answer"]


def halves(text: str, size: Column) -> Column:
    """Both ends of a text that a text of ``size`` characters must share with it to be one edit away."""
    head = F.floor(size / 2).cast("int")
    tail = (size - head).cast("int")
    return F.array(
        F.struct(size.alias("size"), F.lit("head").alias("side"), F.substr(text, F.lit(1), head).alias("half")),
        F.struct(size.alias("size"), F.lit("tail").alias("side"), F.right(F.col(text), tail).alias("half")),
    )


def typing_errors(log: DataFrame) -> DataFrame:
    """Wrong and right texts of the same task that differ by one character more, less or other.

    A task is a part with its expected answer, as numbers differ between students. One edit
    leaves the first or the last half of the shorter text untouched, so only texts that share
    such a half are compared, whatever their length.
    """
    recs = distinct_records(log, [*TASK, *STUDENT, "event_id", "attempt", "score"]).where(is_submission() & F.col("attempt").isNotNull())
    by_student = recs.groupBy(*TASK, "attempt", *STUDENT).agg(F.bool_or(is_correct()).alias("right"), F.count_if(is_wrong()).alias("wrong"))
    texts = by_student.groupBy(*TASK, "attempt").agg(
        F.bool_or("right").alias("right"), F.sum("wrong").alias("records"), F.count_if(F.col("wrong") > 0).alias("students")
    )
    texts = stored(texts.where("right OR records > 0").withColumn("length", F.length("attempt")), "graded-texts")
    # The shorter text's length says where both are halved; a right one may be it or not.
    length = F.col("length")
    wrong = texts.where("NOT right").select(*TASK, "attempt", "records", "students", F.explode(F.concat(halves("attempt", length), halves("attempt", length - 1))).alias("key"))
    right = texts.where("right").withColumn("meant", F.col("attempt")).select(
        *TASK, "meant", F.explode(F.concat(halves("meant", length), halves("meant", length - 1))).alias("key")
    )
    pairs = wrong.where("key.size >= 0").join(right.where("key.size >= 0"), [*TASK, "key"])
    near = pairs.where(F.levenshtein("attempt", "meant", 1) == 1)
    return near.select(*TASK, "attempt", "meant", "records", "students").distinct()


TYPING_ERRORS_SQL = f"""WITH {FLAGGED_RECORDS},
t AS (
  SELECT week, problem, part, answer, attempt, bool_or(is_correct) AS good, count(*) FILTER (WHERE is_wrong)::BIGINT AS records,
    count(DISTINCT (student_id, username)) FILTER (WHERE is_wrong)::BIGINT AS students
  FROM flagged WHERE is_submission AND attempt IS NOT NULL GROUP BY ALL)
SELECT w.week, w.problem, w.part, w.answer, w.attempt, r.attempt AS meant, w.records, w.students
FROM t w JOIN t r USING (week, problem, part, answer)
WHERE r.good AND NOT w.good AND w.records > 0 AND abs(length(w.attempt) - length(r.attempt)) <= 1
  AND CASE WHEN length(w.attempt) = length(r.attempt)
    THEN len(list_filter(range(1, length(w.attempt) + 1), lambda k: substring(w.attempt, k, 1) <> substring(r.attempt, k, 1))) = 1
    WHEN length(w.attempt) < length(r.attempt)
    THEN len(list_filter(range(1, length(r.attempt) + 1), lambda k: substring(r.attempt, 1, k - 1) || substring(r.attempt, k + 1) = w.attempt)) > 0
    ELSE len(list_filter(range(1, length(w.attempt) + 1), lambda k: substring(w.attempt, 1, k - 1) || substring(w.attempt, k + 1) = r.attempt)) > 0 END"""

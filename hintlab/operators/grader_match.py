"""Links lines of the grading service to the nearest logged submission of the same answer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hintlab.functions.predicates import is_submission
from hintlab.functions.timeutil import seconds_between
from hintlab.operators.keys import PART
from hintlab.operators.sql_common import FLAGGED_RECORDS
from hintlab.session import stored
from hintlab.sources.grader_log import PARSE_GRADER_LOG_SQL

KEY = [*PART, "attempt"]


def match_grader_log(records: DataFrame, log: DataFrame) -> DataFrame:
    """Per grading record, the submission of the same part and text that is nearest in time.

    Earlier submissions win over later ones at the same distance, then smaller ids. The
    last three columns are NULL if nobody submitted that text to the part.

    Neighbours are sought within a calendar day, so that a text which everybody types spreads over
    the days of the course. What other days hold comes from one first and one last submission a day.
    """
    lines = records.select(*KEY, F.to_date("ts").alias("day"), "ts", F.lit(None).cast("long").alias("event_id"), "line_id")
    events = log.where(is_submission() & F.col("ts").isNotNull() & F.col("attempt").isNotNull())
    events = events.groupBy(*KEY, F.to_date("ts").alias("day"), "ts").agg(F.min("event_id").alias("event_id"))
    both = stored(lines.unionByName(events.withColumn("line_id", F.lit(None).cast("long"))), "timed-answers")

    event = F.when(F.col("event_id").isNotNull(), F.struct("ts", "event_id"))
    days = both.groupBy(*KEY, "day").agg(F.min(event).alias("first"), F.max(event).alias("last"), F.count("line_id").alias("lines"))
    # What comes later is sought backwards in time: a frame that runs to the end would be read anew for every row.
    by_day, from_last_day = (Window.partitionBy(*KEY).orderBy(x).rowsBetween(Window.unboundedPreceding, -1) for x in (F.asc("day"), F.desc("day")))
    days = days.withColumns(
        {
            "past": F.last("last", ignorenulls=True).over(by_day),
            "future": F.last("first", ignorenulls=True).over(from_last_day),
        }
    ).where("lines > 0")
    by_time, from_last = (Window.partitionBy(*KEY, "day").orderBy(x).rangeBetween(Window.unboundedPreceding, Window.currentRow) for x in (F.asc("ts"), F.desc("ts")))
    near = both.withColumns(
        {
            "before": F.last(event, ignorenulls=True).over(by_time),
            "after": F.last(event, ignorenulls=True).over(from_last),
        }
    ).where("line_id IS NOT NULL").drop("event_id")

    def apart(x: Column) -> Column:
        return F.abs(seconds_between("line_ts", x["ts"]))

    candidates = F.filter(F.array("before", "after", "past", "future"), lambda x: x.isNotNull())
    by_distance = F.array_sort(F.transform(candidates, lambda x: F.struct(apart(x).alias("apart"), x["ts"].alias("ts"), x["event_id"].alias("event_id"))))
    nearest = F.get(by_distance, F.lit(0))
    found = near.withColumnRenamed("ts", "line_ts").join(days.select(*KEY, "day", "past", "future"), [*KEY, "day"])
    found = found.select("line_id", "line_ts", nearest.alias("x"))
    return found.select(
        "line_id", "line_ts", F.col("x.event_id").alias("event_id"), F.col("x.ts").alias("event_ts"), seconds_between("line_ts", "x.ts").alias("seconds_apart")
    )


MATCH_GRADER_LOG_SQL = f"""WITH {FLAGGED_RECORDS},
lines AS ({PARSE_GRADER_LOG_SQL}),
c AS (
  SELECT l.line_id, l.ts AS line_ts, f.event_id, f.ts AS event_ts, epoch(f.ts)::BIGINT - epoch(l.ts)::BIGINT AS seconds_apart
  FROM lines l LEFT JOIN flagged f ON f.is_submission AND f.ts IS NOT NULL AND l.week = f.week AND l.problem = f.problem
    AND l.part = f.part AND l.attempt = f.attempt)
SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY abs(seconds_apart), event_ts, event_id) = 1"""

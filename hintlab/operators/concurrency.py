"""How many students work at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hintlab.operators.activity import STUDY_SESSIONS_SQL, study_sessions


def concurrent_students(log: DataFrame) -> DataFrame:
    """Per day with activity, the most students in a study session at once, and when that was first so.

    Both ends of a session belong to it. Sessions are cut at midnight and counted by their
    first and last second, so a day's running sum has at most one row a second.
    """
    sessions = study_sessions(log).select("start_ts", "end_ts")
    days = F.explode(F.sequence(F.to_date("start_ts"), F.to_date("end_ts"), F.expr("INTERVAL 1 DAY")))
    pieces = sessions.withColumn("day", days).select(
        "day", F.greatest("start_ts", F.col("day").cast("timestamp_ntz")).alias("start_ts"), F.when(F.to_date("end_ts") == F.col("day"), F.col("end_ts")).alias("end_ts")
    )
    ends = F.explode(F.array(F.struct(F.col("start_ts").alias("ts"), F.lit(1).alias("starts")), F.struct(F.col("end_ts").alias("ts"), F.lit(0).alias("starts"))))
    moments = pieces.select("day", ends.alias("x")).where("x.ts IS NOT NULL").groupBy("day", F.col("x.ts").alias("ts")).agg(
        F.sum("x.starts").alias("started"), F.count_if(F.col("x.starts") == 0).alias("ended")
    )
    by_time = Window.partitionBy("day").orderBy("ts")
    active = F.sum("started").over(by_time) - F.sum("ended").over(by_time) + F.col("ended")
    return moments.withColumn("active", active).groupBy("day").agg(
        F.max("active").alias("peak"), F.min_by("ts", F.struct(-F.col("active"), "ts")).alias("peak_ts")
    )


CONCURRENT_STUDENTS_SQL = f"""WITH s AS ({STUDY_SESSIONS_SQL}),
p AS (
  SELECT d::DATE AS day, greatest(start_ts, d::TIMESTAMP) AS a, end_ts AS b
  FROM (SELECT *, unnest(generate_series(date_trunc('day', start_ts), end_ts, INTERVAL 1 DAY)) AS d FROM s)),
m AS (SELECT DISTINCT day, a AS ts FROM p),
c AS (SELECT m.day, m.ts, count(*)::BIGINT AS active FROM m JOIN p ON m.day = p.day AND m.ts BETWEEN p.a AND p.b GROUP BY ALL)
SELECT day, active AS peak, ts AS peak_ts FROM c QUALIFY row_number() OVER (PARTITION BY day ORDER BY active DESC, ts) = 1"""

"""Declared schemas of the course tables.  Nothing is inferred at read time."""

from pyspark.sql import types as T

ATTEMPT_LOG = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("problem", T.IntegerType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("student_id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("score", T.StringType()),
        T.StructField("answer", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

ATTEMPT_LOG_COLUMNS = [f.name for f in ATTEMPT_LOG.fields]

DUMP_STUDENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("records", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)

ATTEMPT_DUMP = T.StructType(
    [
        T.StructField("chunk_id", T.LongType()),
        T.StructField("week", T.StringType()),
        T.StructField("problem", T.StringType()),
        T.StructField("part", T.StringType()),
        T.StructField("students", T.ArrayType(DUMP_STUDENT)),
    ]
)

NODE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("text", T.StringType()),
    ]
)

SUBMISSIONS = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("problem", T.IntegerType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("username", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("solution", T.StringType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("solution_nodes", T.ArrayType(NODE)),
        T.StructField("attempt_nodes", T.ArrayType(NODE)),
    ]
)

MATCH = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("solution_text", T.StringType()),
        T.StructField("attempt_text", T.StringType()),
    ]
)

CLUSTER_ENTRY = T.StructType(
    [
        T.StructField("solution", T.StringType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("matches", T.ArrayType(MATCH)),
        T.StructField("username", T.StringType()),
        T.StructField("extra", T.ArrayType(T.StringType())),
        T.StructField("ts", T.StringType()),
    ]
)

CLUSTER_EXPORT = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("problem", T.IntegerType()),
        T.StructField("part", T.StringType()),
        T.StructField("clusters", T.MapType(T.StringType(), T.ArrayType(CLUSTER_ENTRY))),
    ]
)

GRADER_LOG = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

"""The nested raw export of an earlier term: validation, flattening, quarantine.

A chunk row holds a part key (as text) and up to forty students, each with a
list of records ``[timestamp, attempt, score, answer]``.  Ingest removes
re-sent chunks (same ``chunk_id``), flattens with ``posexplode`` so each
record keeps its list position as ``seq``, and splits the records into valid
rows and a quarantine with the first reason that applies.  Flattening and
validation are per-row generators and expressions; the only shuffle is the
chunk de-duplication, which moves whole chunks, not records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
TIMESTAMP_TEXT = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
RECORD_FIELDS = 4
REASONS = ("bad_key", "null_record", "field_count", "bad_timestamp")
# Student positions get 20 bits of the record id; chunk ids must stay below 2^43.
STUDENT_BITS = 20


def key_number(text: str | Column) -> Column:
    """Key text, trimmed of blanks, as an integer; NULL when it is not one."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def parse_record_timestamp(text: Column) -> Column:
    """Strict ``Y-M-D h:m:s`` text (one- or two-digit fields) to TIMESTAMP_NTZ, else NULL.

    The date must exist (``try_to_date`` rejects 2015-02-30) and the time must
    be within 00:00:00 and 23:59:59.
    """
    part = [F.regexp_extract(text, TIMESTAMP_TEXT, i).try_cast("int") for i in range(1, 7)]
    y, mo, d, h, mi, s = part
    date = F.try_to_date(F.format_string("%04d-%02d-%02d", y, mo, d), "yyyy-MM-dd")
    ok = (
        text.rlike(TIMESTAMP_TEXT)
        & date.isNotNull()
        & (h <= 23)
        & (mi <= 59)
        & (s <= 59)
    )
    return F.when(ok, F.make_timestamp_ntz(y, mo, d, h, mi, s.cast("decimal(16,6)")))


def distinct_chunks(dump: DataFrame) -> DataFrame:
    """One row per ``chunk_id``; re-sent chunks are identical copies."""
    return dump.dropDuplicates(["chunk_id"])


def explode_records(dump: DataFrame) -> DataFrame:
    """One row per record of every distinct chunk, with its validation outcome.

    Columns: chunk key texts and numbers, student, ``seq``, the raw ``record``,
    the parsed ``ts``, a ``record_id`` ordering records of one student list
    after another (chunk, then student position) and ``reason`` (NULL if valid).
    """
    students = distinct_chunks(dump).select(
        "chunk_id", "week", "problem", "part",
        F.posexplode("students").alias("student_pos", "student"),
    )
    records = students.select(
        "chunk_id", "week", "problem", "part", "student_pos",
        F.col("student.id").alias("student_id"),
        F.col("student.username").alias("username"),
        F.posexplode("student.records").alias("seq", "record"),
    )
    ts = parse_record_timestamp(F.try_element_at("record", F.lit(1)))
    keys_ok = (
        key_number("week").isNotNull()
        & key_number("problem").isNotNull()
        & key_number("part").isNotNull()
    )
    reason = (
        F.when(~keys_ok, F.lit("bad_key"))
        .when(F.col("record").isNull(), F.lit("null_record"))
        .when(F.size("record") != RECORD_FIELDS, F.lit("field_count"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
    )
    record_id = F.col("chunk_id") * F.lit(1 << STUDENT_BITS) + F.col("student_pos")
    return records.select(
        "*", ts.alias("ts"), reason.alias("reason"), record_id.alias("record_id")
    )


def valid_records(exploded: DataFrame) -> DataFrame:
    """The flat, typed attempt log rows of valid records."""
    ok = exploded.where(F.col("reason").isNull())
    return ok.select(
        key_number("week").alias("week"),
        key_number("problem").alias("problem"),
        key_number("part").alias("part"),
        "student_id",
        "username",
        F.col("seq").cast("long").alias("seq"),
        "ts",
        F.col("record")[1].alias("attempt"),
        F.col("record")[2].alias("score"),
        F.col("record")[3].alias("answer"),
    )


def quarantine(exploded: DataFrame) -> DataFrame:
    """Invalid records as given, with the first reason that applies."""
    bad = exploded.where(F.col("reason").isNotNull())
    return bad.select(
        "chunk_id", "week", "problem", "part", "student_id", "username",
        F.col("seq").cast("long").alias("seq"), "record", "reason",
    )


def as_attempt_log(exploded: DataFrame) -> DataFrame:
    """Valid records in the flat log layout, with ``record_id`` as ``event_id``.

    The id orders records of one student that share a ``seq`` by chunk and
    student position, so log-order anchors stay deterministic.
    """
    ok = exploded.where(F.col("reason").isNull())
    return ok.select(
        F.col("record_id").alias("event_id"),
        key_number("week").alias("week"),
        key_number("problem").alias("problem"),
        key_number("part").alias("part"),
        "student_id",
        "username",
        F.col("seq").cast("long").alias("seq"),
        "ts",
        F.col("record")[1].alias("attempt"),
        F.col("record")[2].alias("score"),
        F.col("record")[3].alias("answer"),
    )


def write_ingest(exploded: DataFrame, log_path: str, quarantine_path: str) -> None:
    """Writes valid rows by week and the quarantine; reruns replace, never duplicate."""
    (
        valid_records(exploded)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("week")
        .parquet(log_path)
    )
    quarantine(exploded).write.mode("overwrite").parquet(quarantine_path)


# Reference SQL of the ingest, for the DuckDB cross-check.
_KEY = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"
_TS_RE = "'([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})'"

EXPLODED_DUMP_CTES = f"""chunks AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY chunk_id) AS copy FROM attempt_dump)
  WHERE copy = 1),
studs AS (
  SELECT chunk_id, week, problem, part, unnest(range(len(students))) AS sp,
    unnest(students) AS st FROM chunks),
recs0 AS (
  SELECT chunk_id, week, problem, part, sp, (st).id AS student_id, (st).username AS username,
    unnest(range(len((st).records))) AS seq, unnest((st).records) AS record FROM studs),
parsed AS (
  SELECT *, {_KEY.format(c="week")} AS week_n, {_KEY.format(c="problem")} AS problem_n,
    {_KEY.format(c="part")} AS part_n,
    CASE WHEN regexp_full_match(record[1], {_TS_RE})
      AND TRY_CAST(printf('%04d-%02d-%02d', regexp_extract(record[1], {_TS_RE}, 1)::INTEGER,
          regexp_extract(record[1], {_TS_RE}, 2)::INTEGER,
          regexp_extract(record[1], {_TS_RE}, 3)::INTEGER) AS DATE) IS NOT NULL
      AND regexp_extract(record[1], {_TS_RE}, 4)::INTEGER <= 23
      AND regexp_extract(record[1], {_TS_RE}, 5)::INTEGER <= 59
      AND regexp_extract(record[1], {_TS_RE}, 6)::INTEGER <= 59
    THEN make_timestamp(regexp_extract(record[1], {_TS_RE}, 1)::BIGINT,
      regexp_extract(record[1], {_TS_RE}, 2)::BIGINT, regexp_extract(record[1], {_TS_RE}, 3)::BIGINT,
      regexp_extract(record[1], {_TS_RE}, 4)::BIGINT, regexp_extract(record[1], {_TS_RE}, 5)::BIGINT,
      regexp_extract(record[1], {_TS_RE}, 6)::DOUBLE) END AS ts
  FROM recs0),
checked AS (
  SELECT *, CASE
    WHEN week_n IS NULL OR problem_n IS NULL OR part_n IS NULL THEN 'bad_key'
    WHEN record IS NULL THEN 'null_record'
    WHEN len(record) <> 4 THEN 'field_count'
    WHEN ts IS NULL THEN 'bad_timestamp' END AS reason
  FROM parsed)"""

INGEST_ATTEMPT_DUMP_SQL = f"""WITH {EXPLODED_DUMP_CTES}
SELECT week_n AS week, problem_n AS problem, part_n AS part, student_id, username,
  seq::BIGINT AS seq, ts, record[2] AS attempt, record[3] AS score, record[4] AS answer
FROM checked WHERE reason IS NULL"""

DUMP_QUARANTINE_SQL = f"""WITH {EXPLODED_DUMP_CTES}
SELECT chunk_id, week, problem, part, student_id, username, seq::BIGINT AS seq, record, reason
FROM checked WHERE reason IS NOT NULL"""

DUMP_AS_LOG_CTE = f"""{EXPLODED_DUMP_CTES},
attempt_log AS (
  SELECT chunk_id * 1048576 + sp AS event_id, week_n AS week, problem_n AS problem,
    part_n AS part, student_id, username, seq::BIGINT AS seq, ts, record[2] AS attempt,
    record[3] AS score, record[4] AS answer
  FROM checked WHERE reason IS NULL)"""

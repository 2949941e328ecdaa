"""Tables written between steps, so that lost executors cost one step, not the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hintlab.session import new_run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df``, written as Parquet to the shared folder and read back."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def has_bucket(key: str, buckets: int, bucket: int) -> Column:
    """Whether the CRC-32 of the key's text falls into one of ``buckets`` folds."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % buckets == bucket, F.lit(False))

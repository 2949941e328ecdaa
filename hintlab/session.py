"""Where jobs keep their state: the cluster's shared checkpoint folder.

Streaming checkpoints, merged tables and lineage cuts go below the folder the
session names in ``spark.checkpoint.dir``; it must be storage every executor
can reach.  The library never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/hintlab/{job}/{uuid.uuid4().hex}"


def enable_rdd_checkpoints(spark: SparkSession) -> None:
    """Lets ``DataFrame.checkpoint()`` write below the shared checkpoint root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/hintlab/rdd")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written as Parquet to the shared folder and read back, so that it is computed once."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Reliable materialisation of intermediate results.

Intermediate results go to storage that every executor can reach: the folder
the session names in ``spark.checkpoint.dir``, or else a folder under its SQL
warehouse.  A lost executor then costs only the tasks it was running.

``reliable_checkpoint`` is for results that a plan reads more than once and
that fit a row format; Spark removes the files when the DataFrame is gone.
``stored`` writes a Parquet table, which is cheaper to read column by column.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from latscope.session import checkpoint_dir


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared folder, registered with the SparkContext."""
    folder = checkpoint_dir(spark)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path in shared storage; no two calls share one."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/latscope/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in shared storage and read it back."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

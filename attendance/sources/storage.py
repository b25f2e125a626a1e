"""The shared folder that jobs write intermediate and output tables to.

On a cluster this is the folder named by ``spark.checkpoint.dir``; it is read
from the session and never replaced by a machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``)."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and written tables"
        )
    return found


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder (created by the writer that uses it)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return os.path.join(base, *parts)


def fresh_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path below the shared folder for one run's output."""
    return shared_path(spark, f"{prefix}-{uuid.uuid4().hex[:12]}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder: cuts the lineage so a lost
    executor does not force recomputation of non-deterministic steps."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a new Parquet table in the shared folder, read back. Later steps
    read only the columns they need, and survive the loss of executors."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

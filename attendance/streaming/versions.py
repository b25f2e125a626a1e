"""Versioned outputs for ``foreachBatch`` sinks.

Each micro-batch writes its result to ``<dir>/v=<batch id>``. A version counts
once its writer has marked it complete, so a stop at any moment leaves the older
ones in force, and a batch that is executed again rewrites its own version.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def version_path(out_dir: str, batch_id: int) -> str:
    return os.path.join(out_dir, f"v={batch_id}")


def latest_version(spark: SparkSession, out_dir: str, before: int | None = None) -> int | None:
    """The newest complete version, or the newest below batch ``before``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(out_dir)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return None
    names = [status.getPath().getName() for status in files.listStatus(path)]
    found = [int(n[2:]) for n in names if n.startswith("v=")]
    for version in sorted(found, reverse=True):
        done = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(version_path(out_dir, version), "_SUCCESS"))
        if (before is None or version < before) and files.exists(done):
            return version
    return None

"""Running daily attendance counts over a stream of appointment files.

Re-sent bookings are dropped by id with streaming de-duplication, so a copy
that arrives late (in any later batch) is never counted twice; the state is
kept in the checkpoint, so a restarted query resumes without double counting.
The counts per slot date are re-emitted in full each trigger (one row per
date, a bounded table) and written by ``foreachBatch`` into a versioned
folder, which makes a re-executed batch overwrite its own output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attendance.sources.tables import APPOINTMENTS
from attendance.streaming.versions import latest_version, version_path

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Large de-duplication state lives in RocksDB unless a provider is set."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, STATE_STORE)


def daily_counts(rows: DataFrame) -> DataFrame:
    once = rows.select("id_cita", "fecha_cita", "no_show").dropDuplicates(["id_cita"])
    return (
        once.filter(F.col("fecha_cita").isNotNull())
        .groupBy("fecha_cita")
        .agg(
            F.count(F.lit(1)).alias("booked"),
            F.count_if(F.col("no_show") == "SI").alias("missed"),
            F.count_if(F.col("no_show") == "NO").alias("attended"),
        )
        .withColumn("unknown", F.col("booked") - F.col("missed") - F.col("attended"))
    )


def run_no_show_counts(
    spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process every appointment file now in ``source_dir`` (resuming from the
    saved progress in ``work_dir``) and return the current counts."""
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(APPOINTMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = daily_counts(reader.parquet(source_dir))
    out_dir = os.path.join(work_dir, "counts")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(version_path(out_dir, batch_id))

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    version = latest_version(spark, out_dir)
    schema = "fecha_cita date, booked bigint, missed bigint, attended bigint, unknown bigint"
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(out_dir, version))

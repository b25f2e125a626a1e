"""Repeat-no-show flags kept current while appointments and notes stream in.

Both feeds are read as file streams and unioned into one query. What has been seen is
kept in three tables, each cut into buckets by a hash of its key: the parts of bookings
(an appointment and its note can arrive in either order), the complete slots by
patient, and the patients' flags. A micro-batch reads only the buckets of the bookings
and patients that it brings, and adds rows for those alone; the newest row of a key
counts. So the work of a batch follows the batch, not what came before, and there are
no outdated copies of whole tables to remove.

Every batch writes its own folders and reads only those of earlier batches, so that one
that is executed again after a stop gives the same result.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attendance.functions.dates import LOOKBACK_DAYS, target_date_of, window_start_of
from attendance.functions.text import AMBULATORY, classify_by_keywords, classify_same_day
from attendance.operators.cohort import PATIENT, attach_latest_date, select_history
from attendance.operators.extract import eligible_condition
from attendance.operators.history import flag_repeat_no_show
from attendance.sources.tables import APPOINTMENTS, BOOKING_NOTES
from attendance.streaming.counts import use_rocksdb_state

BUCKETS = 32
SLOT_FIELDS = ("id_paciente", "fecha_cita", "hora_cita", "fecha_programacion", "canal", "no_show")
_SLOT_TYPES = [(c, APPOINTMENTS[c].dataType.simpleString()) for c in SLOT_FIELDS]
_BOOKING_SCHEMA = f"id_cita bigint, slot struct<{', '.join(f'{c}: {t}' for c, t in _SLOT_TYPES)}>, tipo_cita string"
_SLOT_SCHEMA = f"id_cita bigint, {', '.join(f'{c} {t}' for c, t in _SLOT_TYPES)}, tipo_cita string"
_FLAG_SCHEMA = "id_paciente bigint, flagged int"


class KeyedTable:
    """Rows added batch by batch, in buckets of a key."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str, buckets: int):
        self.spark, self.path, self.key, self.schema, self.buckets = spark, path, key, schema, buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write the batch's rows, one file for each bucket it touches."""
        dealt = rows.withColumn("bucket", self._bucket())
        dealt.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(
            os.path.join(self.path, f"batch={batch_id}")
        )

    def of(self, keys: DataFrame, upto: int, narrowed: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Rows of ``keys`` from batches up to ``upto``, with ``batch``; only the keys'
        buckets are read. ``narrowed`` makes the rows shorter before they are moved."""
        touched = [r[0] for r in keys.select(self._bucket()).distinct().collect()]
        found = self.rows(upto).filter(F.col("bucket").isin(touched)).drop("bucket")
        return (narrowed(found) if narrowed else found).join(keys, self.key, "left_semi")

    def rows(self, upto: int | None = None) -> DataFrame:
        schema = f"{self.schema}, batch bigint, bucket int"
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], schema)
        found = self.spark.read.schema(schema).parquet(self.path)
        return found if upto is None else found.filter(F.col("batch") <= upto)


def newest(rows: DataFrame, key: str) -> DataFrame:
    """The row of each key from the latest batch.

    Rows are dealt by key first: few keys have several rows, so sorting them before the
    exchange as well would fill memory and save nothing."""
    values = F.struct(*[c for c in rows.columns if c not in (key, "batch")])
    return rows.repartition(key).groupBy(key).agg(F.max_by(values, "batch").alias("_row")).select(key, "_row.*")


def judged(slots: DataFrame) -> DataFrame:
    """Rows of the slot table with ``eligible`` in place of the columns that decide it."""
    typed = slots.withColumn("tipo_cita_2", classify_same_day("fecha_cita", "fecha_programacion"))
    return typed.withColumn("eligible", eligible_condition()).drop("fecha_programacion", "canal", "tipo_cita", "tipo_cita_2")


def run_repeat_flags(
    spark: SparkSession,
    appointments_dir: str,
    notes_dir: str,
    work_dir: str,
    as_of: dt.date,
    days: int = LOOKBACK_DAYS,
    max_files_per_trigger: int | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Process the files now present in both folders and return the flags. ``buckets``
    must stay the same for a ``work_dir``; choose it so that one bucket of a year's
    bookings is a file of ordinary size."""
    use_rocksdb_state(spark)
    lo, hi = window_start_of(as_of, days), target_date_of(as_of)
    bookings = KeyedTable(spark, os.path.join(work_dir, "bookings"), "id_cita", _BOOKING_SCHEMA, buckets)
    slots = KeyedTable(spark, os.path.join(work_dir, "slots"), PATIENT, _SLOT_SCHEMA, buckets)
    flags = KeyedTable(spark, os.path.join(work_dir, "flags"), PATIENT, _FLAG_SCHEMA, buckets)

    def reader(schema):
        r = spark.readStream.schema(schema)
        return r.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else r

    appts = (
        reader(APPOINTMENTS)
        .parquet(appointments_dir)
        .filter(F.col("fecha_cita").between(F.lit(lo), F.lit(hi)) & F.col(PATIENT).isNotNull())
        .select("id_cita", F.struct(*SLOT_FIELDS).alias("slot"), F.lit(None).cast("string").alias("tipo_cita"))
    )
    notes = reader(BOOKING_NOTES).parquet(notes_dir).select(
        F.col("n_solic").alias("id_cita"), F.lit(None).cast(appts.schema["slot"].dataType).alias("slot"),
        classify_by_keywords("nota").alias("tipo_cita"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        bookings.add(batch, batch_id)
        new = bookings.rows(batch_id).filter(F.col("batch") == batch_id).select("id_cita").distinct()
        whole = (
            bookings.of(new, batch_id).groupBy("id_cita")
            .agg(F.first("slot", ignorenulls=True).alias("slot"), F.first("tipo_cita", ignorenulls=True).alias("tipo_cita"))
            .filter(F.col("slot").isNotNull())
        )
        slots.add(whole.select("id_cita", "slot.*", F.coalesce("tipo_cita", F.lit(AMBULATORY)).alias("tipo_cita")), batch_id)
        touched = slots.rows(batch_id).filter(F.col("batch") == batch_id).select(PATIENT).distinct()
        # read twice below; kept on disk, so that it takes no memory from the sorts
        seen = newest(slots.of(touched, batch_id, judged), "id_cita").persist(StorageLevel.DISK_ONLY)
        flagged = flag_repeat_no_show(select_history(attach_latest_date(seen), days))
        now = touched.join(flagged, PATIENT, "left").select(PATIENT, F.coalesce("app4_noshow", F.lit(0)).alias("flagged"))
        flags.add(now, batch_id)
        seen.unpersist()

    query = (
        appts.unionByName(notes)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    current = newest(flags.rows().drop("bucket"), PATIENT)
    return current.filter("flagged = 1").select(PATIENT, F.lit(1).alias("app4_noshow"))

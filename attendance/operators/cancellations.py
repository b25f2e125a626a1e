"""Cancelled bookings in the window and their per-patient counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendance.functions.dates import LOOKBACK_DAYS, target_date_of, window_start_of
from attendance.sources.tables import distinct_rows

CANCELLATION_COLUMNS = ("codigo_cliente", "fecha_emision", "fecha", "fecha_anul")


def cancellations_in_window(cancellations: DataFrame, as_of: dt.date, days: int = LOOKBACK_DAYS) -> DataFrame:
    lo, hi = window_start_of(as_of, days), target_date_of(as_of)
    return cancellations.filter(F.col("fecha").between(F.lit(lo), F.lit(hi)))


def drop_incomplete(cancellations: DataFrame) -> DataFrame:
    """Rows with every field present; repeats are kept (the feed has no key)."""
    return cancellations.dropna(how="any", subset=list(CANCELLATION_COLUMNS))


def join_cancellation_patients(cancellations: DataFrame, patients: DataFrame) -> DataFrame:
    """Every cancellation row, renamed to ``id_paciente``, with ``known``.
    The patient keys are de-duplicated first, so no row is multiplied."""
    keys = distinct_rows(patients.select("codigo_cliente"), "codigo_cliente").withColumn("_known", F.lit(True))
    return (
        cancellations.join(keys, "codigo_cliente", "left")
        .select(
            F.col("codigo_cliente").alias("id_paciente"),
            "fecha_emision",
            "fecha",
            "fecha_anul",
            F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
        )
    )


def join_cancellation_window(complete: DataFrame, cohort: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Cohort patient x complete cancellation with ``|fecha_cita - fecha| <= days``."""
    c = cohort.select(F.col("id_paciente").alias("_pid"), "fecha_cita")
    joined = complete.join(
        c,
        (complete["codigo_cliente"] == c["_pid"])
        & (F.abs(F.datediff(c["fecha_cita"], complete["fecha"])) <= days),
        "inner",
    )
    return joined.select(
        F.col("codigo_cliente").alias("id_paciente"), "fecha_emision", "fecha", "fecha_anul", "fecha_cita"
    )


def count_prior_cancellations(
    complete: DataFrame, cohort: DataFrame, target: dt.date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """(id_paciente, prior_anull) for cohort patients with such cancellations.

    Every cohort row is dated on the target date, so the band condition is a
    constant filter: cancellations are filtered and counted per patient
    (partial aggregation absorbs a hot patient) before the one-row-per-patient
    join to the cohort.
    """
    counts = (
        complete.filter(F.abs(F.datediff(F.lit(target), F.col("fecha"))) <= days)
        .groupBy("codigo_cliente")
        .agg(F.count(F.lit(1)).alias("prior_anull"))
    )
    return cohort.select("id_paciente").join(
        counts, cohort["id_paciente"] == counts["codigo_cliente"], "inner"
    ).select("id_paciente", "prior_anull")

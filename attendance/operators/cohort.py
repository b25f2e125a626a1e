"""Newest appointment per patient, the cohort to score, same-day extras and
the past year's history.

The newest row per patient is found with one aggregate (``min`` of a recency
struct) instead of a window, so map-side partial aggregation keeps a hot
patient from landing whole in one task. A row is "newest" exactly when its
recency rank would be 1. It is joined back per patient and day, so that a hot
patient's rows stay spread over their days until they are counted or limited.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attendance.functions.dates import LOOKBACK_DAYS
from attendance.operators.extract import recency_order
from attendance.operators.ranking import rank_within_groups

PATIENT = "id_paciente"


def recency_key():
    """Struct whose minimum is the newest row: date descending, time
    ascending with nulls last, booking id ascending."""
    return F.struct(
        (-F.unix_date("fecha_cita")).alias("neg_day"),
        F.col("hora_cita").isNull().alias("no_time"),
        F.col("hora_cita").alias("time"),
        F.col("id_cita").alias("id"),
    )


def _recency_and_eligibility():
    return F.struct(recency_key().alias("k"), F.col("fecha_cita").alias("d"), F.col("eligible").alias("e"))


def _newest_columns():
    return (
        F.col("_n.k.id").alias("newest_id"),
        F.col("_n.d").alias("newest_date"),
        F.col("_n.e").alias("newest_eligible"),
    )


def newest_per_patient(extract: DataFrame) -> DataFrame:
    """(id_paciente, newest_id, newest_date, newest_eligible)."""
    return extract.groupBy(PATIENT).agg(F.min(_recency_and_eligibility()).alias("_n")).select(PATIENT, *_newest_columns())


def newest_by_day(extract: DataFrame) -> DataFrame:
    """:func:`newest_per_patient` repeated for each day on which the patient has
    a slot: (id_paciente, fecha_cita, newest_id, newest_date, newest_eligible)."""
    days = extract.groupBy(PATIENT, "fecha_cita").agg(F.min(_recency_and_eligibility()).alias("_first"))
    newest = F.min("_first").over(Window.partitionBy(PATIENT))
    return days.select(PATIENT, "fecha_cita", newest.alias("_n")).select(PATIENT, "fecha_cita", *_newest_columns())


def latest_per_patient(extract: DataFrame) -> DataFrame:
    """Patients whose newest windowed row is eligible: (id_paciente, id_cita, ult_fecha)."""
    return (
        newest_per_patient(extract)
        .filter(F.col("newest_eligible"))
        .select(PATIENT, F.col("newest_id").alias("id_cita"), F.col("newest_date").alias("ult_fecha"))
    )


def attach_latest_date(extract: DataFrame) -> DataFrame:
    """Eligible rows with ``ult_fecha`` (date of the patient's newest row when
    that row is itself eligible, else null), ``dif_dias`` and ``is_latest``."""
    eligible = extract.filter(F.col("eligible"))
    joined = eligible.join(newest_by_day(extract), [PATIENT, "fecha_cita"], "left")
    ult = F.when(F.col("newest_eligible"), F.col("newest_date"))
    return (
        joined.withColumn("ult_fecha", ult)
        .withColumn("dif_dias", F.abs(F.datediff(F.col("ult_fecha"), F.col("fecha_cita"))))
        .withColumn("is_latest", F.col("id_cita") == F.col("newest_id"))
        .drop("newest_id", "newest_date", "newest_eligible")
    )


def select_cohort(attached: DataFrame, target: dt.date) -> DataFrame:
    """Newest eligible row of each patient when it falls on the target date;
    one row per patient by construction."""
    return attached.filter(F.col("is_latest") & (F.col("fecha_cita") == F.lit(target)))


def select_same_day_extras(attached: DataFrame, target: dt.date) -> DataFrame:
    return attached.filter(
        ~F.col("is_latest") & (F.col("fecha_cita") == F.lit(target)) & (F.col("dif_dias") == 0)
    )


def select_history(attached: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Eligible rows 1 to ``days`` days before the patient's newest row."""
    return attached.filter(~F.col("is_latest") & F.col("dif_dias").between(1, days))


def rank_by_recency(extract: DataFrame, out: str = "enu") -> DataFrame:
    """Number each patient's windowed rows newest first (skew-safe)."""
    return rank_within_groups(extract, PATIENT, "fecha_cita", recency_order()[1:], out)


def number_history(history: DataFrame, out: str = "cont") -> DataFrame:
    """Renumber each patient's history rows from 1, newest first."""
    return rank_within_groups(history, PATIENT, "fecha_cita", recency_order()[1:], out)


def last_n_per_patient(history: DataFrame, n: int = 5, out: str = "cont") -> DataFrame:
    """Each patient's ``n`` newest history rows. The ``row_number() <= n``
    filter becomes a group limit that also runs before the shuffle, so at most
    ``n`` rows per patient and map task are exchanged."""
    w = Window.partitionBy(PATIENT).orderBy(*recency_order())
    return history.withColumn(out, F.row_number().over(w)).filter(F.col(out) <= n)

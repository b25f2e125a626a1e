"""Lists over the bookings themselves: missed patients to win back, and slots of one
patient that overlap."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attendance.functions.dates import LOOKBACK_DAYS, window_start_of
from attendance.functions.text import sentinel_to_null
from attendance.operators.cohort import PATIENT
from attendance.operators.extract import patient_contacts
from attendance.operators.history import is_miss
from attendance.sources.tables import distinct_rows


def no_show_recall_list(appointments: DataFrame, patients: DataFrame, as_of: dt.date, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Patients who missed their last appointment of the past year and have no later one.

    The last appointment is a maximum per patient, so that each task first reduces its
    own rows. A patient without a record stays, without name and phones."""
    slot = F.struct("fecha_cita", "hora_cita", "id_cita", "no_show", "especialidad_medica", "ubicacion")
    last = (
        appointments.filter(F.col(PATIENT).isNotNull() & F.col("fecha_cita").isNotNull())
        .groupBy(PATIENT).agg(F.max(slot).alias("_last")).select(PATIENT, "_last.*")
        .filter(is_miss() & F.col("fecha_cita").between(F.lit(window_start_of(as_of, days)), F.lit(as_of)))
    )
    contacts = patient_contacts(patients)
    return last.join(contacts, last[PATIENT] == contacts["_contact_id"], "left").select(
        PATIENT, "id_cita", "fecha_cita", F.datediff(F.lit(as_of), "fecha_cita").alias("days_since"),
        sentinel_to_null("especialidad_medica").alias("especialidad_medica"), sentinel_to_null("ubicacion").alias("ubicacion"),
        "nombre", "telefono1", "telefono2",
    )


def find_booking_conflicts(appointments: DataFrame, as_of: dt.date) -> DataFrame:
    """Appointments after ``as_of`` that overlap others of the same patient, and how many.

    An appointment overlaps all that start before its end, less those that end by its
    start. Starts and ends are summed per patient and moment before they are
    accumulated, so no two appointments are ever paired."""
    coming = distinct_rows(
        appointments.filter(
            (F.col("fecha_cita") > F.lit(as_of)) & F.col(PATIENT).isNotNull() & F.col("hora_cita").isNotNull() & (F.col("duracion_cita") > 0)
        ).select("id_cita", PATIENT, "fecha_cita", "hora_cita", "duracion_cita"),
        "id_cita",
    )
    start = F.unix_date("fecha_cita").cast("long") * 86_400 + F.col("hora_cita")
    coming = coming.withColumn("_start", start).withColumn("_end", start + F.col("duracion_cita").cast("long") * 60)
    moments = (
        coming.select(PATIENT, F.explode(F.array(
            F.struct(F.col("_start").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
            F.struct(F.col("_end").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
        )).alias("_m"))
        .groupBy(F.col(PATIENT).alias("_patient"), F.col("_m.at").alias("_at"))
        .agg(F.sum("_m.starts").alias("starts"), F.sum("_m.ends").alias("ends"))
    )
    order = Window.partitionBy("_patient").orderBy("_at")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = moments.select("_patient", "_at", (F.sum("starts").over(upto) - F.col("starts")).alias("_begun"), F.sum("ends").over(upto).alias("_over"))
    by_end = coming.join(totals.drop("_over"), (F.col(PATIENT) == F.col("_patient")) & (F.col("_end") == F.col("_at"))).drop("_patient", "_at")
    both = by_end.join(totals.drop("_begun"), (F.col(PATIENT) == F.col("_patient")) & (F.col("_start") == F.col("_at")))
    return both.withColumn("conflicts", F.col("_begun") - F.col("_over") - 1).filter(F.col("conflicts") > 0).select(
        "id_cita", PATIENT, "fecha_cita", "hora_cita", "duracion_cita", "conflicts"
    )

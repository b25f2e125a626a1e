"""The run's extract: a year of appointments up to the target date, with the
booking note's visit type, the same-day flag and eligibility."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attendance.functions.dates import LOOKBACK_DAYS, target_date_of, window_start_of
from attendance.functions.text import (
    AMBULATORY,
    BOOKED_AHEAD,
    classify_by_keywords,
    classify_same_day,
    count_phones,
    full_name,
)
from attendance.sources.tables import distinct_rows

SPONTANEOUS_CHANNEL = "Espontaneo"

# What a past slot is judged by; the other columns only describe a slot to be scored.
SLOT_COLUMNS = ("id_cita", "id_paciente", "fecha_cita", "hora_cita", "fecha_programacion", "canal", "no_show")


def recency_order() -> tuple[Column, Column, Column]:
    """Newest first: slot date descending, then slot time (nulls last), then id."""
    return (
        F.col("fecha_cita").desc(),
        F.col("hora_cita").asc_nulls_last(),
        F.col("id_cita").asc(),
    )


def filter_date_window(appointments: DataFrame, as_of: dt.date, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Rows with ``as_of - days <= fecha_cita <= target date`` and a patient id.
    The date bounds are literals, so they reach the Parquet scan."""
    lo, hi = window_start_of(as_of, days), target_date_of(as_of)
    return appointments.filter(
        F.col("fecha_cita").between(F.lit(lo), F.lit(hi)) & F.col("id_paciente").isNotNull()
    )


def details_from(appointments: DataFrame, day: dt.date) -> DataFrame:
    """``appointments`` with nulls in all but ``SLOT_COLUMNS`` on slots before ``day``,
    so that a year of history is moved and kept without its details."""
    described = F.col("fecha_cita") >= F.lit(day)
    return appointments.select(
        *[c if c in SLOT_COLUMNS else F.when(described, F.col(c)).alias(c) for c in appointments.columns]
    )


def windowed_appointments(appointments: DataFrame, as_of: dt.date, days: int = LOOKBACK_DAYS) -> DataFrame:
    """The window filter, then one row per booking (re-sent copies once)."""
    return distinct_rows(filter_date_window(appointments, as_of, days), "id_cita")


def note_types(notes: DataFrame) -> DataFrame:
    """(n_solic, tipo_cita) per booking: the long note text is reduced to its
    visit type before any shuffle."""
    return distinct_rows(
        notes.select("n_solic", classify_by_keywords("nota").alias("tipo_cita")), "n_solic"
    )


def eligible_condition() -> Column:
    """Ambulatory, not spontaneous by channel, not booked on the slot's day.
    A null channel passes (null-safe inequality, exact and case-sensitive)."""
    return (
        (F.col("tipo_cita") == AMBULATORY)
        & ~F.col("canal").eqNullSafe(SPONTANEOUS_CHANNEL)
        & (F.col("tipo_cita_2") == BOOKED_AHEAD)
    )


def with_booking_types(rows: DataFrame, notes: DataFrame) -> DataFrame:
    """Adds ``tipo_cita`` (from the note), ``tipo_cita_2`` and ``eligible``."""
    typed = rows.join(note_types(notes), rows["id_cita"] == F.col("n_solic"), "left").drop("n_solic")
    return (
        typed.withColumn("tipo_cita", F.coalesce(F.col("tipo_cita"), F.lit(AMBULATORY)))
        .withColumn("tipo_cita_2", classify_same_day("fecha_cita", "fecha_programacion"))
        .withColumn("eligible", eligible_condition())
    )


def build_extract(appointments: DataFrame, notes: DataFrame, as_of: dt.date, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Windowed, de-duplicated appointments with visit types and eligibility."""
    return with_booking_types(windowed_appointments(appointments, as_of, days), notes)


def filter_eligible(extract: DataFrame) -> DataFrame:
    return extract.filter(eligible_condition())


def patient_contacts(patients: DataFrame) -> DataFrame:
    """One contact row per patient: display name, phones, phone count and
    national id."""
    return distinct_rows(patients, "codigo_cliente").select(
        F.col("codigo_cliente").alias("_contact_id"),
        full_name("nombre", "apellido1").alias("nombre"),
        "telefono1",
        "telefono2",
        F.col("codigo1").alias("dni"),
        count_phones("telefono1", "telefono2").alias("cant_telef"),
    )


def doctor_names(staff: DataFrame) -> DataFrame:
    """(id, nombre_medico), one row per doctor."""
    return distinct_rows(staff, "codigo_personal").select(
        F.col("codigo_personal").alias("_doctor_id"), F.col("nombre_corto").alias("nombre_medico")
    )


def enrich_appointments(
    appointments: DataFrame,
    notes: DataFrame,
    patients: DataFrame,
    staff: DataFrame,
    as_of: dt.date,
    days: int = LOOKBACK_DAYS,
    by_booking: DataFrame | None = None,
) -> DataFrame:
    """Windowed appointments with note, contact details and doctor name;
    unmatched rows stay, none is multiplied (the lookups are de-duplicated).

    ``by_booking`` has further columns, one row per ``id_cita``. They are joined while
    the rows still lie by booking, before names and phones make them longer."""
    rows = windowed_appointments(appointments, as_of, days)
    if by_booking is not None:
        rows = rows.join(by_booking, "id_cita", "left")
    notes_once = distinct_rows(notes, "n_solic")
    with_note = rows.join(notes_once, rows["id_cita"] == notes_once["n_solic"], "left").drop("n_solic")
    contacts = patient_contacts(patients)
    with_contacts = with_note.join(
        contacts, with_note["id_paciente"] == contacts["_contact_id"], "left"
    ).drop("_contact_id")
    doctors = doctor_names(staff)
    out = (
        with_contacts.join(doctors, with_contacts["id_medico"] == doctors["_doctor_id"], "left")
        .drop("_doctor_id")
        .drop("cant_telef")
    )
    return (
        out.withColumn("tipo_cita", classify_by_keywords("nota"))
        .withColumn("tipo_cita_2", classify_same_day("fecha_cita", "fecha_programacion"))
    )

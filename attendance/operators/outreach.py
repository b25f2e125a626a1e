"""Call-list rows: contact columns, masking and the dated writers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendance.functions.dates import clock_text
from attendance.functions.masking import mask_national_id
from attendance.functions.text import sentinel_to_null
from attendance.sources.sinks import read_dated, write_dated

CALL_LIST_COLUMNS = (
    "id_cita",
    "id_paciente",
    "nombre",
    "telefono1",
    "telefono2",
    "fecha_cita",
    "hora_cita",
    "especialidad_medica",
    "nombre_medico",
    "ubicacion",
)

OUTREACH_COLUMNS = (
    "id_cita",
    "id_paciente",
    "dni",
    "nombre",
    "telefono1",
    "telefono2",
    "fecha_cita",
    "hora_cita",
    "especialidad_medica",
    "nombre_medico",
    "ubicacion",
)
OUTREACH_SCHEMA = (
    "id_cita bigint, id_paciente bigint, dni bigint, nombre string, telefono1 string, telefono2 string, "
    "fecha_cita date, hora_cita string, especialidad_medica string, nombre_medico string, ubicacion string"
)

SCORED_COLUMNS = ("id_cita", "id_paciente", "dni", "fecha_cita", "hora_cita", "regress", "pred_target", "pred_target_2")
SCORED_SCHEMA = (
    "id_cita bigint, id_paciente bigint, dni bigint, fecha_cita date, hora_cita string, "
    "regress double, pred_target int, pred_target_2 int"
)


def split_date_time(df: DataFrame, date: str = "fecha_cita", time: str = "hora_cita") -> DataFrame:
    """Slot as a pure date and an ``HH:mm:ss`` text."""
    return df.withColumn(date, F.col(date).cast("date")).withColumn(time, clock_text(time))


def call_list_view(rows: DataFrame, extra=()) -> DataFrame:
    """Cohort rows with contacts -> the call-list columns. Specialty and site
    are the raw values with sentinels nulled, never rare-value markers. ``extra``
    names further columns to keep."""
    return split_date_time(
        rows.withColumn("especialidad_medica", sentinel_to_null("especialidad_medica")).withColumn(
            "ubicacion", sentinel_to_null("ubicacion")
        )
    ).select(*CALL_LIST_COLUMNS, *extra)


def mask_ids(rows: DataFrame, salt: str, key: str = "id_cita") -> DataFrame:
    """Replace ``dni`` with the salted fake derived from the booking id."""
    return rows.withColumn("dni", mask_national_id(key, salt))


def write_outreach_list(flagged: DataFrame, path: str, target: dt.date) -> DataFrame:
    """Write the flagged rows as the ``target`` partition (CSV with header,
    no index column) and return what was written for that date."""
    write_dated(flagged.select(*OUTREACH_COLUMNS), path, target, fmt="csv")
    return read_dated(flagged.sparkSession, path, target, OUTREACH_SCHEMA, fmt="csv")


def write_call_list(flagged: DataFrame, path: str, target: dt.date) -> DataFrame:
    """The contact-centre copy: booking id as a 64-bit integer."""
    rows = flagged.select(*OUTREACH_COLUMNS).withColumn("id_cita", F.col("id_cita").cast("long"))
    write_dated(rows, path, target, fmt="csv")
    return read_dated(flagged.sparkSession, path, target, OUTREACH_SCHEMA, fmt="csv")


def write_scored_list(scored: DataFrame, path: str, target: dt.date) -> DataFrame:
    """Every scored cohort row, masked, with its predictions (Parquet)."""
    write_dated(scored.select(*SCORED_COLUMNS), path, target, fmt="parquet")
    return read_dated(scored.sparkSession, path, target, SCORED_SCHEMA, fmt="parquet")

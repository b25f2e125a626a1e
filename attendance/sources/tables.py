"""Declared schemas of the booking feeds and their readers.

Every feed is read with a declared schema (no inference). Feeds that may
deliver the same row twice are de-duplicated on their key; the promise is
that rows sharing a key are identical copies, so keeping one per key is exact.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

APPOINTMENTS = T.StructType(
    [
        T.StructField("id_cita", T.LongType(), False),
        T.StructField("id_paciente", T.LongType()),
        T.StructField("fecha_cita", T.DateType()),
        T.StructField("hora_cita", T.IntegerType()),
        T.StructField("fecha_programacion", T.DateType()),
        T.StructField("hora_programacion", T.IntegerType()),
        T.StructField("canal", T.StringType()),
        T.StructField("no_show", T.StringType()),
        T.StructField("edad", T.StringType()),
        T.StructField("sexo", T.IntegerType()),
        T.StructField("id_medico", T.LongType()),
        T.StructField("duracion_cita", T.IntegerType()),
        T.StructField("especialidad_medica", T.StringType()),
        T.StructField("ubicacion", T.StringType()),
        T.StructField("codigo_ecivil", T.IntegerType()),
        T.StructField("codigo_profesion", T.StringType()),
        T.StructField("garante", T.StringType()),
        T.StructField("distrito", T.StringType()),
    ]
)

OUTCOME_RECORDS = T.StructType(
    [T.StructField("id_cita", T.LongType(), False), T.StructField("fecha_registro", T.DateType())]
)

BOOKING_NOTES = T.StructType(
    [T.StructField("n_solic", T.LongType(), False), T.StructField("nota", T.StringType())]
)

PATIENTS = T.StructType(
    [
        T.StructField("codigo_cliente", T.LongType(), False),
        T.StructField("nombre", T.StringType()),
        T.StructField("apellido1", T.StringType()),
        T.StructField("apellido2", T.StringType()),
        T.StructField("telefono1", T.StringType()),
        T.StructField("telefono2", T.StringType()),
        T.StructField("codigo1", T.StringType()),
    ]
)

STAFF = T.StructType(
    [T.StructField("codigo_personal", T.LongType(), False), T.StructField("nombre_corto", T.StringType())]
)

CANCELLATIONS = T.StructType(
    [
        T.StructField("codigo_cliente", T.LongType(), False),
        T.StructField("fecha_emision", T.DateType()),
        T.StructField("fecha", T.DateType()),
        T.StructField("fecha_anul", T.DateType()),
    ]
)

# A site's extract: dates and clock times arrive as text.
APPOINTMENT_EXPORTS = T.StructType(
    [
        T.StructField("id_cita", T.LongType(), False),
        T.StructField("id_paciente", T.LongType(), False),
        T.StructField("fecha_cita", T.StringType()),
        T.StructField("hora_cita", T.StringType()),
        T.StructField("no_show", T.StringType()),
        T.StructField("canal", T.StringType()),
        T.StructField("edad", T.StringType()),
        T.StructField("sexo", T.IntegerType()),
        T.StructField("id_medico", T.DoubleType()),
        T.StructField("duracion_cita", T.IntegerType()),
        T.StructField("especialidad_medica", T.StringType()),
        T.StructField("ubicacion", T.StringType()),
        T.StructField("fecha_programacion", T.StringType()),
        T.StructField("hora_programacion", T.StringType()),
        T.StructField("codigo_ecivil", T.IntegerType()),
        T.StructField("codigo_profesion", T.StringType()),
        T.StructField("garante", T.StringType()),
        T.StructField("distrito", T.StringType()),
    ]
)

SCORE_CUTOFF = T.StructType(
    [T.StructField("_c0", T.IntegerType(), False), T.StructField("corte", T.DoubleType(), False)]
)

SCHEMAS: dict[str, T.StructType] = {
    "appointments": APPOINTMENTS,
    "outcome_records": OUTCOME_RECORDS,
    "booking_notes": BOOKING_NOTES,
    "patients": PATIENTS,
    "staff": STAFF,
    "cancellations": CANCELLATIONS,
    "appointment_exports": APPOINTMENT_EXPORTS,
    "score_cutoff": SCORE_CUTOFF,
}

# Key of each feed whose repeated rows are identical copies.
COPY_KEYS: dict[str, str] = {
    "appointments": "id_cita",
    "outcome_records": "id_cita",
    "booking_notes": "n_solic",
    "patients": "codigo_cliente",
    "staff": "codigo_personal",
    "appointment_exports": "id_cita",
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one feed with its declared schema. Column pruning and filters
    applied later reach the Parquet scan."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def distinct_rows(df: DataFrame, *key: str) -> DataFrame:
    """One row per ``key``. Valid because rows sharing the key are copies;
    apply filters first so the scan prunes and the shuffle is smaller.

    Rows are dealt by key before copies are dropped: few rows have copies, so sorting
    them in the reading tasks too would cost memory and save nothing."""
    return df.repartition(*key).dropDuplicates(list(key))


class Tables:
    """Lazy accessors to the feeds of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def appointments(self) -> DataFrame:
        return self.raw("appointments")

    @property
    def outcome_records(self) -> DataFrame:
        return self.raw("outcome_records")

    @property
    def booking_notes(self) -> DataFrame:
        return self.raw("booking_notes")

    @property
    def patients(self) -> DataFrame:
        return self.raw("patients")

    @property
    def staff(self) -> DataFrame:
        return self.raw("staff")

    @property
    def cancellations(self) -> DataFrame:
        return self.raw("cancellations")

    @property
    def appointment_exports(self) -> DataFrame:
        return self.raw("appointment_exports")

    @property
    def score_cutoff(self) -> DataFrame:
        return self.raw("score_cutoff")

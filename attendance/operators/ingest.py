"""Validation of arriving feeds: clean tables plus quarantined rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attendance.functions.dates import (
    DEFAULT_DATETIME_FORMATS,
    afternoon_flag,
    clock_gap,
    date_parts,
    day_gap,
    parse_clock_seconds,
    parse_date,
    weekday_name,
)
from attendance.functions.text import label_flag, to_numeric
from attendance.sources.tables import APPOINTMENT_EXPORTS, APPOINTMENTS, distinct_rows

DATE_TEXT = ("fecha_cita", "fecha_programacion")
TIME_TEXT = ("hora_cita", "hora_programacion")


def lowercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def named_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema``, found by name in any order and letter case and
    converted to its types. A missing or doubled name and a value of another type are
    errors that name the column."""
    found: dict[str, list[str]] = {}
    for name in df.columns:
        found.setdefault(name.lower(), []).append(name)
    wrong = [f.name for f in schema if len(found.get(f.name.lower(), [])) != 1]
    if wrong:
        raise ValueError(f"columns missing or given twice: {', '.join(wrong)}")

    def typed(field: T.StructField):
        value = F.col(f"`{found[field.name.lower()][0]}`")
        cast = value.try_cast(field.dataType)
        message = F.concat(F.lit(f"column {field.name} holds text of another type: "), value.cast("string"))
        return F.when(value.isNotNull() & cast.isNull(), F.raise_error(message).cast(field.dataType)).otherwise(cast)

    return df.select(*[typed(f).alias(f.name.lower()) for f in schema])


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType = APPOINTMENT_EXPORTS, sep: str = ";") -> DataFrame:
    """A headed, delimited extract with the columns of ``schema``, found by name (see
    :func:`named_columns`); further columns are ignored."""
    text = spark.read.option("header", True).option("sep", sep).option("mode", "FAILFAST").csv(path)
    return named_columns(text, schema)


def ingest_appointments(raw: DataFrame, out_dir: str) -> tuple[DataFrame, int]:
    """Write the clean table (one row per booking with a patient and a slot
    date), the quarantine (rows lacking either, with a reason) and a report (the
    number of re-sent rows) under ``out_dir``. Returns the clean table read back and the number of
    re-sent rows. Rerunning overwrites all three with the same content."""
    spark = raw.sparkSession
    reason = (
        F.when(F.col("id_paciente").isNull(), F.lit("null id_paciente"))
        .when(F.col("fecha_cita").isNull(), F.lit("null fecha_cita"))
    )
    tagged = raw.withColumn("reason", reason)
    parts = {"clean": tagged.filter(F.col("reason").isNull()).drop("reason"), "quarantine": tagged.filter(F.col("reason").isNotNull())}
    ids = 0
    for name, rows in parts.items():
        path = os.path.join(out_dir, name)
        distinct_rows(rows, "id_cita").write.mode("overwrite").parquet(path)
        ids += spark.read.schema(rows.schema).parquet(path).agg(F.count("id_cita")).first()[0]
    repeated = raw.count() - ids
    report = spark.createDataFrame([(repeated,)], "repeated_rows long")
    report.write.mode("overwrite").parquet(os.path.join(out_dir, "report"))
    clean = spark.read.schema(raw.schema).parquet(os.path.join(out_dir, "clean"))
    return clean, repeated


def parse_extract_datetimes(df: DataFrame, formats=DEFAULT_DATETIME_FORMATS) -> DataFrame:
    """Text dates -> DATE and clock texts -> seconds since midnight; the
    original text is kept in ``<column>_text`` for quarantine decisions."""
    out = df
    for c in DATE_TEXT:
        out = out.withColumn(f"{c}_text", F.col(c)).withColumn(c, parse_date(c, formats))
    for c in TIME_TEXT:
        out = out.withColumn(f"{c}_text", F.col(c)).withColumn(c, parse_clock_seconds(c, formats))
    return out


def preprocess_extract(exports: DataFrame, formats=DEFAULT_DATETIME_FORMATS) -> DataFrame:
    """One row per booking of a site extract with parsed dates and times,
    lead time, clock gaps, calendar parts, label, afternoon flag and numeric
    age. Other columns pass through unchanged."""
    parsed = parse_extract_datetimes(distinct_rows(exports, "id_cita"), formats)
    hours, minutes, seconds = clock_gap("hora_cita", "hora_programacion")
    _, month, day = date_parts("fecha_cita")
    return parsed.withColumns(
        {
            "difference_in_dates": day_gap("fecha_cita", "fecha_programacion"),
            "difference_in_hours": hours,
            "difference_in_minutes": minutes,
            "difference_in_seconds": seconds,
            "cita_month": month,
            "cita_day": day,
            "cita_day_of_week": weekday_name("fecha_cita"),
            "no_show_binary": label_flag("no_show"),
            "pm_cita": afternoon_flag("hora_cita"),
            "edad": to_numeric("edad", "edad"),
        }
    )


def unreadable_columns():
    """Array of the date/time columns whose text is present but unreadable."""
    return F.filter(
        F.array(
            *[
                F.when(F.col(f"{c}_text").isNotNull() & F.col(c).isNull(), F.lit(c))
                for c in DATE_TEXT + TIME_TEXT
            ]
        ),
        lambda x: x.isNotNull(),
    )


def ingest_appointment_exports(spark: SparkSession, path: str, out_dir: str, sep: str = ";") -> DataFrame:
    """Read a delimited site extract with its declared schema, parse it,
    write the rows whose dates and times all read to ``out_dir/parsed`` and
    the others with the failing columns to ``out_dir/quarantine``; return the
    parsed table read back."""
    pre = preprocess_extract(scan_delimited(spark, path, sep=sep)).withColumn("_bad", unreadable_columns())
    text_cols = [f"{c}_text" for c in DATE_TEXT + TIME_TEXT]
    good = pre.filter(F.size("_bad") == 0).drop("_bad", *text_cols)
    bad = pre.filter(F.size("_bad") > 0).select(
        "id_cita", F.array_join("_bad", ",").alias("failed_columns"), *text_cols
    )
    good.write.mode("overwrite").parquet(os.path.join(out_dir, "parsed"))
    bad.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(os.path.join(out_dir, "parsed"))


SITE_BOOKINGS = T.StructType(
    [T.StructField(f.name, T.StringType() if f.name == "id_medico" else f.dataType) for f in APPOINTMENT_EXPORTS]
)


def site_bookings(site: DataFrame, formats=DEFAULT_DATETIME_FORMATS) -> DataFrame:
    """A site's extract in the columns of the main feed, row by row, with
    ``reason`` where a date, a time or the doctor's number cannot be read."""
    parsed = parse_extract_datetimes(named_columns(site, SITE_BOOKINGS), formats)
    number = F.col("id_medico").try_cast("double")
    whole = (number == F.floor(number)) & (F.abs(number) < 2.0**63)
    bad_doctor = F.col("id_medico").isNotNull() & ~F.coalesce(whole, F.lit(False))
    unread = F.concat(unreadable_columns(), F.when(bad_doctor, F.array(F.lit("id_medico"))).otherwise(F.array()))
    return parsed.withColumn("reason", F.when(F.size(unread) > 0, F.concat(F.lit("unreadable "), F.array_join(unread, ", ")))).select(
        *[F.when(~bad_doctor, number).cast("long").alias(c) if c == "id_medico" else c for c in APPOINTMENTS.names], "reason"
    )


def unify_site_bookings(main: DataFrame, site: DataFrame, out_dir: str) -> DataFrame:
    """Both sites' bookings in one table, so that a patient's history covers both.

    Writes ``out_dir/bookings``, with ``source`` 'main' or 'site', and
    ``out_dir/quarantine``: bookings without a patient or slot date, and site bookings
    that cannot be read, with the reason. Returns the bookings read back."""
    spark = main.sparkSession
    both = (
        named_columns(main, APPOINTMENTS)
        .select(F.lit("main").alias("source"), "*", F.lit(None).cast("string").alias("reason"))
        .unionByName(site_bookings(site).select(F.lit("site").alias("source"), "*"))
    )
    missing = F.when(F.col("id_paciente").isNull(), F.lit("no id_paciente")).when(F.col("fecha_cita").isNull(), F.lit("no fecha_cita"))
    tagged = both.withColumn("reason", F.coalesce("reason", missing))
    clean = tagged.filter(F.col("reason").isNull()).drop("reason")
    faulty = tagged.filter(F.col("reason").isNotNull()).select("source", "id_cita", "reason")
    for name, rows in (("bookings", clean), ("quarantine", faulty)):
        distinct_rows(rows, "source", "id_cita").write.mode("overwrite").parquet(os.path.join(out_dir, name))
    return spark.read.schema(clean.schema).parquet(os.path.join(out_dir, "bookings"))

"""Key checks on the source tables before a run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendance.sources.tables import Tables

# Feeds joined on a key that must identify one row (repeats must be copies).
JOIN_KEYS = (
    ("appointments", "id_cita"),
    ("booking_notes", "n_solic"),
    ("patients", "codigo_cliente"),
    ("staff", "codigo_personal"),
)


def _one(name: str, n) -> DataFrame:
    return n.select(F.lit(name).alias("check"), F.col("n").cast("long").alias("n"))


def _repeated(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("c")).agg(F.count_if(F.col("c") > 1).alias("n"))


def _absent(values: DataFrame, key: str, reference: DataFrame, ref_key: str) -> DataFrame:
    v = values.select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    r = reference.select(F.col(ref_key).alias("_k")).distinct()
    return v.join(r, "_k", "left_anti").agg(F.count(F.lit(1)).alias("n"))


def validate_reference_keys(tables: Tables) -> DataFrame:
    """One row per check (check, n); n is 0 when clean."""
    a, notes, pats, staff, canc = (
        tables.appointments,
        tables.booking_notes,
        tables.patients,
        tables.staff,
        tables.cancellations,
    )
    checks = [
        _one("appointments_repeated_id", _repeated(a, "id_cita")),
        _one(
            "appointments_null_patient",
            a.filter(F.col("id_paciente").isNull()).select("id_cita").distinct().agg(F.count(F.lit(1)).alias("n")),
        ),
        _one("notes_repeated_id", _repeated(notes, "n_solic")),
        _one("patients_repeated_id", _repeated(pats, "codigo_cliente")),
        _one("staff_repeated_id", _repeated(staff, "codigo_personal")),
        _one("appointments_unknown_patient", _absent(a, "id_paciente", pats, "codigo_cliente")),
        _one("appointments_unknown_doctor", _absent(a, "id_medico", staff, "codigo_personal")),
        _one("notes_unknown_booking", _absent(notes, "n_solic", a, "id_cita")),
        _one("cancellations_unknown_patient", _absent(canc, "codigo_cliente", pats, "codigo_cliente")),
    ]
    return reduce(DataFrame.unionByName, checks)


def conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys whose repeated rows differ: min and max of a row hash disagree. The
    hash takes each value with whether it is null, as nulls alone leave no trace.
    One partial aggregate, so a repeated key never gathers its rows."""
    h = F.xxhash64(*[part for c in df.columns for part in (F.col(c).isNull(), F.col(c))])
    return df.groupBy(key).agg(F.min(h).alias("lo"), F.max(h).alias("hi")).filter(F.col("lo") != F.col("hi"))


def assert_consistent_keys(tables: Tables) -> None:
    """Fail the run when a join key has differing repeated rows."""
    problems = []
    for name, key in JOIN_KEYS:
        n = conflicting_keys(tables.raw(name), key).limit(1).count()
        if n:
            problems.append(f"{name}.{key}")
    if problems:
        raise ValueError("source keys with differing repeated rows: " + ", ".join(problems))

"""Repeat-no-show call lists: for one run date, and for a range of run dates
at once (backfills and audits)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attendance.functions.dates import LOOKBACK_DAYS, target_date_of, window_start_of
from attendance.operators.cohort import PATIENT
from attendance.operators.extract import patient_contacts, recency_order, with_booking_types
from attendance.operators.history import RULE_MISSES, RULE_ROWS, is_miss, recent_misses
from attendance.operators.outreach import call_list_view
from attendance.plans.features import DailyRun, with_contact_details
from attendance.sources.tables import Tables, distinct_rows


def repeat_no_show_call_list(run: DailyRun, n: int = RULE_ROWS, k: int = RULE_MISSES) -> DataFrame:
    """Cohort patients who missed at least ``k`` of their newest ``n`` history
    rows, with the call-list columns."""
    misses = recent_misses(run.history, n=n, rule_n=n).filter(F.col("rule_misses") >= k).select(PATIENT)
    return call_list_view(with_contact_details(run, run.cohort.join(misses, PATIENT, "inner")))


def rule_call_lists_over_range(
    tables: Tables,
    first: dt.date,
    last: dt.date,
    days: int = LOOKBACK_DAYS,
    n: int = RULE_ROWS,
    k: int = RULE_MISSES,
) -> DataFrame:
    """Repeat-rule lists for every run date in ``[first, last]``, computed in
    one plan without a per-date loop.

    For a run date the cohort is the patients whose first slot (by time, then
    id) on its target date is eligible, and their history is the eligible rows
    1 to ``days`` days before it. Rather than copying the history once per run
    date, each eligible row is assigned to the segment between consecutive
    target dates, and only the newest ``n`` rows per patient and segment are
    kept (a group limit that also runs before the shuffle): the newest ``n``
    rows before any target always lie among them. Run dates sharing a target
    (a Saturday and a Sunday) get the same list.
    """
    if last < first:
        raise ValueError("last run date is before the first")
    spark = tables.spark
    run_dates = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    targets = sorted({target_date_of(d) for d in run_dates})
    lo, hi = window_start_of(first, days), targets[-1]

    rows = tables.appointments.filter(
        F.col("fecha_cita").between(F.lit(lo), F.lit(hi)) & F.col(PATIENT).isNotNull()
    )
    extract = with_booking_types(distinct_rows(rows, "id_cita"), tables.booking_notes)
    target_lits = F.array(*[F.lit(t) for t in targets])

    # Cohort per target date: the first slot of that day must be eligible.
    day_key = F.struct(
        F.col("hora_cita").isNull().alias("no_time"),
        F.col("hora_cita").alias("time"),
        F.col("id_cita").alias("id"),
        F.col("eligible").alias("e"),
        F.col("fecha_cita").alias("d"),
    )
    cohort = (
        extract.filter(F.array_contains(target_lits, F.col("fecha_cita")))
        .groupBy(PATIENT, "fecha_cita")
        .agg(F.min(day_key).alias("_f"))
        .filter(F.col("_f.e"))
        .select(PATIENT, F.col("fecha_cita").alias("_target"), F.col("_f.id").alias("id_cita"))
    )

    # Newest n eligible rows per patient and segment between targets.
    segment = F.size(F.filter(target_lits, lambda t: t <= F.col("fecha_cita")))
    hist = extract.filter(F.col("eligible") & (F.col("fecha_cita") < F.lit(hi))).withColumn("_seg", segment)
    w_seg = Window.partitionBy(PATIENT, "_seg").orderBy(*recency_order())
    reduced = hist.withColumn("_r", F.row_number().over(w_seg)).filter(F.col("_r") <= n).select(
        PATIENT, "fecha_cita", "hora_cita", "id_cita", "no_show"
    )
    r = reduced.select(
        F.col(PATIENT).alias("_hp"),
        F.col("fecha_cita").alias("_hd"),
        F.col("hora_cita").alias("_ht"),
        F.col("id_cita").alias("_hid"),
        "no_show",
    )
    paired = cohort.join(
        r, (cohort[PATIENT] == r["_hp"]) & F.datediff(cohort["_target"], r["_hd"]).between(1, days), "inner"
    ).select(PATIENT, "_target", "id_cita", "_hd", "_ht", "_hid", "no_show")
    w_t = Window.partitionBy(PATIENT, "_target").orderBy(
        F.col("_hd").desc(), F.col("_ht").asc_nulls_last(), F.col("_hid").asc()
    )
    flagged = (
        paired.withColumn("_r", F.row_number().over(w_t))
        .filter(F.col("_r") <= n)
        .groupBy(PATIENT, "_target", "id_cita")
        .agg(F.count_if(is_miss()).alias("_m"))
        .filter(F.col("_m") >= k)
    )

    runs = spark.createDataFrame([(d, target_date_of(d)) for d in run_dates], "as_of date, _target date")
    listed = flagged.join(F.broadcast(runs), "_target", "inner")
    contacts = patient_contacts(tables.patients)
    out = listed.join(contacts, listed[PATIENT] == contacts["_contact_id"], "left")
    return out.select(
        "as_of",
        PATIENT,
        "id_cita",
        F.col("_target").alias("fecha_cita"),
        "nombre",
        "telefono1",
        "telefono2",
    )

"""Cohorts of many run dates at once, each with the inputs known on its day.

A daily run sees what was booked, cancelled and recorded by then. Replaying it
day by day would read a year of appointments per date. Here every fact is read
once and turned into the range of run dates that it counts for: a past slot
counts from the first run date that looks back on it (or from its booking day, if
later) until it is too old. A patient's counts on a run date are then a running
sum over the starts and ends of those ranges. The starts and ends are summed per
patient and day first, so a patient with very many slots brings no more rows to a
task than the range has days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attendance.functions.dates import (
    LOOKBACK_DAYS,
    afternoon_flag,
    clock_gap,
    date_parts,
    day_gap,
    target_date_of,
    weekday_name,
    window_start_of,
)
from attendance.functions.text import label_flag, sentinel_to_null, to_numeric
from attendance.operators.cancellations import drop_incomplete
from attendance.operators.cohort import PATIENT, recency_key
from attendance.operators.encoding import LABEL, RAW_TEXT_COLUMNS
from attendance.operators.extract import details_from, patient_contacts, recency_order, with_booking_types
from attendance.operators.history import RECENT_ROWS, RULE_MISSES, RULE_ROWS, is_miss, ratio_two_decimals
from attendance.sources.storage import written
from attendance.sources.tables import Tables, distinct_rows

RUN_DATE = "as_of"
_COUNTS = ("prior_app", "prior_noshow", "prior_anull")

TRAINING_COLUMNS = (
    RUN_DATE, PATIENT, "id_cita", "fecha_cita",
    "cant_adic", "app5_noshow", "prior_app", "prior_noshow", "ind_noshow", "prior_asistencias", "new_patient",
    "cant_telef", "prior_anull", "app4_noshow",
    "edad", "sexo", "id_medico", "duracion_cita", "codigo_ecivil", "codigo_profesion",
    "difference_in_dates", "difference_in_hours", "difference_in_minutes", "difference_in_seconds",
    "cita_month", "cita_day", "pm_cita", "especialidad_medica", "garante", "distrito", "ubicacion", "canal",
    "cita_day_of_week", LABEL,
)


def first_run_after(day: Column) -> Column:
    """First run date whose target date lies after ``day``: the day itself, or the
    Saturday before it for a Sunday, which Saturday's run already skips."""
    return F.when(F.dayofweek(day) == 1, F.date_sub(day, 1)).otherwise(day)


def known_bookings(tables: Tables, first: dt.date, last: dt.date, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Appointments that any run date from ``first`` to ``last`` can see, once each,
    with ``eligible`` and ``recorded_on``, the day their outcome was entered."""
    seen = details_from(tables.appointments, target_date_of(first)).filter(
        F.col("fecha_cita").between(F.lit(window_start_of(first, days)), F.lit(target_date_of(last)))
        & F.col(PATIENT).isNotNull()
    )
    recorded = tables.outcome_records.groupBy("id_cita").agg(F.min("fecha_registro").alias("recorded_on"))
    typed = with_booking_types(distinct_rows(seen, "id_cita"), tables.booking_notes)
    return typed.join(recorded, "id_cita", "left").drop("tipo_cita", "tipo_cita_2")


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every day from ``first`` to ``last``."""
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def cohorts(bookings: DataFrame, run_dates: Sequence[dt.date]) -> DataFrame:
    """Each run date's cohort: patients whose first slot on the target date, of those
    booked by the run date, is eligible. Has that slot's columns and ``cant_adic``,
    the patient's other eligible slots of the day."""
    spark = bookings.sparkSession
    runs = spark.createDataFrame([(d, target_date_of(d)) for d in run_dates], f"{RUN_DATE} date, fecha_cita date")
    booked = bookings.join(F.broadcast(runs), "fecha_cita").filter(
        F.coalesce(F.col("fecha_programacion") <= F.col(RUN_DATE), F.lit(True))
    )
    slot = F.struct(*[c for c in bookings.columns if c != PATIENT])
    chosen = booked.groupBy(RUN_DATE, PATIENT).agg(
        F.min(F.struct(recency_key().alias("_order"), slot.alias("_slot"))).alias("_first"),
        F.count_if("eligible").alias("_eligible"),
    )
    return chosen.filter("_first._slot.eligible").select(
        RUN_DATE, PATIENT, (F.col("_eligible") - 1).alias("cant_adic"), "_first._slot.*"
    )


def past_slots(bookings: DataFrame, first: dt.date, last: dt.date, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Eligible slots with the run dates they are history for: from ``_from``, before
    ``_until``; a miss is known from ``_miss_from`` on, else that is null."""
    start = F.greatest(first_run_after(F.col("fecha_cita")), F.col("fecha_programacion"), F.lit(first))
    return (
        bookings.filter("eligible")
        .select(
            PATIENT, "fecha_cita", "hora_cita", "id_cita", start.alias("_from"),
            first_run_after(F.date_add("fecha_cita", days)).alias("_until"),
            F.when(is_miss() & F.col("recorded_on").isNotNull(), F.greatest("recorded_on", start)).alias("_miss_from"),
        )
        .filter((F.col("_from") < F.col("_until")) & (F.col("_from") <= F.lit(last)))
    )


def past_cancellations(cancellations: DataFrame, first: dt.date, last: dt.date, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Complete cancellations with the run dates they count for, as in :func:`past_slots`."""
    start = F.greatest(first_run_after(F.date_sub("fecha", 1)), F.col("fecha_anul"), F.lit(first))
    return (
        drop_incomplete(cancellations)
        .select(
            F.col("codigo_cliente").alias(PATIENT), start.alias("_from"),
            first_run_after(F.date_add("fecha", days)).alias("_until"),
        )
        .filter((F.col("_from") < F.col("_until")) & (F.col("_from") <= F.lit(last)))
    )


def _changes(rows: DataFrame, last: dt.date, **steps: Column) -> DataFrame:
    """(patient, day, change of each count), where ``steps`` gives a count the day
    from which a row adds one to it; all end with ``_until``."""
    zero = {c: F.lit(0).cast("long") for c in _COUNTS}
    changes = []
    for count, start in steps.items():
        counted = start.isNotNull() & (start < F.col("_until"))
        for day, by in ((start, 1), (F.col("_until"), -1)):
            change = zero | {count: F.lit(by).cast("long")}
            changes.append(F.when(counted, F.struct(day.alias("_day"), *[v.alias(k) for k, v in change.items()])))
    long = rows.select(PATIENT, F.explode(F.array(*changes)).alias("_c")).select(PATIENT, "_c.*")
    return long.filter(F.col("_day") <= F.lit(last))


def with_history_counts(cohort: DataFrame, slots: DataFrame, cancelled: DataFrame, last: dt.date) -> DataFrame:
    """``cohort`` plus its prior appointments, known misses and cancellations."""
    changes = _changes(slots, last, prior_app=F.col("_from"), prior_noshow=F.col("_miss_from")).unionByName(
        _changes(cancelled, last, prior_anull=F.col("_from"))
    )
    daily = changes.groupBy(PATIENT, "_day").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    asked = cohort.select(
        PATIENT, F.col(RUN_DATE).alias("_day"), *[F.lit(0).cast("long").alias(c) for c in _COUNTS],
        F.struct(*[c for c in cohort.columns if c != PATIENT]).alias("_row"),
    )
    # a day's changes come before the cohort row of that day
    so_far = Window.partitionBy(PATIENT).orderBy("_day", F.col("_row").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    summed = daily.unionByName(asked, allowMissingColumns=True).select(
        PATIENT, "_row", *[F.sum(c).over(so_far).alias(c) for c in _COUNTS]
    )
    return summed.filter(F.col("_row").isNotNull()).select(PATIENT, *_COUNTS, "_row.*")


def with_recent_misses(cohort: DataFrame, slots: DataFrame) -> DataFrame:
    """``cohort`` plus ``app5_noshow`` and ``app4_noshow``.

    Of the slots that become history on one run date only the newest few can ever be
    among a patient's newest: later ones outlast them. So few are kept per patient."""
    newest_of_day = Window.partitionBy(PATIENT, "_from").orderBy(*recency_order())
    few = slots.withColumn("_place", F.row_number().over(newest_of_day)).filter(F.col("_place") <= RECENT_ROWS)
    recent = few.groupBy(PATIENT).agg(
        F.sort_array(
            F.collect_list(F.struct(recency_key().alias("order"), "_from", "_until", "_miss_from"))
        ).alias("_recent")
    )
    day = F.col(RUN_DATE)
    seen = F.slice(F.filter("_recent", lambda s: (s["_from"] <= day) & (day < s["_until"])), 1, RECENT_ROWS)

    def misses(n: int) -> Column:
        return F.size(F.filter(F.slice("_recent", 1, n), lambda s: s["_miss_from"] <= day))

    joined = cohort.join(recent, PATIENT, "left").withColumn("_recent", F.coalesce(seen, F.array()))
    return joined.withColumns(
        {
            "app5_noshow": misses(RECENT_ROWS).cast("long"),
            "app4_noshow": F.when(misses(RULE_ROWS) >= RULE_MISSES, 1).otherwise(0).cast("int"),
        }
    ).drop("_recent")


def written_bookings(tables: Tables, first: dt.date, last: dt.date, days: int = LOOKBACK_DAYS) -> DataFrame:
    """:func:`known_bookings`, kept in the shared folder. They serve any run dates
    from ``first`` to ``last``."""
    return written(known_bookings(tables, first, last, days), "bookings")


def cohort_inputs(
    tables: Tables,
    first: dt.date,
    last: dt.date,
    days: int = LOOKBACK_DAYS,
    bookings: DataFrame | None = None,
    run_dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """One row per run date from ``first`` to ``last`` and patient of its cohort: the
    model inputs as known on that day, before rare values are collapsed, the final
    outcome, and ``recorded_on``. ``bookings`` are :func:`written_bookings` of these run
    dates or more, where the caller has them already. With ``run_dates`` only these dates
    of the range have rows."""
    if last < first:
        raise ValueError("the last run date is before the first")
    bookings = written_bookings(tables, first, last, days) if bookings is None else bookings
    slots = past_slots(bookings, first, last, days)
    rows = with_history_counts(
        cohorts(bookings, run_dates or days_between(first, last)),
        slots,
        past_cancellations(tables.cancellations, first, last, days),
        last,
    )
    rows = with_recent_misses(rows, slots)
    phones = patient_contacts(tables.patients).select(F.col("_contact_id").alias(PATIENT), "cant_telef")
    hours, minutes, seconds = clock_gap("hora_cita", "hora_programacion")
    _, month, day = date_parts("fecha_cita")
    misses = F.col("prior_noshow")
    return rows.join(phones, PATIENT, "left").withColumns(
        {
            "ind_noshow": F.when(misses > 0, ratio_two_decimals(misses, F.col("prior_app"))).otherwise(F.lit(0.0)),
            "prior_asistencias": F.col("prior_app") - misses,
            "new_patient": F.when(F.col("prior_app") == 0, 1).otherwise(0).cast("int"),
            "cant_telef": F.coalesce("cant_telef", F.lit(0)).cast("int"),
            "edad": to_numeric("edad", "edad"),
            "codigo_profesion": to_numeric("codigo_profesion", "codigo_profesion"),
            "difference_in_dates": day_gap("fecha_cita", "fecha_programacion"),
            "difference_in_hours": hours,
            "difference_in_minutes": minutes,
            "difference_in_seconds": seconds,
            "cita_month": month,
            "cita_day": day,
            "pm_cita": afternoon_flag("hora_cita"),
            **{c: sentinel_to_null(c) for c in RAW_TEXT_COLUMNS},
            "cita_day_of_week": weekday_name("fecha_cita"),
            LABEL: label_flag("no_show"),
        }
    ).select(*TRAINING_COLUMNS, "recorded_on")


def point_in_time_training_set(
    tables: Tables,
    first: dt.date,
    last: dt.date,
    training_day: dt.date,
    days: int = LOOKBACK_DAYS,
    bookings: DataFrame | None = None,
    inputs: DataFrame | None = None,
) -> DataFrame:
    """:func:`cohort_inputs` whose outcome was entered by ``training_day``. ``inputs`` are
    those of these run dates or more, where the caller has them already."""
    if inputs is None:
        rows = cohort_inputs(tables, first, last, days, bookings)
    else:
        rows = inputs.filter(F.col(RUN_DATE).between(F.lit(first), F.lit(last)))
    return rows.filter(F.col("recorded_on") <= F.lit(training_day)).drop("recorded_on")

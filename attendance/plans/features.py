"""One feature row per cohort patient, for one run date.

The plan reads the appointment window once; the newest-row aggregate, the
eligible rows and the history branches share that scan and its exchange.
Every per-patient table joined onto the cohort has one row per patient, so
these joins carry no skew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendance.functions.dates import LOOKBACK_DAYS, target_date_of
from attendance.operators.cancellations import (
    cancellations_in_window,
    count_prior_cancellations,
    drop_incomplete,
)
from attendance.operators.cohort import (
    PATIENT,
    attach_latest_date,
    select_cohort,
    select_history,
    select_same_day_extras,
)
from attendance.operators.extract import build_extract, details_from, doctor_names, patient_contacts
from attendance.operators.history import (
    RULE_MISSES,
    count_same_day_extras,
    history_totals,
    ratio_two_decimals,
    recent_misses,
)
from attendance.sources.storage import written
from attendance.sources.tables import Tables

FEATURE_COLUMNS = (
    "cant_adic",
    "app5_noshow",
    "prior_app",
    "prior_noshow",
    "ind_noshow",
    "prior_asistencias",
    "new_patient",
    "cant_telef",
    "prior_anull",
    "app4_noshow",
)


class DailyRun:
    """The frames of one run date: extract, cohort, extras and history.

    The extract (window filter, de-duplication, note types) feeds the
    newest-row aggregate and the eligible rows, and these feed the cohort, the
    extras and the history. Each branch prunes different columns, so Spark would
    scan, de-duplicate and join the window once per branch. Both tables are
    therefore written once to the shared folder, from which each branch reads its
    own columns. Slots before the target date are kept without the columns that
    only describe a slot to be scored.
    """

    def __init__(self, tables: Tables, as_of: dt.date, days: int = LOOKBACK_DAYS, materialize: bool = True):
        self.tables = tables
        self.as_of = as_of
        self.days = days
        self.target = target_date_of(as_of)
        extract = build_extract(details_from(tables.appointments, self.target), tables.booking_notes, as_of, days)
        self.extract = written(extract, "extract") if materialize else extract
        attached = attach_latest_date(self.extract)
        self.attached = written(attached, "attached") if materialize else attached
        self.cohort = select_cohort(self.attached, self.target)
        self.extras = select_same_day_extras(self.attached, self.target)
        self.history = select_history(self.attached, days)

    def complete_cancellations(self) -> DataFrame:
        return drop_incomplete(cancellations_in_window(self.tables.cancellations, self.as_of, self.days))


def with_contact_details(run: DailyRun, rows: DataFrame) -> DataFrame:
    """``rows`` of the cohort plus display name, phones, national id, phone count
    and doctor name."""
    contacts = patient_contacts(run.tables.patients)
    doctors = doctor_names(run.tables.staff)
    rows = rows.join(contacts, rows[PATIENT] == contacts["_contact_id"], "left").drop("_contact_id")
    return rows.join(doctors, rows["id_medico"] == doctors["_doctor_id"], "left").drop("_doctor_id")


def patient_feature_rows(run: DailyRun, with_contacts: bool = False) -> DataFrame:
    """Cohort appointment rows (all columns) plus the ten history features.

    Absent counts become 0; ``new_patient`` is 1 exactly when ``prior_app`` is 0.
    With ``with_contacts`` the display name, phones, national id and doctor
    name are carried along for the call list.
    """
    cohort = run.cohort
    totals = history_totals(run.history)
    recent = recent_misses(run.history)
    extras = count_same_day_extras(run.extras)
    cancels = count_prior_cancellations(run.complete_cancellations(), cohort, run.target, run.days)
    rows = (
        cohort.join(extras, PATIENT, "left")
        .join(totals, PATIENT, "left")
        .join(recent, PATIENT, "left")
        .join(cancels, PATIENT, "left")
    )
    if with_contacts:
        rows = with_contact_details(run, rows)
    else:
        phones = patient_contacts(run.tables.patients).select("_contact_id", "cant_telef")
        rows = rows.join(phones, rows[PATIENT] == phones["_contact_id"], "left").drop("_contact_id")
    prior_app = F.coalesce(F.col("prior_app"), F.lit(0))
    prior_noshow = F.coalesce(F.col("prior_noshow"), F.lit(0))
    return rows.withColumns(
        {
            "cant_adic": F.coalesce(F.col("cant_adic"), F.lit(0)),
            "app5_noshow": F.coalesce(F.col("app5_noshow"), F.lit(0)),
            "prior_app": prior_app,
            "prior_noshow": prior_noshow,
            "ind_noshow": F.when(prior_noshow > 0, ratio_two_decimals(prior_noshow, prior_app)).otherwise(
                F.lit(0.0)
            ),
            "prior_asistencias": prior_app - prior_noshow,
            "new_patient": F.when(prior_app == 0, 1).otherwise(0).cast("int"),
            "cant_telef": F.coalesce(F.col("cant_telef"), F.lit(0)).cast("int"),
            "prior_anull": F.coalesce(F.col("prior_anull"), F.lit(0)),
            "app4_noshow": F.when(F.col("rule_misses") >= RULE_MISSES, 1).otherwise(0).cast("int"),
        }
    ).drop("rule_misses")


def patient_features(run: DailyRun) -> DataFrame:
    """The published feature view: cohort keys, slot and the ten features."""
    return patient_feature_rows(run).select(PATIENT, "id_cita", "fecha_cita", "hora_cita", *FEATURE_COLUMNS)

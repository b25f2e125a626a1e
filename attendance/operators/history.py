"""Per-patient history aggregates.

All counts come from one grouped aggregate with conditional counts, so the
history is exchanged once; the recent-miss counts come from the (pre-limited)
newest five rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attendance.functions.text import MISSED
from attendance.operators.cohort import PATIENT, last_n_per_patient

RECENT_ROWS = 5
RULE_ROWS = 4
RULE_MISSES = 2


def is_miss(outcome: str = "no_show") -> Column:
    return F.col(outcome) == F.lit(MISSED)


def ratio_two_decimals(num: Column, den: Column) -> Column:
    """num / den to two decimals, halves to even on the scaled value."""
    return F.rint(num / den * 100) / 100


def history_totals(history: DataFrame) -> DataFrame:
    """(id_paciente, prior_app, prior_noshow) for patients with history."""
    return history.groupBy(PATIENT).agg(
        F.count(F.lit(1)).alias("prior_app"), F.count_if(is_miss()).alias("prior_noshow")
    )


def recent_misses(history: DataFrame, n: int = RECENT_ROWS, rule_n: int = RULE_ROWS) -> DataFrame:
    """(id_paciente, app5_noshow, rule_misses): misses among the newest ``n``
    and newest ``rule_n`` history rows, from one limited window."""
    top = last_n_per_patient(history, max(n, rule_n), "_cont")
    return top.groupBy(PATIENT).agg(
        F.count_if((F.col("_cont") <= n) & is_miss()).alias("app5_noshow"),
        F.count_if((F.col("_cont") <= rule_n) & is_miss()).alias("rule_misses"),
    )


def count_same_day_extras(extras: DataFrame) -> DataFrame:
    return extras.groupBy(PATIENT).agg(F.count(F.lit(1)).alias("cant_adic"))


def count_recent_no_shows(history: DataFrame, n: int = RECENT_ROWS) -> DataFrame:
    """Patients with at least one miss among their newest ``n`` history rows."""
    top = last_n_per_patient(history, n, "_cont")
    return (
        top.filter(is_miss())
        .groupBy(PATIENT)
        .agg(F.count(F.lit(1)).alias("app5_noshow"))
    )


def flag_repeat_no_show(history: DataFrame, n: int = RULE_ROWS, k: int = RULE_MISSES) -> DataFrame:
    """Patients who missed at least ``k`` of their newest ``n`` history rows."""
    top = last_n_per_patient(history, n, "_cont")
    return (
        top.groupBy(PATIENT)
        .agg(F.count_if(is_miss()).alias("_misses"))
        .filter(F.col("_misses") >= k)
        .select(PATIENT, F.lit(1).alias("app4_noshow"))
    )


def count_prior_appointments(history: DataFrame) -> DataFrame:
    return history_totals(history).select(PATIENT, "prior_app")


def count_prior_no_shows(history: DataFrame) -> DataFrame:
    return history.filter(is_miss()).groupBy(PATIENT).agg(F.count(F.lit(1)).alias("prior_noshow"))


def no_show_ratio(history: DataFrame) -> DataFrame:
    t = history_totals(history)
    return t.select(PATIENT, ratio_two_decimals(F.col("prior_noshow"), F.col("prior_app")).alias("ind_noshow"))


def count_prior_attended(history: DataFrame) -> DataFrame:
    t = history_totals(history)
    return t.select(PATIENT, (F.col("prior_app") - F.col("prior_noshow")).alias("prior_asistencias"))


def distinct_patients(history: DataFrame) -> DataFrame:
    return history.select(PATIENT).distinct()


def flag_new_patient(cohort: DataFrame, history: DataFrame) -> DataFrame:
    """new_patient = 1 for cohort patients without history (anti-join as a flag)."""
    known = distinct_patients(history).withColumn("_known", F.lit(True))
    return cohort.select(PATIENT).join(known, PATIENT, "left").select(
        PATIENT, F.when(F.col("_known"), 0).otherwise(1).cast("int").alias("new_patient")
    )

"""Models trained on the cohorts of many run dates, and what follows from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendance.operators.cohort import PATIENT
from attendance.operators.encoding import LABEL, RAW_TEXT_COLUMNS
from attendance.operators.evaluation import RULE, apply_cutoff
from attendance.operators.model import HOLDOUT_FRACTION, SCORE, SEED, NoShowModel, fit_typed, split_train_test
from attendance.operators.running import running_totals
from attendance.plans.training_set import (
    RUN_DATE,
    cohort_inputs,
    days_between,
    point_in_time_training_set,
    written_bookings,
)
from attendance.sources.cutoff import load_cutoff, require_cutoff
from attendance.sources.storage import fresh_path, written
from attendance.sources.tables import Tables

ROW_KEY = (PATIENT, RUN_DATE)

# Inputs compared by value, and those compared by their distribution.
DRIFT_CATEGORIES = (*RAW_TEXT_COLUMNS, "sexo", "id_medico", "codigo_ecivil", "codigo_profesion")
DRIFT_NUMBERS = (
    "edad", "duracion_cita", "cant_adic", "app5_noshow", "prior_app", "prior_noshow", "prior_asistencias",
    "new_patient", "cant_telef", "prior_anull", "difference_in_dates", "difference_in_hours",
    "difference_in_minutes", "difference_in_seconds", "pm_cita",
)


def saved_model(rows: DataFrame, seed: int = SEED, path: str | None = None) -> NoShowModel:
    """Train on ``rows`` of :mod:`attendance.plans.training_set`, save, and load again."""
    spark = rows.sparkSession
    path = path or fresh_path(spark, "no_show_model")
    fit_typed(rows, ROW_KEY, seed).save(path)
    return NoShowModel.load(spark, path)


def train_over_days(
    rows: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = SEED, path: str | None = None
) -> tuple[NoShowModel, DataFrame]:
    """Train on the run dates' rows of most patients. Returns the saved model and the
    rows of the others, which it never saw; all rows of a patient are on one side."""
    sides = written(split_train_test(rows, fraction, seed), "sides")
    model = saved_model(sides.filter(F.col("side") == "train").drop("side"), seed, path)
    return model, sides.filter(F.col("side") == "test").drop("side")


def held_out_scores(rows: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = SEED) -> DataFrame:
    """(run date, patient, label, score) of the held-out patients."""
    model, held_out = train_over_days(rows, fraction, seed)
    return model.score_typed(held_out, (RUN_DATE,)).select(RUN_DATE, PATIENT, LABEL, SCORE)


def cutoff_tradeoff(scored: DataFrame, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """For each distinct score taken as the cutoff: the calls it costs, the missed
    appointments among them, and precision and recall."""
    per_score = scored.groupBy(F.col(score).alias("corte")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col(label) == 1).alias("hits")
    )
    totals = running_totals(per_score, F.lit(0), -F.col("corte"), ("calls", "hits"))
    missed = scored.agg(F.count_if(F.col(label) == 1).alias("_missed"))
    return totals.crossJoin(F.broadcast(missed)).select(
        "corte", "calls", "hits", (F.col("hits") / F.col("calls")).alias("precision"),
        F.try_divide("hits", "_missed").alias("recall"),
    )


def backtest_outreach(
    tables: Tables, train: tuple[dt.date, dt.date], test: tuple[dt.date, dt.date], last_outcomes: dt.date, seed: int = SEED
) -> DataFrame:
    """What the outreach lists of past run dates would have achieved.

    The model learns from the run dates of ``train``, with outcomes entered up to the
    first day of ``test``; the lists of ``test`` are then judged by outcomes entered up
    to ``last_outcomes``. One row per run date that has any."""
    if train[1] >= test[0]:
        raise ValueError("the training run dates must end before the tested ones begin")
    require_cutoff(tables.score_cutoff)
    bookings = written_bookings(tables, train[0], test[1])
    model = saved_model(point_in_time_training_set(tables, *train, training_day=test[0], bookings=bookings), seed)
    rows = point_in_time_training_set(tables, *test, training_day=last_outcomes, bookings=bookings)
    scored = apply_cutoff(model.score_typed(rows, (RUN_DATE, RULE)), load_cutoff(tables.score_cutoff))
    missed, ruled = F.col(LABEL) == 1, F.col(RULE) == 1
    listed = ruled | (F.col("pred_target") == 1)
    return scored.groupBy(RUN_DATE).agg(
        F.count(F.lit(1)).alias("cohort"), F.count_if(missed).alias("missed"),
        F.count_if(ruled).alias("rule_flagged"), F.count_if(ruled & missed).alias("rule_hits"),
        F.count_if(listed).alias("listed"), F.count_if(listed & missed).alias("hits"),
    )


def forecast_missed_by_session(history: DataFrame, cohort: DataFrame, seed: int = SEED) -> DataFrame:
    """Expected missed appointments of each doctor's half-day of ``cohort``, from a model
    of ``history``: booked patients, the sum of their risks, and the probability that at
    least one of them misses."""
    named = cohort.withColumns({"_doctor": F.col("id_medico"), "_half": F.col("pm_cita")})
    risks = saved_model(history, seed).score_typed(named, ("_doctor", "_half"))
    risk = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col(SCORE)))
    none_misses = F.exp(F.sum(F.log1p(-F.least(risk, F.lit(1 - 1e-15)))))
    grouped = risks.groupBy(F.col("_doctor").alias("id_medico"), F.col("_half").alias("pm_cita")).agg(
        F.count(F.lit(1)).alias("booked"), F.sum(risk).alias("expected"), (1 - none_misses).alias("_any")
    )
    p_any = F.when(F.col("booked") == 1, F.col("expected")).otherwise(F.least("_any", "expected"))
    return grouped.select("id_medico", "pm_cita", "booked", "expected", p_any.alias("p_any"))


def cohort_of(tables: Tables, as_of: dt.date, inputs: DataFrame | None = None) -> DataFrame:
    """The inputs of one run date's cohort, whatever becomes of it. ``inputs`` are
    :func:`cohort_inputs` of this run date and others, where the caller has them already."""
    rows = cohort_inputs(tables, as_of, as_of) if inputs is None else inputs.filter(F.col(RUN_DATE) == F.lit(as_of))
    return rows.drop("recorded_on")


def history_and_cohort(
    tables: Tables, first: dt.date, last: dt.date, training_day: dt.date, as_of: dt.date
) -> tuple[DataFrame, DataFrame]:
    """The training set of the run dates from ``first`` to ``last``, and the cohort of
    ``as_of``. The inputs of both are worked out together and kept in the shared folder."""
    start, end = min(first, as_of), max(last, as_of)
    bookings = written_bookings(tables, start, end)
    run_dates = sorted({*days_between(first, last), as_of})
    inputs = written(cohort_inputs(tables, start, end, bookings=bookings, run_dates=run_dates), "inputs")
    history = point_in_time_training_set(tables, first, last, training_day, inputs=inputs)
    return history, cohort_of(tables, as_of, inputs)

"""Runnable jobs over a folder of feed tables.

Each function takes ``(spark, tables_dir)`` plus optional parameters, reads
the feeds it needs from ``tables_dir`` and returns a DataFrame. Jobs that
write datasets or models put them below the cluster's shared folder
(``spark.checkpoint.dir``) unless an output folder is given.

SQL files beside this module state, for DuckDB over the same tables, what
several jobs return; the test-suite compares the two.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attendance.functions import dates as fd
from attendance.functions import text as ft
from attendance.functions.masking import mask_national_id as _mask
from attendance.operators import bookings as bk
from attendance.operators import cancellations as oc
from attendance.operators import cohort as co
from attendance.operators import drift as dr
from attendance.operators import encoding as enc
from attendance.operators import evaluation as ev
from attendance.operators import extract as ex
from attendance.operators import history as hi
from attendance.operators import ingest as ing
from attendance.operators import model as mo
from attendance.operators import outreach as ou
from attendance.operators import validation as va
from attendance.plans import features as pf
from attendance.plans import outreach as po
from attendance.plans import rule_lists as rl
from attendance.plans import training as tr
from attendance.plans import training_set as ts
from attendance.sources.cutoff import load_cutoff as _load_cutoff
from attendance.sources.cutoff import require_cutoff
from attendance.sources.storage import fresh_path, written
from attendance.sources.tables import Tables, distinct_rows, table_path

DEFAULT_AS_OF = dt.date(2025, 9, 10)
DEFAULT_RANGE = (dt.date(2025, 8, 1), dt.date(2025, 9, 10))
DEFAULT_SALT = "outreach"
# Run dates to learn from, and the day up to which their outcomes are known.
TRAINING_RANGE = (dt.date(2025, 3, 10), dt.date(2025, 9, 9))
TRAINING_DAY = dt.date(2025, 9, 10)
BACKTEST_TRAIN = (dt.date(2025, 3, 10), dt.date(2025, 8, 10))
BACKTEST_TEST = (dt.date(2025, 8, 11), dt.date(2025, 9, 9))

_SQL_DIR = os.path.dirname(__file__)


def result_sql(name: str) -> str | None:
    """DuckDB SQL stating what job ``name`` returns, when there is one."""
    path = os.path.join(_SQL_DIR, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def available_sql() -> dict[str, str]:
    return {
        f[:-4]: result_sql(f[:-4])
        for f in sorted(os.listdir(_SQL_DIR))
        if f.endswith(".sql")
    }


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _appointments_once(spark, tables_dir) -> DataFrame:
    return distinct_rows(_t(spark, tables_dir).appointments, "id_cita")


# ---------------------------------------------------------------- row-level


def target_date(spark, tables_dir):
    a = _t(spark, tables_dir).appointments
    days = a.select(F.col("fecha_cita").alias("as_of")).filter(F.col("as_of").isNotNull()).distinct()
    return days.select("as_of", fd.target_date("as_of").alias("fecha_gestion"), fd.window_start("as_of").alias("fecha_relacion"))


def day_gap(spark, tables_dir):
    return _appointments_once(spark, tables_dir).select(
        "id_cita", fd.day_gap("fecha_cita", "fecha_programacion").alias("difference_in_dates")
    )


def clock_gap(spark, tables_dir):
    h, m, s = fd.clock_gap("hora_cita", "hora_programacion")
    return _appointments_once(spark, tables_dir).select(
        "id_cita", h.alias("difference_in_hours"), m.alias("difference_in_minutes"), s.alias("difference_in_seconds")
    )


def date_parts(spark, tables_dir):
    y, m, d = fd.date_parts("fecha_cita")
    return _appointments_once(spark, tables_dir).select(
        "id_cita", y.alias("year_cita"), m.alias("cita_month"), d.alias("cita_day")
    )


def weekday_name(spark, tables_dir):
    return _appointments_once(spark, tables_dir).select("id_cita", fd.weekday_name("fecha_cita").alias("cita_day_of_week"))


def label_flag(spark, tables_dir):
    return _appointments_once(spark, tables_dir).select("id_cita", ft.label_flag("no_show").alias("no_show_binary"))


def afternoon_flag(spark, tables_dir):
    return _appointments_once(spark, tables_dir).select("id_cita", fd.afternoon_flag("hora_cita").alias("pm_cita"))


def combine_date_time(spark, tables_dir):
    return _appointments_once(spark, tables_dir).select(
        "id_cita", fd.combine_date_time("fecha_cita", "hora_cita").alias("slot_at")
    )


def split_date_time(spark, tables_dir):
    return ou.split_date_time(_appointments_once(spark, tables_dir)).select("id_cita", "fecha_cita", "hora_cita")


def sentinel_to_null(spark, tables_dir):
    cols = ("canal", "no_show", "especialidad_medica", "ubicacion", "codigo_profesion", "garante", "distrito")
    a = _appointments_once(spark, tables_dir)
    return a.select(
        "id_cita",
        *[ft.sentinel_to_null(c).alias(c) for c in cols[:2]],
        ft.sentinel_to_null("edad", ft.AGE_SENTINELS).alias("edad"),
        *[ft.sentinel_to_null(c).alias(c) for c in cols[2:]],
    )


def classify_same_day(spark, tables_dir):
    return _appointments_once(spark, tables_dir).select(
        "id_cita", ft.classify_same_day("fecha_cita", "fecha_programacion").alias("tipo_cita_2")
    )


def classify_by_keywords(spark, tables_dir):
    return ex.note_types(_t(spark, tables_dir).booking_notes)


def full_name(spark, tables_dir):
    p = distinct_rows(_t(spark, tables_dir).patients, "codigo_cliente")
    return p.select("codigo_cliente", ft.full_name("nombre", "apellido1").alias("nombre"))


def count_phones(spark, tables_dir):
    p = distinct_rows(_t(spark, tables_dir).patients, "codigo_cliente")
    return p.select("codigo_cliente", ft.count_phones("telefono1", "telefono2").alias("cant_telef"))


def _exports_once(spark, tables_dir):
    return distinct_rows(_t(spark, tables_dir).appointment_exports, "id_cita")


def parse_datetime(spark, tables_dir):
    e = _exports_once(spark, tables_dir)
    return e.select(
        "id_cita",
        fd.parse_date("fecha_cita").alias("fecha_cita"),
        fd.parse_clock_seconds("hora_cita").alias("hora_cita"),
        fd.parse_date("fecha_programacion").alias("fecha_programacion"),
        fd.parse_clock_seconds("hora_programacion").alias("hora_programacion"),
    )


def to_numeric(spark, tables_dir):
    e = _exports_once(spark, tables_dir)
    return e.select(
        "id_cita",
        ft.to_numeric("edad", "edad").alias("edad"),
        ft.to_numeric("codigo_profesion", "codigo_profesion").alias("codigo_profesion"),
    )


PREPROCESS_COLUMNS = (
    "id_cita", "id_paciente", "fecha_cita", "hora_cita", "fecha_programacion", "hora_programacion",
    "difference_in_dates", "difference_in_hours", "difference_in_minutes", "difference_in_seconds",
    "cita_month", "cita_day", "cita_day_of_week", "no_show_binary", "pm_cita", "edad",
)


def preprocess_extract(spark, tables_dir):
    return ing.preprocess_extract(_t(spark, tables_dir).appointment_exports).select(*PREPROCESS_COLUMNS)


# ---------------------------------------------------------------- extract and cohort


def filter_date_window(spark, tables_dir, as_of=DEFAULT_AS_OF):
    w = ex.windowed_appointments(_t(spark, tables_dir).appointments, as_of)
    return w.select("id_cita", "id_paciente", "fecha_cita")


def _extract(spark, tables_dir, as_of):
    t = _t(spark, tables_dir)
    return ex.build_extract(t.appointments, t.booking_notes, as_of)


def _ranked(spark, tables_dir, as_of):
    return co.rank_by_recency(_extract(spark, tables_dir, as_of))


def rank_by_recency(spark, tables_dir, as_of=DEFAULT_AS_OF, slots=None):
    """``slots`` are the run's windowed rows, where the caller has them already."""
    slots = ex.windowed_appointments(_t(spark, tables_dir).appointments, as_of) if slots is None else slots
    return co.rank_by_recency(slots.select("id_cita", "id_paciente", "fecha_cita", "hora_cita")).select("id_cita", "id_paciente", "enu")


def enrich_appointments(spark, tables_dir, as_of=DEFAULT_AS_OF):
    t = _t(spark, tables_dir)
    enu = rank_by_recency(spark, tables_dir, as_of).select("id_cita", "enu")
    rich = ex.enrich_appointments(t.appointments, t.booking_notes, t.patients, t.staff, as_of, by_booking=enu)
    return rich.select(
        "id_cita", "id_paciente", "fecha_cita", "hora_cita", "canal", "no_show", "nota", "nombre",
        "telefono1", "telefono2", "dni", "nombre_medico", "tipo_cita", "tipo_cita_2", "enu",
    )


def filter_eligible(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return ex.filter_eligible(_ranked(spark, tables_dir, as_of)).select("id_cita", "id_paciente", "fecha_cita", "enu")


def _with_enu(spark, tables_dir, as_of, df, slots=None):
    enu = rank_by_recency(spark, tables_dir, as_of, slots).select("id_cita", "enu")
    return df.join(enu, "id_cita", "inner")


def attach_latest_date(spark, tables_dir, as_of=DEFAULT_AS_OF):
    # the newest dates and the numbers follow from the same few columns of the extract
    extract = _extract(spark, tables_dir, as_of).select("id_cita", "id_paciente", "fecha_cita", "hora_cita", "eligible")
    slots = written(extract, "slots")
    return _with_enu(spark, tables_dir, as_of, co.attach_latest_date(slots), slots).select("id_cita", "id_paciente", "enu", "ult_fecha", "dif_dias")


def latest_per_patient(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return co.latest_per_patient(_extract(spark, tables_dir, as_of))


def _run(spark, tables_dir, as_of) -> pf.DailyRun:
    return pf.DailyRun(_t(spark, tables_dir), as_of)


def select_cohort(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return _run(spark, tables_dir, as_of).cohort.select("id_paciente", "id_cita", "fecha_cita", "hora_cita", "no_show")


def select_same_day_extras(spark, tables_dir, as_of=DEFAULT_AS_OF):
    extras = _run(spark, tables_dir, as_of).extras
    return _with_enu(spark, tables_dir, as_of, extras).select("id_cita", "id_paciente", "enu")


def select_history(spark, tables_dir, as_of=DEFAULT_AS_OF):
    h = _run(spark, tables_dir, as_of).history
    return _with_enu(spark, tables_dir, as_of, h).select("id_cita", "id_paciente", "fecha_cita", "enu", "dif_dias", "no_show")


def number_history(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return co.number_history(_run(spark, tables_dir, as_of).history).select("id_cita", "id_paciente", "cont")


def last_n_per_patient(spark, tables_dir, as_of=DEFAULT_AS_OF, n=5):
    return co.last_n_per_patient(_run(spark, tables_dir, as_of).history, n).select("id_cita", "id_paciente", "cont", "no_show")


# ---------------------------------------------------------------- history


def count_same_day_extras(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return hi.count_same_day_extras(_run(spark, tables_dir, as_of).extras)


def count_recent_no_shows(spark, tables_dir, as_of=DEFAULT_AS_OF, n=5):
    return hi.count_recent_no_shows(_run(spark, tables_dir, as_of).history, n)


def flag_repeat_no_show(spark, tables_dir, as_of=DEFAULT_AS_OF, n=4, k=2):
    return hi.flag_repeat_no_show(_run(spark, tables_dir, as_of).history, n, k)


def count_prior_appointments(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return hi.count_prior_appointments(_run(spark, tables_dir, as_of).history)


def count_prior_no_shows(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return hi.count_prior_no_shows(_run(spark, tables_dir, as_of).history)


def no_show_ratio(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return hi.no_show_ratio(_run(spark, tables_dir, as_of).history)


def count_prior_attended(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return hi.count_prior_attended(_run(spark, tables_dir, as_of).history)


def distinct_patients(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return hi.distinct_patients(_run(spark, tables_dir, as_of).history)


def flag_new_patient(spark, tables_dir, as_of=DEFAULT_AS_OF):
    r = _run(spark, tables_dir, as_of)
    return hi.flag_new_patient(r.cohort, r.history)


# ---------------------------------------------------------------- cancellations


def drop_incomplete(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return oc.drop_incomplete(oc.cancellations_in_window(_t(spark, tables_dir).cancellations, as_of))


def join_cancellation_patients(spark, tables_dir, as_of=DEFAULT_AS_OF):
    t = _t(spark, tables_dir)
    return oc.join_cancellation_patients(oc.cancellations_in_window(t.cancellations, as_of), t.patients)


def join_cancellation_window(spark, tables_dir, as_of=DEFAULT_AS_OF):
    r = _run(spark, tables_dir, as_of)
    return oc.join_cancellation_window(r.complete_cancellations(), r.cohort)


def count_prior_cancellations(spark, tables_dir, as_of=DEFAULT_AS_OF):
    r = _run(spark, tables_dir, as_of)
    return oc.count_prior_cancellations(r.complete_cancellations(), r.cohort, r.target)


# ---------------------------------------------------------------- features and lists


def patient_features(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return pf.patient_features(_run(spark, tables_dir, as_of))


def attach_contacts(spark, tables_dir, as_of=DEFAULT_AS_OF):
    run = _run(spark, tables_dir, as_of)
    return pf.with_contact_details(run, run.cohort).select(
        "id_paciente", "id_cita", "dni", "nombre", "telefono1", "telefono2", "nombre_medico",
        ft.sentinel_to_null("especialidad_medica").alias("especialidad_medica"),
        ft.sentinel_to_null("ubicacion").alias("ubicacion"),
    )


def mask_national_id(spark, tables_dir, as_of=DEFAULT_AS_OF, salt=DEFAULT_SALT):
    c = _run(spark, tables_dir, as_of).cohort
    return c.select("id_paciente", "id_cita", _mask("id_cita", salt).alias("dni"))


def repeat_no_show_call_list(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return rl.repeat_no_show_call_list(_run(spark, tables_dir, as_of))


def rule_call_lists_over_range(spark, tables_dir, first=DEFAULT_RANGE[0], last=DEFAULT_RANGE[1]):
    return rl.rule_call_lists_over_range(_t(spark, tables_dir), first, last)


def validate_reference_keys(spark, tables_dir):
    return va.validate_reference_keys(_t(spark, tables_dir))


# ---------------------------------------------------------------- encoding


def _feature_rows(spark, tables_dir, as_of) -> DataFrame:
    """The cohort's feature rows, worked out once for fitting and scoring."""
    return written(pf.patient_feature_rows(_run(spark, tables_dir, as_of)), "features")


def _derived(spark, tables_dir, as_of):
    return enc.derive_model_columns(_feature_rows(spark, tables_dir, as_of))


def support_threshold(spark, tables_dir, as_of=DEFAULT_AS_OF):
    cohort = _run(spark, tables_dir, as_of).cohort
    return enc.support_threshold(cohort.select(ft.label_flag("no_show").alias(enc.LABEL)))


def category_frequencies(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return enc.category_frequencies(_derived(spark, tables_dir, as_of))


def _fitted(spark, tables_dir, as_of):
    d = _derived(spark, tables_dir, as_of)
    return d, enc.fit_category_encoding(d)


def collapse_rare_text(spark, tables_dir, as_of=DEFAULT_AS_OF):
    d, e = _fitted(spark, tables_dir, as_of)
    return e.collapse(d).select("id_paciente", *enc.TEXT_CATEGORIES)


def collapse_rare_numeric(spark, tables_dir, as_of=DEFAULT_AS_OF):
    d, e = _fitted(spark, tables_dir, as_of)
    return e.collapse(d).select("id_paciente", *enc.NUMERIC_CATEGORIES)


def label_encode(spark, tables_dir, as_of=DEFAULT_AS_OF):
    d, e = _fitted(spark, tables_dir, as_of)
    return e.transform(d).select("id_paciente", *[f"{c}_code" for c in enc.TEXT_CATEGORIES])


def encoded_features(spark, tables_dir, as_of=DEFAULT_AS_OF):
    d, e = _fitted(spark, tables_dir, as_of)
    return enc.model_inputs(e.transform(d))


IMPUTED_COLUMNS = (
    "edad", "sexo", "id_medico", "duracion_cita", "codigo_ecivil", "codigo_profesion", "difference_in_dates",
    "difference_in_hours", "difference_in_minutes", "difference_in_seconds", "cita_month", "cita_day",
)


def impute_features(spark, tables_dir, as_of=DEFAULT_AS_OF):
    rows = encoded_features(spark, tables_dir, as_of).select("id_paciente", *IMPUTED_COLUMNS)
    return mo.impute_features(rows, IMPUTED_COLUMNS)


# ---------------------------------------------------------------- scores with a stand-in


def load_cutoff(spark, tables_dir):
    require_cutoff(_t(spark, tables_dir).score_cutoff)
    return _load_cutoff(_t(spark, tables_dir).score_cutoff)


def _stand_in(spark, tables_dir, as_of):
    t = _t(spark, tables_dir)
    require_cutoff(t.score_cutoff)
    return po.stand_in_scores(pf.DailyRun(t, as_of), _load_cutoff(t.score_cutoff))


def apply_cutoff(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return _stand_in(spark, tables_dir, as_of).select("id_paciente", "regress", "pred_target")


def flag_correct(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return _stand_in(spark, tables_dir, as_of).select("id_paciente", "no_show_binary", "pred_target", "correct")


def confusion_matrix(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return ev.confusion_matrix(_stand_in(spark, tables_dir, as_of))


def accuracy(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return ev.accuracy(_stand_in(spark, tables_dir, as_of))


def classification_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return ev.classification_report(ev.confusion_matrix(_stand_in(spark, tables_dir, as_of)))


def combine_model_and_rule(spark, tables_dir, as_of=DEFAULT_AS_OF):
    s = _stand_in(spark, tables_dir, as_of)
    return ev.combine_model_and_rule(s).select("id_paciente", "pred_target", "app4_noshow", "pred_target_2")


def _stand_in_outreach(spark, tables_dir, as_of, salt):
    return po.outreach_rows(_stand_in(spark, tables_dir, as_of), salt)


def write_outreach_list(spark, tables_dir, as_of=DEFAULT_AS_OF, salt=DEFAULT_SALT, out_dir=None):
    rows = _stand_in_outreach(spark, tables_dir, as_of, salt).filter(F.col("pred_target_2") == 1)
    path = os.path.join(out_dir or fresh_path(spark, "lists"), "outreach_list")
    return ou.write_outreach_list(rows, path, fd.target_date_of(as_of))


def write_call_list(spark, tables_dir, as_of=DEFAULT_AS_OF, salt=DEFAULT_SALT, out_dir=None):
    rows = _stand_in_outreach(spark, tables_dir, as_of, salt).filter(F.col("pred_target_2") == 1)
    path = os.path.join(out_dir or fresh_path(spark, "lists"), "call_list")
    return ou.write_call_list(rows, path, fd.target_date_of(as_of))


def write_scored_list(spark, tables_dir, as_of=DEFAULT_AS_OF, salt=DEFAULT_SALT, out_dir=None):
    rows = _stand_in_outreach(spark, tables_dir, as_of, salt)
    path = os.path.join(out_dir or fresh_path(spark, "lists"), "scored_list")
    return ou.write_scored_list(rows, path, fd.target_date_of(as_of))


# ---------------------------------------------------------------- model


def split_train_test(spark, tables_dir, as_of=DEFAULT_AS_OF, fraction=mo.HOLDOUT_FRACTION, seed=mo.SEED):
    c = _run(spark, tables_dir, as_of).cohort.select("id_paciente")
    return mo.split_train_test(c, fraction, seed)


def train_model(spark, tables_dir, as_of=DEFAULT_AS_OF, seed=mo.SEED, model_path=None, rows=None) -> str:
    """Fit on the training side of the cohort, save, and return the path. ``rows`` are
    the cohort's feature rows, where the caller has them already."""
    path = model_path or fresh_path(spark, "no_show_model")
    rows = _feature_rows(spark, tables_dir, as_of) if rows is None else rows
    side = mo.split_train_test(rows, seed=seed)
    model = mo.fit_no_show_model(side.filter(F.col("side") == "train").drop("side"), seed=seed)
    model.save(path)
    return path


def train_no_show_model(spark, tables_dir, as_of=DEFAULT_AS_OF, seed=mo.SEED):
    """Train, save, reload, and score the hold-out side with the reloaded model."""
    rows = _feature_rows(spark, tables_dir, as_of)
    model = mo.NoShowModel.load(spark, train_model(spark, tables_dir, as_of, seed, rows=rows))
    test = mo.split_train_test(rows, seed=seed).filter(F.col("side") == "test").drop("side")
    return model.score(test).select("id_paciente", "no_show_binary", "regress")


def score_metrics(spark, tables_dir, as_of=DEFAULT_AS_OF, seed=mo.SEED):
    return ev.score_metrics(written(train_no_show_model(spark, tables_dir, as_of, seed), "scores"))


def score_appointments(spark, tables_dir, as_of=DEFAULT_AS_OF, seed=mo.SEED, model_path=None):
    rows = _feature_rows(spark, tables_dir, as_of)
    path = model_path or train_model(spark, tables_dir, as_of, seed, rows=rows)
    return mo.NoShowModel.load(spark, path).score(rows).select("id_paciente", "regress")


def score_cohort(spark, tables_dir, as_of=DEFAULT_AS_OF, seed=mo.SEED, model_path=None):
    t = _t(spark, tables_dir)
    require_cutoff(t.score_cutoff)
    run = pf.DailyRun(t, as_of)
    path = model_path or train_model(spark, tables_dir, as_of, seed, rows=pf.patient_feature_rows(run))
    model = mo.NoShowModel.load(spark, path)
    scored = po.score_cohort(run, model, _load_cutoff(t.score_cutoff))
    return scored.select("id_paciente", "regress", "pred_target", "no_show_binary", "correct")


def daily_outreach_list(spark, tables_dir, as_of=DEFAULT_AS_OF, salt=DEFAULT_SALT, model_path=None, out_dir=None):
    t = _t(spark, tables_dir)
    require_cutoff(t.score_cutoff)
    va.assert_consistent_keys(t)
    run = pf.DailyRun(t, as_of)
    path = model_path or train_model(spark, tables_dir, as_of, rows=pf.patient_feature_rows(run))
    return po.daily_outreach_list(t, as_of, path, out_dir or fresh_path(spark, "daily"), salt, validate=False, run=run)


# ---------------------------------------------------------------- many run dates


def point_in_time_training_set(
    spark, tables_dir, first=TRAINING_RANGE[0], last=TRAINING_RANGE[1], training_day=TRAINING_DAY
):
    return ts.point_in_time_training_set(_t(spark, tables_dir), first, last, training_day)


def train_over_days(spark, tables_dir, seed=mo.SEED):
    return tr.held_out_scores(point_in_time_training_set(spark, tables_dir), seed=seed)


def cutoff_tradeoff(spark, tables_dir, seed=mo.SEED):
    return tr.cutoff_tradeoff(written(train_over_days(spark, tables_dir, seed), "scores"))


def feature_drift(spark, tables_dir, as_of=DEFAULT_AS_OF):
    train, now = tr.history_and_cohort(_t(spark, tables_dir), *TRAINING_RANGE, TRAINING_DAY, as_of)
    return dr.feature_drift(train, now, tr.DRIFT_CATEGORIES, tr.DRIFT_NUMBERS)


def backtest_outreach(spark, tables_dir, train=BACKTEST_TRAIN, test=BACKTEST_TEST, last_outcomes=TRAINING_DAY):
    return tr.backtest_outreach(_t(spark, tables_dir), train, test, last_outcomes)


def forecast_missed_by_session(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return tr.forecast_missed_by_session(
        *tr.history_and_cohort(_t(spark, tables_dir), *TRAINING_RANGE, TRAINING_DAY, as_of)
    )


# ---------------------------------------------------------------- arriving feeds


def ingest_appointments(spark, tables_dir, out_dir=None):
    clean, _ = ing.ingest_appointments(_t(spark, tables_dir).appointments, out_dir or fresh_path(spark, "ingest"))
    return clean


def unify_site_bookings(spark, tables_dir, out_dir=None):
    t = _t(spark, tables_dir)
    site = spark.read.parquet(table_path(tables_dir, "appointment_exports"))
    return ing.unify_site_bookings(t.appointments, site, out_dir or fresh_path(spark, "bookings"))


# ---------------------------------------------------------------- lists over all bookings


def no_show_recall_list(spark, tables_dir, as_of=DEFAULT_AS_OF):
    t = _t(spark, tables_dir)
    return bk.no_show_recall_list(t.appointments, t.patients, as_of)


def find_booking_conflicts(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return bk.find_booking_conflicts(_t(spark, tables_dir).appointments, as_of)

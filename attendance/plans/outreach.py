"""The daily job: features, model scores, cutoff and repeat rule give a
masked, dated outreach list for the next working day."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendance.operators.evaluation import apply_cutoff, combine_model_and_rule, flag_correct
from attendance.operators.model import SCORE, NoShowModel
from attendance.operators.outreach import (
    OUTREACH_COLUMNS,
    call_list_view,
    mask_ids,
    write_call_list,
    write_outreach_list,
    write_scored_list,
)
from attendance.operators.validation import assert_consistent_keys
from attendance.plans.features import DailyRun, patient_feature_rows
from attendance.sources.cutoff import load_cutoff, require_cutoff
from attendance.sources.tables import Tables

CONTACT_COLUMNS = ("id_cita", "nombre", "telefono1", "telefono2", "dni", "nombre_medico", "hora_cita", "fecha_cita",
                   "especialidad_medica", "ubicacion", "app4_noshow", "cant_telef", "ind_noshow")


RAW_PREFIX = "raw__"


def score_cohort(run: DailyRun, model: NoShowModel, cutoff: DataFrame, keep=()) -> DataFrame:
    """One row per cohort patient: regress, pred_target, no_show_binary,
    correct, plus the ``keep`` columns of the feature rows as they were before
    encoding (so a call list shows the raw site, never a rare-value marker)."""
    rows = patient_feature_rows(run, with_contacts=bool(keep))
    carried = {c: f"{RAW_PREFIX}{c}" for c in keep}
    rows = rows.withColumns({alias: F.col(c) for c, alias in carried.items()})
    scored = model.score(rows, keep=tuple(carried.values()))
    scored = scored.drop(*[c for c in keep if c in scored.columns])
    scored = scored.withColumnsRenamed({alias: c for c, alias in carried.items()})
    return flag_correct(apply_cutoff(scored, cutoff))


def stand_in_scores(run: DailyRun, cutoff: DataFrame, with_contacts: bool = True) -> DataFrame:
    """A fixed arithmetic score (the patient's past no-show ratio) in place of
    a model: lets the cutoff, rule and list logic be checked exactly."""
    from attendance.operators.encoding import LABEL
    from attendance.functions.text import label_flag

    rows = patient_feature_rows(run, with_contacts=with_contacts)
    scored = rows.withColumn(SCORE, F.col("ind_noshow").cast("double")).withColumn(LABEL, label_flag("no_show"))
    return flag_correct(apply_cutoff(scored, cutoff))


def outreach_rows(scored: DataFrame, salt: str) -> DataFrame:
    """Scored cohort rows -> final flag plus masked call-list columns."""
    return mask_ids(call_list_view(combine_model_and_rule(scored), (SCORE, "pred_target", "pred_target_2")), salt)


def daily_outreach_list(
    tables: Tables,
    as_of: dt.date,
    model_path: str,
    out_dir: str,
    salt: str,
    validate: bool = True,
    run: DailyRun | None = None,
) -> DataFrame:
    """Run the whole job for ``as_of`` and return the written outreach rows.

    Writes three dated datasets under ``out_dir``: ``outreach_list`` (flagged
    rows), ``call_list`` (the same rows, integer booking id) and
    ``scored_list`` (every cohort row with its predictions). Rerunning a date
    replaces only that date. ``run`` is the date's run, where the caller has it already.
    """
    require_cutoff(tables.score_cutoff)
    if validate:
        assert_consistent_keys(tables)
    spark = tables.spark
    run = run or DailyRun(tables, as_of)
    model = NoShowModel.load(spark, model_path)
    cutoff = load_cutoff(tables.score_cutoff)
    keep = ("id_cita", "fecha_cita", "hora_cita", "nombre", "telefono1", "telefono2", "dni", "nombre_medico",
            "especialidad_medica", "ubicacion", "app4_noshow")
    scored = score_cohort(run, model, cutoff, keep=keep)
    rows = outreach_rows(scored, salt).persist()
    try:
        flagged = rows.filter(F.col("pred_target_2") == 1)
        written = write_outreach_list(flagged, os.path.join(out_dir, "outreach_list"), run.target)
        write_call_list(flagged, os.path.join(out_dir, "call_list"), run.target)
        write_scored_list(rows, os.path.join(out_dir, "scored_list"), run.target)
    finally:
        rows.unpersist()
    return written.select(*OUTREACH_COLUMNS)

"""Model training and scoring, dated writers, and the sketch report."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

import attendance.jobs as jobs
from attendance.operators import evaluation as ev
from attendance.operators import model as mo
from attendance.operators.outreach import OUTREACH_COLUMNS, write_outreach_list
from attendance.plans.features import DailyRun, patient_feature_rows
from attendance.sources.tables import Tables
from tests.compare import rows_within, same_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def trained(spark, mid_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "bundle")
    jobs.train_model(spark, mid_dir, model_path=path)
    return path


def test_reloaded_model_scores_identically(spark, mid_dir, trained):
    rows = patient_feature_rows(DailyRun(Tables(spark, mid_dir), jobs.DEFAULT_AS_OF))
    a = mo.NoShowModel.load(spark, trained).score(rows).select("id_paciente", "regress")
    b = mo.NoShowModel.load(spark, trained).score(rows.repartition(5)).select("id_paciente", "regress")
    assert same_rows(a, b)


def test_training_ignores_shuffle_partitions(spark, mid_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    scored = []
    try:
        for parts in ("3", "8"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            scored.append(sorted(jobs.train_no_show_model(spark, mid_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert scored[0] == scored[1]


def test_holdout_beats_constant(spark, mid_dir, trained):
    scored = jobs.score_appointments(spark, mid_dir, model_path=trained)
    cohort = jobs.select_cohort(spark, mid_dir)
    assert scored.count() == cohort.count()
    held = mo.split_train_test(
        mo.NoShowModel.load(spark, trained).score(patient_feature_rows(DailyRun(Tables(spark, mid_dir), jobs.DEFAULT_AS_OF)))
    ).filter(F.col("side") == "test")
    assert ev.roc_auc(held) > 0.5


def test_split_is_stable(spark, mid_dir):
    a = jobs.split_train_test(spark, mid_dir)
    b = jobs.split_train_test(spark, mid_dir).repartition(7)
    assert same_rows(a, b)
    share = a.filter(F.col("side") == "test").count() / a.count()
    assert 0.1 < share < 0.3


def test_auc_matches_brute_force(spark):
    rows = [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8), (0, 0.8), (1, 0.1)]
    df = spark.createDataFrame(rows, "no_show_binary int, regress double")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert ev.roc_auc(df) == pytest.approx(pairs / (len(pos) * len(neg)))


def test_outreach_rewrite_replaces_only_its_date(spark, tables_dir, scratch):
    rows = jobs._stand_in_outreach(spark, tables_dir, jobs.DEFAULT_AS_OF, "s").filter(F.col("pred_target_2") == 1)
    path = os.path.join(scratch, "outreach")
    other = dt.date(2025, 9, 1)
    write_outreach_list(rows.limit(3), path, other)
    first = write_outreach_list(rows, path, dt.date(2025, 9, 11)).count()
    again = write_outreach_list(rows, path, dt.date(2025, 9, 11))
    assert first == again.count() == rows.count()
    from attendance.sources.sinks import read_dated
    from attendance.operators.outreach import OUTREACH_SCHEMA

    assert read_dated(spark, path, other, OUTREACH_SCHEMA).count() == 3
    assert again.columns == list(OUTREACH_COLUMNS)


def test_daily_list_contains_rule_patients(spark, mid_dir, trained, scratch):
    out = jobs.daily_outreach_list(spark, mid_dir, model_path=trained, out_dir=scratch)
    rule = jobs.repeat_no_show_call_list(spark, mid_dir)
    cohort = jobs.select_cohort(spark, mid_dir).select("id_paciente")
    assert rows_within(rule.select("id_paciente"), out.select("id_paciente"))
    assert rows_within(out.select("id_paciente"), cohort)
    shared = [c for c in rule.columns if c not in ("dni",)]
    listed = out.join(rule.select("id_paciente"), "id_paciente").select(*shared)
    assert same_rows(listed, rule.select(*shared))
    from tests.compare import normalise

    before = normalise([tuple(r) for r in out.collect()])
    again = jobs.daily_outreach_list(spark, mid_dir, model_path=trained, out_dir=scratch)
    assert normalise([tuple(r) for r in again.collect()]) == before


def test_score_metrics_scores_each_row_once(spark, monkeypatch):
    scored = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(i):
        scored.add(1)
        return i / 10

    rows = spark.range(10).select("id", (F.col("id") % 2).cast("int").alias("no_show_binary"), score("id").alias("regress"))
    monkeypatch.setattr(jobs, "train_no_show_model", lambda *_: rows)
    assert jobs.score_metrics(spark, "").first()["n"] == 10
    assert scored.value == 10

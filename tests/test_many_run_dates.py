"""Training sets over many run dates, the models trained on them, and their reports."""

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import attendance.jobs as jobs
from attendance.operators import encoding as enc
from attendance.operators import evaluation as ev
from attendance.operators.drift import feature_drift
from attendance.operators.ingest import unify_site_bookings
from attendance.operators.model import fitting_tasks
from attendance.operators.running import running_totals
from attendance.plans import training as tr
from attendance.plans import training_set
from attendance.plans.training_set import point_in_time_training_set
from attendance.sources.storage import checkpoint
from attendance.sources.tables import Tables
from tests.compare import same_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def training_rows(spark, mid_dir):
    return checkpoint(jobs.point_in_time_training_set(spark, mid_dir))


class Hindsight(Tables):
    """The feeds with every outcome entered after ``day`` turned around."""

    day = dt.date(2025, 6, 2)

    @property
    def appointments(self):
        late = self.raw("outcome_records").filter(F.col("fecha_registro") > F.lit(self.day)).select("id_cita").distinct()
        rows = self.raw("appointments").join(late.withColumn("_late", F.lit(True)), "id_cita", "left")
        turned = F.when(F.col("no_show") == "SI", "NO").otherwise("SI")
        return rows.withColumn("no_show", F.when(F.col("_late"), turned).otherwise(F.col("no_show"))).drop("_late")


def test_later_outcomes_change_no_input(spark, tables_dir):
    found = [
        point_in_time_training_set(kind(spark, tables_dir), dt.date(2025, 5, 20), Hindsight.day, jobs.TRAINING_DAY).drop("no_show_binary")
        for kind in (Tables, Hindsight)
    ]
    assert found[0].count() > 0 and same_rows(*found)


def test_scores_of_held_out_patients(spark, training_rows):
    model, held_out = tr.train_over_days(training_rows)
    first = model.score_typed(held_out, ("as_of",)).select("as_of", "id_paciente", "no_show_binary", "regress").cache()
    assert first.filter(F.col("regress").isNull()).count() == 0
    assert first.count() >= 1000 and ev.roc_auc(first) >= 0.57
    again = tr.held_out_scores(training_rows.repartition(5))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


def test_no_missed_appointment_fails(training_rows):
    with pytest.raises(ValueError, match="no positive label"):
        tr.train_over_days(training_rows.filter("no_show_binary = 0"))


def test_running_totals_equal_a_sort(spark):
    rng = random.Random(1)
    rows = [(g, v, rng.randrange(9)) for g in "ab" for v in rng.sample(range(-5000, 5000), 3000)]
    found = running_totals(spark.createDataFrame(rows, "g string, v long, n long"), F.col("g"), F.col("v"), ("n",), ranges=16)
    want, total = {}, Counter()
    for g, v, n in sorted(rows):
        total[g] += n
        want[g, v] = total[g]
    assert {(r["g"], r["v"]): r["n"] for r in found.collect()} == want


def test_cutoff_tradeoff_equals_a_sort(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(200) / 200, int(rng.random() < 0.2)) for _ in range(2000)]
    found = tr.cutoff_tradeoff(spark.createDataFrame(rows, "regress double, no_show_binary int"))
    missed = sum(y for _, y in rows)
    for r in found.collect():
        listed = [y for s, y in rows if s >= r["corte"]]
        assert (r["calls"], r["hits"]) == (len(listed), sum(listed))
        assert r["precision"] == sum(listed) / len(listed) and r["recall"] == sum(listed) / missed
    assert found.count() == len({s for s, _ in rows})
    without = tr.cutoff_tradeoff(spark.createDataFrame([(0.1, 0), (0.2, 0)], "regress double, no_show_binary int"))
    assert [r["recall"] for r in without.collect()] == [None, None]


def test_drift_equals_brute_force(spark):
    rng = random.Random(3)

    def side(size, shift):
        return [(rng.choice(["a", "b", "A", None]), rng.choice([None, *range(6)]) and rng.randrange(6) + shift, None) for _ in range(size)]

    sides = side(300, 0), side(200, 2)
    frames = [spark.createDataFrame(rows, "kind string, size int, empty double") for rows in sides]
    found = {r["feature"]: r for r in feature_drift(*frames, ("kind",), ("size", "empty")).collect()}
    kinds, sizes = ([[r[c] for r in rows if r[c] is not None] for rows in sides] for c in (0, 1))
    gap = sum(abs(kinds[0].count(v) / len(kinds[0]) - kinds[1].count(v) / len(kinds[1])) for v in "abA") / 2
    widest = max(abs(sum(x <= v for x in sizes[0]) / len(sizes[0]) - sum(x <= v for x in sizes[1]) / len(sizes[1])) for v in range(9))
    assert found["kind"]["distance"] == pytest.approx(gap) and found["size"]["distance"] == pytest.approx(widest)
    assert found["kind"]["n_train"] == len(kinds[0]) and found["size"]["null_now"] == pytest.approx(1 - len(sizes[1]) / 200)
    assert found["empty"]["distance"] is None and found["empty"]["null_train"] == 1.0


def test_backtest_keeps_its_laws(spark, mid_dir):
    rows = jobs.backtest_outreach(spark, mid_dir).collect()
    assert rows
    for r in rows:
        assert r["rule_flagged"] <= r["listed"] <= r["cohort"] and r["rule_hits"] <= r["hits"] <= r["missed"]
    assert sorted(jobs.backtest_outreach(spark, mid_dir).collect()) == sorted(rows)


def test_forecast_adds_up(spark, mid_dir):
    rows = jobs.forecast_missed_by_session(spark, mid_dir).collect()
    cohort = tr.cohort_of(Tables(spark, mid_dir), jobs.DEFAULT_AS_OF)
    assert sum(r["booked"] for r in rows) == cohort.count()
    missed = cohort.filter("no_show_binary = 1").count()
    assert sum(r["expected"] for r in rows) == pytest.approx(missed, rel=0.3)
    assert all(r["p_any"] <= r["expected"] <= r["booked"] for r in rows)


def test_metrics_of_a_single_label(spark):
    rows = spark.createDataFrame([(1, 0.2), (1, 0.4)], "no_show_binary int, regress double")
    found = ev.score_metrics(rows).first()
    assert found["auc"] is None and found["r2"] is None and found["mse"] == pytest.approx(0.5)


def test_many_frequent_values_stay_out_of_the_plan(spark):
    rows = spark.range(200_000).selectExpr("concat('site ', id % 100000) as site", "1 as no_show_binary")
    fitted = enc.fit_category_encoding(rows, min_events=2.0, text_columns=("site",), numeric_columns=())
    coded = fitted.transform(rows)
    assert len(coded._jdf.queryExecution().toString()) < 50_000
    assert coded.select("site_code").distinct().count() == 100_000 and coded.filter("site_code is null").count() == 0


def test_unified_bookings_read_columns_by_name(spark, tables_dir, scratch):
    tables = Tables(spark, tables_dir)
    site = tables.appointment_exports
    plain = unify_site_bookings(tables.appointments, site, os.path.join(scratch, "plain"))
    shuffled = site.select(*[F.col(c).alias(c.upper()) for c in sorted(site.columns, reverse=True)])
    assert same_rows(plain, unify_site_bookings(tables.appointments, shuffled, os.path.join(scratch, "shuffled")))
    away = spark.read.parquet(os.path.join(scratch, "plain", "quarantine"))
    keys = [tuple(r) for part in (plain, away) for r in part.select("source", "id_cita").collect()]
    ids = {("main", r[0]) for r in tables.appointments.select("id_cita").collect()}
    ids |= {("site", r[0]) for r in site.select("id_cita").collect()}
    assert len(keys) == len(set(keys)) and set(keys) == ids
    odd = site.limit(3).withColumn("id_medico", F.lit(7.5))
    unify_site_bookings(tables.appointments, odd, os.path.join(scratch, "odd"))
    reasons = spark.read.parquet(os.path.join(scratch, "odd", "quarantine")).filter("source = 'site'")
    assert reasons.count() == 3 and reasons.filter("reason like '%id_medico%'").count() == 3
    with pytest.raises(ValueError, match="canal"):
        unify_site_bookings(tables.appointments, site.drop("canal"), scratch)


def test_fitting_many_rows_takes_larger_tasks_not_ever_more():
    assert [fitting_tasks(n) for n in (0, 9_999, 10_000, 95_000)] == [1, 1, 2, 10]
    assert fitting_tasks(780_000) == fitting_tasks(7_800_000) == 32
    assert fitting_tasks(47_000_000) == 189


def test_history_and_cohort_come_from_one_reading_of_the_bookings(spark, tables_dir, monkeypatch):
    tables, day = Tables(spark, tables_dir), jobs.DEFAULT_AS_OF
    apart = (
        point_in_time_training_set(tables, *jobs.TRAINING_RANGE, jobs.TRAINING_DAY).collect(),
        tr.cohort_of(tables, day).collect(),
    )
    readings, read = [], training_set.known_bookings
    monkeypatch.setattr(training_set, "known_bookings", lambda *a: readings.append(a) or read(*a))
    together = tr.history_and_cohort(tables, *jobs.TRAINING_RANGE, jobs.TRAINING_DAY, day)
    assert [Counter(df.collect()) for df in together] == [Counter(rows) for rows in apart]
    assert all(apart) and len(readings) == 1


@pytest.mark.parametrize("day", [dt.date(2025, 5, 2), dt.date(2025, 5, 21), dt.date(2025, 6, 4)])
def test_inputs_of_history_and_cohort_are_worked_out_once(spark, tables_dir, monkeypatch, day):
    tables, known = Tables(spark, tables_dir), (dt.date(2025, 5, 20), dt.date(2025, 5, 22), jobs.TRAINING_DAY)
    apart = point_in_time_training_set(tables, *known).collect(), tr.cohort_of(tables, day).collect()
    made, slots = [], training_set.past_slots
    monkeypatch.setattr(training_set, "past_slots", lambda *a: made.append(a) or slots(*a))
    together = tr.history_and_cohort(tables, *known, day)
    assert [Counter(df.collect()) for df in together] == [Counter(rows) for rows in apart]
    assert all(apart) and len(made) == 1


def test_drift_reads_the_rows_for_their_counts_only(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("a", 1), (None, None)], "kind string, size int")
    paths = [os.path.join(scratch, side) for side in ("train", "now")]
    rows.write.parquet(paths[0])
    rows.limit(0).write.parquet(paths[1])
    found = feature_drift(*[spark.read.parquet(p) for p in paths], ("kind",), ("size",))
    assert not any(path in file for file in found.inputFiles() for path in paths)
    assert {(r["feature"], r["n_train"], r["n_now"], r["null_now"], r["distance"]) for r in found.collect()} == {
        ("kind", 2, 0, None, None), ("size", 2, 0, None, None),
    }

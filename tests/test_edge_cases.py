"""Hand-worked cases on small made-up rows (not real patients)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import attendance.jobs as jobs
from attendance.functions import dates as fd
from attendance.functions import text as ft
from attendance.functions.masking import mask_national_id
from attendance.operators import encoding as enc
from attendance.operators import evaluation as ev
from attendance.operators import history as hi
from attendance.operators.cohort import attach_latest_date, select_history
from attendance.operators.ranking import rank_within_groups
from attendance.plans.features import DailyRun, patient_feature_rows
from attendance.sources.tables import APPOINTMENTS, BOOKING_NOTES, SCHEMAS

D = dt.date


def test_target_date_skips_sunday():
    assert fd.target_date_of(D(2025, 9, 12)) == D(2025, 9, 13)
    assert fd.target_date_of(D(2025, 9, 13)) == D(2025, 9, 15)
    assert fd.target_date_of(D(2025, 9, 14)) == D(2025, 9, 15)
    assert fd.target_date_of(D(2025, 9, 10)) == D(2025, 9, 11)


def test_target_date_column_agrees(spark):
    days = [D(2025, 9, 8) + dt.timedelta(days=i) for i in range(14)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r["d"]: r["t"] for r in df.select("d", fd.target_date("d").alias("t")).collect()}
    assert got == {d: fd.target_date_of(d) for d in days}


def test_keywords(spark):
    notes = ["cita previa", "plan *EPS*", "plan eps", None, "PREVENCIÓN", "che queo", "CHEQUÉO", ""]
    df = spark.createDataFrame([(n,) for n in notes], "nota string")
    got = [r[0] for r in df.select(ft.classify_by_keywords("nota")).collect()]
    assert got == ["PREVENTIVO", "PREVENTIVO", "AMBULATORIO", "AMBULATORIO", "PREVENTIVO", "AMBULATORIO",
                   "AMBULATORIO", "AMBULATORIO"]


def test_full_name_null_when_part_missing(spark):
    df = spark.createDataFrame([("  Ana ", " Ruiz  "), ("Ana", None)], "a string, b string")
    assert [r[0] for r in df.select(ft.full_name("a", "b")).collect()] == ["Ana Ruiz", None]


def test_parse_formats(spark):
    df = spark.createDataFrame([("11/9/2019 00:00",), ("31/2/2019 00:00",), ("junk",), (None,)], "t string")
    assert [r[0] for r in df.select(fd.parse_date("t")).collect()] == [D(2019, 9, 11), None, None, None]
    clock = spark.createDataFrame([("1/1/1900 17:45",)], "t string").select(fd.parse_clock_seconds("t")).first()[0]
    assert clock == 17 * 3600 + 45 * 60


def test_clock_gap_and_afternoon(spark):
    df = spark.createDataFrame([(9 * 3600, 10 * 3600 + 1800)], "a int, b int")
    h, m, s = fd.clock_gap("a", "b")
    assert tuple(df.select(h, m, s).first()) == (1.5, 90.0, 5400)
    noon = spark.createDataFrame([(43200,), (43201,), (None,)], "t int")
    assert [r[0] for r in noon.select(fd.afternoon_flag("t")).collect()] == [0, 1, 0]
    assert noon.select(fd.clock_text("t")).first()[0] == "12:00:00"


def test_to_numeric_fails_naming_column(spark):
    ok = spark.createDataFrame([("33",), ("No disponible",), ("#VALUE!",)], "edad string")
    assert [r[0] for r in ok.select(ft.to_numeric("edad", "edad")).collect()] == [33.0, None, None]
    bad = spark.createDataFrame([("abc",)], "edad string")
    with pytest.raises(Exception, match="edad"):
        bad.select(ft.to_numeric("edad", "edad")).collect()


def test_phone_count_text_and_numeric(spark):
    text = spark.createDataFrame([(None, None), ("", "0")], "a string, b string")
    assert [r[0] for r in text.select(ft.count_phones("a", "b")).collect()] == [0, 2]
    num = spark.createDataFrame([(0, 5)], "a int, b int")
    assert num.select(ft.count_phones("a", "b", numeric=True)).first()[0] == 1


def test_ratio_halves_to_even(spark):
    df = spark.createDataFrame([(1, 8), (23, 40), (1, 2)], "a long, b long")
    got = [r[0] for r in df.select(hi.ratio_two_decimals(F.col("a"), F.col("b"))).collect()]
    assert got == [0.12, 0.57, 0.5]


def test_mask_is_stable_across_partitionings(spark):
    df = spark.range(1, 2000).select(F.col("id").alias("id_cita"))
    a = {r[0]: r[1] for r in df.repartition(3).select("id_cita", mask_national_id("id_cita", "s")).collect()}
    b = {r[0]: r[1] for r in df.repartition(7).select("id_cita", mask_national_id("id_cita", "s")).collect()}
    assert a == b
    assert all(10_000_000 <= v <= 99_999_998 for v in a.values())


def test_cutoff_ties_and_nulls(spark):
    scored = spark.createDataFrame([(1, 0.1), (2, 0.3), (3, None)], "id_paciente int, regress double")
    cutoff = spark.createDataFrame([(0.3,)], "corte double")
    got = {r[0]: r[1] for r in ev.apply_cutoff(scored, cutoff).select("id_paciente", "pred_target").collect()}
    assert got == {1: 0, 2: 1, 3: 1}


def _codes(encoding, column="canal"):
    return {r["value"]: r["code"] for r in encoding.values.filter(F.col("column") == column).collect()}


def test_collapse_and_codes(spark):
    rows = spark.createDataFrame(
        [("A", 1), ("A", 0), ("A", 0), ("B", 1), ("B", 0), (None, 0)], "canal string, no_show_binary int"
    )
    e = enc.fit_category_encoding(rows, min_events=1.0, text_columns=("canal",), numeric_columns=())
    # rate 1/3 -> threshold 3: A (3) kept, B (2) rare, null stays null
    assert e.threshold == pytest.approx(3.0)
    got = [r[0] for r in e.collapse(rows).select("canal").collect()]
    assert got == ["A", "A", "A", "not_enough", "not_enough", None]
    codes = e.transform(rows).select("canal_code").distinct().collect()
    assert sorted(r[0] for r in codes) == [0, 1, 2]
    assert _codes(e) == {"A": 0, "missing_value": 1, "not_enough": 2}


def test_codes_sort_by_code_point(spark):
    rows = spark.createDataFrame([("SUR", 1), ("Centro", 0), (None, 0), ("x", 0)], "canal string, no_show_binary int")
    e = enc.fit_category_encoding(rows, min_events=0.25, text_columns=("canal",), numeric_columns=())
    codes = _codes(e)
    assert codes["Centro"] < codes["SUR"] < codes["missing_value"]


def test_no_positive_label_fails(spark):
    rows = spark.createDataFrame([(0,), (0,)], "no_show_binary int")
    with pytest.raises(Exception, match="no positive label"):
        enc.support_threshold(rows).collect()


def test_rank_within_groups_splits_hot_group(spark):
    # one hot group of 20k rows plus many small groups, spread over many partitions
    hot = spark.range(20_000).select(F.lit(1).cast("long").alias("g"), F.col("id").alias("v"))
    small = spark.range(5_000).select((F.col("id") % 700 + 2).alias("g"), F.col("id").alias("v"))
    df = hot.unionByName(small).repartition(13)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        ranked = rank_within_groups(df, "g", "v", [], "r")
        from pyspark.sql import Window

        expect = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").desc())))
        from tests.compare import same_rows

        assert same_rows(ranked.select("g", "v", "r"), expect.select("g", "v", "r"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def _tables_with(spark, tmp, appointments, notes=(), patients=(), cancellations=()):
    """Write made-up rows as a table folder with the feed schemas."""
    from attendance.sources.tables import Tables

    data = {
        "appointments": appointments,
        "booking_notes": list(notes),
        "patients": list(patients),
        "staff": [(40000, "DR. TEST")],
        "cancellations": list(cancellations),
        "score_cutoff": [(0, 0.3)],
    }
    for name, rows in data.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{tmp}/{name}.parquet")
    return Tables(spark, tmp)


def _appt(id_cita, patient, day, time=32400, booked=None, canal="Web", no_show="NO"):
    return (id_cita, patient, day, time, booked or day - dt.timedelta(days=7), 30000, canal, no_show, "40", 1, 40000,
            30, "CARDIOLOGIA", "SEDE", 2, "3", "SEGURO", "CENTRO")


def test_cohort_and_history_rules(spark, scratch):
    as_of = D(2025, 9, 10)
    t = D(2025, 9, 11)
    day = dt.timedelta(days=1)
    rows = [
        # patient 1: three slots on T, history SI, NO, NO, NO, SI, SI (newest first)
        _appt(1, 1, t, 9 * 3600), _appt(2, 1, t, 10 * 3600), _appt(3, 1, t, 11 * 3600),
        *[_appt(10 + i, 1, t - (i + 1) * day, no_show=o) for i, o in enumerate(["SI", "NO", "NO", "NO", "SI", "SI"])],
        # patient 2: earlier slot on T is preventive -> not in the cohort
        _appt(20, 2, t, 8 * 3600), _appt(21, 2, t, 9 * 3600),
        # patient 3: history at T-1, T-365, T-366 -> prior_app 2; misses NO, SI, NO, SI -> rule
        _appt(30, 3, t), _appt(31, 3, t - day, no_show="SI"), _appt(32, 3, t - 365 * day, no_show="SI"),
        _appt(33, 3, t - 366 * day),
        # patient 4: only preventive history -> new patient
        _appt(40, 4, t), _appt(41, 4, t - 3 * day, no_show="SI"),
        # patient 5: null channel kept, 'Espontaneo' dropped
        _appt(50, 5, t, canal=None), _appt(51, 5, t - 2 * day, canal="Espontaneo", no_show="SI"),
    ]
    rows = rows + [rows[0]]  # a re-sent copy
    notes = [(20, "control preventivo"), (41, "chequeo anual"), (1, "consulta")]
    cancels = [(3, t - 20 * day, t, t - 2 * day), (3, t - 400 * day, t - 365 * day, t - 380 * day),
               (3, t - 400 * day, t - 366 * day, t - 380 * day), (3, t - 20 * day, t - 5 * day, None)]
    tables = _tables_with(spark, scratch, rows, notes, [(1, "Ana", "Ruiz", None, "9", "", "1")], cancels)
    run = DailyRun(tables, as_of)
    feats = {r["id_paciente"]: r for r in patient_feature_rows(run).collect()}
    assert set(feats) == {1, 3, 4, 5}
    p1 = feats[1]
    assert p1["id_cita"] == 1 and p1["cant_adic"] == 2
    assert (p1["app5_noshow"], p1["prior_app"], p1["prior_noshow"], p1["prior_asistencias"]) == (2, 6, 3, 3)
    assert p1["ind_noshow"] == 0.5 and p1["app4_noshow"] == 0 and p1["cant_telef"] == 2
    p3 = feats[3]
    assert p3["prior_app"] == 2 and p3["prior_anull"] == 2
    assert feats[4]["new_patient"] == 1 and feats[4]["prior_app"] == 0
    assert feats[5]["prior_app"] == 0


def test_history_of_one_patient_stays_spread(spark):
    """Made-up slots of a single patient are not gathered before they are counted."""
    extract = spark.range(2000).selectExpr(
        "id as id_cita", "7L as id_paciente", "date_sub(date'2025-09-11', int(id % 100)) as fecha_cita",
        "int(id) as hora_cita", "true as eligible", "if(id % 4 = 0, 'SI', 'NO') as no_show",
    )
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        history = select_history(attach_latest_date(extract))
        assert history.select(F.spark_partition_id()).distinct().count() > 1
        assert tuple(hi.history_totals(history).first()) == (7, 1980, 480)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_latest_dates_and_numbers_come_from_one_reading(spark, scratch):
    def slot(booking, patient, day, time, channel="Web"):
        made = {"id_cita": booking, "id_paciente": patient, "fecha_cita": day, "hora_cita": time, "canal": channel}
        return tuple(made.get(c) for c in APPOINTMENTS.names)

    old, new = dt.date(2025, 9, 1), dt.date(2025, 9, 8)
    slots = [
        slot(1, 7, old, None), slot(2, 7, old, 30_000), slot(3, 7, new, 30_000), slot(3, 7, new, 30_000),
        slot(4, 8, old, 30_000), slot(5, 8, new, 30_000, "Espontaneo"), slot(6, None, new, 30_000), slot(7, 9, None, 30_000),
        slot(8, 9, old, 30_000, None),
    ]
    spark.createDataFrame(slots, APPOINTMENTS).write.parquet(os.path.join(scratch, "appointments.parquet"))
    notes = spark.createDataFrame([(2, "chequeo"), (4, None)], BOOKING_NOTES)
    notes.write.parquet(os.path.join(scratch, "booking_notes.parquet"))
    found = jobs.attach_latest_date(spark, scratch)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 7, 3, new, 7), (3, 7, 1, new, 0), (4, 8, 2, None, None), (8, 9, 1, old, 0)]
    assert not any(scratch in file for file in found.inputFiles())

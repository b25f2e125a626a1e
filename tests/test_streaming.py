"""Streaming jobs resume from saved progress and do no more than a batch needs."""

import datetime as dt
import os

import duckdb
from pyspark.sql import functions as F

from attendance.jobs import flag_repeat_no_show
from attendance.sources.tables import BOOKING_NOTES, Tables
from attendance.streaming.counts import run_no_show_counts
from attendance.streaming.repeat_flags import judged, newest, run_repeat_flags
from tests.compare import same_rows


def test_counts_resume_without_double_counting(spark, tables_dir, scratch):
    rows = Tables(spark, tables_dir).appointments.withColumn("_part", (F.rand(3) * 4).cast("int"))
    landing = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "work")
    # first half arrives, the job stops; later the rest (with re-sent copies) arrives
    rows.filter(F.col("_part") < 2).drop("_part").write.mode("append").parquet(landing)
    run_no_show_counts(spark, landing, work, max_files_per_trigger=1).collect()
    rows.filter(F.col("_part") >= 2).drop("_part").write.mode("append").parquet(landing)
    rows.filter(F.col("_part") == 0).drop("_part").limit(50).write.mode("append").parquet(landing)
    got = sorted(tuple(r) for r in run_no_show_counts(spark, landing, work, max_files_per_trigger=2).collect())
    expected = duckdb.sql(
        f"""SELECT fecha_cita, count(*), count(*) FILTER (WHERE no_show = 'SI'), count(*) FILTER (WHERE no_show = 'NO'),
                   count(*) FILTER (WHERE no_show IS DISTINCT FROM 'SI' AND no_show IS DISTINCT FROM 'NO')
            FROM (SELECT DISTINCT * FROM read_parquet('{tables_dir}/appointments.parquet'))
            WHERE fecha_cita IS NOT NULL GROUP BY 1"""
    ).fetchall()
    assert got == sorted(expected)


def test_a_batch_adds_only_the_patients_it_touches(spark, tables_dir, scratch):
    tables = Tables(spark, tables_dir)
    landing = [os.path.join(scratch, name) for name in ("appointments", "notes")]
    work = os.path.join(scratch, "work")
    as_of = dt.date(2025, 9, 10)
    tables.appointments.write.parquet(landing[0])
    tables.booking_notes.write.parquet(landing[1])
    assert same_rows(run_repeat_flags(spark, *landing, work, as_of), flag_repeat_no_show(spark, tables_dir, as_of))
    # a made-up note turns one known booking into a preventive visit
    known = tables.appointments.filter("fecha_cita = date'2025-09-03' and id_paciente <> 1000").first()
    note = spark.createDataFrame([(known["id_cita"], "chequeo")], BOOKING_NOTES)
    note.write.mode("append").parquet(landing[1])
    run_repeat_flags(spark, *landing, work, as_of).collect()
    for table in ("slots", "flags"):
        last = spark.read.parquet(os.path.join(work, table)).filter("batch = 1")
        assert [r["id_paciente"] for r in last.collect()] == [known["id_paciente"]]


def test_newest_rows_are_sorted_once_after_they_are_dealt(spark):
    rows = spark.createDataFrame(
        [(1, 0, None, "a"), (1, 2, None, None), (2, 1, 7, "b"), (None, 0, 8, "c"), (None, 3, 9, "d")],
        "id bigint, batch bigint, n int, text string",
    )
    found = newest(rows, "id")
    assert {tuple(r) for r in found.collect()} == {(1, None, None), (2, 7, "b"), (None, 9, "d")}
    assert newest(rows.limit(0), "id").count() == 0
    before_exchange = newest(rows, "id")._jdf.queryExecution().executedPlan().toString().partition("Exchange")[2]
    assert before_exchange and "Sort" not in before_exchange and "Aggregate" not in before_exchange


def test_history_is_judged_before_it_is_moved(spark):
    day, earlier = dt.date(2025, 9, 3), dt.date(2025, 9, 1)
    slots = spark.createDataFrame(
        [
            (1, earlier, None, "AMBULATORIO"), (2, None, "Web", "AMBULATORIO"), (3, day, "Web", "AMBULATORIO"),
            (4, earlier, "Espontaneo", "AMBULATORIO"), (5, earlier, "Web", "PREVENTIVO"),
        ],
        "id_cita bigint, fecha_programacion date, canal string, tipo_cita string",
    ).withColumn("fecha_cita", F.lit(day))
    found = judged(slots)
    assert found.columns == ["id_cita", "fecha_cita", "eligible"]
    assert {r["id_cita"] for r in found.filter("eligible").collect()} == {1, 2}

"""What a long booking history costs: how it is dealt over tasks, kept and read again."""

import datetime as dt
import os

import attendance.jobs as jobs
from attendance.operators.extract import enrich_appointments
from attendance.operators.ingest import ingest_appointments
from attendance.plans.features import DailyRun
from attendance.plans.training_set import known_bookings
from attendance.sources.storage import fresh_path
from attendance.sources.tables import APPOINTMENTS, Tables, distinct_rows

AS_OF = jobs.DEFAULT_AS_OF


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_are_dropped_after_rows_are_dealt(spark, tables_dir):
    lines = plan_of(distinct_rows(Tables(spark, tables_dir).appointments, "id_cita")).splitlines()
    dealt = next(i for i, line in enumerate(lines) if "Exchange" in line)
    assert any("Aggregate" in line for line in lines[:dealt])
    assert not any("Aggregate" in line or "Sort" in line for line in lines[dealt:])


def test_past_slots_are_kept_without_details(spark, tables_dir):
    run = DailyRun(Tables(spark, tables_dir), AS_OF)
    assert run.extract.filter(run.extract.fecha_cita < run.target).count() > 0
    assert run.extract.filter((run.extract.fecha_cita < run.target) & run.extract.id_medico.isNotNull()).count() == 0
    assert run.cohort.filter("id_medico is not null").count() > 0
    assert run.extract.inputFiles() and run.attached.inputFiles()


def test_training_rows_have_details_from_the_first_target_date(spark, tables_dir):
    rows = known_bookings(Tables(spark, tables_dir), dt.date(2025, 9, 1), dt.date(2025, 9, 9))
    dated = rows.filter("id_medico is not null").selectExpr("min(fecha_cita)", "max(fecha_cita)").first()
    assert tuple(dated) == (dt.date(2025, 9, 2), dt.date(2025, 9, 10))


def test_ranks_join_while_rows_lie_by_booking(spark, tables_dir):
    t = Tables(spark, tables_dir)
    ranks = spark.range(5).selectExpr("id as id_cita", "int(id) as enu")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        rich = enrich_appointments(t.appointments, t.booking_notes, t.patients, t.staff, AS_OF, by_booking=ranks)
        assert plan_of(rich).count("hashpartitioning(id_cita") == 2  # the bookings and the ranks, once each
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_scoring_reads_the_bookings_once(spark, tables_dir):
    def extracts():
        base = os.path.dirname(fresh_path(spark, "any")).removeprefix("file:")
        return {name for name in os.listdir(base) if name.startswith("extract-")}

    before = extracts()
    jobs.score_appointments(spark, tables_dir).collect()
    assert len(extracts() - before) == 1


def test_ingest_counts_copies_and_sets_faulty_rows_apart(spark, scratch):
    """Made-up bookings: one sent three times, one without a patient sent twice."""
    day = dt.date(2025, 9, 1)
    rest = (None,) * (len(APPOINTMENTS) - 3)
    rows = [(1, 7, day, *rest)] * 3 + [(2, None, day, *rest)] * 2 + [(3, 7, None, *rest), (4, 8, day, *rest)]
    clean, repeated = ingest_appointments(spark.createDataFrame(rows, APPOINTMENTS), scratch)
    faulty = spark.read.parquet(os.path.join(scratch, "quarantine")).select("id_cita", "reason").collect()
    assert repeated == 3 and sorted(r["id_cita"] for r in clean.collect()) == [1, 4]
    assert sorted(map(tuple, faulty)) == [(2, "null id_paciente"), (3, "null fecha_cita")]

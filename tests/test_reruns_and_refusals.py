"""Reruns replace what they must, and bad input stops a run."""

import datetime as dt
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

import attendance.jobs as jobs
from attendance.functions.text import to_numeric
from attendance.operators.encoding import category_frequencies, fit_category_encoding
from attendance.operators.ingest import scan_delimited
from attendance.operators.validation import conflicting_keys
from attendance.plans.outreach import daily_outreach_list
from attendance.sources.sinks import read_dated, write_dated
from attendance.sources.tables import Tables
from attendance.streaming import repeat_flags
from tests.compare import same_rows


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_empty_rerun_empties_only_its_date(spark, scratch, fmt):
    rows = spark.createDataFrame([(1, " a "), (2, None)], "id bigint, name string")
    day, other = dt.date(2025, 9, 11), dt.date(2025, 9, 12)
    for date in (day, other):
        write_dated(rows, scratch, date, fmt)
    write_dated(rows.where("id > 5"), scratch, day, fmt)
    assert read_dated(spark, scratch, day, "id bigint, name string", fmt).count() == 0
    assert same_rows(read_dated(spark, scratch, other, "id bigint, name string", fmt), rows)


def test_rows_that_differ_by_a_null_conflict(spark):
    rows = [(1, "9", None), (1, None, "9"), (2, "9", None), (2, "9", None)]
    df = spark.createDataFrame(rows, "k int, phone1 string, phone2 string")
    assert [r.k for r in conflicting_keys(df, "k").collect()] == [1]


def test_missing_cutoff_stops_the_daily_run(spark, tables_dir, scratch):
    tables = SimpleNamespace(spark=spark, score_cutoff=Tables(spark, tables_dir).score_cutoff.where("_c0 = 7"))
    with pytest.raises(ValueError, match="cutoff"):
        daily_outreach_list(tables, dt.date(2025, 9, 10), "unused", scratch, "salt")


@pytest.mark.parametrize("text", ["40d", "NaN", "[Sin Descripción]", "0x1F", "1e5 ", "Infinity"])
def test_other_text_than_numbers_fails(spark, text):
    with pytest.raises(Exception, match="edad"):
        spark.createDataFrame([(text,)], "edad string").select(to_numeric("edad", "edad")).collect()


def test_upper_case_headers_and_spaces_survive(spark, scratch):
    path = os.path.join(scratch, "extract.csv")
    with open(path, "w") as out:
        out.write("ID;CANAL\n1; Web \n")
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    schema = StructType([StructField("id", LongType()), StructField("canal", StringType())])
    found = scan_delimited(spark, path, schema)
    assert found.columns == ["id", "canal"] and tuple(found.first()) == (1, " Web ")


def test_many_rare_values_share_one_code(spark):
    rows = spark.range(3000).select(
        F.when(F.col("id") < 1000, "common").otherwise(F.col("id").cast("string")).alias("site"),
        (F.col("id") % 2).cast("int").alias("no_show_binary"),
    )
    fitted = fit_category_encoding(rows, text_columns=("site",), numeric_columns=())
    assert {r["value"] for r in fitted.values.collect()} == {"common", "not_enough", "missing_value"}
    assert category_frequencies(rows, ("site",), ()).count() == 2001
    assert fitted.transform(rows).select("site_code").distinct().count() == 2


@pytest.mark.parametrize("day", [dt.date(2025, 9, 5), dt.date(2025, 9, 6), dt.date(2025, 9, 7), dt.date(2025, 9, 10)])
def test_range_of_lists_equals_each_days_list(spark, tables_dir, day):
    over = jobs.rule_call_lists_over_range(spark, tables_dir, day, day)
    single = jobs.repeat_no_show_call_list(spark, tables_dir, day)
    shared = [c for c in single.columns if c in over.columns]
    assert same_rows(over.select(*shared), single.select(*shared))


def test_flags_survive_a_stop_between_publishing_and_commit(spark, tables_dir, scratch):
    tables = Tables(spark, tables_dir)
    feeds = [os.path.join(scratch, name) for name in ("appointments", "notes")]
    tables.appointments.repartition(3).write.parquet(feeds[0])
    tables.booking_notes.repartition(3).write.parquet(feeds[1])
    work = os.path.join(scratch, "work")
    as_of = dt.date(2025, 9, 10)

    def run():
        return repeat_flags.run_repeat_flags(spark, *feeds, work, as_of, max_files_per_trigger=1)

    before = run().collect()
    commits = os.path.join(work, "checkpoint", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    assert sorted(run().collect()) == sorted(before)
    assert same_rows(run(), jobs.flag_repeat_no_show(spark, tables_dir, as_of).select("id_paciente", "app4_noshow"))

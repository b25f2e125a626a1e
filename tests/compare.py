"""Compare a Spark result with a DuckDB result as multisets of rows."""

import math
import os
from collections import Counter

import duckdb

TABLES = ("appointments", "outcome_records", "booking_notes", "patients", "staff", "cancellations", "appointment_exports",
          "score_cutoff")


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, bool):
        return int(v)
    return v


def normalise(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, tables_dir: str, sql: str):
    cols, expected = duck_rows(tables_dir, sql)
    got = spark_df.select(*cols).collect()
    e, g = normalise(expected), normalise([tuple(r) for r in got])
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"{len(missing)} expected rows missing, {len(extra)} unexpected; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )


def same_rows(a, b) -> bool:
    """Equal as multisets of rows (compared after collecting small results)."""
    return normalise([tuple(r) for r in a.collect()]) == normalise([tuple(r) for r in b.collect()])


def rows_within(a, b) -> bool:
    """Every row of ``a`` occurs in ``b`` (as multisets)."""
    ca = normalise([tuple(r) for r in a.collect()])
    cb = normalise([tuple(r) for r in b.collect()])
    return not (ca - cb)

"""Dated datasets: one partition per target date, replaced on rerun.

Each date is written to its own partition folder, which the write replaces as a
whole, also by an empty list; every other date stays untouched. A rerun after a
crash simply writes the date again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATE_COLUMN = "fecha_gestion"
# Read-side stand-in for a quoted empty field, so '' and null stay distinct.
_EMPTY_MARK = "\u0000empty\u0000"


def write_dated(
    df: DataFrame,
    path: str,
    target: dt.date,
    fmt: str = "csv",
    date_column: str = DATE_COLUMN,
) -> None:
    """Write ``df`` as the ``target`` partition of the dataset at ``path``.

    CSV output carries a header row and no row index column. The partition column
    is in the folder's name, not in the files.
    """
    path = f"{path}/{date_column}={target.isoformat()}"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if fmt == "csv":
        (
            writer.option("header", True)
            .option("dateFormat", "yyyy-MM-dd")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    else:
        writer.format(fmt).save(path)


def read_dated(
    spark: SparkSession,
    path: str,
    target: dt.date,
    schema: str,
    fmt: str = "csv",
    date_column: str = DATE_COLUMN,
) -> DataFrame:
    """Read back one date of a dataset written by :func:`write_dated`."""
    reader = spark.read.schema(f"{schema}, {date_column} date")
    if fmt == "csv":
        df = (
            reader.option("header", True)
            .option("dateFormat", "yyyy-MM-dd")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("emptyValue", _EMPTY_MARK)
            .csv(path)
        )
        df = df.withColumns(
            {
                f.name: F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name))
                for f in df.schema
                if f.dataType.simpleString() == "string"
            }
        )
    else:
        df = reader.format(fmt).load(path)
    return df.filter(F.col(date_column) == F.lit(target).cast("date")).drop(date_column)

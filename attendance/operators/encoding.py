"""Model inputs: derived columns, rare-value collapsing and category codes.

Statistics (the support threshold, the frequent values and the codes) are
fitted once and saved with the model, so scoring a later batch uses the same
codes. They stay a table that is joined to the rows to be encoded.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attendance.functions.dates import afternoon_flag, clock_gap, date_parts, day_gap, weekday_name
from attendance.functions.text import label_flag, sentinel_to_null, to_numeric
from attendance.sources.storage import fresh_path

LABEL = "no_show_binary"
MIN_EVENTS = 42.9
RARE_TEXT = "not_enough"
RARE_NUMBER = 0.0001
MISSING_TEXT = "missing_value"

TEXT_CATEGORIES = ("especialidad_medica", "garante", "distrito", "ubicacion", "canal", "cita_day_of_week")
NUMERIC_CATEGORIES = ("sexo", "id_medico", "new_patient", "cita_month", "cita_day")
RAW_TEXT_COLUMNS = ("canal", "especialidad_medica", "ubicacion", "garante", "distrito")

HISTORY_FEATURES = (
    "cant_adic",
    "app5_noshow",
    "prior_app",
    "prior_noshow",
    "prior_asistencias",
    "new_patient",
    "cant_telef",
    "prior_anull",
)

# The 27 model inputs, in model order.
MODEL_FEATURES = (
    "edad",
    "sexo",
    "id_medico",
    "duracion_cita",
    "codigo_ecivil",
    "codigo_profesion",
    *HISTORY_FEATURES,
    "difference_in_dates",
    "difference_in_hours",
    "difference_in_minutes",
    "difference_in_seconds",
    "cita_month",
    "cita_day",
    "pm_cita",
    *[f"{c}_code" for c in TEXT_CATEGORIES],
)


def derive_model_columns(rows: DataFrame, keep=()) -> DataFrame:
    """Cohort feature rows -> typed model columns before collapsing.

    Sentinels are nulled in the text columns; age and occupation are converted
    strictly (bad text fails the job). Category columns keep their raw type
    here (text, or integers) so that frequencies compare exact values.
    """
    hours, minutes, seconds = clock_gap("hora_cita", "hora_programacion")
    _, month, day = date_parts("fecha_cita")
    cols = {
        "id_paciente": F.col("id_paciente"),
        "edad": to_numeric("edad", "edad"),
        "sexo": F.col("sexo"),
        "id_medico": F.col("id_medico"),
        "duracion_cita": F.col("duracion_cita").cast("double"),
        "codigo_ecivil": F.col("codigo_ecivil").cast("double"),
        "codigo_profesion": to_numeric("codigo_profesion", "codigo_profesion"),
        **{c: F.col(c).cast("double") for c in HISTORY_FEATURES if c != "new_patient"},
        "new_patient": F.col("new_patient"),
        "difference_in_dates": day_gap("fecha_cita", "fecha_programacion").cast("double"),
        "difference_in_hours": hours,
        "difference_in_minutes": minutes,
        "difference_in_seconds": seconds.cast("double"),
        "cita_month": month,
        "cita_day": day,
        "pm_cita": afternoon_flag("hora_cita").cast("double"),
        **{c: sentinel_to_null(c) for c in RAW_TEXT_COLUMNS},
        "cita_day_of_week": weekday_name("fecha_cita"),
        LABEL: label_flag("no_show"),
    }
    return rows.select(*[v.alias(k) for k, v in cols.items()], *[F.col(c) for c in keep])


def support_threshold(rows: DataFrame, label: str = LABEL, min_events: float = MIN_EVENTS) -> DataFrame:
    """One row (n, rate, threshold = min_events / rate). A batch without a
    positive label fails with a clear error when evaluated."""
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(label).cast("double")).alias("rate"))
    threshold = F.when(
        F.coalesce(F.col("rate"), F.lit(0.0)) > 0, F.lit(min_events) / F.col("rate")
    ).otherwise(F.raise_error(F.lit("support_threshold: the batch has no positive label")).cast("double"))
    return stats.select("n", "rate", threshold.alias("threshold"))


def value_counts(rows: DataFrame, text_columns=TEXT_CATEGORIES, numeric_columns=NUMERIC_CATEGORIES) -> DataFrame:
    """(column, value, n) for every value of the category columns, null included,
    from one unpivot and one aggregate. Integers are written in decimal."""
    cols = list(text_columns) + list(numeric_columns)
    as_text = rows.select(*[F.col(c).cast("string").alias(c) for c in cols])
    return as_text.unpivot([], cols, "column", "value").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def category_frequencies(rows: DataFrame, text_columns=TEXT_CATEGORIES, numeric_columns=NUMERIC_CATEGORIES) -> DataFrame:
    """:func:`value_counts` without nulls."""
    return value_counts(rows, text_columns, numeric_columns).filter(F.col("value").isNotNull())


class CategoryEncoding:
    """Fitted rare-value threshold and value table.

    ``values`` has one row per category column and kept value: (column, value, code).
    Text columns have their codes there, also those of the two markers; numeric
    columns have none. The table is joined to the rows, however long it is; only the
    markers' codes, two per text column, become part of the plan."""

    def __init__(self, threshold: float, values: DataFrame, text_columns, numeric_columns):
        self.threshold = threshold
        self.values = values
        self.text_columns = tuple(text_columns)
        self.numeric_columns = tuple(numeric_columns)
        markers = values.filter(F.col("value").isin(RARE_TEXT, MISSING_TEXT) & F.col("code").isNotNull())
        self.marker_codes = {(r["column"], r["value"]): r["code"] for r in markers.collect()}

    def _matched(self, df: DataFrame, column: str) -> DataFrame:
        """``df`` with ``_known`` and ``_code`` of its value in ``column``, null for a rare one."""
        table = self.values.filter(F.col("column") == column).select(
            F.col("value").alias("_value"), F.lit(True).alias("_known"), F.col("code").alias("_code")
        )
        return df.join(table, F.col(column).cast("string") == F.col("_value"), "left").drop("_value")

    def _apply(self, df: DataFrame, with_codes: bool) -> DataFrame:
        for c in self.text_columns:
            df = self._matched(df, c)
            code = F.when(F.col(c).isNull(), F.lit(self.marker_codes[c, MISSING_TEXT])).otherwise(
                F.coalesce("_code", F.lit(self.marker_codes[c, RARE_TEXT]))
            )
            kept = F.when(F.col(c).isNull() | F.col("_known"), F.col(c)).otherwise(F.lit(RARE_TEXT))
            df = df.withColumns({c: kept} | ({f"{c}_code": code} if with_codes else {})).drop("_known", "_code")
        for c in self.numeric_columns:
            df = self._matched(df, c)
            kept = F.when(F.col(c).isNull() | F.col("_known"), F.col(c).cast("double")).otherwise(F.lit(RARE_NUMBER))
            df = df.withColumn(c, kept).drop("_known", "_code")
        return df

    def collapse(self, df: DataFrame) -> DataFrame:
        """Rare text values -> 'not_enough', rare numbers -> 0.0001 (as
        doubles); nulls stay null; values unseen at fit time count as rare."""
        return self._apply(df, with_codes=False)

    def transform(self, df: DataFrame) -> DataFrame:
        """:meth:`collapse` plus ``<column>_code`` of each text column, where nulls
        have the code of 'missing_value'."""
        return self._apply(df, with_codes=True)

    def save(self, path: str) -> None:
        self.values.write.mode("overwrite").parquet(os.path.join(path, "values"))
        meta = json.dumps({"threshold": self.threshold, "text": self.text_columns, "numeric": self.numeric_columns})
        self.values.sparkSession.createDataFrame([(meta,)], "value string").coalesce(1).write.mode("overwrite").text(
            os.path.join(path, "meta")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryEncoding":
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()["value"])
        values = spark.read.schema("column string, value string, code int").parquet(os.path.join(path, "values"))
        return cls(meta["threshold"], values, meta["text"], meta["numeric"])


def code_table(counts: DataFrame, threshold: float, text_columns=TEXT_CATEGORIES) -> DataFrame:
    """(column, value, code) of the values counted at least ``threshold`` times.

    A text column's codes follow the sorted values of the batch, 'missing_value' and
    'not_enough' among them where nulls or rare values occur; else these come last.
    """
    text = F.col("column").isin(list(text_columns))
    kept = F.when(F.col("value").isNull(), F.when(text, F.lit(MISSING_TEXT))).when(
        F.col("n") < threshold, F.when(text, F.lit(RARE_TEXT))
    ).otherwise(F.col("value"))
    markers = counts.sparkSession.createDataFrame(
        [(c, m, True) for c in text_columns for m in (MISSING_TEXT, RARE_TEXT)], "column string, value string, absent boolean"
    )
    values = (
        counts.select("column", kept.alias("value"), F.lit(False).alias("absent"))
        .filter(F.col("value").isNotNull())
        .unionByName(markers)
        .groupBy("column", "value")
        .agg(F.min("absent").alias("absent"))
    )
    place = F.row_number().over(Window.partitionBy("column").orderBy("absent", "value"))
    return values.select("column", "value", F.when(text, place - 1).cast("int").alias("code"))


def fit_category_encoding(
    rows: DataFrame,
    label: str = LABEL,
    min_events: float = MIN_EVENTS,
    text_columns=TEXT_CATEGORIES,
    numeric_columns=NUMERIC_CATEGORIES,
) -> CategoryEncoding:
    """Fit the threshold and the value table on ``rows`` (the output of
    :func:`derive_model_columns`), which are read twice. The table is written to the
    shared folder, where every later join reads it."""
    spark = rows.sparkSession
    threshold = float(support_threshold(rows, label, min_events).first()["threshold"])
    counts = value_counts(rows, text_columns, numeric_columns)
    path = fresh_path(spark, "categories")
    code_table(counts, threshold, text_columns).write.parquet(path)
    values = spark.read.schema("column string, value string, code int").parquet(path)
    return CategoryEncoding(threshold, values, text_columns, numeric_columns)


def model_inputs(encoded: DataFrame, keep=()) -> DataFrame:
    """id_paciente, the 27 inputs (doubles, codes as ints), the label and any
    ``keep`` columns carried through."""
    cols = [F.col("id_paciente")]
    for c in MODEL_FEATURES:
        cols.append(F.col(c).cast("int" if c.endswith("_code") else "double").alias(c))
    cols.append(F.col(LABEL).cast("int"))
    cols.extend(F.col(c) for c in keep)
    return encoded.select(*cols)

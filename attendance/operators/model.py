"""No-show model: category codes, mean imputation and a forest of regression trees.

The saved bundle holds the category encoding (threshold, frequent values,
codes), the list of features filled with 0 because they were null in every
fitting row, and a Spark ML ``PipelineModel``. Scoring is a distributed
``transform`` - no rows are collected.
"""

from __future__ import annotations

import json
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attendance.operators.encoding import (
    LABEL,
    MIN_EVENTS,
    MODEL_FEATURES,
    CategoryEncoding,
    derive_model_columns,
    fit_category_encoding,
    model_inputs,
)
from attendance.sources.storage import written

SCORE = "regress"
HOLDOUT_FRACTION = 0.2
SEED = 20250910
# Rows of a fitting task: few while there are few tasks, then more rather than more tasks.
FIT_ROWS = 10_000
FIT_TASKS = 32
MOST_FIT_ROWS = 250_000
_IMPUTED = "__imputed"


def split_train_test(df: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = SEED, key: str = "id_paciente") -> DataFrame:
    """Adds ``side`` ('train' or 'test') from a hash of the key and the seed,
    so the split ignores partitioning and row order."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000))
    return df.withColumn(
        "side", F.when(bucket < F.lit(int(round(fraction * 1_000_000))), F.lit("test")).otherwise(F.lit("train"))
    )


def impute_means(rows: DataFrame, columns) -> tuple[dict[str, float], list[str]]:
    """Means of each column's non-null values; columns null in every row are
    returned separately (they are filled with 0)."""
    stats = rows.agg(*[F.avg(F.col(c)).alias(c) for c in columns]).first()
    means = {c: float(stats[c]) for c in columns if stats[c] is not None}
    return means, [c for c in columns if stats[c] is None]


def impute_features(rows: DataFrame, columns) -> DataFrame:
    """Fill nulls in ``columns`` with the column mean over ``rows`` (0 when a
    column is null everywhere); non-null values are unchanged."""
    means, empty = impute_means(rows, columns)
    fill = {**means, **{c: 0.0 for c in empty}}
    return rows.fillna(fill, subset=list(columns))


class NoShowModel:
    """A fitted encoding plus a Spark ML pipeline producing ``regress``."""

    def __init__(self, encoding: CategoryEncoding, zero_filled: list[str], pipeline: PipelineModel):
        self.encoding = encoding
        self.zero_filled = zero_filled
        self.pipeline = pipeline

    def score_typed(self, typed: DataFrame, keep=()) -> DataFrame:
        """Rows with typed model columns, before collapsing -> patient, the 27 inputs
        under the saved codes, label, ``keep`` columns and ``regress``."""
        inputs = model_inputs(self.encoding.transform(typed), keep)
        return self.score_inputs(inputs)

    def score_inputs(self, inputs: DataFrame) -> DataFrame:
        filled = inputs.fillna(0.0, subset=self.zero_filled) if self.zero_filled else inputs
        scored = self.pipeline.transform(filled)
        return scored.select(*inputs.columns, F.col("prediction").alias(SCORE))

    def score(self, feature_rows: DataFrame, keep=()) -> DataFrame:
        """:meth:`score_typed` for one run's cohort feature rows."""
        return self.score_typed(derive_model_columns(feature_rows, keep), keep)

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        self.encoding.save(os.path.join(path, "encoding"))
        meta = json.dumps({"zero_filled": self.zero_filled, "features": list(MODEL_FEATURES)})
        spark.createDataFrame([(meta,)], "value string").coalesce(1).write.mode("overwrite").text(
            os.path.join(path, "meta")
        )
        self.pipeline.write().overwrite().save(os.path.join(path, "pipeline"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NoShowModel":
        encoding = CategoryEncoding.load(spark, os.path.join(path, "encoding"))
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()["value"])
        pipeline = PipelineModel.load(os.path.join(path, "pipeline"))
        return cls(encoding, meta["zero_filled"], pipeline)


def build_pipeline(columns, seed: int = SEED, trees: int = 100, max_depth: int = 5) -> Pipeline:
    """Imputer -> assembler -> forest of shallow regression trees.

    The label is 0 or 1, so the trees' statistics are sums of whole numbers: they
    do not depend on the order in which tasks deliver them, and equal rows give an
    equal forest."""
    imputed = [f"{c}{_IMPUTED}" for c in columns]
    return Pipeline(
        stages=[
            Imputer(inputCols=list(columns), outputCols=imputed, strategy="mean"),
            VectorAssembler(inputCols=imputed, outputCol="_features", handleInvalid="keep"),
            RandomForestRegressor(
                featuresCol="_features",
                labelCol="_label",
                numTrees=trees,
                maxDepth=max_depth,
                minInstancesPerNode=20,
                subsamplingRate=0.5,
                featureSubsetStrategy="0.4",
                seed=seed,
            ),
        ]
    )


def fitting_tasks(rows: int) -> int:
    """How many tasks fit a forest on ``rows`` rows. Each sends the statistics of every
    open node of all trees, however few its rows, so many small tasks would move far
    more than the rows themselves."""
    return min(1 + rows // FIT_ROWS, max(FIT_TASKS, 1 + rows // MOST_FIT_ROWS))


def fit_typed(typed: DataFrame, order=("id_paciente",), seed: int = SEED, min_events: float = MIN_EVENTS) -> NoShowModel:
    """Fit the encoding and the pipeline on rows with typed model columns, before
    collapsing; ``order`` names the columns that tell the rows apart. The rows and
    their encoded form are written to the shared folder, so that no pass of the fit
    works them out again and the memory is free for the trees."""
    typed = written(typed, "fitting_rows")
    sizes = typed.agg(F.count_if(F.col(LABEL) == 1).alias("p"), F.count(F.lit(1)).alias("n")).first()
    if not sizes["p"]:
        raise ValueError("cannot train: the training rows have no positive label")
    encoding = fit_category_encoding(typed, min_events=min_events)
    inputs = written(model_inputs(encoding.transform(typed), [c for c in order if c != "id_paciente"]), "fitting_inputs")
    _, empty = impute_means(inputs, MODEL_FEATURES)
    filled = inputs.fillna(0.0, subset=empty) if empty else inputs
    # the same partitions and order each time, so that the same rows give the same trees
    labelled = filled.withColumn("_label", F.col(LABEL).cast("double")).repartition(fitting_tasks(sizes["n"]), "id_paciente")
    pipeline = build_pipeline(MODEL_FEATURES, seed=seed).fit(labelled.sortWithinPartitions(*order))
    return NoShowModel(encoding, empty, pipeline)


def fit_no_show_model(feature_rows: DataFrame, seed: int = SEED, min_events: float = MIN_EVENTS) -> NoShowModel:
    """:func:`fit_typed` for one run's cohort feature rows."""
    return fit_typed(derive_model_columns(feature_rows), seed=seed, min_events=min_events)

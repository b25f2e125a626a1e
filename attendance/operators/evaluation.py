"""Cutoff, correctness and quality measures of the scores."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendance.operators.encoding import LABEL
from attendance.operators.model import SCORE

PREDICTION = "pred_target"
FINAL = "pred_target_2"
RULE = "app4_noshow"
CLIP = 1e-15


def apply_cutoff(scored: DataFrame, cutoff: DataFrame, score: str = SCORE) -> DataFrame:
    """pred_target = 0 when score < corte, else 1 (a tie or a missing score
    gives 1). ``cutoff`` is the one-row table; it is broadcast, not collected."""
    joined = scored.crossJoin(F.broadcast(cutoff.select("corte")))
    pred = F.when(F.col(score) < F.col("corte"), 0).otherwise(1).cast("int")
    return joined.withColumn(PREDICTION, pred).drop("corte")


def flag_correct(df: DataFrame, label: str = LABEL, pred: str = PREDICTION) -> DataFrame:
    return df.withColumn("correct", F.coalesce(F.col(label) == F.col(pred), F.lit(False)))


def combine_model_and_rule(df: DataFrame, pred: str = PREDICTION, rule: str = RULE) -> DataFrame:
    """Final flag: model prediction OR rule flag (a missing flag counts as 0)."""
    return df.withColumn(
        FINAL, F.greatest(F.coalesce(F.col(pred), F.lit(0)), F.coalesce(F.col(rule), F.lit(0))).cast("int")
    )


def confusion_matrix(df: DataFrame, label: str = LABEL, pred: str = PREDICTION) -> DataFrame:
    """Four rows (actual, predicted, n), empty cells 0."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    counts = df.groupBy(F.col(label).cast("int").alias("actual"), F.col(pred).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return grid.join(F.broadcast(counts), ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def accuracy(df: DataFrame) -> DataFrame:
    """Percent of rows with ``correct`` true, one decimal, halves to even."""
    return df.agg(F.bround(F.avg(F.col("correct").cast("double")) * 100, 1).alias("accuracy"))


def _safe_div(a, b):
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted
    averages, from the four-row confusion matrix."""
    cells = confusion.agg(
        *[
            F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n")).otherwise(0)).alias(f"a{a}p{p}")
            for a in (0, 1)
            for p in (0, 1)
        ]
    )
    per_class = []
    for c in (0, 1):
        o = 1 - c
        tp = F.col(f"a{c}p{c}").cast("double")
        fp = F.col(f"a{o}p{c}").cast("double")
        fn = F.col(f"a{c}p{o}").cast("double")
        precision = _safe_div(tp, tp + fp)
        recall = _safe_div(tp, tp + fn)
        per_class.append(
            cells.select(
                F.lit(str(c)).alias("label"),
                precision.alias("precision"),
                recall.alias("recall"),
                (F.col(f"a{c}p{c}") + F.col(f"a{c}p{o}")).cast("long").alias("support"),
            )
        )
    classes = per_class[0].unionByName(per_class[1]).withColumn(
        "f1", _safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )
    total = F.sum("support")
    macro = classes.agg(
        F.lit("macro avg").alias("label"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
        total.cast("long").alias("support"),
    )
    weighted = classes.agg(
        F.lit("weighted avg").alias("label"),
        _safe_div(F.sum(F.col("precision") * F.col("support")), total).alias("precision"),
        _safe_div(F.sum(F.col("recall") * F.col("support")), total).alias("recall"),
        _safe_div(F.sum(F.col("f1") * F.col("support")), total).alias("f1"),
        total.cast("long").alias("support"),
    )
    cols = ["label", "precision", "recall", "f1", "support"]
    return classes.select(*cols).unionByName(macro.select(*cols)).unionByName(weighted.select(*cols))


def roc_auc(scored: DataFrame, label: str = LABEL, score: str = SCORE) -> float:
    """Exact area under the ROC curve (no binning; tied scores count half)."""
    ev = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0
    )
    data = scored.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label))
    return float(ev.evaluate(data))


def score_metrics(scored: DataFrame, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """One row: n, auc, log_loss (scores clipped), mse, mae, r2. With one label only,
    auc and r2 are null."""
    y = F.col(label).cast("double")
    s = F.col(score).cast("double")
    p = F.least(F.greatest(s, F.lit(CLIP)), F.lit(1 - CLIP))
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
        F.avg((s - y) * (s - y)).alias("mse"),
        F.avg(F.abs(s - y)).alias("mae"),
        F.sum((s - y) * (s - y)).alias("_sse"),
        F.avg(y).alias("_mean"),
        F.sum(y * y).alias("_syy"),
    )
    both = F.count_distinct(y) == 2
    auc = roc_auc(scored, label, score) if scored.agg(both).first()[0] else None
    sst = F.col("_syy") - F.col("n") * F.col("_mean") * F.col("_mean")
    return agg.select(
        F.col("n").cast("long").alias("n"),
        F.lit(auc).cast("double").alias("auc"),
        "log_loss",
        "mse",
        "mae",
        F.when(sst != 0, 1 - F.col("_sse") / sst).alias("r2"),
    )

"""Evaluation of binary predictions: confusion counts, per-class report, accuracy, ROC AUC.

Everything starts from one global aggregate of conditional counts, which Spark computes with
partial aggregation on every partition, so the result is a handful of numbers however large the
test set is. AUC over scores needs the order of scores; it groups rows by distinct score first and
runs a range-partitioned running total over those groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.operators.ordering import exclusive_running_sum


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when den is 0 (the 0/0 rule of the classification report)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(pairs: DataFrame, label_col: str = "label", pred_col: str = "prediction") -> DataFrame:
    """One row: ``tp, fp, fn, tn`` (class 1 is positive)."""
    y, p = F.col(label_col), F.col(pred_col)
    return pairs.agg(
        F.count(F.when((y == 1) & (p == 1), 1)).alias("tp"),
        F.count(F.when((y == 0) & (p == 1), 1)).alias("fp"),
        F.count(F.when((y == 1) & (p == 0), 1)).alias("fn"),
        F.count(F.when((y == 0) & (p == 0), 1)).alias("tn"),
    )


def confusion_matrix(pairs: DataFrame, label_col: str = "label", pred_col: str = "prediction") -> DataFrame:
    """Four rows ``label, prediction, n``, zero counts included."""
    c = confusion_counts(pairs, label_col, pred_col)
    cells = F.array(
        F.struct(F.lit(0).alias("label"), F.lit(0).alias("prediction"), F.col("tn").alias("n")),
        F.struct(F.lit(0).alias("label"), F.lit(1).alias("prediction"), F.col("fp").alias("n")),
        F.struct(F.lit(1).alias("label"), F.lit(0).alias("prediction"), F.col("fn").alias("n")),
        F.struct(F.lit(1).alias("label"), F.lit(1).alias("prediction"), F.col("tp").alias("n")),
    )
    return c.select(F.inline(cells))


def class_report(pairs: DataFrame, label_col: str = "label", pred_col: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, plus macro and weighted means."""
    c = confusion_counts(pairs, label_col, pred_col)
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    stage = c.select(
        p1.alias("p1"), r1.alias("r1"), p0.alias("p0"), r0.alias("r0"),
        s1.alias("s1"), s0.alias("s0"), (s0 + s1).alias("total"),
    )
    f1 = _ratio(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1"))
    f0 = _ratio(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0"))
    stage = stage.select("*", f1.alias("f1"), f0.alias("f0"))

    def weighted(a: str, b: str) -> Column:
        return _ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("total"))

    def row(name: str, precision: Column, recall: Column, f1: Column, support: Column) -> Column:
        return F.struct(F.lit(name).alias("class"), precision.alias("precision"),
                        recall.alias("recall"), f1.alias("f1"), support.alias("support"))

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("total")),
        row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"),
            F.col("total")),
    )
    return stage.select(F.inline(rows)).select(
        "class", "precision", "recall", "f1", F.col("support").cast("long")
    )


def accuracy(pairs: DataFrame, label_col: str = "label", pred_col: str = "prediction") -> DataFrame:
    """One row ``n, n_correct, accuracy``; accuracy is null when there are no rows."""
    return pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col(label_col) == F.col(pred_col), 1)).alias("n_correct"),
    ).select("n", "n_correct", F.try_divide(F.col("n_correct").cast("double"), F.col("n")).alias("accuracy"))


def auc_from_predictions(pairs: DataFrame, label_col: str = "label", pred_col: str = "prediction") -> DataFrame:
    """AUC of 0/1 predictions: the mean of true-positive and true-negative rates."""
    c = confusion_counts(pairs, label_col, pred_col)
    tpr = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))
    tnr = F.try_divide(F.col("tn").cast("double"), F.col("tn") + F.col("fp"))
    return c.select(((tpr + tnr) / 2).alias("auc"))


def auc_from_scores(pairs: DataFrame, label_col: str = "label", score_col: str = "score") -> DataFrame:
    """AUC of a ranking value: share of (positive, negative) pairs ordered correctly, ties half.

    Rows are first reduced to one per distinct score with its positive and negative counts;
    the negatives ranked below each score come from a running total in score order.
    """
    y = F.col(label_col)
    by_score = pairs.groupBy(F.col(score_col).alias("_x")).agg(
        F.count(F.when(y == 1, 1)).alias("_pos"), F.count(F.when(y == 0, 1)).alias("_neg")
    )
    ranked = exclusive_running_sum(by_score, "_x", "_neg", "_neg_below")
    return ranked.agg(
        F.sum(F.col("_pos").cast("double") * (F.col("_neg_below") + F.col("_neg") * 0.5)).alias("_good"),
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"),
    ).select(F.try_divide(F.col("_good"), F.col("_p").cast("double") * F.col("_n")).alias("auc"))

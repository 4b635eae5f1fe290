"""Quality tables for binary classifiers: confusion counts, metrics, ROC, AUC.

Every table starts from one pass over the predictions that aggregates all
models at once (map-side partial aggregates, one tiny shuffle).  ROC work runs
on (model, score) aggregates, one row per distinct score value, never on the
raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urlsentry.operators.ordering import totals_before


def _ratio(num: Column, den: Column) -> Column:
    """num / den, with 0 for a zero denominator."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(df: DataFrame, prediction_columns: list[str], label: str = "label", by: tuple[str, ...] = ()) -> DataFrame:
    """model, tp, fp, fn, tn for every 0/1 prediction column, in one pass, for each value of the columns ``by``."""
    y = F.col(label)
    cells = []
    for c in prediction_columns:
        p = F.col(c)
        cells.append(F.struct(
            F.lit(c).alias("model"),
            F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
            F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn")))
    return df.groupBy(*by).agg(F.array(*cells).alias("c")).select(*by, F.inline("c"))


def confusion_matrix(df: DataFrame, prediction_columns: list[str], label: str = "label") -> DataFrame:
    """Four rows per model: actual, predicted and count, zero cells included."""
    counts = confusion_counts(df, prediction_columns, label)
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                               F.col(n).alias("count"))
                      for a, p, n in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]])
    return counts.select("model", F.inline(cells))


def metric_columns(tp="tp", fp="fp", fn="fn", tn="tn") -> dict[str, Column]:
    tp, fp, fn, tn = (F.col(x) for x in (tp, fp, fn, tn))
    return {
        "accuracy": _ratio(tp + tn, tp + fp + fn + tn),
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
        "f1": _ratio(2 * tp, 2 * tp + fp + fn),
    }


def hard_auc(tp="tp", fp="fp", fn="fn", tn="tn") -> Column:
    """(TPR + TNR) / 2, the ROC area of 0/1 predictions; null without a class."""
    tp, fp, fn, tn = (F.col(x).cast("double") for x in (tp, fp, fn, tn))
    return (F.try_divide(tp, tp + fn) + F.try_divide(tn, tn + fp)) / 2


def binary_metrics(df: DataFrame, prediction_columns: list[str], label: str = "label") -> DataFrame:
    """Accuracy and class-1 precision, recall and F1 per model."""
    counts = confusion_counts(df, prediction_columns, label)
    m = metric_columns()
    return counts.select("model", *[v.alias(k) for k, v in m.items()])


def classification_report(df: DataFrame, prediction_columns: list[str], label: str = "label") -> DataFrame:
    """Per-class precision, recall, F1, support; accuracy; macro and weighted means."""
    counts = confusion_counts(df, prediction_columns, label)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    per = {
        "0": (_ratio(tn, tn + fn), _ratio(tn, tn + fp), _ratio(2 * tn, 2 * tn + fn + fp), tn + fp),
        "1": (_ratio(tp, tp + fp), _ratio(tp, tp + fn), _ratio(2 * tp, 2 * tp + fp + fn), tp + fn),
    }
    (p0, r0, f0, s0), (p1, r1, f1, s1) = per["0"], per["1"]

    def weighted(a, b):
        return _ratio(a * s0 + b * s1, s0 + s1)

    def row(entry, p, r, f, s):
        return F.struct(F.lit(entry).alias("entry"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))

    rows = F.array(
        row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), n),
        row("accuracy", F.lit(None), F.lit(None), _ratio(tp + tn, n), n),
    )
    return counts.select("model", F.inline(rows))


def score_counts(df: DataFrame, score_columns: list[str], label: str) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("model"), F.col(c).cast("double").alias("score"))
                      for c in score_columns])
    long = df.select(label, F.inline(cells))
    return long.groupBy("model", "score").agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))


def roc_curve(df: DataFrame, score_columns: list[str], label: str = "label") -> DataFrame:
    """fpr and tpr of ``score >= threshold`` at every distinct score, plus the origin."""
    counts = totals_before(score_counts(df, score_columns, label), "model", "score", ["pos", "neg"])
    totals = counts.groupBy("model").agg(F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg"))
    curve = counts.join(F.broadcast(totals), "model").select(
        "model", F.col("score").alias("threshold"),
        F.try_divide((F.col("_neg") - F.col("neg_before")).cast("double"), F.col("_neg")).alias("fpr"),
        F.try_divide((F.col("_pos") - F.col("pos_before")).cast("double"), F.col("_pos")).alias("tpr"))
    origin = totals.select("model", F.lit(None).cast("double").alias("threshold"),
                           F.try_divide(F.lit(0.0), F.col("_neg")).alias("fpr"),
                           F.try_divide(F.lit(0.0), F.col("_pos")).alias("tpr"))
    return curve.unionByName(origin)


def roc_auc(df: DataFrame, score_columns: list[str], label: str = "label") -> DataFrame:
    """Probability that a random positive outranks a random negative, ties half."""
    counts = totals_before(score_counts(df, score_columns, label), "model", "score", ["neg"])
    return counts.groupBy("model").agg(
        F.try_divide(F.sum(F.col("pos").cast("double") * (F.col("neg_before") + 0.5 * F.col("neg"))),
                     F.sum("pos").cast("double") * F.sum("neg")).alias("auc"))

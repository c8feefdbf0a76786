"""Classifier quality: ROC AUC and the per-class report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def auc_from_score_counts(df: DataFrame, score: Column, label: Column) -> DataFrame:
    """Exact ROC AUC with ties counting one half, via per-score class counts.

    Rows are first reduced to one row per distinct score (a partial
    aggregate); the window then runs over distinct scores only, which is
    bounded when the score has fixed precision (stored scores have 4 places,
    so at most 10,001 values).
    """
    per_score = df.groupBy(score.alias("_s")).agg(
        F.count_if(label == 1).alias("_pos"), F.count_if(label == 0).alias("_neg"))
    w = Window.orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(w), F.lit(0)))
    agg = ranked.agg(
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") * 0.5)).alias("_wins"))
    return agg.select(
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("long").alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_wins") / (F.col("positives") * F.col("negatives"))).alias("roc_auc"))


def classification_report(df: DataFrame, label: Column, predicted: Column) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means.

    Rows are (metric, label, value); a ratio with a zero denominator is 0.
    The confusion counts are one aggregate; no rows when there are no rows.
    """
    c = df.agg(
        F.count_if((label == 1) & predicted).alias("tp"), F.count_if((label == 0) & predicted).alias("fp"),
        F.count_if((label == 1) & ~predicted).alias("fn"), F.count_if((label == 0) & ~predicted).alias("tn"))

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))

    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    per = {
        "1": (ratio(tp, tp + fp), ratio(tp, tp + fn), tp + fn),
        "0": (ratio(tn, tn + fn), ratio(tn, tn + fp), tn + fp),
    }
    m = {}
    for lab, (p, r, s) in per.items():
        m[(lab, "precision")] = p
        m[(lab, "recall")] = r
        m[(lab, "f1")] = F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))
        m[(lab, "support")] = s.cast("double")
    rows = []
    for lab in ("0", "1"):
        for metric in ("precision", "recall", "f1", "support"):
            rows.append((metric, lab, m[(lab, metric)]))
    rows.append(("accuracy", "all", ratio(tp + tn, n)))
    for metric in ("precision", "recall", "f1"):
        rows.append((f"macro_avg_{metric}", "all", (m[("0", metric)] + m[("1", metric)]) / 2))
        rows.append((f"weighted_avg_{metric}", "all",
                     ratio(m[("0", metric)] * m[("0", "support")] + m[("1", metric)] * m[("1", "support")], n)))
    structs = [F.struct(F.lit(a).alias("metric"), F.lit(b).alias("label"), v.cast("double").alias("value"))
               for a, b, v in rows]
    return c.filter(n > 0).select(F.explode(F.array(*structs)).alias("r")).select("r.*")

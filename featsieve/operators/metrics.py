"""Classifier evaluation: accuracy, support-weighted F1, top-N accuracy and confusion counts.

All metrics derive from one aggregate: confusion counts per group, label and prediction,
with the number of top-N hits alongside.  That aggregate is combined map-side, so a group
(a run, a split) holding a third of all rows costs no more than any other; the metrics are
then computed from a table with at most ``C x C`` rows per group.  Top-N membership is an
array expression on each row, so no row ever leaves its executor.

Tie rule for top-N: class i outranks the label y when ``p[i] > p[y]``, or ``p[i] = p[y]`` and
``i > y``; a row hits when fewer than N classes outrank its label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOP_N_METHODS = ("nb", "tree", "rf", "mlp")


def dedupe_scored(scored: DataFrame) -> DataFrame:
    """Logged predictions repeated with the same run and sample are copies: keep one."""
    return scored.dropDuplicates(["run_id", "sample_id"])


def outranking(prob: Column, label: Column) -> Column:
    """Number of classes that outrank the label (null without probabilities)."""
    y = label.cast("int")
    py = F.element_at(prob, y + 1)
    return F.size(F.filter(prob, lambda v, i: (v > py) | ((v == py) & (i > y))))


def top_labels(prob: Column, n: int) -> Column:
    """The ``n`` most probable class indices; among equal probabilities the higher index first."""
    ranked = F.sort_array(F.transform(prob, lambda v, i: F.struct(v.alias("v"), i.alias("i"))), asc=False)
    return F.transform(F.slice(ranked, 1, n), lambda s: s["i"])


def confusion(pred: DataFrame, keys: list[str], label: str = "label", prediction: str = "prediction",
              prob: str | None = None, top_n: int = 5) -> DataFrame:
    """``keys, label, prediction, rows[, top_hits]`` from scored rows."""
    aggs = [F.count("*").alias("rows")]
    if prob is not None:
        hit = (outranking(F.col(prob), F.col(label)) < top_n).cast("long")
        aggs.append(F.sum(hit).alias("top_hits"))
    return pred.groupBy(*keys, label, prediction).agg(*aggs)


def metrics_from_confusion(conf: DataFrame, keys: list[str], label: str = "label",
                           prediction: str = "prediction", with_top_n: bool = False) -> DataFrame:
    """``keys, rows, accuracy, f1[, topNAccuracy]`` per group.

    ``f1 = sum over true classes c of (support_c / n) * 2TP / (2TP + FP + FN)``; predicted
    classes that never occur as a label add nothing.
    """
    c = conf.withColumn("rows", F.col("rows").cast("long"))
    by_label = c.groupBy(*keys, F.col(label).alias("cls")).agg(
        F.sum("rows").alias("support"),
        F.sum(F.when(F.col(label) == F.col(prediction), F.col("rows")).otherwise(0)).alias("tp"))
    by_pred = c.groupBy(*keys, F.col(prediction).alias("cls")).agg(F.sum("rows").alias("predicted"))
    per_class = by_label.join(by_pred, [*keys, "cls"], "left").fillna(0, ["predicted"])
    # 2TP + FP + FN = support + predicted
    f1 = (per_class.groupBy(*keys)
                   .agg(F.sum(F.col("support") * 2.0 * F.col("tp") / (F.col("support") + F.col("predicted"))).alias("f1w"),
                        F.sum("support").alias("n")))
    totals_aggs = [F.sum("rows").alias("rows"),
                   F.sum(F.when(F.col(label) == F.col(prediction), F.col("rows")).otherwise(0)).alias("correct")]
    if with_top_n:
        totals_aggs.append(F.sum("top_hits").alias("top_hits"))
    totals = c.groupBy(*keys).agg(*totals_aggs)
    out = totals.join(f1, keys)
    cols = [*keys, "rows", (F.col("correct") / F.col("rows")).alias("accuracy"),
            (F.col("f1w") / F.col("n")).alias("f1")]
    if with_top_n:
        cols.append((F.col("top_hits") / F.col("rows")).alias("topNAccuracy"))
    return out.select(*cols)


def long_form(metrics: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Wide metric columns to ``keys, metric, value`` rows (nulls dropped)."""
    m = metrics.select(*keys, *[F.col(n).cast("double").alias(n) for n in names])
    return (m.unpivot(keys, names, "metric", "value").where(F.col("value").isNotNull()))


def evaluate_predictions(pred: DataFrame, keys: list[str], label: str = "label",
                         prediction: str = "prediction", prob: str | None = None,
                         top_n: int = 5) -> DataFrame:
    """``keys, metric, value`` with accuracy, f1 and (when ``prob`` is given) topNAccuracy."""
    conf = confusion(pred, keys, label, prediction, prob, top_n)
    wide = metrics_from_confusion(conf, keys, label, prediction, with_top_n=prob is not None)
    names = ["accuracy", "f1"] + (["topNAccuracy"] if prob is not None else [])
    return long_form(wide, keys, names)

"""Preparation recipes: label indexing, standardization, min-max scaling and quantile binning.

Every fit here is an aggregate whose result is model-sized (one value per class or per
feature); it returns to the driver and is applied to both splits as literal-array
expressions, so applying a fit never shuffles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featsieve.functions.arrays import lit_double_matrix, lit_doubles, lit_ints
from featsieve.session import max_broadcast_rows

# --------------------------------------------------------------------------- labels


@dataclass
class LabelIndex:
    """Class labels ordered by falling train frequency; ties by the label's text, ascending.

    ``labels[i]`` is the class with index ``i``.  This is the order MLlib's
    ``StringIndexer(stringOrderType="frequencyDesc")`` gives on the label's text.
    """

    labels: list[int] | list[str]
    counts: list[int]

    @staticmethod
    def fit(train: DataFrame, label_col: str = "label") -> LabelIndex:
        rows = train.groupBy(label_col).count().collect()
        rows = sorted(rows, key=lambda r: (-r["count"], str(r[label_col])))
        return LabelIndex([r[label_col] for r in rows], [r["count"] for r in rows])

    @property
    def num_classes(self) -> int:
        return len(self.labels)

    def table(self, spark) -> DataFrame:
        """``label, label_index, train_rows`` as a small DataFrame."""
        text = any(isinstance(label, str) for label in self.labels)
        schema = T.StructType([T.StructField("label", T.StringType() if text else T.IntegerType()),
                               T.StructField("label_index", T.DoubleType()),
                               T.StructField("train_rows", T.LongType())])
        data = [(l, float(i), int(c)) for i, (l, c) in enumerate(zip(self.labels, self.counts))]
        return spark.createDataFrame(data, schema)

    def apply(self, df: DataFrame, label_col: str = "label", out_col: str = "label_index") -> DataFrame:
        """Attach the index by an equi-join on the label (inner: unknown labels drop out).

        The index lives on the driver, so its size is known; it is broadcast below the
        configured row bound and shuffle-joined above it.
        """
        spark = df.sparkSession
        idx = self.table(spark).select(F.col("label").alias("__label"),
                                       F.col("label_index").alias(out_col))
        if self.num_classes <= max_broadcast_rows(spark):
            idx = F.broadcast(idx)
        return (df.join(idx, df[label_col] == idx["__label"], "inner").drop("__label"))

    def label_of(self, index_col: Column) -> Column:
        """Class id of a class-index column (inverse mapping), as an expression."""
        return F.element_at(lit_ints(self.labels), index_col.cast("int") + 1)


# --------------------------------------------------------------------------- scaling


def _per_feature(df: DataFrame, col: str, aggs: list[Column], by: str | None = None) -> dict:
    """``{group: {j: row}}`` of per-feature aggregates over the array elements.

    Elements are exploded to ``(j, x)`` and aggregated per feature (and group); partial
    aggregates combine map-side, so at most ``d`` rows per group and partition are shuffled.
    An empty table simply yields no groups.
    """
    keys = [by] if by else []
    cells = df.select(*keys, F.posexplode(col).alias("j", "x"))
    out: dict = {}
    for r in cells.groupBy(*keys, "j").agg(*aggs).collect():
        out.setdefault(r[by] if by else None, {})[r["j"]] = r
    return out


def _dense(values: dict, width: int, name: str, default: float = 0.0) -> list[float]:
    res = []
    for j in range(width):
        v = values[j][name] if j in values else None
        res.append(default if v is None or (isinstance(v, float) and math.isnan(v)) else float(v))
    return res


def _width_of(groups: dict) -> int:
    return max((max(g) + 1 for g in groups.values() if g), default=0)


def feature_moments(df: DataFrame, col: str = "features", width: int | None = None
                    ) -> tuple[list[float], list[float]]:
    """Per-feature mean and sample standard deviation (divisor n-1; 0 when undefined)."""
    groups = _per_feature(df, col, [F.avg("x").alias("mean"), F.stddev_samp("x").alias("std")])
    width = width if width is not None else _width_of(groups)
    g = groups.get(None, {})
    return _dense(g, width, "mean"), _dense(g, width, "std")


def standardize(df: DataFrame, means: list[float], stds: list[float],
                col: str = "features", out_col: str = "features") -> DataFrame:
    """``(x - mean) / std`` per feature; a feature with std 0 gives 0."""
    m, s = lit_doubles(means), lit_doubles(stds)
    expr = F.transform(F.col(col), lambda x, i: F.when(F.element_at(s, i + 1) == 0, F.lit(0.0))
                       .otherwise((x - F.element_at(m, i + 1)) / F.element_at(s, i + 1)))
    return df.withColumn(out_col, expr)


def feature_ranges(df: DataFrame, col: str = "features", by: str | None = None,
                   width: int | None = None) -> dict[object, tuple[list[float], list[float]]]:
    """Per-feature min and max, overall (key ``None``) or per value of ``by``."""
    groups = _per_feature(df, col, [F.min("x").alias("lo"), F.max("x").alias("hi")], by)
    width = width if width is not None else _width_of(groups)
    if by is None and not groups:
        return {None: ([0.0] * width, [0.0] * width)}
    return {k: (_dense(g, width, "lo"), _dense(g, width, "hi")) for k, g in groups.items()}


def minmax_expr(col: Column, mins: list[float], maxs: list[float], lo: float = 0.0,
                hi: float = 25.0, clip: bool = False) -> Column:
    """``lo + (hi - lo) * (x - min) / (max - min)``; midpoint for a constant feature."""
    mn, mx = lit_doubles(mins), lit_doubles(maxs)

    def one(x, i):
        a, b = F.element_at(mn, i + 1), F.element_at(mx, i + 1)
        v = F.when(b == a, F.lit((lo + hi) / 2.0)).otherwise(
            F.lit(lo) + F.lit(hi - lo) * (x - a) / (b - a))
        if clip:
            v = F.least(F.greatest(v, F.lit(lo)), F.lit(hi))
        return v

    return F.transform(col, one)


def minmax_per_split(df: DataFrame, col: str = "features", out_col: str = "features",
                     lo: float = 0.0, hi: float = 25.0) -> DataFrame:
    """Min-max scale each split by its own range (the study's recipe for nb and svm).

    One grouped aggregate fits every split; the per-split expressions are chained
    with ``when`` so the table is read once.
    """
    ranges = feature_ranges(df, col, by="split")
    expr = None
    for split, (mins, maxs) in ranges.items():
        scaled = minmax_expr(F.col(col), mins, maxs, lo, hi)
        cond = F.col("split") == F.lit(split)
        expr = F.when(cond, scaled) if expr is None else expr.when(cond, scaled)
    if expr is None:
        return df.withColumn(out_col, F.col(col))
    return df.withColumn(out_col, expr)


# --------------------------------------------------------------------------- binning


def _target_ranks(n: int, num_bins: int) -> list[int]:
    return [math.ceil(i * n / num_bins) for i in range(1, num_bins)]


def _width(df: DataFrame, col: str) -> int:
    row = df.select(F.max(F.size(col)).alias("w")).first()
    return int(row["w"] or 0)


def approx_cuts(train: DataFrame, num_bins: int = 10, relative_error: float = 0.0001,
                col: str = "features", n: int | None = None, width: int | None = None) -> list[list[float]]:
    """Approximate equal-frequency cut points per feature, merged when equal.

    ``percentile_approx`` keeps a mergeable quantile sketch per feature: partial sketches
    are built map-side and only ``width`` sketches cross the shuffle.
    """
    n = train.count() if n is None else n
    if n == 0:
        return [[] for _ in range(width or 0)]
    ranks = _target_ranks(n, num_bins)
    probs = [min(1.0, (r - 0.5) / n) for r in ranks]
    accuracy = max(1, int(round(1.0 / relative_error)))
    rows = (train.select(F.posexplode(col).alias("j", "x"))
                 .groupBy("j").agg(F.percentile_approx("x", probs, accuracy).alias("q"))
                 .collect())
    width = width if width is not None else (max(r["j"] for r in rows) + 1 if rows else 0)
    cuts = [[] for _ in range(width)]
    for r in rows:
        cuts[r["j"]] = sorted(set(float(v) for v in r["q"]))
    return cuts


def exact_cuts(train: DataFrame, num_bins: int = 10, col: str = "features",
               accuracy: int = 10_000, n: int | None = None,
               width: int | None = None) -> list[list[float]]:
    """Exact equal-frequency cuts: cut ``i`` is the value at rank ``ceil(i*n/B)``; equal cuts merge.

    Sorting every feature would put each feature's whole column in one task.  Instead:

    1. a quantile sketch brackets each target rank between two values ``[lo, hi]``;
    2. one pass counts, per feature, the values below each ``lo`` (a histogram over at most
       ``B`` slots) and gathers the distinct values inside the brackets (a small fraction);
    3. a running count inside each bracket finds the exact value at the target rank.

    A bracket that misses its rank (outside the sketch's guarantee) is widened and retried.
    """
    train = train.select(col)
    n = train.count() if n is None else n
    width = _width(train, col) if width is None else width
    if n == 0 or width == 0:
        return [[] for _ in range(width)]
    ranks = _target_ranks(n, num_bins)
    nb = len(ranks)
    spread = 2.0 / accuracy
    pending = {(j, i) for j in range(width) for i in range(nb)}
    result: dict[tuple[int, int], float] = {}
    exploded = train.select(F.posexplode(col).alias("j", "x"))
    while pending:
        probs = []
        for r in ranks:
            p = (r - 0.5) / n
            probs += [max(0.0, p - spread), min(1.0, p + spread)]
        sketch = {r["j"]: r["q"] for r in exploded.groupBy("j")
                  .agg(F.percentile_approx("x", probs, accuracy).alias("q")).collect()}
        lo = [[-math.inf] * nb for _ in range(width)]
        hi = [[math.inf] * nb for _ in range(width)]
        for j in range(width):
            q = sketch.get(j)
            for i in range(nb):
                if q is not None and spread < 1.0:
                    lo[j][i], hi[j][i] = float(q[2 * i]), float(q[2 * i + 1])
        lo_m, hi_m = lit_double_matrix(lo), lit_double_matrix(hi)
        lo_j = F.element_at(lo_m, F.col("j") + 1)
        hi_j = F.element_at(hi_m, F.col("j") + 1)
        # rows with x < lo_i  <=>  slot <= i, since each feature's lows are ascending
        slots = (exploded.select("j", F.size(F.filter(lo_j, lambda l: l <= F.col("x"))).alias("slot"))
                         .groupBy("j", "slot").count().collect())
        below = [[0] * nb for _ in range(width)]
        for r in slots:
            for i in range(r["slot"], nb):
                below[r["j"]][i] += r["count"]
        inside = (exploded
                  .select("j", "x", F.explode(F.filter(F.sequence(F.lit(0), F.lit(nb - 1)),
                          lambda i: (F.element_at(lo_j, i + 1) <= F.col("x"))
                          & (F.col("x") <= F.element_at(hi_j, i + 1)))).alias("i"))
                  .groupBy("j", "i", "x").count())
        below_tbl = inside.sparkSession.createDataFrame(
            [(j, i, below[j][i], ranks[i]) for (j, i) in sorted(pending)],
            "j int, i int, below long, target long")
        w = Window.partitionBy("j", "i").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
        found = (inside.join(F.broadcast(below_tbl), ["j", "i"])
                       .withColumn("reach", F.col("below") + F.sum("count").over(w))
                       .where(F.col("reach") >= F.col("target"))
                       .groupBy("j", "i").agg(F.min("x").alias("cut"))
                       .collect())
        for r in found:
            if below[r["j"]][r["i"]] < ranks[r["i"]]:
                result[(r["j"], r["i"])] = float(r["cut"])
                pending.discard((r["j"], r["i"]))
        # a missed bracket is retried wider; at spread 1 the bracket is the whole range
        spread = min(1.0, spread * 8)
    cuts = []
    for j in range(width):
        cuts.append(sorted({result[(j, i)] for i in range(nb)}))
    return cuts


def bin_expr(col: Column, cuts: list[list[float]]) -> Column:
    """Bin id of each element: the number of its feature's distinct cuts ``<= x``."""
    cm = lit_double_matrix(cuts)
    return F.transform(col, lambda x, i: F.size(F.filter(F.element_at(cm, i + 1), lambda c: c <= x)))


def discretize(df: DataFrame, cuts: list[list[float]], col: str = "features",
               out_col: str = "bins") -> DataFrame:
    return df.withColumn(out_col, bin_expr(F.col(col), cuts))


def to_vector(df: DataFrame, col: str = "features", out_col: str = "vec") -> DataFrame:
    return df.withColumn(out_col, array_to_vector(F.col(col)))


def vector_to_list(col: str) -> Column:
    return vector_to_array(F.col(col))

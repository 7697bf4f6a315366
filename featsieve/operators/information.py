"""Information-theoretic and chi-square scoring of binned features, and greedy selection.

Everything is stated as counts.  A table of ``(label_index, bins array<int>)`` rows is
exploded to ``(feature, bin, class)`` cells and counted; map-side partial aggregation
shrinks each partition to at most ``d x B x C`` cells before the shuffle, so the shuffle
does not grow with the number of rows.  Plug-in entropies (bits) follow from the counts:

    H = log2(n) - (1/n) * sum(c * log2(c))

and only one number per feature returns to the driver.

Greedy criteria (for candidate j, chosen s, class Y)::

    rel(j)    = I(Xj;Y)    = H(Xj) + H(Y) - H(Xj,Y)
    red(j,s)  = I(Xj;Xs)   = H(Xj) + H(Xs) - H(Xj,Xs)
    cond(j,s) = I(Xj;Xs|Y) = H(Xj,Y) + H(Xs,Y) - H(Xj,Xs,Y) - H(Y)

    mim   J = rel
    mifs  J = rel - beta * sum(red)
    mrmr  J = rel - mean(red)
    jmi   J = rel - mean(red - cond)
    icap  J = rel - sum(max(0, red - cond))
    cmim  J = rel - max(red - cond)          (not floored at 0)
    if    same as cmim (informative fragments pick exactly as cmim)

A round only needs counts against the latest pick: one pass over the persisted binned table
gives both ``red`` and ``cond`` for every candidate.  Tasks count in blocks of the bin matrix
and pass on one row of packed counts per feature, whatever the number of samples
(:func:`pair_sums`).  The pass is shared by all criteria whose latest picks coincide, and
several criteria run in lock step so that one pass serves every distinct latest pick of a
round.  All ``d x d`` pairs are never formed, except by :func:`pairwise_redundancy`, which
asks for them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featsieve.functions.stats import chi2_sf
from featsieve.session import max_broadcast_rows

GREEDY_METHODS = ("mim", "mifs", "mrmr", "jmi", "icap", "cmim", "if")
WITHOUT_CLASS = ("mim", "mifs", "mrmr")  # criteria whose redundancy does not depend on the class


def _xlogx(c: Column) -> Column:
    return c * F.log2(c)


def _entropy(n: int, s: np.ndarray | float) -> np.ndarray | float:
    if n == 0:
        return 0.0 * s
    return math.log2(n) - s / n


@dataclass
class Relevance:
    """Per-feature single and class-joint entropies of a binned table."""

    n: int
    width: int
    h_x: np.ndarray
    h_xy: np.ndarray
    h_y: float
    num_bins: np.ndarray
    class_counts: dict[float, int]
    highest_bin: int = 0

    @property
    def num_classes(self) -> int:
        """Class indices run from 0 to one less."""
        return int(max(self.class_counts, default=0)) + 1

    @property
    def mi(self) -> np.ndarray:
        return self.h_x + self.h_y - self.h_xy


def cell_counts(binned: DataFrame, bins_col: str = "bins", y_col: str = "label_index") -> DataFrame:
    """``(j, b, y, c)``: rows per feature, bin and class."""
    return (binned.select(F.col(y_col).alias("y"), F.posexplode(bins_col).alias("j", "b"))
                  .groupBy("j", "b", "y").count().withColumnRenamed("count", "c"))


def relevance(binned: DataFrame, bins_col: str = "bins", y_col: str = "label_index",
              width: int | None = None) -> Relevance:
    counts = cell_counts(binned, bins_col, y_col)
    per_bin = counts.groupBy("j", "b").agg(F.sum(_xlogx(F.col("c"))).alias("xy"), F.sum("c").alias("c"))
    rows = (per_bin.groupBy("j").agg(F.sum("xy").alias("xy"), F.sum(_xlogx(F.col("c"))).alias("x"),
                                     F.count("*").alias("k"), F.max("b").alias("top")).collect())
    joint = {r["j"]: r["xy"] for r in rows}
    single = {r["j"]: (r["x"], r["k"]) for r in rows}
    classes = {r[y_col]: r["count"] for r in binned.groupBy(y_col).count().collect()}
    n = int(sum(classes.values()))
    width = width if width is not None else (max(single) + 1 if single else 0)
    s_xy = np.array([joint.get(j, 0.0) for j in range(width)], dtype=float)
    s_x = np.array([single.get(j, (0.0, 0))[0] for j in range(width)], dtype=float)
    nb = np.array([single.get(j, (0.0, 0))[1] for j in range(width)], dtype=int)
    s_y = sum(c * math.log2(c) for c in classes.values() if c > 0)
    return Relevance(n=n, width=width, h_x=_entropy(n, s_x), h_xy=_entropy(n, s_xy),
                     h_y=float(_entropy(n, s_y)), num_bins=nb, class_counts=classes,
                     highest_bin=max((r["top"] for r in rows), default=0))


def chi_square(binned: DataFrame, bins_col: str = "bins", y_col: str = "label_index",
               width: int | None = None) -> list[tuple[int, float, int, float]]:
    """Pearson independence test of each feature against the class; every bin is a category.

    Returns ``(j, statistic, dof, p_value)`` with
    ``statistic = n * (sum over observed cells of o*o / (row_total * col_total) - 1)``.
    """
    spark = binned.sparkSession
    classes = {r[y_col]: r["count"] for r in binned.groupBy(y_col).count().collect()}
    n = int(sum(classes.values()))
    num_classes = len(classes)
    col_tot = spark.createDataFrame([(float(k), int(v)) for k, v in classes.items()], "y double, ct long")
    if num_classes <= max_broadcast_rows(spark):
        col_tot = F.broadcast(col_tot)
    # sum over cells of o^2 / (R * C) = sum over (j, b) of (1 / R) * sum over y of o^2 / C
    per_bin = (cell_counts(binned, bins_col, y_col).join(col_tot, "y")
               .groupBy("j", "b").agg(F.sum(F.col("c").cast("double") * F.col("c") / F.col("ct")).alias("q"),
                                      F.sum("c").alias("rt")))
    stats = (per_bin.groupBy("j").agg(F.sum(F.col("q") / F.col("rt")).alias("q"), F.count("*").alias("k"))
                    .collect())
    by_j = {r["j"]: r for r in stats}
    width = width if width is not None else (max(by_j) + 1 if by_j else 0)
    out = []
    for j in range(width):
        r = by_j.get(j)
        if r is None:
            out.append((j, 0.0, 0, 1.0))
            continue
        # sums of equal terms in another order differ in the last digits; equal features must tie
        stat = float(f"{max(0.0, n * (r['q'] - 1.0)):.12g}")
        dof = (int(r["k"]) - 1) * (num_classes - 1)
        out.append((j, float(stat), int(dof), float(chi2_sf(stat, dof))))
    return out


def chi_square_ranking(scores: list[tuple[int, float, int, float]]) -> list[tuple[int, float, int, float, int]]:
    """Rank by p-value ascending, then statistic descending, then lower index; ranks from 1."""
    order = sorted(scores, key=lambda t: (t[3], -t[1], t[0]))
    return [(j, stat, dof, p, rank) for rank, (j, stat, dof, p) in enumerate(order, start=1)]


# --------------------------------------------------------------------------- greedy rounds


#: Values of the bin matrix that a task holds at once.
MATRIX_CELLS = 1 << 25
FEATURES_PER_GROUP = 16


def _counted(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes, all below ``size``, and how often each occurs."""
    if size > 4 * len(codes) + (1 << 16):
        return np.unique(codes, return_counts=True)
    counts = np.bincount(codes, minlength=size)
    found = np.flatnonzero(counts)
    return found, counts[found]


def _sum_by(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(np.unique(keys, return_inverse=True)[1], values)


def packed_counts(x: np.ndarray, y: np.ndarray | None, picks: list[int], bins: int, classes: int, later_only: bool) -> Iterator[pa.RecordBatch]:
    """Counted bin pairs of each pick and each feature, with classes unless ``y`` is None.

    They come for a few features at a time, since those of all pairs can take gigabytes.
    """
    width = x.shape[1]
    for s in picks:
        base = x[:, s].astype(np.int64) * classes + (0 if y is None else y)
        for first in range(s + 1 if later_only else 0, width, FEATURES_PER_GROUP):
            j = range(first, min(first + FEATURES_PER_GROUP, width))
            codes, counts = zip(*(_counted(x[:, k].astype(np.int64) * (bins * classes) + base, bins * bins * classes) for k in j))
            yield pa.RecordBatch.from_arrays([
                pa.array([s] * len(j), pa.int32()), pa.array(j, pa.int32()), pa.array([k // FEATURES_PER_GROUP for k in j], pa.int32()),
                pa.array(codes, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int64()))], ["s", "j", "part", "codes", "counts"])


def pair_sums(binned: DataFrame, picks: list[int], rel: Relevance, by_class: bool = True, later_only: bool = False,
              bins_col: str = "bins", y_col: str = "label_index") -> DataFrame:
    """``(s, j, js, jsy)`` for every pick s and feature j: the sums of ``c * log2(c)`` over their
    bin pairs, and over bin pairs and classes (0 without classes).

    Each task counts its part of the bin matrix and passes on one row per pair of features. With
    ``later_only``, a pick is only paired with features after it.
    """
    bins, classes, width = rel.highest_bin + 1, rel.num_classes if by_class else 1, rel.width

    def packed(held: list) -> Iterator[pa.RecordBatch]:
        x, y = map(np.concatenate, zip(*held))
        return packed_counts(x, y if by_class else None, picks, bins, classes, later_only)

    def count(batches):
        held, rows = [], 0
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, width)
            held.append((x.astype(np.int64 if bins > 1 << 15 else np.int16), batch.column(1).to_numpy().astype(np.int64)))
            rows += len(x)
            if rows * width > MATRIX_CELLS:
                yield from packed(held)
                held, rows = [], 0
        if rows:
            yield from packed(held)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (s, j), own in rows.groupby(["s", "j"]):
            codes, place = np.unique(np.concatenate(own["codes"].to_list()), return_inverse=True)
            cells = np.bincount(place, np.concatenate(own["counts"].to_list()))
            pairs = _sum_by(codes // classes, cells) if by_class else cells
            out.append((s, j, float(pairs @ np.log2(pairs)), float(cells @ np.log2(cells)) if by_class else 0.0))
        return pd.DataFrame(out, columns=["s", "j", "js", "jsy"])

    counts = binned.select(F.col(bins_col).cast("array<int>"), y_col).mapInArrow(count, "s int, j int, part int, codes array<long>, counts array<long>")
    return counts.groupBy("s", "part").applyInPandas(merge, "s int, j int, js double, jsy double")


@dataclass
class PairCache:
    """Joint entropies against already-counted picks: ``s -> (H(Xj,Xs), H(Xj,Xs,Y))`` arrays.

    The second is None for picks that were counted without the class.
    """

    binned: DataFrame
    rel: Relevance
    bins_col: str = "bins"
    y_col: str = "label_index"
    store: dict[int, tuple[np.ndarray, np.ndarray | None]] = field(default_factory=dict)
    passes: int = 0

    def ensure(self, picks: set[int], by_class: bool = True) -> None:
        """Count the picks not counted yet; without the class there are up to C times fewer cells."""
        todo = sorted(p for p in picks if p not in self.store or by_class and self.store[p][1] is None)
        if not todo:
            return
        self.passes += 1
        sums = {s: (np.zeros(self.rel.width), np.zeros(self.rel.width)) for s in todo}
        for r in pair_sums(self.binned, todo, self.rel, by_class, bins_col=self.bins_col, y_col=self.y_col).collect():
            sums[r["s"]][0][r["j"]], sums[r["s"]][1][r["j"]] = r["js"], r["jsy"]
        for s, (js, jsy) in sums.items():
            self.store[s] = (_entropy(self.rel.n, js), _entropy(self.rel.n, jsy) if by_class else None)


def _argmax_rounded(scores: np.ndarray, allowed: np.ndarray) -> int:
    rounded = np.round(scores, 9)
    rounded = np.where(allowed, rounded, -np.inf)
    return int(np.argmax(rounded))  # first maximum: ties go to the lower index


@dataclass
class _Criterion:
    method: str
    beta: float
    chosen: list[int] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    acc: np.ndarray | None = None
    counted: int = 0  # how many chosen features are folded into ``acc``

    def fold(self, red: np.ndarray, cond: np.ndarray | None) -> None:
        m = self.method
        if self.acc is None:
            self.acc = np.full_like(red, -np.inf) if m in ("cmim", "if") else np.zeros_like(red)
        if m in ("mifs", "mrmr"):
            self.acc = self.acc + red
        elif m == "jmi":
            self.acc = self.acc + (red - cond)
        elif m == "icap":
            self.acc = self.acc + np.maximum(0.0, red - cond)
        elif m in ("cmim", "if"):
            self.acc = np.maximum(self.acc, red - cond)
        self.counted += 1

    def objective(self, rel: np.ndarray) -> np.ndarray:
        m, t = self.method, self.counted
        if m == "mim" or t == 0:
            return rel
        if m == "mifs":
            return rel - self.beta * self.acc
        if m in ("mrmr", "jmi"):
            return rel - self.acc / t
        return rel - self.acc


def greedy_select(binned: DataFrame, methods: list[str] | tuple[str, ...], k: int,
                  rel: Relevance | None = None, beta: float = 1.0, bins_col: str = "bins",
                  y_col: str = "label_index", cache: PairCache | None = None
                  ) -> dict[str, list[tuple[int, int, float]]]:
    """Run greedy criteria in lock step; returns ``method -> [(rank, feature, J)]``.

    ``binned`` should be persisted by the caller: it is read once per round.
    """
    unknown = [m for m in methods if m not in GREEDY_METHODS]
    if unknown:
        raise ValueError(f"unknown selection method(s): {unknown}")
    rel = rel or relevance(binned, bins_col, y_col)
    d = rel.width
    k = min(k, d)
    cache = cache or PairCache(binned, rel, bins_col, y_col)
    crits = [_Criterion(m, beta) for m in methods]
    mi = rel.mi
    for _ in range(k):
        behind = [c for c in crits if c.method != "mim" and c.counted < len(c.chosen)]
        cache.ensure({c.chosen[-1] for c in behind}, any(c.method not in WITHOUT_CLASS for c in behind))
        for c in crits:
            if c.method != "mim" and c.counted < len(c.chosen):
                s = c.chosen[-1]
                h_js, h_jsy = cache.store[s]
                red = rel.h_x + rel.h_x[s] - h_js
                cond = None if h_jsy is None else rel.h_xy + rel.h_xy[s] - h_jsy - rel.h_y
                c.fold(red, cond)
            allowed = np.ones(d, dtype=bool)
            allowed[c.chosen] = False
            obj = c.objective(mi)
            j = _argmax_rounded(obj, allowed)
            c.chosen.append(j)
            c.scores.append(float(obj[j]))
    return {c.method: [(i + 1, j, s) for i, (j, s) in enumerate(zip(c.chosen, c.scores))] for c in crits}


def pairwise_redundancy(binned: DataFrame, rel: Relevance, bins_col: str = "bins",
                        y_col: str = "label_index") -> DataFrame:
    """``(a, b, mi_bits, cond_mi_bits)`` for every feature pair ``a < b``."""
    spark = binned.sparkSession
    n = rel.n
    sums = pair_sums(binned, list(range(rel.width)), rel, later_only=True, bins_col=bins_col, y_col=y_col).select(
        F.col("s").alias("a"), F.col("j").alias("b"), F.col("js").alias("s_ab"), F.col("jsy").alias("s_aby"))
    ent = spark.createDataFrame([(j, float(rel.h_x[j]), float(rel.h_xy[j])) for j in range(rel.width)],
                                "j int, hx double, hxy double")
    log_n = math.log2(n) if n else 0.0
    ea = ent.select(F.col("j").alias("a"), F.col("hx").alias("hxa"), F.col("hxy").alias("hxya"))
    eb = ent.select(F.col("j").alias("b"), F.col("hx").alias("hxb"), F.col("hxy").alias("hxyb"))
    return (sums.join(F.broadcast(ea), "a").join(F.broadcast(eb), "b")
                .select("a", "b",
                        (F.col("hxa") + F.col("hxb") - (F.lit(log_n) - F.col("s_ab") / n)).alias("mi_bits"),
                        (F.col("hxya") + F.col("hxyb") - (F.lit(log_n) - F.col("s_aby") / n)
                         - F.lit(rel.h_y)).alias("cond_mi_bits")))

"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

The score of two vectors is their inner product. Each vector is summarized by the mean and the
deviation of its segments: the product of two means, plus or minus the product of the deviations,
bounds what a segment adds to the score. Pairs that the bounds of a few long segments rule out are
dropped, the rest is bounded by shorter segments, and only what is left then is scored exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Segments of a vector, from coarse to fine; each number is a multiple of the one before.
SEGMENTS = (4, 16)
QUERIES_AT_ONCE = 64
#: Share of pairs from which on one matrix product is cheaper than scoring them one by one.
DENSE = 0.05


def whole_steps(vector: Column, steps: int = 256) -> Column:
    """Each place of a vector in whole steps of ``1 / steps``, rounded down; null if a place is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("double")))


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; places that a shorter one lacks are zero."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def summaries(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Means and deviations of the segments at each level, times the root of the segment's length."""
    levels = [vectors.reshape(len(vectors), n, -1) for n in SEGMENTS]
    return [(x.mean(2) * math.sqrt(x.shape[2]), x.std(2) * math.sqrt(x.shape[2])) for x in levels]


def kth_highest(scores: np.ndarray, k: int) -> np.ndarray:
    """The k-th highest score of each row as a column; minus infinity if there are fewer."""
    if scores.shape[1] < k:
        return np.full((len(scores), 1), -np.inf)
    return np.partition(scores, -k, axis=1)[:, -k, None]


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, in 64-bit integers where doubles would round."""
    if np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1] < 2**53:
        return queries @ rows.T
    return queries.astype(np.int64) @ rows.astype(np.int64).T


def highest_in_range(queries: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the k allowed rows with the highest scores from ``low`` to ``high``; earlier rows win ties.

    Returns places of queries, places of rows and scores.
    """
    low, high, open_ = low[:, None], high[:, None], allowed.copy()
    rounding = 1e-9 * np.linalg.norm(queries, axis=1).max() * np.linalg.norm(rows, axis=1).max()
    for (mean, deviation), (row_mean, row_deviation) in zip(summaries(queries), summaries(rows)):
        middle, spread = mean @ row_mean.T, deviation @ row_deviation.T + rounding
        least, most = middle - spread, middle + spread
        open_ &= (most >= low) & (least <= high)
        certain = open_ & (least >= low) & (most <= high)
        open_ &= most >= kth_highest(np.where(certain, least, -np.inf), k)
    scores = np.full(open_.shape, -np.inf)
    if open_.mean() > DENSE:
        scores[open_] = products(queries, rows)[open_]
    else:
        for i in np.flatnonzero(open_.any(axis=1)):
            scores[i, open_[i]] = products(queries[i : i + 1], rows[open_[i]])[0]
    scores[(scores < low) | (scores > high)] = -np.inf
    q, r = np.nonzero((scores >= kth_highest(scores, k)) & (scores > -np.inf))
    order = np.lexsort((r, -scores[q, r], q))
    q, r = q[order], r[order]
    first = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[first], r[first], scores[q[first], r[first]]


def best_matches(vectors: DataFrame, queries: DataFrame, same_label: bool, k: int, block_rows: int = 1 << 15, block_queries: int = 1 << 15) -> DataFrame:
    """The k best rows for each query, with their place: anchor_id, positive_id, id, score, place.

    ``queries`` have the columns anchor_id, positive_id, label, vector, low and high (a null bound is none).
    Each task searches one block of rows for one block of queries; the blocks' best are merged.
    """
    queries = queries.toDF(*queries.columns)  # own columns, even if both tables come from one
    blocks, parts = max(1, math.ceil(vectors.count() / block_rows)), max(1, math.ceil(queries.count() / block_queries))

    def dealt(table: DataFrame, key: str, own: str, n: int, other: str, times: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64(key), F.lit(n))).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(times - 1))))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            rows = rows.sort_values("id")
            width = max(rows["vector"].map(len).max(), asked["vector"].map(len).max(), 1)
            width = math.ceil(width / SEGMENTS[-1]) * SEGMENTS[-1]
            table, labels = as_matrix(rows["vector"], width), rows["label"].to_numpy()
            for at in range(0, len(asked), QUERIES_AT_ONCE):
                part = asked.iloc[at : at + QUERIES_AT_ONCE]
                allowed = (part["label"].to_numpy()[:, None] == labels) == same_label
                allowed &= part["anchor_id"].to_numpy()[:, None] != rows["id"].to_numpy()
                low, high = (part[side].to_numpy(np.float64, na_value=none) for side, none in (("low", -np.inf), ("high", np.inf)))
                low, high = np.where(np.isnan(low), -np.inf, low), np.where(np.isnan(high), np.inf, high)
                q, r, scores = highest_in_range(as_matrix(part["vector"], width), table, low, high, allowed, k)
                found.append(pd.DataFrame({"anchor_id": part["anchor_id"].to_numpy()[q], "positive_id": part["positive_id"].to_numpy()[q], "id": rows["id"].to_numpy()[r], "score": scores.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in ("anchor_id", "positive_id", "id", "score")}, dtype="int64")

    cells = dealt(vectors, "id", "block", blocks, "part", parts).groupBy("block", "part").cogroup(dealt(queries, "anchor_id", "part", parts, "block", blocks).groupBy("block", "part"))
    near = cells.applyInPandas(search, "anchor_id long, positive_id long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id"))
    return near.withColumn("place", place).where(F.col("place") <= k)


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Hard negatives of every anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` has the columns id, label and vector (whole numbers); ``anchors`` is a condition on
    them. An anchor's positives are its best-scoring other rows of the same label. Its negatives
    for a positive are the best rows of other labels that score at most as high as the positive
    and at least ``least_percent`` of it. Equal scores are ordered by id. Rows with a null in a
    column or in the vector take no part, and rows that repeat an id count once.
    """
    label = F.xxhash64(F.col("label").cast("string")).alias("label")
    usable = vectors.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    rows = usable.select(F.col("id").cast("long").alias("id"), label, "vector", anchors.alias("asked")).dropDuplicates(["id"]).checkpoint()
    asked = rows.where("asked").select(F.col("id").alias("anchor_id"), "label", "vector")
    rows = rows.drop("asked")
    none = F.lit(None).cast("long")
    first = best_matches(rows, asked.select("anchor_id", F.lit(-1).cast("long").alias("positive_id"), "label", "vector", none.alias("low"), none.alias("high")), True, positives)
    pairs = first.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("high")).where("high >= 0").checkpoint()
    low = F.expr(f"({least_percent} * high + 99) div 100").alias("low")
    found = best_matches(rows, pairs.join(asked, "anchor_id").select("anchor_id", "positive_id", "label", "vector", low, "high"), False, negatives)
    return found.join(pairs, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"),
        F.col("high").alias("positive_score"), F.col("score").alias("negative_score"),
    )

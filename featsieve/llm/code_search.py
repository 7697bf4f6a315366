"""Exact nearest neighbours of binary codes by multi-index hashing.

Codes of one or more 64-bit words are cut into segments, and each has an index of its own. Two codes
within ``segments * (r + 1) - 1`` bits agree in at least one segment up to r bits. So the search
probes all segment values within radius 0, then 1, and so on, and ends for a query as soon as
its k-th best distance is within what the radius covers.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featsieve.llm.rows import read_table

#: Bits of a segment, four to a word.
WIDTH = 16
QUERIES_AT_ONCE = 64


def sign_code(vector: Column) -> Column:
    """Code of a vector in 64-bit words: a bit for each of its places that is above zero."""

    def word(n: Column) -> Column:
        bits = F.transform(F.slice(vector, n * 64 + 1, F.lit(64)), lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
        return F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))

    last = F.greatest(F.ceil(F.size(vector) / 64).cast("int") - 1, F.lit(0))
    return F.when(vector.isNotNull(), F.transform(F.sequence(F.lit(0), last), word))


def as_words(codes: pd.Series, words: int) -> np.ndarray:
    """Codes as rows of so many words; places that a shorter code lacks are not above zero."""
    out = np.zeros((len(codes), words), np.int64)
    for row, code in zip(out, codes):
        row[: len(code)] = code
    return out


def nearest_codes(codes: np.ndarray, firsts: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the queries, places of their k nearest codes and the distances; of equally
    distant codes, those with the smaller ``firsts``. Codes and queries have a row of words each."""
    codes, queries = codes.view(np.uint64), queries.view(np.uint64)
    k = min(k, len(codes))
    pieces = codes.view("<u2")
    segments = pieces.shape[1]
    order = [np.argsort(pieces[:, s], kind="stable") for s in range(segments)]
    begins = [np.searchsorted(pieces[order[s], s], np.arange((1 << WIDTH) + 1)) for s in range(segments)]
    out = []
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        open_ = np.arange(at, min(at + QUERIES_AT_ONCE, len(queries)))
        found = np.zeros(0, np.int64)  # query place times the number of codes, plus code place
        for radius in range(WIDTH + 1):
            flips = np.array([sum(1 << b for b in c) for c in combinations(range(WIDTH), radius)], np.int64)
            for s in range(segments):
                own = queries[open_].view("<u2")[:, s].astype(np.int64)
                keys = (own[:, None] ^ flips).ravel()
                low, n = begins[s][keys], begins[s][keys + 1] - begins[s][keys]
                places = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
                found = np.union1d(found, np.repeat(np.repeat(open_, len(flips)), n) * len(codes) + order[s][places])
            q, c = np.divmod(found, len(codes))
            distance = np.bitwise_count(queries[q] ^ codes[c]).sum(1, dtype=np.int64)
            best = np.lexsort((firsts[c], distance, q))
            q, c, distance = q[best], c[best], distance[best]
            rank = np.arange(len(q)) - np.searchsorted(q, q)
            q, c, distance, rank = (x[rank < k] for x in (q, c, distance, rank))
            done = np.isin(q, q[(rank == k - 1) & (distance < segments * (radius + 1))])
            out.append((q[done], c[done], distance[done]))
            open_ = np.setdiff1d(open_, q[done])
            if not len(open_):
                break
            found = q[~done] * len(codes) + c[~done]  # whatever fell behind the k best stays behind
    return tuple(map(np.concatenate, zip(*out)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, block_codes: int = 1 << 18, block_queries: int = 1 << 16) -> DataFrame:
    """The k rows with the nearest codes for every query: query_id, rank, id, distance.

    Both tables have the columns ``id`` and ``code`` (a long or an array of them); rows without a
    code are left out.
    Equal distances are ordered by id. Equal codes are searched once, with their k smallest ids,
    so a code that a third of the rows share costs no more than others. Each task searches one
    block of codes for one block of queries, and the blocks' best are merged.
    """
    vectors, queries = (t if t.schema["code"].dataType.typeName() == "array" else t.withColumn("code", F.when(F.col("code").isNotNull(), F.array("code"))) for t in (vectors, queries))
    order = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    smallest = vectors.where("code IS NOT NULL").select("id", "code").withColumn("place", order).where(F.col("place") <= k).checkpoint()
    asked = queries.where("code IS NOT NULL").select(F.col("id").alias("query_id"), "code")
    wanted = asked.select("code").distinct().checkpoint()
    firsts = smallest.where("place = 1").select("code", F.col("id").alias("first"))
    blocks, parts = max(1, math.ceil(firsts.count() / block_codes)), max(1, math.ceil(wanted.count() / block_queries))

    def dealt(rows: DataFrame, own: str, n: int, other: str, times: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("code"), F.lit(n))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(times - 1).cast("long"))))

    def search(codes: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(codes) or not len(asked):
            return pd.DataFrame({"query_code": [], "code": [], "distance": []}, dtype="object")
        words = max(codes["code"].map(len).max(), asked["code"].map(len).max())
        q, c, distance = nearest_codes(as_words(codes["code"], words), codes["first"].to_numpy(), as_words(asked["code"], words), k)
        return pd.DataFrame({"query_code": asked["code"].to_numpy()[q], "code": codes["code"].to_numpy()[c], "distance": distance})

    cells = dealt(firsts, "block", blocks, "part", parts).groupBy("block", "part").cogroup(dealt(wanted, "part", parts, "block", blocks).groupBy("block", "part"))
    near = cells.applyInPandas(search, "query_code array<long>, code array<long>, distance long")
    rank = F.row_number().over(Window.partitionBy("query_code").orderBy("distance", "id"))
    best = near.join(smallest, "code").withColumn("rank", rank).where(F.col("rank") <= k)
    return asked.join(best.select(F.col("query_code").alias("code"), "rank", "id", "distance"), "code").select("query_id", "rank", "id", "distance")


def search_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Nearest vectors of every fiftieth vector among all vectors, by the signs of their places."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code")).checkpoint()
    return nearest(vectors, vectors.where("id % 50 = 0"), k).withColumnRenamed("id", "vec_id")

"""Shards that all carry the source mixture of the corpus, by proportional interleaving.

Rows are shuffled within their source by a seeded hash and ranked. A row's fractional rank, its
rank divided by the source's size, says where it belongs in the whole order: sorted by it, every
stretch holds each source in proportion. Cutting that order evenly gives the shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featsieve.llm.rows import read_table

#: Rows that one task ranks at a time, about.
RANKED_TOGETHER = 50_000


def ranked(rows: DataFrame, group: list[str], place: Column, order: list[str], name: str, buckets: int) -> DataFrame:
    """Add ``name``: each row's rank from 0 within its group, in the order of ``place``, a number
    in 0..1, and then of the columns ``order``; and ``<name>_of``, the group's size.

    No task sorts a whole group. Places fall into equal buckets, a bucket's rows are ranked on
    their own, and the rows of the buckets before it are added.
    """
    rows = rows.withColumn("bucket", F.least(F.floor(place * buckets), F.lit(buckets - 1)).cast("int"))
    counts = rows.groupBy(*group, "bucket").agg(F.count("*").alias("own"))
    along = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    # at most `buckets` rows for each group
    before = counts.select(*(F.col(g).alias(f"{g}_") for g in group), F.col("bucket").alias("bucket_"),
                           (F.sum("own").over(along.orderBy("bucket")) - F.col("own")).alias("before"), F.sum("own").over(along).alias(f"{name}_of"))
    same = F.col("bucket") == F.col("bucket_")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"{g}_"))
    within = F.row_number().over(Window.partitionBy(*group, "bucket").orderBy(*order)) - 1
    return rows.withColumn(name, within).join(before, same).withColumn(name, F.col(name) + F.col("before")).drop("bucket", "bucket_", "before", *(f"{g}_" for g in group))


def interleave(rows: DataFrame, shards: int, source_col: str = "source", id_col: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add shard (0 to ``shards`` - 1) and slot (gapless from 0 within it) to every row.

    Shard sizes differ by at most one row, and each shard's share of every source follows the
    corpus to within a few rows. Null sources are a source of their own. Rows with equal ids are
    told apart by nothing else and may swap places. No rows give no rows.
    """
    buckets = max(1, math.ceil(rows.count() / RANKED_TOGETHER))
    shuffled = rows.withColumn("draw", F.xxhash64(F.lit(seed), id_col))
    draw = F.col("draw") / F.lit(float(1 << 64)) + 0.5
    by_source = ranked(shuffled, [source_col], draw, ["draw", id_col], "rank", buckets)
    fraction = (F.col("rank") + 0.5) / F.col("rank_of")
    placed = ranked(by_source.withColumn("fraction", fraction), [], F.col("fraction"), ["fraction", "draw", id_col], "place", buckets)
    size = F.floor(F.col("place_of") / shards)
    longer = F.col("place_of") % shards  # so many shards, the first ones, hold one row more
    at = F.col("place")
    shard = F.when(at < longer * (size + 1), F.floor(at / (size + 1))).otherwise(longer + F.floor((at - longer * (size + 1)) / F.greatest(size, F.lit(1))))
    first = F.col("shard") * size + F.least(F.col("shard"), longer)
    return (
        placed.withColumn("shard", shard.cast("int")).withColumn("slot", (at - first).cast("long"))
        .drop("draw", "rank", "rank_of", "fraction", "place", "place_of")
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Deal all documents into shards of equal row counts and equal source mixture."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
    ).checkpoint()
    return interleave(rows, shards).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")

"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

The first pass reads lengths and prefix hashes. Only texts that share both with another one can
have a duplicate; the second pass computes full hashes for those alone. Which groups survive is
kept in a bitmap of fixed size, so it can be sent to every executor however many there are; a
chance collision in it only costs one more full hash. No text is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featsieve.llm.rows import id_and_text, read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_CHARS = 64
#: 2**25 bits: 4 MB
SURVIVOR_BITS = 1 << 25


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only. Texts in ASCII take the faster built-in way."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, and the columns of ``carry``.

    Texts are equal when they are identical after lower-casing A to Z; null counts as empty. Of
    equal texts the row with the largest id stays. ``carry`` names expressions over ``text``
    (lower-cased) that are computed in the same pass. A null id is a row like any other, smaller
    than all ids.
    """
    texts = id_and_text(docs, id_col, text_col)
    size = F.octet_length("text")
    prefix = F.xxhash64(lower_ascii(F.left("text", F.lit(PREFIX_CHARS))))
    sizes = texts.select(size.alias("size"), prefix.alias("prefix"))

    # length, then prefix: one count per pair holds both steps, as each pair has one length
    groups = sizes.groupBy("size", "prefix").agg(F.count("*").alias("n")).where("n > 1")
    slot = F.pmod(F.xxhash64("size", "prefix"), F.lit(SURVIVOR_BITS))
    surviving = (
        groups.select(slot.alias("slot"))
        .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    )

    # full hash, for survivors only
    at = F.bitmap_bit_position("slot")
    byte = F.conv(F.hex(F.substring("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    survives = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    carried = {name: column for name, column in (carry or {}).items()}
    rows = (
        texts.withColumn("slot", F.pmod(F.xxhash64(size, prefix), F.lit(SURVIVOR_BITS)))
        .withColumn("bucket", F.bitmap_bucket_number("slot"))
        .join(F.broadcast(surviving), "bucket", "left")
        .withColumn("survives", survives)
        .select("doc_id", "survives", lower_ascii(F.col("text")).alias("text"))
        .select("doc_id", F.when(F.col("survives"), F.sha2("text", 256)).alias("full_hash"), *(c.alias(n) for n, c in carried.items()))
        .checkpoint()
    )
    repeated = (
        rows.where("full_hash IS NOT NULL").groupBy("full_hash")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    )
    # a row without full hash gets a key of its own, so these rows don't meet in one task
    key = F.coalesce("full_hash", F.concat(F.lit("-"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))))
    joined = rows.withColumn("full_hash", key).join(repeated, "full_hash", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), *carried,
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its exact copies, and the digest of its text."""
    return duplicate_groups(read_table(spark, data_dir, "documents"), carry={"text_sha256": F.sha2("text", 256)})

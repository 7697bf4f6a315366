"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the one before it
kept. ``run`` writes every stage's result as Parquet and reads it back for the next, so a stage
that fails costs only itself. ``data_dir`` holds the tables that a stage learns from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from featsieve.llm import exact_dedup, language, packing, simhash, toxicity
from featsieve.llm.rows import read_table, without_found
from featsieve.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, read_table(spark, data_dir, "labels")))


def drop_unidentified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus is labelled with."""
    return language.drop_unidentified(docs, language.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_found(docs, lambda rows: exact_dedup.duplicate_groups(rows).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id."""
    return without_found(docs, lambda rows: simhash.near_duplicates(rows, words=3, distance=2).where("doc_id <> component_id"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and their places in training sequences."""
    return packing.packed_texts(spark, docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; return the packed pieces."""
    folder = work_dir(spark, "corpus_pipeline", uuid.uuid4().hex)
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""Exact byte-pair encoding and decoding of a corpus.

Frequent words, counted over the whole corpus, are compiled with their ids into a minimal
acyclic transducer that every executor maps into memory. Words outside it are merged exactly.
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featsieve.llm.lexicon import Lexicon, compile_lexicon
from featsieve.llm.rows import id_and_text, map_slices, read_table, tokenizer_file
from featsieve.llm.word_encoder import BYTE_CHARS, WordEncoder

LEXICON_WORDS = 100_000
LONGEST_WORD = 24
COUNTED_AT_ONCE = 300_000


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word between single spaces occurs in the column ``text``.

    Each task adds up its own words first and passes them on whenever it holds 300,000.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def passed_on() -> pa.RecordBatch:
            kept = [(w, n) for w, n in found.items() if 0 < len(w) <= LONGEST_WORD]
            found.clear()
            return pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in kept], pa.string()), "n": pa.array([n for _, n in kept], pa.int64())})

        for batch in batches:
            for text in batch.column(0):
                found.update((text.as_py() or "").split(" "))
                if len(found) > COUNTED_AT_ONCE:
                    yield passed_on()
        yield passed_on()

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(texts: DataFrame, words: int) -> list[str]:
    """The corpus's most frequent words, ``words`` at most.

    Words are taken in steps of falling frequency, each whole or not at all, so only the chosen
    ones come to the driver. Words that occur once are never frequent.
    """
    counts = word_counts(texts).where("n > 1").withColumn("step", F.floor(F.log2("n") * 8)).checkpoint()
    chosen, lowest = 0, None
    for step, n in counts.groupBy("step").count().orderBy(F.desc("step")).collect():
        if (chosen := chosen + n) > words:
            break
        lowest = step
    return [] if lowest is None else [r.word for r in counts.where(F.col("step") >= lowest).select("word").collect()]


def ship_lexicon(texts: DataFrame, definition: str, words: int = LEXICON_WORDS) -> str:
    """Compile the corpus's most frequent words and send the file to all executors; returns its name."""
    encoder = WordEncoder(definition, limit=0)
    entries = {(encoder.space + w).encode(): encoder.merged(w) for w in frequent_words(texts, words)}
    name = f"lexicon-{uuid.uuid4().hex}"
    path = os.path.join(tempfile.mkdtemp(prefix="featsieve-lexicon-"), name)
    compile_lexicon(entries, path)
    texts.sparkSession.sparkContext.addFile(path)
    return name


@lru_cache(maxsize=1)
def lexicon_encoder(definition: str, name: str) -> WordEncoder:
    return WordEncoder(definition, Lexicon(SparkFiles.get(name)))


@lru_cache(maxsize=1)
def token_bytes(definition: str) -> list[bytes]:
    """The bytes that each id stands for."""
    spec = json.loads(definition)
    byte_of = {c: b for b, c in enumerate(BYTE_CHARS)}
    tokens = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    table = [b""] * (max(tokens.values()) + 1)
    for token, i in tokens.items():
        table[i] = bytes(byte_of[c] for c in token)
    return table


def decode_ids(ids: bytes, table: list[bytes]) -> str:
    return b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """One row per document: doc_id and ids (binary: little-endian unsigned 32-bit integers).

    A null or empty text has no ids. Other columns of ``docs`` are not read. ``definition`` is
    the JSON text of a byte-level tokenizer.
    """
    docs = id_and_text(docs, id_col, text_col)
    spec = docs.sparkSession.sparkContext.broadcast(definition)
    name = ship_lexicon(docs, definition, lexicon_words)

    def start():
        encoder = lexicon_encoder(spec.value, name)

        def encode(ids: list, texts: list[str]) -> dict:
            encoder.look_up(texts)
            return {"doc_id": ids, "ids": [encoder.encode(t) for t in texts]}

        return encode

    return map_slices(docs, "doc_id long, ids binary", start)


def decode_tokens(encoded: DataFrame, definition: str) -> DataFrame:
    """The inverse of ``encode_texts``: doc_id, ids and the decoded text. Null ids decode to ''."""
    spec = encoded.sparkSession.sparkContext.broadcast(definition)

    def start():
        table = token_bytes(spec.value)
        return lambda docs, ids: {"doc_id": docs, "ids": ids, "text": [decode_ids(x or b"", table) for x in ids]}

    return map_slices(encoded.select("doc_id", "ids"), "doc_id long, ids binary, text string", start)


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; return token counts and digests of ids and decoded text."""
    definition = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    decoded = decode_tokens(encode_texts(read_table(spark, data_dir, "documents"), definition), definition)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )

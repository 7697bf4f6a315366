"""Toxicity of documents by a linear classifier over character n-grams.

Which n-grams a document contains is all the classifier sees. Every n-gram is scaled by its naive
Bayes log-count ratio, the logarithm of how much more often toxic documents have it than others,
and a logistic regression over the scaled features gives the weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featsieve.llm.rows import filter_texts, held_out, id_and_text, map_slices, read_table

ORDERS = (4, 5)
SPACE_BITS = 20
BYTES_AT_ONCE = 1 << 20
#: Bounds of the training sample and of the model: labelled documents of each class, n-grams.
TRAINING_DOCUMENTS = 4_000
FEATURES = 4_000
#: Documents from this score on count as toxic.
THRESHOLD = 0.7


def ngram_slots(text: str) -> Iterator[np.ndarray]:
    """Hashed slots of all character n-grams of a text, with repeats; letters A to Z as lower case."""
    data = np.frombuffer(b" " + text.encode().lower() + b" ", np.uint8)
    for at in range(0, len(data), BYTES_AT_ONCE):
        part = data[at : at + BYTES_AT_ONCE + max(ORDERS) - 1].astype(np.uint64)
        for n in ORDERS:
            if len(part) >= n:
                gram = np.zeros(len(part) - n + 1, np.uint64)
                for i in range(n):
                    gram = (gram << np.uint64(8)) | part[i : i + len(gram)]
                yield (gram * np.uint64(0x9E3779B97F4A7C15 + 2 * n) >> np.uint64(64 - SPACE_BITS)).astype(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each n-gram slot (log-count ratio times coefficient; 0 where unused)."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float


def training_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Texts and labels of at most ``size`` documents of each class, spread by hash; held-out ids
    never occur."""
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size) for c in (0, 1)]
    return id_and_text(docs).join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("toxic", "text").checkpoint()


def train(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS, features: int = FEATURES, penalty: float = 1e-5) -> ToxicityModel:
    """Fit the classifier on a bounded sample of labelled documents.

    Without labels of both classes every document scores the share of toxic ones, or 0.
    """
    sample = training_sample(docs, labels, size)
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 40.0 if 1 in totals else -40.0)

    def documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << SPACE_BITS), np.int32)
        for batch in batches:
            for toxic, text in zip(*(c.to_pylist() for c in batch.columns)):
                counts[toxic, np.unique(np.concatenate([*ngram_slots(text), np.zeros(0, np.int64)]))] += 1
        slots = np.flatnonzero(counts.sum(0))
        yield pa.RecordBatch.from_pydict({"slot": slots, "clean": counts[0, slots].astype(np.int64), "toxic": counts[1, slots].astype(np.int64)})

    counts = sample.mapInArrow(documents_with, "slot long, clean long, toxic long").groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ratio = F.log((F.col("toxic") + 1) / (totals[1] + 2)) - F.log((F.col("clean") + 1) / (totals[0] + 2))
    # a ratio is worth as much as it stands out from chance, which falls with the root of its count
    evidence = F.abs("ratio") * F.sqrt(F.col("clean") + F.col("toxic"))
    kept = counts.withColumn("ratio", ratio).orderBy(F.desc(evidence), "slot").limit(features).select("slot", "ratio").toPandas().sort_values("slot")
    slots, ratios = kept["slot"].to_numpy(np.int64), kept["ratio"].to_numpy()
    if not len(slots):
        return ToxicityModel(slots, ratios, -40.0)
    place = np.full(1 << SPACE_BITS, -1, np.int32)
    place[slots] = np.arange(len(slots))
    shared = docs.sparkSession.sparkContext.broadcast((place, ratios))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, _ = shared.value
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [np.unique(np.concatenate([place[s] for s in ngram_slots(t)] or [np.zeros(0, np.int32)])) for t in texts]
            yield pa.RecordBatch.from_pydict({"label": batch.column(0).cast(pa.float64()), "present": pa.array([f[f >= 0] for f in found], pa.list_(pa.int32()))})

    @F.udf(VectorUDT(), useArrow=False)
    def scaled(present: list[int]) -> SparseVector:
        return SparseVector(len(ratios), present, ratios[present])

    # written in between, so that a task never needs two Python processes at once
    found = sample.mapInArrow(present, "label double, present array<int>").checkpoint()
    rows = found.select("label", scaled("present").alias("features")).persist()
    fitted = LogisticRegression(maxIter=100, regParam=penalty, standardization=False).fit(rows)
    rows.unpersist()
    return ToxicityModel(slots, fitted.coefficients.toArray() * ratios, float(fitted.intercept))


def text_scorer(model: ToxicityModel) -> Callable[[str], float]:
    weight = np.zeros(1 << SPACE_BITS, np.float32)
    weight[model.slots] = model.weights

    def score(text: str) -> float:
        used = [s[weight[s] != 0] for s in ngram_slots(text)]
        total = model.intercept + float(weight[np.unique(np.concatenate(used))].sum() if used else 0)
        return float(1 / (1 + np.exp(-np.clip(total, -40, 40))))

    return score


def score_texts(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and score (0 to 1) of every document; a null text counts as empty."""
    docs = id_and_text(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        score = text_scorer(shared.value)
        return lambda ids, texts: {"doc_id": ids, "score": [score(t) for t in texts]}

    return map_slices(docs, "doc_id long, score double", start)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        score = text_scorer(shared.value)
        return lambda texts: [score(t) < threshold for t in texts]

    return filter_texts(docs, start)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_texts(docs, train(docs, read_table(spark, data_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

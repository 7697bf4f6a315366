"""Token sequences written in a random training order as fixed-stride shards.

Documents are tokenized and cut into sequences of one length. A keyed Feistel permutation over
``0..n-1`` gives every sequence its slot in the training order, without a sort by random numbers
and without a table of the order: any process that knows the key and ``n`` can compute a slot or
invert it. Shard ``s`` holds the slots from ``s * shard_sequences`` on, one record after the
other, each ``record_type(length).itemsize`` bytes long. A reader that stopped at a slot seeks
to its record and goes on.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featsieve.llm.rows import id_and_text, read_table, tokenizer_file
from featsieve.session import work_dir

#: How byte-level tokenizers of this family cut a text into words, written so that no match steps
#: back further than over one white space.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
ROUNDS = 6


def record_type(length: int) -> np.dtype:
    """One record: its slot, the document and token offset where it begins, the tokens that are
    not padding, all token places, and a closing line feed."""
    return np.dtype([("slot", "<i8"), ("doc_id", "<i8"), ("start", "<i4"), ("n_tokens", "<i4"), ("tokens", "<u2", (length,)), ("end", "u1")])


def mixed(x: np.ndarray, key: int) -> np.ndarray:
    """A well-spread 64-bit hash of each number."""
    x = x + np.uint64(key)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def permuted(index: np.ndarray, n: int, key: int, inverse: bool = False) -> np.ndarray:
    """Slots of the given indexes under the keyed permutation of ``0..n-1``.

    The network permutes the next larger range of an even number of bits, under four times as
    large; numbers that leave ``0..n-1`` walk on along their cycle until they are back in it.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = [(key * ROUNDS + r + 1) * 0x9E3779B97F4A7C15 % (1 << 64) for r in range(ROUNDS)]
    out = index.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        if inverse:
            for k in reversed(keys):
                left, right = right ^ (mixed(left, k) & mask), left
        else:
            for k in keys:
                left, right = right, left ^ (mixed(right, k) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


@lru_cache(maxsize=1)
def byte_encoding(ranks: str) -> tiktoken.Encoding:
    """The encoding with the given ranks.

    It has one special token, which no text can produce. Without any, the library would look for
    an empty one at every byte of a text, which costs a quarter of the time.
    """
    known = {base64.b64decode(t): int(i) for t, i in (line.split() for line in ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=known, special_tokens={"<|endoftext|>": max(known.values()) + 1})


def cut_stream(batches: Iterator[pa.RecordBatch], encoding: tiktoken.Encoding, end_id: int, length: int) -> Iterator[np.ndarray]:
    """Records of one partition: its documents one after the other, each closed by ``end_id``,
    cut every ``length`` tokens. The last record is filled up with ``end_id``."""
    kind = record_type(length)

    def records(tokens: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
        out = np.zeros(-(-len(tokens) // length), kind)
        out["tokens"] = np.append(tokens, np.full(len(out) * length - len(tokens), end_id, np.uint16)).reshape(-1, length)
        out["n_tokens"] = np.minimum(length, len(tokens) - np.arange(len(out)) * length)
        out["doc_id"], out["start"], out["end"] = docs, starts, 10
        return out

    held, open_doc, open_start = np.zeros(0, np.uint16), 0, 0
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            ids = [-1 if i is None else i for i in part.column(0).to_pylist()]
            tokens = [np.append(encoding.encode_to_numpy(t, disallowed_special=()), end_id).astype(np.uint16) for t in part.column(1).to_pylist()]
            docs = np.array([open_doc, *ids])
            begins = np.cumsum([0, len(held), *map(len, tokens)])[:-1]
            firsts = np.array([open_start, *([0] * len(ids))])
            stream = np.concatenate([held, *tokens])
            whole = len(stream) // length
            places = np.arange(whole + 1) * length
            owner = np.searchsorted(begins, places, side="right") - 1
            docs, starts = docs[owner], firsts[owner] + places - begins[owner]
            held, open_doc, open_start = stream[whole * length :], docs[-1], starts[-1]
            if whole:
                yield records(stream[: whole * length], docs[:-1], starts[:-1])
    if len(held):
        yield records(held, open_doc, open_start)


def write_training_order(docs: DataFrame, ranks: str, end_id: int, path: str, key: int = 0, length: int = 2048, shard_sequences: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> int:
    """Write all documents below ``path`` as ``shard=<s>/`` folders of one file; return the number
    of sequences.

    One pass counts the sequences of every partition, as they must be numbered without gaps; the
    second one writes them. ``docs`` must give the same partitions both times, as a table that is
    read from files does. A null id becomes -1 in the record header, a null text is empty.
    Without documents nothing is written.
    """
    docs = id_and_text(docs, id_col, text_col)
    spec = docs.sparkSession.sparkContext.broadcast(ranks)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = sum(len(r) for r in cut_stream(batches, byte_encoding(spec.value), end_id, length))
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "n": [n]})

    counts = sorted(map(tuple, docs.mapInArrow(counted, "part long, n long").collect()))
    total = sum(n for _, n in counts)
    before, offsets = 0, {}
    for part, n in counts:
        offsets[part] = before
        before += n

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = offsets[TaskContext.get().partitionId()]
        for records in cut_stream(batches, byte_encoding(spec.value), end_id, length):
            records["slot"] = permuted(np.arange(at, at + len(records)), total, key)
            at += len(records)
            raw, size = records.tobytes(), records.itemsize
            yield pa.RecordBatch.from_pydict({"slot": pa.array(records["slot"]), "record": pa.array([raw[i : i + size - 1] for i in range(0, len(raw), size)], pa.binary())})

    if total:
        (
            docs.mapInArrow(placed, "slot long, record binary")
            .withColumn("shard", F.floor(F.col("slot") / shard_sequences))
            .repartition("shard").sortWithinPartitions("shard", "slot")
            # the text writer puts out a string's bytes as they are, and a line feed after each
            .select("shard", F.col("record").cast("string")).write.partitionBy("shard").text(path)
        )
    return total


def read_shards(spark: SparkSession, path: str, length: int = 2048) -> DataFrame:
    """What the shards hold: slot, shard, position in it, first document and offset, tokens
    (binary, little-endian unsigned 16-bit) without padding."""
    kind = record_type(length)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                records = np.frombuffer(content.as_buffer(), kind)
                for at in range(0, len(records), 1024):
                    r = records[at : at + 1024]
                    yield pa.RecordBatch.from_pydict({
                        "slot": r["slot"].copy(), "shard": np.full(len(r), shard, np.int64), "position": np.arange(at, at + len(r)),
                        "doc_id": r["doc_id"].copy(), "start": r["start"].astype(np.int64), "n_tokens": r["n_tokens"].astype(np.int64),
                        "tokens": pa.array([t[:n].tobytes() for t, n in zip(r["tokens"], r["n_tokens"])], pa.binary()),
                    })

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select(F.col("shard").cast("long"), "content").mapInArrow(parse, "slot long, shard long, position long, doc_id long, start long, n_tokens long, tokens binary")


def order_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as shards in training order; one row per sequence, read back from them."""
    path = work_dir(spark, "training_order", uuid.uuid4().hex)
    n = write_training_order(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir), end_id=50256, path=path)
    digest = ["slot", "shard", "position", "doc_id", "start", "n_tokens", F.crc32("tokens").alias("tokens_crc32")]
    if not n:
        return spark.createDataFrame([], "slot long, shard long, position long, doc_id long, start long, n_tokens long, tokens_crc32 long")
    return read_shards(spark, path).select(*digest)

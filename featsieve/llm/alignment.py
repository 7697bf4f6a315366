"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizations of a text are matrices with a row for each token and a column for each byte.
The product of one with the transpose of the other links tokens that overlap. Chains of such links
are the groups between places where tokens of both end, and the product of the matrices of tokens
and groups links all tokens of one side with all of the other within a group.

Texts are cut at single spaces between two words, which no token of either side crosses, so a
word is aligned once and its result is used wherever it occurs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from featsieve.llm.bpe import token_bytes
from featsieve.llm.rows import id_and_text, map_slices, read_table, tokenizer_content
from featsieve.llm.sparse import Sparse
from featsieve.llm.word_encoder import INNER_SPACE, LONGEST_KEPT
from featsieve.session import work_dir

REMEMBERED = 300_000
BROADCAST_PAIRS = 2_000_000
#: A pair of ids as one number: the first times this plus the second.
SIDE = 1 << 32

Encode = Callable[[list[str]], list[list[int]]]


def piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes that each id of a piece model stands for; control ids stand for none."""
    def one(i: int) -> bytes:
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            return bytes([int(piece[3:-1], 16)])
        return b"" if model.is_control(i) or model.is_unknown(i) else piece.replace("▁", " ").encode()

    return [one(i) for i in range(model.vocab_size())]


def joined_lists(values: np.ndarray, ends: np.ndarray, mark: str) -> pa.Array:
    """Numbers as text, joined with ``mark`` up to each end."""
    starts = pa.array(np.append(0, ends), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(starts, pc.cast(pa.array(values), pa.string())), mark)


class Aligner(dict):
    """Aligned words: id pairs that are linked, how often each is, the numbers of tokens and groups, and the groups as text.

    A word has None where the bytes of its tokens aren't those of the word.
    """

    def __init__(self, encode_a: Encode, bytes_a: list[bytes], encode_b: Encode, bytes_b: list[bytes]):
        super().__init__()
        self.encoders, self.tokens = (encode_a, encode_b), (bytes_a, bytes_b)
        self.sizes = [np.array([len(t) for t in side]) for side in self.tokens]

    def look_up(self, words: list[str]) -> None:
        """Align the words, which are taken with a space before them."""
        ids = [encode(words) for encode in self.encoders]
        bytes_a, bytes_b = (side.__getitem__ for side in self.tokens)
        same = [b"".join(map(bytes_a, a)) == b"".join(map(bytes_b, b)) == b" " + w.encode() for w, a, b in zip(words, *ids)]
        self.update((w, None) for w, ok in zip(words, same) if not ok)
        words = [w for w, ok in zip(words, same) if ok]
        if words:
            self.update(zip(words, self.aligned(*([x for x, ok in zip(side, same) if ok] for side in ids))))

    def aligned(self, ids_a: list[list[int]], ids_b: list[list[int]]) -> list[tuple]:
        """All words at once: their bytes lie in one row, so the matrices have a block for each word."""
        counts = [np.array([len(x) for x in side]) for side in (ids_a, ids_b)]
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (ids_a, ids_b))
        incidence = []
        for side, sizes in zip((a, b), self.sizes):
            ends = np.append(0, np.cumsum(sizes[side]))
            incidence.append(Sparse(ends, np.arange(ends[-1]), np.ones(ends[-1], np.int64), int(ends[-1])))
        overlap = incidence[0].times(incidence[1].transposed())
        first, last = overlap.columns[overlap.starts[:-1]], overlap.columns[overlap.starts[1:] - 1]
        group_a = np.cumsum(np.append(False, first[1:] > last[:-1]))  # a new one where no token of b reaches over
        group_b = np.empty(len(b), np.int64)
        group_b[overlap.columns] = group_a[overlap.rows]
        groups = int(group_a[-1]) + 1

        word_a, word_b = (np.repeat(np.arange(len(n)), n) for n in counts)
        kinds_a, kind_a = np.unique(word_a * SIDE + a, return_inverse=True)  # the ids of each word
        kinds_b, kind_b = np.unique(word_b * SIDE + b, return_inverse=True)
        ones = np.ones(max(len(a), len(b)), np.int64)
        links = Sparse.of(kind_a, group_a, ones[: len(a)], len(kinds_a), groups).times(Sparse.of(group_b, kind_b, ones[: len(b)], groups, len(kinds_b)))
        pairs = kinds_a[links.rows] % SIDE * SIDE + kinds_b[links.columns] % SIDE
        cut = np.searchsorted(kinds_a[links.rows] // SIDE, np.arange(len(ids_a) + 1)).tolist()
        pairs, times = pairs.tobytes(), links.values.tobytes()

        ends_a, ends_b = (np.searchsorted(g, np.arange(groups), side="right") for g in (group_a, group_b))
        shown = pc.binary_join_element_wise(joined_lists(a, ends_a, ","), joined_lists(b, ends_b, ","), "|")
        group_ends = group_a[np.cumsum(counts[0]) - 1] + 1
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, group_ends), pa.int32()), shown), ";").to_pylist()
        sizes = np.stack([*counts, np.diff(group_ends, prepend=0)], axis=1)
        return [(pairs[i * 8 : j * 8], times[i * 8 : j * 8], n.tobytes(), t) for i, j, n, t in zip(cut, cut[1:], sizes, texts)]

    def align(self, texts: list[str]) -> dict[str, list]:
        """Numbers of tokens and groups, linked id pairs and how often each is linked, and the groups, for each text."""
        cut = [INNER_SPACE.split(t) if t else [] for t in texts]
        new = [w for w in set().union(*cut) if w not in self]
        self.look_up(new)
        out: dict[str, list] = {c: [] for c in ("n_a", "n_b", "n_groups", "pairs", "times", "groups")}
        for words in cut:
            parts = [self[w] for w in words]
            pairs, times, sizes, groups = zip(*parts) if parts and None not in parts else ((), (), (), ())
            found, place = np.unique(np.frombuffer(b"".join(pairs), np.int64), return_inverse=True)
            counts = np.frombuffer(b"".join(sizes), np.int64).reshape(-1, 3).sum(axis=0).tolist()
            linked = np.bincount(place, np.frombuffer(b"".join(times), np.int64), len(found)).astype(np.int64)
            for column, value in zip(out, (*counts, found, linked, ";".join(groups))):
                out[column].append(value)
        for word in new:
            if len(word) > LONGEST_KEPT or len(self) > REMEMBERED:
                del self[word]
        return out


@lru_cache(maxsize=1)
def shared_aligner(definition: str, model: bytes) -> Aligner:
    """One aligner per Python worker, kept from task to task."""
    a, b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
    a.no_truncation()
    a.no_padding()
    a.encode_special_tokens = True  # their strings in a text are plain text
    return Aligner(lambda words: [x.ids for x in a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)], token_bytes(definition),
                   lambda words: b.encode(words, num_threads=1), piece_bytes(b))


def align_texts(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Alignment of the tokens of each text, with a space before it, by two tokenizers.

    One row per row of ``docs``: doc_id, n_a, n_b, n_groups, pairs (linked ids, the first times
    2^32 plus the second), times (how often each pair is linked) and groups (ids as text, such as
    ``a1,a2|b1;a3|b2,b3``). A null or empty text has no tokens, and neither has one that the bytes
    of either tokenization don't give back. ``definition`` is the JSON text of a byte-level
    tokenizer (a), ``model`` a piece model that adds the space itself (b).
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))

    def start():
        aligner = shared_aligner(*shared.value)
        return lambda ids, texts: {"doc_id": ids} | aligner.align(texts)

    return map_slices(id_and_text(docs, id_col, text_col), "doc_id long, n_a long, n_b long, n_groups long, pairs array<long>, times array<long>, groups string", start)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Linked id pairs of all documents: pair, documents (that hold it) and best (the highest such number of its first id)."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    return counts.withColumn("best", F.max("documents").over(Window.partitionBy(F.expr(f"pair div {SIDE}"))))


def link_support(aligned: DataFrame, counts: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """How well the corpus supports the links of each row: row, n_links, n_best and count_sum.

    ``aligned`` needs a column ``row`` that tells its rows apart. n_best counts links whose pair is
    the best of its first id, count_sum adds up the documents of all links. The counts are sent to
    every executor while they are few; more are joined by a shuffle.
    """
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    joined = links.join(F.broadcast(counts) if counts.count() <= broadcast_pairs else counts, "pair")
    return joined.groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("documents") == F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )


def align_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of every document; return counts, the support of its links and a digest of its groups."""
    definition = tokenizer_content("byte_bpe_50k.json", tokenizer_dir).decode()
    aligned = align_texts(read_table(spark, data_dir, "documents"), definition, tokenizer_content("piece_bpe_32k.model", tokenizer_dir))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    folder = work_dir(spark, "alignment", uuid.uuid4().hex)
    aligned.select("doc_id", "n_a", "n_b", "n_groups", "pairs", "times", digest.alias("groups_sha256"), F.monotonically_increasing_id().alias("row")).write.parquet(folder)
    aligned = spark.read.parquet(folder)
    support = link_support(aligned, pair_counts(aligned).checkpoint())
    return aligned.drop("pairs", "times").join(support, "row", "left").fillna(0, ["n_links", "n_best", "count_sum"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

"""Packing of tokenized documents into training sequences under several limits at once.

Documents are cut into pieces of at most a sequence's length. Full pieces are sequences of their
own. The others go to blocks of bounded size, and in each block sequences are filled one by one:
the next piece is the one whose demands point most in the direction of the room that is left
(the largest dot product of both vectors), among those that fit under every limit.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featsieve.llm.rows import id_and_text, map_slices, read_table, tokenizer_file
from featsieve.llm.word_encoder import pack, shared_encoder

PIECES = "doc_id long, start long, length long, loss_tokens long, ids_crc32 long, doc_tokens long"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold: tokens, pieces, and tokens that bear loss."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


def cut_documents(docs: DataFrame, definition: str, end_id: int, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenize documents, close each with ``end_id`` and cut them into pieces that fit a sequence.

    With ``with_ids``, each piece has its ids too (little-endian unsigned 32-bit integers).

    A null or empty text is the end id alone. All tokens bear loss but a document's first, which
    nothing precedes.
    """
    docs = id_and_text(docs, id_col, text_col)
    spec = docs.sparkSession.sparkContext.broadcast(definition)
    longest = min(limits.tokens, limits.loss_tokens)
    end = pack("<I", end_id)

    def start():
        encode = shared_encoder(spec.value).encode

        def cut(ids: list, texts: list[str]) -> dict:
            out = []
            for doc, text in zip(ids, texts):
                tokens = encode(text) + end
                n = len(tokens) // 4
                for at in range(0, n, longest):
                    size = min(longest, n - at)
                    piece = tokens[4 * at : 4 * (at + size)]
                    out.append((doc, at, size, size - (at == 0), zlib.crc32(piece), n, piece if with_ids else None))
            return dict(zip(("doc_id", "start", "length", "loss_tokens", "ids_crc32", "doc_tokens", "ids"), zip(*out)))

        return cut

    return map_slices(docs, f"{PIECES}, ids binary" if with_ids else PIECES, start)


def fill_sequences(length: np.ndarray, loss: np.ndarray, limits: Limits) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece of one block.

    Pieces with equal demands are interchangeable, so the search runs over the distinct demands
    and takes the pieces of a kind in order.
    """
    room_all = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    kinds, kind_of, count = np.unique(np.stack([length, loss], 1), axis=0, return_inverse=True, return_counts=True)
    waiting = np.split(np.argsort(kind_of.ravel(), kind="stable"), np.cumsum(count)[:-1])
    need = np.stack([kinds[:, 0], np.ones(len(kinds)), kinds[:, 1]], 1)
    share = need / room_all
    used = np.zeros(len(kinds), int)
    sequence, offset = np.empty(len(length), np.int64), np.empty(len(length), np.int64)
    left, number = len(length), -1
    room = np.zeros(3)
    while left:
        fits = np.flatnonzero((used < count) & (need <= room).all(1))
        if not len(fits):
            number, room = number + 1, room_all.copy()
            continue
        k = fits[np.argmax(share[fits] @ (room / room_all))]
        piece = waiting[k][used[k]]
        sequence[piece], offset[piece] = number, limits.tokens - room[0]
        room -= need[k]
        used[k] += 1
        left -= 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, limits: Limits = Limits(), block_pieces: int = 8192) -> DataFrame:
    """Add sequence_id and offset to pieces that each fit a sequence.

    Needs the columns doc_id, start, length and loss_tokens; keeps all others. Pieces that fill a
    sequence alone need no search. The rest is dealt by hash into blocks of about
    ``block_pieces``, so no task holds more, however many copies or long documents there are.
    Only a block's last sequences stay part empty. No pieces give no rows.
    """
    full = F.col("length") == limits.tokens
    blocks = max(1, math.ceil(pieces.where(~full).count() / block_pieces))
    # full pieces take the odd ids, blocks the even ones; a block needs at most one id for each piece
    alone = pieces.where(full).withColumn("sequence_id", F.monotonically_increasing_id() * 2 + 1).withColumn("offset", F.lit(0).cast("long"))
    dealt = pieces.where(~full).withColumn("block", F.pmod(F.xxhash64("doc_id", "start"), F.lit(blocks)))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def fill(block: pd.DataFrame) -> pd.DataFrame:
        own = block["block"].iloc[0]
        block = block.drop(columns="block").sort_values(["doc_id", "start"], ignore_index=True)
        sequence, offset = fill_sequences(block["length"].to_numpy(), block["loss_tokens"].to_numpy(), limits)
        return block.assign(sequence_id=(own * (1 << 24) + sequence) * 2, offset=offset)

    packed = dealt.groupBy("block").applyInPandas(fill, f"{fields}, sequence_id long, offset long")
    return alone.unionByName(packed)


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece."""
    return packed_texts(spark, read_table(spark, data_dir, "documents"), tokenizer_dir)


def packed_texts(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """Pack the texts of any documents table; one row per piece, with its token ids if asked for."""
    pieces = cut_documents(docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=1, with_ids=with_ids).checkpoint()
    return pack_pieces(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "loss_tokens", *["ids"] * with_ids)

"""Byte-level BPE by merge ranks, for words of any length.

The pairs of a word wait in a queue with a bucket for each rank. A bitmap of two levels tells
which buckets are filled, so the next merge is found by two bit scans however many pairs wait, and
a word of a million bytes takes little more time for each byte than a short one.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featsieve.llm.rows import SLICE_ROWS, id_and_text, map_slices, read_table, tokenizer_file
from featsieve.llm.word_encoder import INNER_SPACE, LONGEST_KEPT, SPACE_RUN

#: Letters and digits that came after Unicode 16, on which the split of texts is defined.
LATER_CHARACTERS = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
LATER = "".join("-".join(chr(int(x, 16)) for x in r.split("-")) for r in LATER_CHARACTERS.split())
LETTER, DIGIT = rf"[\p{{L}}--[{LATER}]]", rf"[\p{{N}}--[{LATER}]]"
#: Contractions, letters, digits, other marks and white space, each with the space before it.
SPLIT = regex.compile(rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{LETTER}+| ?{DIGIT}+| ?[^\s{LETTER}{DIGIT}]+|\s+(?!\S)|\s+")
REMEMBERED = 600_000
BITS = 256


class RankQueue:
    """Buckets of positions, one for each rank, of which the lowest filled one is found at once."""

    def __init__(self, ranks: np.ndarray):
        """Start with the positions of ``ranks``; -1 stands for none."""
        self.buckets: dict[int, list[int]] = {}  # falling positions: the leftmost one is taken from the end
        self.unsorted: set[int] = set()
        self.filled: dict[int, int] = {}  # which of 256 neighbouring ranks have a bucket
        self.groups = 0  # which of those groups have any
        falling = ranks[::-1]
        order = np.argsort(falling, kind="stable")[np.count_nonzero(ranks < 0) :]
        found, starts = np.unique(falling[order], return_index=True)
        for rank, positions in zip(found.tolist(), np.split(len(ranks) - 1 - order, starts[1:])):
            self.open(rank, positions.tolist())

    def open(self, rank: int, positions: list[int]) -> None:
        self.buckets[rank] = positions
        group, bit = divmod(rank, BITS)
        self.filled[group] = self.filled.get(group, 0) | 1 << bit
        self.groups |= 1 << group

    def add(self, rank: int, position: int) -> None:
        if rank in self.buckets:
            self.buckets[rank].append(position)
            self.unsorted.add(rank)
        else:
            self.open(rank, [position])

    def lowest(self) -> tuple[int, list[int]]:
        """The lowest rank with a bucket, and that bucket."""
        group = (self.groups & -self.groups).bit_length() - 1
        rank = group * BITS + (self.filled[group] & -self.filled[group]).bit_length() - 1
        if rank in self.unsorted:
            self.unsorted.remove(rank)
            self.buckets[rank].sort(reverse=True)
        return rank, self.buckets[rank]

    def close(self, rank: int) -> None:
        del self.buckets[rank]
        group, bit = divmod(rank, BITS)
        self.filled[group] ^= 1 << bit
        if not self.filled[group]:
            self.groups ^= 1 << group


class Merger:
    """Merges pieces of text: the pair of lowest rank first, of equal ones the leftmost."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        self.of_pair = np.full(1 << 16, -1)
        for token in ranks:
            if len(token) == 2:
                self.of_pair[token[0] << 8 | token[1]] = ranks[token]

    def ids(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece. All lie in one row and share the queue; pairs never cross to the next piece."""
        row, rank_of = b"".join(pieces), self.ranks.get
        n = len(row)
        data = np.frombuffer(row, np.uint8).astype(np.int64)
        starts = np.cumsum([0, *map(len, pieces)])
        pairs = np.append(self.of_pair[data[:-1] << 8 | data[1:]], np.full(min(n, 1), -1))
        pairs[starts[1:] - 1] = -1
        token = self.of_byte[data].tolist()
        end, before = list(range(1, n + 1)), list(range(-1, n))  # of the part that starts at a position
        begins, parts = bytearray(n + 1), bytearray(b"\1") * n  # 1 where a piece begins, and where a part does
        for piece, start in zip(pieces, starts.tolist()):
            begins[start] = 1
            if piece in self.ranks:
                token[start], stop = self.ranks[piece], start + len(piece)
                parts[start + 1 : stop] = bytes(len(piece) - 1)
                pairs[start:stop] = -1
        begins[n] = 1
        queue, waiting = RankQueue(pairs), pairs.tolist()  # rank of the pair that starts at a position
        add = queue.add
        while queue.groups:
            rank, bucket = queue.lowest()
            lower = False
            while bucket and not lower:
                i = bucket.pop()
                if waiting[i] != rank:
                    continue  # one of the two parts has been merged since
                second = end[i]
                end[i] = after = end[second]
                before[after] = i
                token[i] = rank
                parts[second] = 0
                waiting[second] = waiting[i] = -1
                if not begins[after]:
                    new = rank_of(row[i : end[after]])
                    if new is not None:
                        waiting[i] = new
                        add(new, i)
                        lower = new < rank
                if not begins[i]:
                    start = before[i]
                    new = rank_of(row[start:after])
                    if new is None:
                        waiting[start] = -1
                    else:
                        waiting[start] = new
                        add(new, start)
                        lower = lower or new < rank
            if not bucket:
                queue.close(rank)
        kept = np.frombuffer(parts, np.uint8) == 1
        ids = np.array(token, "<i4")[kept].tobytes()
        ends = np.append(0, np.cumsum(kept))[starts] * 4
        return [ids[a:b] for a, b in pairwise(ends.tolist())]


class Remembered(dict):
    """Ids (little-endian 32-bit integers) of strings met before; short ones only, and not too many."""

    def joined(self, asked: list[list[str]], find: Callable[[list[str]], list[bytes]]) -> list[bytes]:
        """The joined ids of each list of strings; ``find`` gives those of all new strings at once."""
        new = [s for s in set().union(*asked) if s not in self]
        self.update(zip(new, find(new)))
        out = [b"".join(map(self.__getitem__, strings)) for strings in asked]
        for string in new:
            if len(string) > LONGEST_KEPT or len(self) > REMEMBERED:
                del self[string]
        return out


class RankEncoder:
    """Encodes texts. They are cut at single spaces between two words, which always start a new piece."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merger = Merger(ranks)
        self.words, self.pieces = Remembered(), Remembered()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        cut = [INNER_SPACE.split(t) if SPACE_RUN.search(t) else t.split(" ") for t in texts]
        firsts = self.split([words[0] for words in cut])
        rest = self.words.joined([words[1:] for words in cut], lambda new: self.split([" " + w for w in new]))
        return [np.frombuffer(a + b, "<i4") for a, b in zip(firsts, rest)]

    def split(self, parts: list[str]) -> list[bytes]:
        return self.pieces.joined([SPLIT.findall(p) for p in parts], self.merge)

    def merge(self, pieces: list[str]) -> list[bytes]:
        return self.merger.ids([p.encode() for p in pieces])


@lru_cache(maxsize=1)
def read_ranks(lines: str) -> dict[bytes, int]:
    """Tokens and their ranks, from lines of a token in base 64 and its rank."""
    return {b64decode(token): int(rank) for token, rank in map(str.split, lines.splitlines())}


@lru_cache(maxsize=1)
def shared_encoder(lines: str) -> RankEncoder:
    """One encoder per Python worker, kept from task to task."""
    return RankEncoder(read_ranks(lines))


def encode_texts(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id and ids (array of int). A null or empty text has no ids.

    ``ranks`` is the content of a rank file. Other columns of ``docs`` are not read.
    """
    lines = docs.sparkSession.sparkContext.broadcast(ranks)

    def start():
        encoder = shared_encoder(lines.value)
        return lambda ids, texts: {"doc_id": ids, "ids": encoder.encode(texts)}

    return map_slices(id_and_text(docs, id_col, text_col), "doc_id long, ids array<int>", start)


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """The inverse of ``encode_texts``: doc_id, ids and the decoded bytes. Null ids decode to none."""
    lines = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_of = {i: token for token, i in read_ranks(lines.value).items()}
        tokens = pa.array([token_of.get(i) for i in range(max(token_of) + 1)], pa.binary())
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                docs, ids = batch.slice(at, SLICE_ROWS).columns
                sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
                parts = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), tokens.take(ids.flatten()))
                yield pa.RecordBatch.from_arrays([docs, ids, pc.binary_join(parts, b"")], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; return token counts and digests of ids and decoded bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    decoded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )

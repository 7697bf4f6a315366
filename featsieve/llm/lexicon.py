"""A word lexicon as a minimal acyclic transducer in one memory-mapped file.

Words that share a beginning share states, and so do words that share an ending. Every
transition carries the number of words that sort before those behind it; the sum along a word's
path is its ordinal, which leads to its token ids.
"""

from __future__ import annotations

import mmap

import numpy as np


def compile_lexicon(entries: dict[bytes, bytes], path: str) -> None:
    """Write the automaton for ``{word: ids as little-endian unsigned 32-bit integers}``."""
    known: dict[tuple, int] = {}
    final, words_in = [], []
    edges, targets, skips = [], [], []  # an edge: its state times 256, plus the byte

    def settle(node: list) -> int:
        """The state for a finished node: an equal one that exists, else a new one."""
        is_word, out = node
        key = (is_word, tuple(out))
        if key not in known:
            known[key] = len(final)
            before = int(is_word)
            for label, target in out:
                edges.append(len(final) * 256 + label)
                targets.append(target)
                skips.append(before)
                before += words_in[target]
            final.append(is_word)
            words_in.append(before)
        return known[key]

    words = sorted(entries)
    path_nodes: list[list] = [[False, []]]  # nodes along the last word, not settled yet
    last = b""

    def close(depth: int) -> None:
        while len(path_nodes) > depth + 1:
            state = settle(path_nodes.pop())
            path_nodes[-1][1].append((last[len(path_nodes) - 1], state))

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(shared)
        path_nodes.extend([False, []] for _ in word[shared:])
        path_nodes[-1][0] = True
        last = word
    close(0)
    root = settle(path_nodes[0])
    ends = np.cumsum([0, *(len(entries[w]) // 4 for w in words)])
    with open(path, "wb") as f:
        for numbers, kind in (([root, len(final), len(edges), len(words)], "<u8"), (edges, "<u8"), (targets, "<u4"), (skips, "<u4"), (final, "<u4"), (ends, "<u4")):
            f.write(np.asarray(numbers, dtype=kind).tobytes())
        f.write(b"".join(entries[w] for w in words))


class Lexicon:
    """Reads a compiled lexicon; its pages are shared by all processes of a machine."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.data = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        self.root, states, edges, words = np.frombuffer(self.data, "<u8", 4).tolist()
        at = 32

        def section(n: int, kind: str) -> np.ndarray:
            nonlocal at
            at += n * np.dtype(kind).itemsize
            return np.frombuffer(self.data, kind, n, at - n * np.dtype(kind).itemsize)

        self.edges = section(edges, "<u8")
        self.targets, self.skips = section(edges, "<u4"), section(edges, "<u4")
        self.final, self.ends = section(states, "<u4"), section(words + 1, "<u4")
        self.ids_at = at

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """Each word's ids, or None for words that the lexicon lacks; all words take each step at once."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts, letters = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(words), np.uint8)
        state, ordinal = np.full(len(words), self.root, np.int64), np.zeros(len(words), np.int64)
        going = np.arange(len(words)) if len(self.edges) else np.arange(0)
        state[sizes > 0 if not len(self.edges) else sizes < 0] = -1
        for step in range(int(sizes.max(initial=0))):
            going = going[sizes[going] > step]
            if not len(going):
                break
            wanted = (state[going] * 256 + letters[starts[going] + step]).astype(np.uint64)
            edge = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
            there = self.edges[edge] == wanted
            state[going[~there]] = -1
            going, edge = going[there], edge[there]
            state[going] = self.targets[edge]
            ordinal[going] += self.skips[edge]
        found = (state >= 0) & (self.final[state] == 1)
        ordinal[~found] = 0
        at, to = (self.ids_at + 4 * self.ends[ordinal + k].astype(np.int64) for k in (0, 1)) if len(self.ends) > 1 else (ordinal, ordinal)
        return [self.data[a:b] if ok else None for ok, a, b in zip(found.tolist(), at.tolist(), to.tolist())]

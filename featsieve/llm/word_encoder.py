"""Byte-pair encoding of whole texts, one word at a time, with the words' ids remembered."""

from __future__ import annotations

import json
import re
from functools import lru_cache
from struct import pack

from tokenizers import Tokenizer

#: Runs that are always tokens of their own, whatever stands beside them: Latin letters (without
#: dotted capital I, which becomes two characters in lower case), marks without the apostrophe of
#: contractions, and a single line break.
PARTS = re.compile(r"[A-Za-zÀ-ÖØ-öø-įı-ɏ]+|[!-&(-/:-@\[-`{-~]+|\n(?!\s)")
SPACE_RUN = re.compile(r"\s\s")
INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")
LONGEST_KEPT = 48


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: the byte's
    own one where it is visible, the next free one from 256 on where it is not."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return [chr(b) if b not in hidden else chr(256 + hidden.index(b)) for b in range(256)]


BYTE_CHARS = byte_characters()


def ids_bytes(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class WordEncoder(dict):
    """Ids of a word (little-endian unsigned 32-bit integers), filled as words are met.

    Texts are cut at single spaces between two words, where neither kind of supported tokenizer
    ever joins what stands on both sides: byte-level ones give the space to the word after it,
    the others drop it. So the ids of a text are those of its words, one after the other.
    At most ``limit`` words are remembered; others are encoded each time they occur.
    """

    def __init__(self, definition: str, lexicon=None, limit: int = 300_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.drops_spaces = json.loads(definition)["normalizer"] is not None
        self.space = "" if self.drops_spaces else " "
        self.lexicon, self.limit = lexicon, limit
        self.parts: dict[str, bytes] = {}  # ids of words and marks without a space before them
        if self.drops_spaces:
            self[""] = b""

    def whole(self, text: str) -> bytes:
        return ids_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        ids = self.merged(word)
        if len(self) < self.limit and len(word) <= LONGEST_KEPT:
            self[word] = ids
        return ids

    def look_up(self, texts: list[str]) -> None:
        """Take the new words of these texts from the lexicon, as far as it has them."""
        new = [w for w in {w for t in texts for w in t.split(" ")} if w not in self and len(w) <= LONGEST_KEPT]
        for word, ids in zip(new, self.lexicon.find([(self.space + w).encode() for w in new])):
            if ids is not None:
                self[word] = ids

    def merged(self, word: str) -> bytes:
        """Ids by applying the merges, part by part where the parts can't influence each other."""
        first, *rest = PARTS.findall(word) or [""]
        if len(first) + sum(map(len, rest)) != len(word) or "<|" in word:
            return self.whole(self.space + word)
        if rest:
            return (self[first] if first != "\n" else self.whole(self.space + first)) + b"".join([self.inner(p) for p in rest])
        return self.letters(self.space, first) if first.isalpha() else self.whole(self.space + first)

    def inner(self, part: str) -> bytes:
        """Ids of a part that has no space before it."""
        if self.drops_spaces:
            return self[part]
        if part not in self.parts:
            ids = self.letters("", part) if part.isalpha() else self.whole(part)
            if len(self.parts) >= self.limit:
                return ids
            self.parts[part] = ids
        return self.parts[part]

    def letters(self, space: str, word: str) -> bytes:
        word = space + (word.lower() if self.drops_spaces else word)
        shown = word.replace(" ", BYTE_CHARS[32]) if word.isascii() else "".join([BYTE_CHARS[b] for b in word.encode()])
        return ids_bytes([t.id for t in self.tokenizer.model.tokenize(shown)])

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, equal to those of the tokenizer without added special tokens."""
        if not text:
            return b""
        if self.drops_spaces:
            if "<|" not in text and "Σ" not in text:  # special tokens and final sigma depend on case
                text = text.lower()
            return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        first, *words = INNER_SPACE.split(text) if SPACE_RUN.search(text) else text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def shared_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, kept from task to task."""
    return WordEncoder(definition)

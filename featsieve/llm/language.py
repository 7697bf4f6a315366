"""Language of documents, also of those that mix languages.

The scripts of a word's letters narrow the candidates. Character trigrams score the word for each
of them, and the best path through all words, with a penalty for every change of language, labels
spans of the text. A document has the language that most of its words are in.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featsieve.llm.rows import filter_texts, held_out, id_and_text, map_slices, read_table

WORD = re.compile(r"[^\W\d_]+")
#: Bounds of the training sample and of the model: documents and trigrams of each language.
TRAINING_DOCUMENTS = 2_000
TRIGRAMS = 20_000
#: A change of language costs as much as a factor of e**8 in likelihood.
SWITCH_PENALTY = 8.0
#: No single word speaks for or against a language more than this.
WORD_LIMIT = 6.0
#: A language uses a script if at least this share of its letters is in it.
SCRIPT_SHARE = 0.01
REMEMBERED_WORDS = 200_000
#: Stands for the language of texts without letters.
UNKNOWN = "und"


def script_of(letter: str) -> str:
    """Script of a letter: the first word of its Unicode name, such as LATIN, CYRILLIC or CJK."""
    return unicodedata.name(letter, "OTHER").split(" ")[0].split("-")[0]


def trigrams(word: str) -> list[str]:
    padded = f" {word} "
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood of each trigram by language; the last row is that of unseen ones."""

    languages: list[str]
    trigrams: dict[str, int]
    scores: np.ndarray
    scripts: dict[str, np.ndarray]  # which languages use a script


def train(docs: DataFrame, lang_col: str = "lang", size: int = TRAINING_DOCUMENTS, kept: int = TRIGRAMS) -> LanguageModel:
    """Learn from at most ``size`` documents of each language, spread by hash, that are not held out."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    counts = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col(lang_col) == lang, min(1.0, size / n)).otherwise(share)
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select(F.col(lang_col).alias("lang"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                words.update((lang, w) for w in WORD.findall(text.lower()))
        found: Counter = Counter()
        for (lang, word), n in words.items():
            for gram in trigrams(word):
                found[lang, gram] += n
        yield pa.RecordBatch.from_pydict({"lang": pa.array([k[0] for k in found], pa.string()), "gram": pa.array([k[1] for k in found], pa.string()), "n": pa.array(list(found.values()), pa.int64())})

    grams = sample.mapInArrow(count, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    languages = sorted(counts)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    best = grams.withColumn("rank", rank).where(F.col("rank") <= kept).select("lang", "gram", "n").collect()
    names = {g: i for i, g in enumerate(sorted({r.gram for r in best}))}
    seen = np.zeros((len(names) + 1, len(languages)))
    letters: dict[str, np.ndarray] = {}
    for lang, gram, n in best:
        at = languages.index(lang)
        seen[names[gram], at] += n
        if gram[1].isalpha():
            letters.setdefault(script_of(gram[1]), np.zeros(len(languages)))[at] += n
    scores = np.log((seen + 0.5) / (seen.sum(0) + 0.5 * len(seen)))
    total = sum(letters.values(), np.zeros(len(languages)))
    return LanguageModel(languages, names, scores, {s: c >= SCRIPT_SHARE * total for s, c in letters.items()})


class WordScores(dict):
    """Row of each word in ``table``, which holds its score for every language."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.table = model, np.zeros((0, len(model.languages)))

    def learn(self, words: set[str]) -> None:
        """Score the words that are new; start afresh when too many are held."""
        new = [w for w in words if w not in self]
        if not new:
            return
        if len(self) + len(new) > REMEMBERED_WORDS:
            self.clear()
            self.table, new = self.table[:0], list(words)
        model, unseen = self.model, len(self.model.scores) - 1
        grams = [[model.trigrams.get(g, unseen) for g in trigrams(w)] for w in new]
        starts = np.cumsum([0, *map(len, grams)])[:-1]
        scores = np.add.reduceat(model.scores[np.concatenate(grams)], starts, axis=0)
        scores = np.maximum(scores - scores.max(1, keepdims=True), -WORD_LIMIT)
        nobody = np.zeros(len(model.languages), bool)
        for i, word in enumerate(new):
            if not word.isascii() or "LATIN" not in model.scripts:
                users = model.scripts.get(script_of(word[0]), nobody)
                if users.any():  # the others are no candidates; a word in an unknown script says nothing
                    scores[i, ~users] = -10 * WORD_LIMIT
                else:
                    scores[i] = 0
        self.update(zip(new, range(len(self.table), len(self.table) + len(new))))
        self.table = np.concatenate([self.table, scores])


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Language of every word on the path with the highest sum of scores less the penalties.

    Most documents have one language all along. That path is the best if no stretch of words
    gains more than the penalty by another language, and if no beginning and end do so together;
    then there is no need for a step-by-step search.
    """
    main = int(scores.sum(0).argmax())
    gains = np.cumsum(np.vstack([np.zeros(scores.shape[1]), scores - scores[:, main : main + 1]]), axis=0)
    stretch = (gains - np.minimum.accumulate(gains, axis=0)).max()
    if stretch <= penalty and gains.max() + (gains[-1] - gains).max() <= penalty:
        return np.full(len(scores), main)
    total, came_from = [0.0] * scores.shape[1], []
    for own in scores.tolist():
        top = max(total)
        source = total.index(top)
        switched = top - penalty
        came_from.append([k if t >= switched else source for k, t in enumerate(total)])
        total = [(t if t >= switched else switched) + s for t, s in zip(total, own)]
    path = np.empty(len(scores), np.int64)
    at = total.index(max(total))
    for i in range(len(scores) - 1, -1, -1):
        path[i] = at
        at = came_from[i][at]
    return path


def text_labeller(model: LanguageModel) -> Callable[[list[str]], list[tuple[str, float, list]]]:
    """The function that gives texts their language, its share of words, and the spans."""
    known = WordScores(model)

    def label(texts: list[str]) -> list[tuple[str, float, list]]:
        if not model.languages:
            return [(UNKNOWN, 0.0, [])] * len(texts)
        words = [WORD.findall(t.lower()) for t in texts]
        met = set().union(*words)
        if signs := {w for w in met if w not in known and not any(map(str.isalpha, w))}:  # such as fractions and numbers in circles
            words = [[w for w in own if w not in signs] for own in words]
        known.learn(met - signs)
        out = []
        for own in words:
            if not own:
                out.append((UNKNOWN, 0.0, []))
                continue
            scores = known.table[list(map(known.__getitem__, own))]
            if not scores.any() and not any(np.any(model.scripts.get(script_of(w[0]), False)) for w in own):
                out.append((model.languages[0], 0.0, []))
                continue
            path = best_path(scores)
            held = np.bincount(path, minlength=len(model.languages))
            lengths = ((k, sum(1 for _ in g)) for k, g in groupby(path.tolist())) if held.max() < len(own) else [(path[0], len(own))]
            out.append((model.languages[held.argmax()], float(held.max() / len(own)), [{"lang": model.languages[k], "words": n} for k, n in lengths]))
        return out

    return label


def label_spans(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, lang_pred, score and spans of every document.

    ``score`` is the share of words in the predicted language, ``spans`` the languages in text
    order with their word counts. A null text, or one without letters, is ``und`` with score 0. A
    text wholly in scripts that no known language uses has score 0 and no spans.
    """
    docs = id_and_text(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        label = text_labeller(shared.value)

        def columns(ids: list, texts: list[str]) -> dict:
            langs, scores, spans = zip(*label(texts))
            return {"doc_id": ids, "lang_pred": langs, "score": scores, "spans": spans}

        return columns

    return map_slices(docs, "doc_id long, lang_pred string, score double, spans array<struct<lang: string, words: long>>", start)


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents that are in a known language, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        label = text_labeller(shared.value)
        return lambda texts: [score > 0 for _, score, _ in label(texts)]

    return filter_texts(docs, start)


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the languages that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    return label_spans(docs, train(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")

"""Language identification: known words first, then ever shorter character n-grams.

A word that was seen in training scores by its log frequency in each language.  An unseen word falls
back to its character n-grams: the longest that are known decide.  A text's language is the one with
the highest sum over its words.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import slices, split_words

TRAINING_DOCS = 5000
VOCABULARY = 40_000
LONGEST = 4
UNKNOWN = "und"


class Model(NamedTuple):
    """``languages`` and, per known word and n-gram, the row of its log frequencies in ``table``."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    table: np.ndarray


def _grams(word: str, size: int) -> list[str]:
    marked = f"^{word}$" if size > 1 else word
    return [marked[k:k + size] for k in range(len(marked) - size + 1)]


def _log_frequencies(counts: np.ndarray) -> np.ndarray:
    """Smoothed per language (column), so that languages with more training text have no advantage."""
    return np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * len(counts))).astype(np.float32)


def build_model(counts: dict[tuple[str, str], int]) -> Model:
    """From how often each (language, word) was seen."""
    if not counts:
        return Model([], {}, {}, np.zeros((0, 0), np.float32))
    languages = sorted({language for language, _ in counts})
    column = {language: k for k, language in enumerate(languages)}
    words: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for (language, word), n in counts.items():
        words[word][column[language]] += n
    index, tables = {}, []
    for size in range(1, LONGEST + 1):
        own: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
        for word, seen in words.items():
            for gram in _grams(word, size):
                own[gram] += seen
        index.update(zip(own, range(len(index), len(index) + len(own))))
        tables.append(_log_frequencies(np.array(list(own.values())).reshape(-1, len(languages))))
    known = dict(zip(words, range(len(index), len(index) + len(words))))
    tables.append(_log_frequencies(np.array(list(words.values())).reshape(-1, len(languages))))
    return Model(languages, known, index, np.concatenate(tables))


def train(docs: DataFrame, most: int = TRAINING_DOCS, vocabulary: int = VOCABULARY) -> Model:
    """Learn from ``doc_id, text, lang`` of about ``most`` documents of each language, drawn by a hash of their id.

    All documents of a language that has no more are taken.  Of each language's words the ``vocabulary``
    most frequent are kept, so that a common language takes no room from a rare one.  Rows without text,
    lang or doc_id teach nothing.
    """
    usable = docs.filter("text is not null and lang is not null and doc_id is not null")
    sizes = usable.groupBy("lang").agg(F.count("*").alias("size"))
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(2.0 ** 53)  # from 0 to 1, evenly
    chosen = usable.join(F.broadcast(sizes), "lang").filter(place * F.col("size") < most)
    by_count = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    words = (chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
             .groupBy("lang", "word").count().withColumn("rank", F.row_number().over(by_count))
             .filter(F.col("rank") <= vocabulary).orderBy("lang", "rank"))
    return build_model({(r.lang, r.word): r["count"] for r in words.collect()})


class Judge:
    """Scores texts; remembers up to ``remember`` distinct words between batches."""

    def __init__(self, model: Model, remember: int = 300_000):
        self.model, self.remember = model, remember
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.scores = np.zeros((0, len(self.model.languages) + 1), np.float32)

    def _learn(self, words: list[bytes]) -> None:
        """Log frequencies of new words by language, and in the last column whether they have a letter."""
        rows, sizes, letters = [], [], []
        for raw in words:
            word = "".join(filter(str.isalpha, raw.decode().lower()))
            letters.append(bool(word))
            found = [self.model.words[word]] if word in self.model.words else []
            for size in range(LONGEST, 0, -1):
                if found or not word:
                    break
                found = [self.model.grams[g] for g in _grams(word, size) if g in self.model.grams]
            rows += found
            sizes.append(len(found))
        sizes = np.array(sizes)
        owner = np.repeat(np.arange(len(words)), sizes)
        new = np.zeros((len(words), self.scores.shape[1]), np.float32)
        for k in range(len(self.model.languages)):
            new[:, k] = np.bincount(owner, self.model.table[rows, k] if rows else None, len(words)) / np.maximum(sizes, 1)
        new[:, -1] = letters
        self.known.update(zip(words, range(len(self.scores), len(self.scores) + len(words))))
        self.scores = np.concatenate([self.scores, new])

    def judge(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Each text's language and how sure it is, from 0 to 1."""
        if not self.model.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        words = split_words(texts)
        distinct = words.vocab.to_pylist()
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > self.remember:
            self._forget()
            new = distinct
        if new:
            self._learn(new)
        entry = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[words.codes]
        total = np.zeros((len(words.codes) + 1, self.scores.shape[1]))
        np.cumsum(self.scores[entry], axis=0, out=total[1:])
        sums = np.diff(total[words.starts], axis=0)
        best = sums[:, :-1].argmax(axis=1)
        sure = 1 / np.exp(sums[:, :-1] - sums[:, :-1].max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = sums[:, -1] > 0.5
        names = [self.model.languages[k] if ok else UNKNOWN for k, ok in zip(best, has_letter)]
        return names, np.where(has_letter, sure, 0.0)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Per row of ``docs``: ``doc_id, lang_pred, score``, from the text alone.

    Texts that are null or hold no letter get ``und`` with score 0.  Of languages that fit equally well, the
    first by name is taken.  Repeated rows get the same answer each, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def add(batches):
        judge = Judge(shared.value)
        for batch in slices(batches):
            names, sure = judge.judge(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(sure)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(add, "doc_id long, lang_pred string, score double")

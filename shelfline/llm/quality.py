"""A text quality classifier: learned subword embeddings, averaged per document, with a softmax output.

A document's features are hashed: every word, every pair of neighbouring words, and every run of
three and four bytes inside a word.  A word followed by itself is the same feature whatever the word,
so that repetition is learned as such.  Each hash bucket has a learned vector; a document is the mean of
its features' vectors, and a linear layer with softmax turns it into a score.  Case and punctuation
count, as they tell clean prose from junk.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import Words, mix, slices, split_words, word_hashes

BUCKETS = 1 << 15
WIDTH = 8
GRAMS = (3, 4)
TRAINING_DOCS = 3000


class Model(NamedTuple):
    """``vectors``: one per bucket; ``output`` and ``bias``: the layer that gives the two classes' scores."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def _bucket(hashes: np.ndarray, kind: int) -> np.ndarray:
    return (mix(hashes + np.uint64(kind)) % np.uint64(BUCKETS)).astype(np.int64)


def subwords(vocab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of each distinct word, and the word each belongs to."""
    offsets = np.frombuffer(vocab.buffers()[1], np.int32)[vocab.offset:vocab.offset + len(vocab) + 1]
    data = np.frombuffer(vocab.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    sizes = np.diff(offsets)
    word = np.repeat(np.arange(len(vocab)), sizes + 2)
    marked = np.zeros(len(word), np.uint64)  # every word stands between two zero bytes
    marked[np.arange(len(data)) + 2 * np.repeat(np.arange(len(vocab)), sizes) + 1] = data
    buckets, owners = [], []
    for n in GRAMS:
        count = max(len(marked) - n + 1, 0)
        total = np.zeros(count, np.uint64)
        for k in range(n):
            total = total * np.uint64(257) + marked[k:k + count]
        inside = word[:count] == word[n - 1:n - 1 + count]
        buckets.append(_bucket(total[inside], n))
        owners.append(word[:count][inside])
    return np.concatenate(buckets), np.concatenate(owners)


def _positions(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word in text order: its bucket, that of the pair it forms with the next one, whether there is one."""
    hashes = word_hashes(words)
    paired = np.ones(len(hashes), bool)
    ends = words.starts[1:][words.starts[1:] > words.starts[:-1]]
    paired[ends - 1] = False
    behind = np.append(hashes[1:], hashes[:1])
    pairs = np.where(hashes == behind, np.uint64(0), hashes * np.uint64(31) + behind)
    return _bucket(hashes, 1), _bucket(pairs, 2), paired


def _features(batches):
    """Id, label, distinct buckets and their shares, one row per training document."""
    for batch in slices(batches):
        buckets, shares = [], []
        for k in range(len(batch)):
            words = split_words(batch.column("text").slice(k, 1))
            if not len(words.codes):
                buckets.append([])
                shares.append([])
                continue
            single, pair, paired = _positions(words)
            grams, owner = subwords(words.vocab)
            times = np.bincount(words.codes, minlength=len(words.vocab))[owner]
            counts = np.bincount(np.concatenate([single, pair[paired], grams]), minlength=BUCKETS,
                                 weights=np.concatenate([np.ones(len(single) + int(paired.sum())), times]))
            own = np.flatnonzero(counts)
            buckets.append(own.astype(np.int32))
            shares.append((counts[own] / counts.sum()).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label"), pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
            ["doc_id", "label", "buckets", "shares"])


def fit(labels: np.ndarray, buckets: list[np.ndarray], shares: list[np.ndarray], epochs: int = 6,
        rate: float = 0.5, seed: int = 3) -> Model:
    """Stochastic gradient descent on the log loss, one document at a time, with a falling rate.

    Each step is divided by the squared length of its input, so that long texts with many rare features
    learn as fast as short ones and no step can overshoot.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH))
    output = rng.uniform(-1 / WIDTH, 1 / WIDTH, (WIDTH, 2))
    if not len(labels):
        return Model(vectors, np.zeros((WIDTH, 2)), np.zeros(2))
    seen = np.bincount(labels, minlength=2) + 1.0
    bias = np.log(seen / seen.sum())
    steps = max(epochs * len(labels), 1)
    for step, k in enumerate(k for _ in range(epochs) for k in rng.permutation(len(labels))):
        share = shares[k].astype(float)
        if not len(share):
            continue
        own = vectors[buckets[k]]
        mean = share @ own
        scores = mean @ output + bias
        error = np.exp(scores - scores.max())
        error /= error.sum()
        error[labels[k]] -= 1
        pace = rate * (1 - step / steps)
        vectors[buckets[k]] = own - pace * np.outer(share / (share @ share), output @ error)
        output -= pace * np.outer(mean, error) / (1 + mean @ mean)
    return Model(vectors, output, bias)


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> Model:
    """Learn from at most ``most`` labelled documents, drawn evenly by a hash of their id.

    labels: ``doc_id, label`` with label 0 or 1; of several labels of one id the larger counts, and
    null ones are left out.  Without any label every text scores one half.
    """
    chosen = (labels.filter("label is not null and doc_id is not null").groupBy("doc_id")
              .agg(F.max("label").cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    features = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                .mapInArrow(_features, "doc_id long, label int, buckets array<int>, shares array<float>"))
    fitted = features.repartition(1).mapInArrow(_fitted, "vectors binary, output binary, bias binary").toArrow().to_pylist()
    if not fitted:
        return fit(np.zeros(0, np.int64), [], [])
    vectors, output, bias = (np.frombuffer(part) for part in fitted[0].values())
    return Model(vectors.reshape(BUCKETS, WIDTH), output.reshape(WIDTH, 2), bias)


def _fitted(batches):
    """Fit in one task, which holds the bounded sample; only the model's numbers leave it."""
    batches = [batch for batch in batches if len(batch)]
    if batches:
        rows = pa.Table.from_batches(batches).sort_by("doc_id").combine_chunks()
        model = fit(rows.column("label").to_numpy(), *([x.values.to_numpy() for x in rows.column(c)]
                                                       for c in ("buckets", "shares")))
        yield pa.RecordBatch.from_pydict({name: [part.tobytes()] for name, part in model._asdict().items()})


def scorer(model: Model):
    """A function from texts to scores.  The mean of vectors and the output layer are both linear, so
    each bucket's share in the score is a single number, looked up by feature."""
    worth = model.vectors @ (model.output[:, 1] - model.output[:, 0])
    base = model.bias[1] - model.bias[0]

    def score(texts: pa.Array) -> np.ndarray:
        words = split_words(texts)
        total = np.zeros((2, len(words.codes) + 1))
        if len(words.codes):
            single, pair, paired = _positions(words)
            grams, owner = subwords(words.vocab)
            inner = np.bincount(owner, worth[grams], len(words.vocab))
            number = np.bincount(owner, minlength=len(words.vocab))
            np.cumsum(worth[single] + worth[pair] * paired + inner[words.codes], out=total[0, 1:])
            np.cumsum(1.0 + paired + number[words.codes], out=total[1, 1:])
        worths, counts = np.diff(total[:, words.starts])
        return 1 / (1 + np.exp(-np.clip(base + worths / np.maximum(counts, 1), -30, 30)))
    return score


def with_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``row, score``: each row of ``docs`` as a struct of all its columns, and 0 to 1, higher for better text.

    Scores depend on the text alone.  Null and empty texts score by the share of the classes.  Repeated rows
    stay, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def add(batches):
        score = scorer(shared.value)
        for batch in slices(batches):
            rows = pa.StructArray.from_arrays(batch.columns, fields=list(batch.schema))
            yield pa.RecordBatch.from_arrays([rows, pa.array(score(batch.column("text")))], ["row", "score"])

    return docs.mapInArrow(add, T.StructType([T.StructField("row", docs.schema), T.StructField("score", T.DoubleType())]))


def keep_good(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores ``least`` or more."""
    return with_scores(docs, model).filter(F.col("score") >= least).select("row.*")

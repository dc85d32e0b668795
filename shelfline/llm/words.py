"""Words and word shingles of whole texts, split and hashed a batch at a time.

A word is a maximal run of characters other than space and the controls 0x09-0x0D.  The helpers
run inside ``mapInArrow`` stages: texts arrive as Arrow columns, the work is done on their bytes
with numpy, and only distinct words are touched one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SHINGLE_WORDS = 5

_BYTES = np.arange(256, dtype=np.uint8)
IN_WORD = (_BYTES != 0x20) & ((_BYTES < 0x09) | (_BYTES > 0x0D))
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)


class Words(NamedTuple):
    """The words of a batch of texts: ``vocab[codes[starts[i]:starts[i + 1]]]`` are those of text i."""

    vocab: pa.Array
    codes: np.ndarray
    starts: np.ndarray


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts together and the offset at which each begins (null counts as empty)."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split every text into words; ``lower`` maps A-Z to a-z first and leaves other letters alone."""
    data, offsets = text_bytes(texts)
    inside = IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    first = np.flatnonzero(begins)
    if not len(first):
        return Words(pa.array([], pa.binary()), np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64))
    ends = np.zeros(len(first) + 1, np.int32)
    np.cumsum(np.add.reduceat(inside, first, dtype=np.int32), out=ends[1:])
    packed = (LOWER[data] if lower else data)[inside]
    words = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(packed)])
    coded = words.dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(), np.searchsorted(first, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of every word, in text order."""
    distinct = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.vocab.to_pylist()), np.uint64,
                           len(words.vocab))
    return distinct[words.codes] if len(words.codes) else np.zeros(0, np.uint64)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` consecutive words, by the position of its first word."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += hashes[k:k + count]
        total ^= total >> np.uint64(32)
    return mix(total)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its lower-cased word shingles.

    A text with fewer than ``size`` words has its whole word sequence as its only shingle; one
    without words has none.
    """
    words = split_words(texts, lower=True)
    hashes = word_hashes(words)
    runs = window_hashes(hashes, size)
    for a, b in zip(words.starts.tolist(), words.starts[1:].tolist()):
        if b - a < size:
            yield window_hashes(hashes[a:b], b - a) if b > a else hashes[:0]
            continue
        own = np.sort(runs[a:b - size + 1])
        keep = np.ones(len(own), bool)
        np.not_equal(own[1:], own[:-1], out=keep[1:])
        yield own[keep]

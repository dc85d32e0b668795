"""Token counts of whole texts, from a tokenizer's merge rules applied to many words at once.

The words of a batch lie one behind the other in flat arrays.  In every round, each word's neighbouring
symbols with the lowest merge rank are joined, in all words at the same time, until no rule applies;
a word's tokens are the symbols that are left.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from .words import slices, split_words

NO_RULE = np.int64(1) << 40


class MergeRules:
    """The merge rules of a byte-pair encoding, looked up for many pairs of symbols at a time."""

    def __init__(self, vocab: dict[str, int], merges: list[list[str]]):
        self.size = max(vocab.values()) + 1
        pairs = np.array([(vocab[a], vocab[b]) for a, b in merges], np.int64).reshape(-1, 2)
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.joined = np.array([vocab[a + b] for a, b in merges], np.int64)
        lowest = np.full(self.size, len(merges))
        np.minimum.at(lowest, pairs.ravel(), np.repeat(np.arange(len(merges)), 2))
        self.one_at_a_time = lowest[self.joined] < np.arange(len(merges))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Each pair's rank, ``NO_RULE`` where the symbols are never joined."""
        if not len(self.keys):
            return np.full(len(left), NO_RULE)
        keys = left * self.size + right
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.ranks[place], NO_RULE)

    def surviving(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How many symbols are left of each word.  ``symbols``: all words' ids; no length may be 0."""
        left = np.zeros(len(lengths), np.int64)
        word = np.repeat(np.arange(len(lengths)), lengths)
        rank = np.full(len(symbols), NO_RULE)  # of the pair that begins at this symbol
        rank[:-1] = np.where(word[1:] == word[:-1], self.rank(symbols[:-1], symbols[1:]), NO_RULE)
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            lowest = np.minimum.reduceat(rank, starts)
            left[word[starts]] = sizes
            busy = np.repeat(lowest < NO_RULE, sizes)
            if not busy.all():
                symbols, word, rank = symbols[busy], word[busy], rank[busy]
                sizes, lowest = sizes[lowest < NO_RULE], lowest[lowest < NO_RULE]
                if not len(symbols):
                    break
            hits = self._apart(np.flatnonzero(rank == np.repeat(lowest, sizes)), word, rank)
            symbols[hits] = self.joined[rank[hits]]
            stay = np.ones(len(symbols), bool)
            stay[hits + 1] = False
            hits = hits - np.arange(len(hits))  # where the joined symbols lie once the others are gone
            symbols, word, rank = symbols[stay], word[stay], rank[stay]
            changed = np.union1d(hits, hits[hits > 0] - 1)
            rank[changed] = NO_RULE
            changed = changed[changed < len(symbols) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self.rank(symbols[changed], symbols[changed + 1])
        return left

    def _apart(self, hits: np.ndarray, word: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Leave out pairs that share a symbol with the pair before, as in "aaa".

        Of a rule whose result an earlier rule could join at once, only a word's first pair is taken.
        """
        run = np.diff(hits, prepend=-2) != 1
        first = np.maximum.accumulate(np.where(run, np.arange(len(hits)), 0))
        hits = hits[(np.arange(len(hits)) - first) % 2 == 0]
        again = np.diff(word[hits], prepend=-1) == 0
        return hits[~(again & self.one_at_a_time[rank[hits]])]


class TokenCounter:
    """Counts each text's tokens as the tokenizer would give them, without added special tokens.

    For tokenizers that drop white space and know all bytes: words between white space are then counted
    on their own, each distinct one once, and remembered up to ``remember`` of them.  A special token's
    string inside a text counts as one token, as is the tokenizer's default.
    """

    def __init__(self, path: str, remember: int = 400_000):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        model = json.loads(tokenizer.to_str())["model"]
        special = tokenizer.get_added_tokens_decoder().values()
        if model["type"] != "BPE" or not tokenizer.pre_tokenizer or tokenizer.pre_tokenizer.pre_tokenize_str(" \n"):
            raise ValueError(f"{path} is no byte-pair encoding that drops white space")
        if any(t.normalized or t.single_word or t.lstrip or t.rstrip or re.search(r"\s", t.content) for t in special):
            raise ValueError(f"{path} has special tokens that depend on the text around them")
        self.vocab, self.last = model["vocab"], model["end_of_word_suffix"] or ""
        self.rules = MergeRules(self.vocab, model["merges"])
        strings = sorted((re.escape(t.content) for t in special), key=len, reverse=True)
        self.special = re.compile("|".join(strings) or r"(?!)")
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.remember, self.known = remember, {}

    def _learn(self, words: list[bytes]) -> None:
        counts, parts, owners = np.zeros(len(words), np.int64), [], []
        for k, word in enumerate(words):
            text = word.decode()
            counts[k] = len(self.special.findall(text))
            for piece in self.special.split(text) if counts[k] else [text]:
                for part, _ in self.split(self.normalize(piece)):
                    parts.append(part)
                    owners.append(k)
        if parts:
            symbols = [self.vocab[c] for part in parts for c in (*part[:-1], part[-1] + self.last)]
            lengths = np.fromiter(map(len, parts), np.int64, len(parts))
            np.add.at(counts, owners, self.rules.surviving(np.array(symbols, np.int64), lengths))
        self.known.update(zip(words, counts.tolist()))

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; null counts as empty."""
        words = split_words(texts)
        distinct = words.vocab.to_pylist()
        if len(self.known) > self.remember:
            self.known = {}
        if new := [w for w in distinct if w not in self.known]:
            self._learn(new)
        own = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        total = np.zeros(len(words.codes) + 1, np.int64)
        np.cumsum(own[words.codes], out=total[1:])
        return np.diff(total[words.starts])


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_bytes, n_tokens, over_limit``.

    n_bytes is the text's length in UTF-8, over_limit whether it has more than ``limit`` tokens.  Null and
    empty texts have 0 of both.  Repeated rows and rows without doc_id are counted like any other; an empty
    table gives no rows.  ``tokenizer`` is the path of a tokenizer file that every executor can open.
    """
    def counted(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        counter = TokenCounter(tokenizer)
        for batch in slices(batches):
            tokens = counter.count(batch.column("text"))
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(tokens), pa.array(tokens > limit)],
                                             ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    ids = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        counted, f"doc_id {ids}, n_bytes long, n_tokens long, over_limit boolean")

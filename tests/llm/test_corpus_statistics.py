"""Token counts, whitening and phrases against the tokenizer library, numpy and brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfline.llm import phrases, token_counts, whitening
from shelfline.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, n_tokens string, w1 string"


def test_token_counts_equal_the_tokenizers(spark):
    rng = random.Random(1)
    signs = "abcdeflt ÀÉß ΣσİıŁ½²①漢字かな́  \x1c\x85​　's'll 0123 !?.. 😀👨‍👩‍👧\n\t"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 80))) for _ in range(500)]
    texts += ["".join(chr(rng.randrange(32, 0xD7FF)) for _ in range(40)) for _ in range(200)]
    texts += ["x" * 20_000, "ab" * 5000, "aaa aaaa aaaaa", "a<|endoftext|><|startoftext|>B <|ENDOFTEXT|>", "", None,
              " \n ", "word " * 5000]
    texts += texts[-3:]
    rows = [(n if n % 7 else None, text, None, "clash", "clash") for n, text in enumerate(texts)]
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    sizes = [len(e.ids) for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    found = token_counts.count_tokens(spark.createDataFrame(rows, SCHEMA), tokenizer_file("word_bpe_49k.json"), 1000)
    expected = [(n if n % 7 else None, len((t or "").encode()), size, size > 1000)
                for n, (t, size) in enumerate(zip(texts, sizes))]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    empty = spark.createDataFrame([], SCHEMA)
    assert token_counts.count_tokens(empty, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_rule_that_an_earlier_one_follows_is_applied_one_pair_at_a_time():
    names = ["a", "b", "ab", "aba", "abaab"]
    vocab = {name: n for n, name in enumerate(names)}
    rules = token_counts.MergeRules(vocab, [["ab", "a"], ["a", "b"], ["aba", "ab"]])
    # The first "ab" takes the next "a" before that can join its own "b".
    assert rules.surviving(np.array([0, 1, 0, 1]), np.array([4])).tolist() == [2]


def test_tokenizers_that_keep_white_space_are_refused():
    with pytest.raises(ValueError, match="white space"):
        token_counts.TokenCounter(tokenizer_file())


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_whitening_equals_numpy(spark, weigh_copies):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5)) * 30).astype(int) + 1_000_000
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 100, axis=0)])
    odd = [(900, None), (901, []), (902, [1, 2]), (903, [1, None, 3, 4, 5]), (0, vectors[0].tolist()), (None, vectors[1].tolist())]
    table = spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id long, vector array<long>")
    known = np.concatenate([vectors, vectors[:2]])
    fitted = known if weigh_copies else np.unique(known, axis=0)
    count, sums = len(fitted), fitted.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    found = whitening.whiten(table, 3, weigh_copies).collect()
    assert len(found) == len(known)
    for r in found:
        vector = vectors[r.vec_id if r.vec_id is not None else 1]
        expected = (vector - sums / count) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
        assert np.allclose(np.abs(r.whitened), np.abs(expected), atol=1e-8)
        assert np.allclose(r.explained, values[::-1][:3] / values.sum())
        assert r.n == count and r.deviation == sum(int(x) ** 2 for x in vector * count - sums)
        assert r.identity_error < 1e-9


def test_whitening_without_variance_or_rows(spark):
    table = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, vector array<long>")
    assert [(r.n, r.whitened, r.explained) for r in whitening.whiten(table).collect()] == [(2, [], [])] * 2
    assert whitening.whiten(table.limit(0)).count() == 0


def test_deviation_beyond_64_bits_is_exact(spark):
    table = spark.createDataFrame([(1, [0, 0]), (2, [1 << 40, 8]), (3, [5, 1 << 33])], "vec_id long, vector array<long>")
    expected = {1: (1 << 40) + 5, 2: 5 - (2 << 40), 3: (1 << 40) - 10}
    for r in whitening.whiten(table).collect():
        other = {1: (1 << 33) + 8, 2: (1 << 33) - 16, 3: 8 - (2 << 33)}[r.vec_id]
        assert r.deviation == expected[r.vec_id] ** 2 + other ** 2


def strongest(rows, longest, least, top):
    """The same by counting every phrase in plain Python."""
    counts, words = {}, Counter()
    for _, text, lang, *_ in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            run = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(run)
            own.update(tuple(run[i:i + k]) for k in range(1, longest + 1) for i in range(len(run) - k + 1))
    found = []
    for lang, own in counts.items():
        often, kept = {p: a for p, a in own.items() if a >= least and len(p) > 1}, []
        for p, a in often.items():
            around = [b for q, b in often.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 80 * a for b in around):
                score, _, l, r = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]])
                                     for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, n + 1, p.decode(), -a, l, r, words[lang], -score)
                  for n, (score, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(found)


def test_phrases_equal_brute_force(spark):
    rng = random.Random(6)
    words = ["New", "York", "city", "é", "É", "the", "of", "a b", "x"]
    texts = [" ".join(rng.choice(["new york city", "the of", *words]) + rng.choice(["", "", "", ",", ".\n", "\t"])
                      for _ in range(rng.randint(0, 60))) for _ in range(150)]
    texts += [None, "", " .,. ", "same same same same same same", "the of " * 3000]
    rows = [(n, text, ["en", "de", None][n % 3], "clash", "clash") for n, text in enumerate(texts)]
    rows += rows[:5]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for longest, least, top in ((4, 30, 2000), (3, 5, 12)):
        found = phrases.collocations(table, longest, least, top).collect()
        assert sorted(map(tuple, found)) == strongest(rows, longest, least, top)
    assert phrases.collocations(table.limit(0)).count() == 0

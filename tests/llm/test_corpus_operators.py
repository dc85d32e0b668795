"""The corpus operators against brute force on small made-up texts, odd rows included."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfline.llm import (arrow_files, exact_duplicates, languages, licenses, mixing, near_duplicates, neighbours,
                           packing, quality, sharding)
from shelfline.llm.tokens import Encoder, tokenizer_file
from shelfline.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, _text string"
WORDS = [f"{a}{b}" for a in ("ba", "ko", "li", "mu", "ne", "ro") for b in ("n", "sta", "ti", "r", "vel", "d")]


def made_up_text(rng, size):
    return " ".join(rng.choices(WORDS, k=size))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    base = made_up_text(rng, 120).split()
    texts = [" ".join(base)]
    for edits in (1, 1, 2, 3, 8, 30):
        words = list(base)
        for k in rng.sample(range(120), edits):
            words[k] = "changed" + str(rng.random())
        texts.append(" ".join(words))
    texts += [texts[0].upper(), texts[0], "", None, "   \n\t", "two words", "Two  words", "É é", "é é",
              made_up_text(rng, 6000), "x" * 20_000] + [made_up_text(rng, rng.randint(1, 300)) for _ in range(40)]
    made = [(n * 3, t, "en", f"s{n % 3}" if n % 5 else None, "clash") for n, t in enumerate(texts)]
    return made + [made[3], (None, "no id", None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def local(path):
    return path.removeprefix("file:")


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def test_near_duplicates_equal_brute_force(docs, rows, empty):
    sets = {}
    for doc_id, text, *_ in rows:
        words = lower(text).split()
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}
    component = {d: d for d in sets if d is not None}
    for _ in component:
        for a in component:
            for b in component:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.n_shingles == len(sets[r.doc_id]) or r.doc_id is None
        assert r.component_id == component.get(r.doc_id)
        assert r.kept == (r.doc_id == r.component_id)
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None} | {d for d, c in component.items() if d == c}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_exact_duplicates(docs, rows, empty):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(lower(text), []).append(doc_id)
    found = exact_duplicates.exact_duplicates(docs).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == len(groups)
    keep = {d: max((x for x in ids if x is not None), default=None) for ids in groups.values() for d in ids
            if d is not None}
    assert all(r.keep_id == keep[r.doc_id] for r in found if r.doc_id is not None)
    assert exact_duplicates.drop_exact_duplicates(docs).count() == len(groups)
    assert exact_duplicates.exact_duplicates(empty).count() == 0


def test_stages_return_the_callers_columns_unchanged(docs):
    names = ["_text", "_sha", "_keep", "_times", "_turn", "_id", "_hash", "row", "turn", "hash", "id", "times", "sha",
             "text_sha", "text_hash"]
    named = docs.drop("_text").withColumns({n: F.concat(F.lit(n), F.coalesce("text", F.lit("-"))) for n in names})
    for kept in (exact_duplicates.drop_exact_duplicates(named), mixing.mixed_documents(named)):
        assert kept.columns == named.columns
        found = kept.collect()
        assert found and all(r[n] == n + (r.text if r.text is not None else "-") for r in found for n in names)


def test_shards_are_even_overall_and_by_source(docs, rows, empty):
    found = sharding.interleaved_shards(docs, shards=4).collect()
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(4)}
    assert sum(map(len, slots.values())) == len(rows)
    assert all(own == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source in ("s0", "s1", "s2", None):
        counts = [sum(r.shard == s and r.source == source for r in found) for s in range(4)]
        assert max(counts) - min(counts) <= 2
    assert sharding.interleaved_shards(empty).count() == 0


def test_mixture_meets_targets_and_repeats(docs, rows, empty):
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(rows) and sorted(map(tuple, found), key=str) == sorted(
        map(tuple, mixing.mix_sources(docs).collect()), key=str)
    sizes = {}
    for _, text, _, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = {r.source: r.target for r in found}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(targets[s] <= 2 * sizes[s] for s in sizes)
    for source in sizes:
        own = [r for r in found if r.source == source]
        taken = sum(r.times * r.size for r in own)
        assert abs(taken - targets[source]) <= 2 * max(r.size for r in own)
    assert mixing.mixed_documents(docs).count() == sum(r.times for r in found)
    assert mixing.mix_sources(empty).count() == 0 and mixing.mixed_documents(empty).count() == 0


def test_encoder_gives_the_tokenizers_own_ids(rows):
    texts = [t or "" for _, t, *_ in rows] + ["a  b   c　 d's  'LL \n\n x<|endoftext|> y", "é\u0085 \u0085  z", "  lead "]
    encoder = Encoder(tokenizer_file(), remember=50)
    whole = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    for _ in range(3):
        ids, starts = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == whole


def test_packing_holds_every_piece_once(docs, rows, empty):
    found = sorted(packing.pack_documents(docs, tokenizer_file(), capacity=256).collect(),
                   key=lambda r: (r.sequence_id, r.offset))
    end = {}
    for r in found:
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 256
    room = []  # best-fit decreasing, piece by piece
    for size in sorted((r.length for r in found), reverse=True):
        fits = min((k for k in range(len(room)) if room[k] >= size), key=room.__getitem__, default=len(room))
        room[fits:fits + 1] = [(room[fits] if fits < len(room) else 256) - size]
    assert len(end) <= len(room)
    assert sum(r.piece == 0 for r in found) == len(rows)
    assert packing.pack_documents(empty, tokenizer_file()).count() == 0


def test_plan_is_best_where_first_choices_are_not():
    histogram = {6: 2, 5: 2, 4: 2, 3: 2, 2: 2}
    patterns = packing.plan(histogram, 10)
    assert sum(times for times, _ in patterns) == 4
    assert all(sum(filling) <= 10 for _, filling in patterns)


@pytest.mark.parametrize("copies", [1, 1000])
def test_plan_revises_early_choices(copies):
    histogram = {n: copies for n in (1100, 600, 500, 448, 348)} | {850: 2 * copies, 724: 2 * copies}
    patterns = packing.plan(histogram, 2048)  # 1100+500+448, 850+850+348 and 724+724+600 leave nothing empty
    assert sum(times for times, _ in patterns) == 3 * copies
    assert all(sum(filling) <= 2048 for _, filling in patterns)
    assert {n: sum(times * filling.count(n) for times, filling in patterns) for n in histogram} == histogram


def test_token_files_round_trip(spark, docs, rows, empty):
    folder = scratch_path(spark, "tokens")
    files = arrow_files.write_token_files(docs, folder, tokenizer_file(), length=64)
    found = sorted(arrow_files.read_token_files(files, folder).collect(), key=lambda r: r.start)
    encoder = Encoder(tokenizer_file())
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    start = 0
    for r, (doc_id, text, *_) in zip(found, ordered, strict=True):
        ids = [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc_id, start, len(ids),
                                                                zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    ids = [i for f in files.orderBy("part").collect() for own, mask in arrow_files.Sequences(local(f"{folder}/{f.file}"))
           for i in own[mask].tolist()]
    assert len(ids) == start and ids[-1] == 2
    none = scratch_path(spark, "tokens")
    assert arrow_files.read_token_files(arrow_files.write_token_files(empty, none, tokenizer_file()), none).count() == 0


def test_one_sequence_is_read_without_the_others(tmp_path, spark):
    docs = spark.createDataFrame([(n, f"word{n} " * 40) for n in range(3000)], "doc_id long, text string").coalesce(1)
    [file] = arrow_files.write_token_files(docs.repartition(1), str(tmp_path), tokenizer_file(), length=64).collect()[:1]
    before = pa.total_allocated_bytes()
    sequences = arrow_files.Sequences(str(tmp_path / file.file))
    ids, mask = sequences[300]
    assert len(sequences) > 300 and len(ids) == 64 and mask.all() and not ids.flags.owndata
    assert pa.total_allocated_bytes() - before < 10_000
    with pytest.raises(IndexError):
        sequences[len(sequences)]


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {n: rng.integers(-9, 9, 6).tolist() for n in range(300)}
    vectors |= {n: [5, 5, 5, 5, 5, 5] for n in range(300, 330)}
    odd = [(400, None), (401, [1, None, 2, 3, 4, 5]), (None, [1, 2, 3, 4, 5, 6]), (7, vectors[7])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, vector array<long>")
    found = {}
    for r in neighbours.nearest_by_inner_product(table.filter("vec_id % 20 = 0"), table, k=5).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 330, 20))
    for query, got in found.items():
        scores = sorted((-int(np.dot(vectors[query], v)), n) for n, v in vectors.items() if n != query)[:5]
        assert got == {k + 1: (n, -s) for k, (s, n) in enumerate(scores)}
    assert neighbours.nearest_by_inner_product(table.limit(0), table).count() == 0
    assert neighbours.nearest_by_inner_product(table, table.limit(0)).count() == 0


def test_license_notices_are_found_where_they_stand(spark, empty):
    rng = random.Random(9)
    mit = dict(enumerate(text for _, text in licenses.NOTICES))[3]
    worn = mit.replace("files", "papers").upper()  # 15 of 16 shingles are left
    torn = mit.replace("copy", "version")  # 11 of 16: less than three quarters
    texts = ["Released under the MIT License.", f"{made_up_text(rng, 700)}\n{mit} {made_up_text(rng, 90)}",
             f"{made_up_text(rng, 33)} {worn}", "ALL RIGHTS\nreserved", "released under the license", None, "",
             made_up_text(rng, 4000), torn]
    found = licenses.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    places = {(r.doc_id, r.license): (r.first_word, r.containment) for r in found}
    assert set(places) == {(0, "MIT"), (1, "MIT"), (2, "MIT"), (3, "reserved")}
    assert places[2, "MIT"] == (33, 15 / 16)
    assert places[0, "MIT"] == (0, 1.0) and places[1, "MIT"] == (700, 1.0)
    assert licenses.find_notices(empty).count() == 0


@pytest.mark.parametrize("text, license", [
    ("Licensed under the MIT License", "MIT"),
    ("This file is licensed under the Apache License 2.0", "Apache-2.0"),
    ("Text available under CC BY 4.0.", "CC-BY-4.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ("You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
     "the Free Software Foundation; either version 2.1", "LGPL"),
    ("you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
     "the Free Software Foundation, either version 3", "AGPL"),
    ("distributed under the terms of the GNU GPL v3", "GPL-3.0"),
    ("# SPDX-License-Identifier: MIT", "MIT"),
    ("// SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
    ("The MIT License (MIT)", "MIT"),
    ("This project is MIT licensed.", "MIT"),
    ("Licensed under the EUPL 1.2", "EUPL-1.2"),
    ('THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
     "WARRANTIES OF MERCHANTABILITY", "MIT"),
])
def test_usual_wordings_of_licenses(text, license):
    found = licenses.Scanner(licenses.NOTICES).find(pa.array([f"some words before {text} and behind"]))
    assert [notice.license for _, notice, *_ in found] == [license]


def test_copies_of_a_notice_in_a_row_count_each():
    mit = licenses.NOTICES[3][1]
    size = len(mit.split())
    found = licenses.Scanner(licenses.NOTICES).find(pa.array([f"{mit} {mit} {mit}"]))
    assert [(first, words) for *_, first, words in found] == [(0, size), (size, size), (2 * size, size)]


def test_language_of_held_out_texts(spark, empty):
    rng = random.Random(2)
    stems = {"aa": ["sol", "mar", "luna"], "bb": ["berg", "wald", "stern"]}
    text = lambda lang: " ".join(rng.choice(stems[lang]) + rng.choice(["", "a", "en", "o"]) for _ in range(12))
    known = spark.createDataFrame([(n, text(lang), lang) for n in range(40) for lang in stems], "doc_id long, text string, lang string")
    model = languages.train(known)
    asked = [(1, "luna solis maria", "aa"), (2, "STERNEN bergwald", "bb"), (3, None, "und"), (4, "12 !? ", "und"), (5, "", "und"),
             (6, "½ ² ①", "und")]
    found = languages.identify(spark.createDataFrame(asked, "doc_id long, text string, lang string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {n: lang for n, _, lang in asked}
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in languages.identify(known, languages.train(empty)).collect()} == {"und"}


def test_rare_language_keeps_its_words(spark):
    schema = "doc_id long, text string, lang string"
    common = [(n, " ".join(WORDS), "aa") for n in range(200)]
    known = spark.createDataFrame([*common, (200, "zyx wvu tsq", "bb")], schema)
    model = languages.train(known, most=50, vocabulary=len(WORDS))
    assert model.languages == ["aa", "bb"] and {"zyx", "wvu", "tsq"} <= set(model.words)
    asked = spark.createDataFrame([(1, "wvu zyx", None), (2, " ".join(WORDS[:3]), None)], schema)
    assert {r.doc_id: r.lang_pred for r in languages.identify(asked, model).collect()} == {1: "bb", 2: "aa"}


def test_quality_of_held_out_texts(spark, empty):
    rng = random.Random(3)
    junk = lambda: " ".join(w + "&&&" for w in rng.choices(WORDS, k=50))
    made = [(n, junk() if n % 4 == 0 else made_up_text(rng, 50), int(n % 4 != 0)) for n in range(160)]
    table = spark.createDataFrame(made, "doc_id long, text string, label int")
    model = quality.train(table.filter("doc_id < 80"), table.select("doc_id", "label"))
    asked = table.filter("doc_id >= 80").unionByName(spark.createDataFrame([(999, None, 1)], table.schema))
    found = quality.with_scores(asked, model).collect()
    assert all((r.score >= 0.5) == bool(r.row.label) for r in found)
    named = asked.withColumns({"score": F.col("doc_id"), "_score": F.lit("mine"), "row": F.lit("own")})
    assert sorted(quality.keep_good(named, model).collect()) == sorted(named.filter("label = 1").collect())
    untrained = quality.train(empty, table.select("doc_id", "label"))
    assert {r.score for r in quality.with_scores(table, untrained).collect()} == {0.5}

"""The corpus pipeline from a made-up folder of tables to packed sequences."""

import random

import corpus_pipeline
from shelfline.llm.tokens import Encoder, tokenizer_file

WORDS = [a + b for a in ("ba", "ko", "li", "mu", "ne", "ro") for b in ("n", "sta", "ti", "r", "vel", "d")]


def test_pipeline_keeps_one_of_each_good_text(spark, tmp_path):
    rng = random.Random(8)
    good = [" ".join(rng.choices(WORDS, k=80)) for _ in range(60)]
    junk = [" ".join(w + "&&&" for w in rng.choices(WORDS, k=80)) for _ in range(30)]
    texts = good + junk + [good[0], good[1].upper(), good[2] + " more", None, ""]
    rows = [(n, text, "en", ["a", "b", None][n % 3], "extra") for n, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(n, int(n < 60)) for n in range(0, 90, 2)], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet"))

    kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns = kept.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, kept, str(tmp_path)).write.parquet(str(tmp_path / f"kept-{number}"))
        kept = spark.read.parquet(str(tmp_path / f"kept-{number}"))
        assert kept.columns == columns
    found = {r.doc_id: r.text for r in kept.collect()}
    assert {(found[n] or "").lower() for n in found if n not in (93, 94)} == {
        t.lower() for k, t in enumerate(good) if k != 2} | {found.get(2, found.get(92))}

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} <= set(found)
    encoder = Encoder(tokenizer_file()).tokenizer
    sizes = {}
    for p in pieces:
        assert p.length == len(encoder.encode(found[p.doc_id] or "", add_special_tokens=False).ids) + 1
        sizes.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for own in sizes.values():
        ends = [0, *(a + b for a, b in sorted(own))]
        assert [a for a, _ in sorted(own)] == ends[:-1] and ends[-1] <= 2048

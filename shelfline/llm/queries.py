"""The subpackage's operators applied to a folder of tables: one ``(spark, root)`` function each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..tables import load
from . import (arrow_files, exact_duplicates, languages, licenses, mixing, near_duplicates, neighbours, packing,
               phrases, quality, sharding, token_counts, whitening)
from .tokens import tokenizer_file


def _fold(folds: int) -> Column:
    """A document's fold, which splits training from held-out rows the same way in every run."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _integer_vectors(spark: SparkSession, root: str, entry: str) -> DataFrame:
    """``vec_id, vector`` of all embeddings of finite numbers; ``entry`` makes an integer of each number x."""
    number = "x is not null and not isnan(x) and abs(x) <> double('infinity')"
    return (load(spark, root, "embeddings").filter(f"embedding is not null and forall(embedding, x -> {number})")
            .select("vec_id", F.expr(f"transform(embedding, x -> {entry})").alias("vector")))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches, among all embeddings, of every twentieth one."""
    vectors = _integer_vectors(spark, root, "floor(64 * double(x))")
    return neighbours.nearest_by_inner_product(vectors.filter("vec_id % 20 = 0"), vectors)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every license notice in every document."""
    return licenses.find_notices(load(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score; a third of the labelled ones is held out of training."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    labels = load(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = quality.train(docs.filter(~held_out), labels.filter(~held_out))
    return quality.with_scores(docs, model).select("row.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the component of near duplicates it belongs to."""
    return near_duplicates.near_duplicates(load(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack_documents(load(spark, root, "documents"), tokenizer_file())


def mixture_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in eight shards of equal row counts and equal mixture."""
    return sharding.interleaved_shards(load(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the training mixture takes."""
    return mixing.mix_sources(load(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all token ids to Arrow files and report each document as read back from them."""
    folder = scratch_path(spark, "tokens")
    files = arrow_files.write_token_files(load(spark, root, "documents"), folder, tokenizer_file())
    return arrow_files.read_token_files(files, folder)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's predicted language; a fifth of the documents is held out of training."""
    docs = load(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = languages.train(docs.filter(~held_out))
    return languages.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of those with the same text."""
    return exact_duplicates.exact_duplicates(load(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's length in bytes and in tokens, and whether it exceeds 2048 tokens."""
    return token_counts.count_tokens(load(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """A row for each embedding and each of its up to 32 whitened components."""
    vectors = _integer_vectors(spark, root, "floor(64 * double(x)) + 1000000")
    pairs = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "pair")
    return whitening.whiten(vectors).select("*", pairs).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"),
        "pair.whitened", "pair.explained", "identity_error")


def set_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return phrases.collocations(load(spark, root, "documents"))

"""Exact duplicates: documents whose texts are the same but for the case of A-Z."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed


def normalized(text: str = "text") -> Column:
    """The text with A-Z in lower case and every other character as it is; null becomes empty."""
    text = F.coalesce(F.col(text), F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are grouped by a 128-bit content hash and, within equal hashes, by their bytes, so a hash
    collision cannot merge two texts; copies are counted before they are shuffled.  Of each group
    the largest doc_id stays.  Of rows that repeat both text and doc_id one stays.  A row without
    doc_id stays only if no row of its group has one.
    """
    texts = docs.select("doc_id", normalized().alias("norm")).select(
        "doc_id", "norm", F.unhex(F.md5("norm")).alias("content"), F.unhex(F.sha2("norm", 256)).alias("sha"))
    exact = (texts.groupBy("content", "norm", "sha").agg(F.max("doc_id").alias("keep_id"),
                                                         F.count("*").alias("group_size"))
             .select("sha", "keep_id", "group_size"))
    rows = texts.groupBy("sha", "doc_id").agg(F.count("*").alias("rows"))
    first = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("row") == 1)
    return (rows.join(exact, "sha").withColumn("row", F.explode(F.expr("sequence(1, rows)")))
            .select("doc_id", "keep_id", "group_size", first.alias("kept"), F.lower(F.hex("sha")).alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that stay."""
    stay = checkpointed(exact_duplicates(docs).filter("kept").select(F.unhex("text_sha256").alias("sha"), "doc_id"))
    rows = docs.select(F.struct("*").alias("row"), F.unhex(F.sha2(normalized(), 256)).alias("text_sha"))
    return (rows.join(stay, (F.col("text_sha") == F.col("sha")) & F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
            .dropDuplicates(["text_sha"]).select("row.*"))

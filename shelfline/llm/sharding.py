"""Shards that all carry the corpus's mixture of sources: proportional stratified interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from .ranking import draw, running


def interleaved_shards(docs: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """Per row of ``docs``: ``doc_id, source, size, text_crc32, shard, slot``.

    Rows are shuffled within their source by a seeded draw and ranked; sorted by rank divided by the
    source's row count, the sources interleave in proportion, and equal cuts of that order give
    shards whose row counts, overall and by source, differ by about one.  slot counts from 0 in each
    shard.  size is the text's UTF-8 bytes plus one.  A null text counts as empty, a null source is
    a source of its own; rows equal in every value are interchangeable; no rows give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = checkpointed(docs.select(
        "doc_id", "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("stratum"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
        .withColumn("draw", draw(seed, "doc_id", "text_crc32", "size")))
    ties = ["doc_id", "text_crc32", "size"]
    totals = rows.groupBy("stratum").agg(F.count("*").alias("rows"))
    ranked = checkpointed(running(rows, ["stratum"], "draw", ties).join(totals, "stratum")
                          .withColumn("fraction", (F.col("position") + 0.5) / F.col("rows")).drop("position"))
    total = ranked.count()
    return (running(ranked, [], "fraction", ["stratum", *ties])
            .withColumn("shard", F.expr(f"cast(position * {shards} div {max(total, 1)} as int)"))
            .withColumn("slot", F.expr(f"position - (cast(shard as long) * {total} + {shards - 1}) div {shards}"))
            .select("doc_id", "source", "size", "text_crc32", "shard", "slot"))

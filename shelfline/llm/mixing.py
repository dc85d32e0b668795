"""A training mixture with target shares by source, by weighted fair queueing.

Every source queues its shuffled documents, over and over for as many passes as are allowed.  A
document's virtual finish time is the number of words its source has sent up to and including it,
divided by the source's target; the queue is served in order of finish time until the budget, the
sum of the targets, is spent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .ranking import draw, running

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, passes: int) -> DataFrame:
    """Words to take of each source.  sizes: ``source, source_size``, one row each.

    Sources in ascending order, null last, get the weights in turn.  Together they get ``share``
    times all words, in proportion to weight, but none more than ``passes`` times its size: what
    exceeds that is shared anew by weight among the others.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                       (place % len(weights) + 1).cast("int")))
    weighted = (weighted.withColumn("most", F.col("source_size") * passes)
                .withColumn("ratio", F.col("most") / F.col("weight")))
    filled = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything) * share
            - F.coalesce(F.sum("most").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    level = left / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    capped = weighted.withColumn("level", level)
    final = F.min(F.when(F.col("ratio") >= F.col("level"), F.struct("ratio", "level"))).over(everything)["level"]
    return capped.select("source", "source_size", F.least(F.col("most").cast("double"),
                         F.coalesce(final * F.col("weight"), F.col("most").cast("double"))).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, passes: int = 2,
                seed: int = 29) -> DataFrame:
    """Per row of ``docs``: ``doc_id, text_hash, source, size, source_size, target, times``.

    size is the text's number of words (0 for a null text), times how often the mixture takes the
    document, 0 to ``passes``.  A source's taken words miss its target by less than two of its
    documents.  A null source is a source of its own.  The same rows give the same mixture.
    """
    rows = checkpointed(docs.select(
        "doc_id", "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("queue"),
        F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("draw", draw(seed, "doc_id", "text_hash")))
    sizes = rows.groupBy("queue", "source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, passes)
    targets = checkpointed(targets.join(sizes.select("queue", F.col("source").alias("_s")),
                                        F.col("source").eqNullSafe(F.col("_s"))).drop("_s"))
    ties = ["doc_id", "text_hash", "size"]
    queued = checkpointed(
        running(rows, ["queue"], "draw", ties, "size").join(targets.drop("source"), "queue")
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
        .withColumn("finish", F.when(F.col("target") > 0, (F.col("turn") * F.col("source_size") + F.col("before")
                                                            + F.col("size")) / F.col("target"))
                    .otherwise(F.lit(0.0)))
        .withColumn("when", F.col("finish") / (F.col("finish") + 1)).drop("before", "position"))
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    served = running(queued, [], "when", ["queue", "turn", *ties], "size")
    taken = F.col("before") + F.col("size") <= F.lit(budget)
    return (served.groupBy("doc_id", "text_hash", "source", "queue", "size", "source_size", "target", "turn")
            .agg(F.count("*").alias("rows"), F.count_if(taken).alias("taken"))
            .groupBy("doc_id", "text_hash", "source", "size", "source_size", "target")
            .agg(F.max("rows").alias("rows"), F.sum("taken").alias("taken"))
            .withColumn("row", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)))
            .withColumn("times", F.expr(f"cast(greatest(0, least({passes}, taken - row * {passes})) as int)"))
            .drop("rows", "taken", "row"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: rows of ``docs``, all columns, each as often as the mixture takes it."""
    times = (mix_sources(docs, **options).groupBy("doc_id", "text_hash").agg(F.sum("times").alias("times"))
             .filter("times > 0"))
    one_each = (docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("hash"), F.col("doc_id").alias("id"))
                .dropDuplicates(["hash", "id"]))
    return (one_each.join(times, (F.col("hash") == F.col("text_hash")) & F.col("id").eqNullSafe(F.col("doc_id")))
            .withColumn("turn", F.explode(F.expr("sequence(1, times)"))).select("row.*"))

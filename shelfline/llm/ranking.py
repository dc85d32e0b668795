"""Ranks and running totals over whole tables without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 50_000


def draw(seed: int, *columns: str | Column) -> Column:
    """A number in [0, 1) that depends on the seed and the row's values only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def running(rows: DataFrame, group: list[str], by: str, ties: list[str], size: str | None = None,
            block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``position`` (0-based rank in the group) and, given ``size``, ``before`` (sizes of earlier rows).

    Rows are ordered by ``by``, a number in [0, 1), then by ``ties``.  The range is cut into blocks
    of about ``block_rows`` rows; the blocks' totals are accumulated first, which is one small row
    per block, and each block is then ranked on its own.  A group of any size is thus spread over
    as many tasks as it has blocks.  ``rows`` is read several times, so it should be checkpointed.
    """
    blocks = rows.count() // block_rows + 1
    amount = F.col(size) if size else F.lit(0)
    rows = rows.withColumn("_block", F.floor(F.col(by) * blocks))
    keys = [*group, "_block"]
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*keys).agg(F.count("*").alias("_rows"), F.sum(amount).alias("_sizes"))
              .select(*keys, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows"),
                      F.coalesce(F.sum("_sizes").over(earlier), F.lit(0)).alias("_sizes")))
    order = Window.partitionBy(*keys).orderBy(by, *ties)
    own = F.coalesce(F.sum(amount).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = rows.join(starts, keys).withColumn("position", F.row_number().over(order) - 1 + F.col("_rows"))
    if size:
        ranked = ranked.withColumn("before", own + F.col("_sizes"))
    return ranked.drop("_block", "_rows", "_sizes")

"""Exact top-k search by inner product: a Voronoi join of queries with all vectors.

The largest inner product is the smallest distance once every vector gets one more component that
brings all of them to the same length, while the queries' is zero.  In that space:

1. Pivots, a bounded sample of the vectors, divide queries and vectors into cells by nearest pivot.
2. Each cell is summed up by its radius and its vectors' k smallest distances to the pivot.  By the
   triangle inequality these bound how far the k-th neighbour of any query of a cell can be.
3. A vector is sent only to those blocks of queries whose bound it can meet.
4. Blocks of queries meet chunks of vectors, both of bounded size, in one task each; the chunks' best
   are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed

PIVOTS = 64
QUERY_ROWS = 4096
CHUNK_ROWS = 16_384


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.repeat(np.arange(len(column)), sizes),
        np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return out


def _cells(pivots: np.ndarray, longest: int, width: int):
    """Nearest pivot of each vector, and its distance to it, as a vector and as a query."""
    lift = lambda v: np.sqrt(np.maximum(longest - (v.astype(float) ** 2).sum(axis=1), 0))
    centres = np.column_stack([pivots, lift(pivots)])

    def assign(batches):
        for batch in batches:
            vectors = _matrix(batch.column("vector"), width)
            last = np.where(batch.column("is_query").to_numpy(zero_copy_only=False), 0.0, lift(vectors))
            points = np.column_stack([vectors, last])
            far = np.maximum((points ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * points @ centres.T, 0)
            cell = far.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell), pa.array(np.sqrt(far[np.arange(len(cell)), cell]))],
                [*batch.schema.names, "cell", "distance"])
    return centres, assign


def _bounds(centres: np.ndarray, radii: dict[int, float], nearest: dict[int, list[float]],
            k: int) -> list[tuple[int, int, float, float]]:
    """Per cell of queries and cell of vectors: the least and greatest distance to the pivot that matter."""
    if not nearest:
        return []
    between = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(axis=2))
    rows = []
    for cell, radius in radii.items():
        reach = np.sort(np.concatenate([radius + between[cell, other] + np.array(near)
                                        for other, near in nearest.items()]))
        limit = reach[k - 1] if len(reach) >= k else np.inf
        slack = 1e-6 * (1 + radius + between.max())
        rows += [(int(cell), int(other), float(between[cell, other] - radius - limit - slack),
                  float(between[cell, other] + radius + limit + slack)) for other in nearest]
    return rows


def _best(width: int, k: int):
    def solve(queries: pa.Table, chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("vec_id")
        ids, own = chunk.column("vec_id").to_numpy(), queries.column("query_id").to_numpy()
        left, right = _matrix(queries.column("query"), width), _matrix(chunk.column("vector"), width)
        exact = np.abs(left).max(initial=0).astype(float) * np.abs(right).max(initial=0) * width < 2.0 ** 52
        if exact:  # sums below 2^52 are exact as floating-point numbers, and much faster
            left, right = left.astype(float), right.astype(float)
        rows = []
        for a in range(0, len(own) if len(ids) else 0, 256):
            score = (left[a:a + 256] @ right.T).astype(np.int64)
            other = ids[None] != own[a:a + 256, None]
            for row, (scores, allowed) in enumerate(zip(score, other)):
                held = np.flatnonzero(allowed)
                if len(held) > k:
                    worst = np.partition(scores[held], len(held) - k)[len(held) - k]
                    held = held[scores[held] >= worst]
                best = held[np.argsort(-scores[held], kind="stable")[:k]]
                rows.append((np.full(len(best), own[a + row]), ids[best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))
    return solve


def nearest_by_inner_product(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """Each query's k vectors of highest inner product: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``vector``, an array of integers.  A query is not its own
    neighbour: vectors with its vec_id are left out.  Ties go to the smaller vec_id; with fewer than k
    others all are returned.  Rows without vec_id or vector, or with a null component, take no part;
    shorter vectors count as filled up with zeros.  Of rows that repeat a vec_id one counts.
    Without queries or without vectors there are no rows.
    """
    usable = "vec_id is not null and vector is not null and not exists(vector, x -> x is null)"
    queries, vectors = (t.filter(usable).select("vec_id", "vector").dropDuplicates(["vec_id"]) for t in (queries, vectors))
    both = checkpointed(queries.withColumn("is_query", F.lit(True)).unionByName(
        vectors.withColumn("is_query", F.lit(False))))
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda a, x: a + x * x)
    stats = both.agg(F.max(F.size("vector")).alias("width"), F.max(square).alias("longest"),
                     F.count_if("is_query").alias("queries"), F.count_if(~F.col("is_query")).alias("vectors")).first()
    width = max(stats.width or 0, 1)
    sample = (both.filter("not is_query").orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS)
              .select("vector").toArrow())
    pivots = _matrix(sample.column("vector"), width) if len(sample) else np.zeros((1, width), np.int64)
    centres, assign = _cells(pivots, stats.longest or 0, width)
    placed = checkpointed(both.mapInArrow(
        assign, "vec_id long, vector array<long>, is_query boolean, cell long, distance double"))

    asked, held = placed.filter("is_query"), placed.filter("not is_query")
    radii = {r.cell: r.radius for r in asked.groupBy("cell").agg(F.max("distance").alias("radius")).collect()}
    order = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest: dict[int, list[float]] = {}
    # A query may meet its own vector, so one more than k distances are needed.
    for r in held.select("cell", "distance").withColumn("n", order).filter(F.col("n") <= k + 1).collect():
        nearest.setdefault(r.cell, []).append(r.distance)
    bounds = queries.sparkSession.createDataFrame(
        _bounds(centres, radii, nearest, k + 1), "query_cell long, cell long, low double, high double")

    blocks, chunks = stats.queries // QUERY_ROWS + 1, stats.vectors // CHUNK_ROWS + 1
    # Blocks follow the cells: a cell with many queries is divided, small ones share a block.
    shares = asked.groupBy("cell").count().withColumn(
        "before", F.sum("count").over(Window.orderBy("cell")) - F.col("count"))
    asked = (asked.join(F.broadcast(shares), "cell").withColumn("block", F.floor(
        (F.col("before") + F.pmod(F.xxhash64("vec_id"), F.col("count"))) * blocks / F.lit(max(stats.queries, 1)))))
    asked = checkpointed(asked.select("block", "cell", "vec_id", "vector"))
    reach = (asked.select("block", F.col("cell").alias("query_cell")).distinct().join(bounds, "query_cell")
             .groupBy("block", "cell").agg(F.min("low").alias("low"), F.max("high").alias("high")))
    sent = (held.join(reach, "cell").filter("distance between low and high")
            .select("block", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).alias("chunk"), "vec_id", "vector"))
    spread = asked.select("block", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)).cast("array<long>")).alias("chunk"),
                          F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    found = (spread.groupBy("block", "chunk")
             .cogroup(sent.groupBy("block", "chunk"))
             .applyInArrow(_best(width, k), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

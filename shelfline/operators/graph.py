"""Graph jobs: breadth-first reachability over page links and connected components.

Both are iterated joins driven by a short driver loop (one round per hop or per label update);
the data never leaves the cluster.  Each round's state is checkpointed into the shared working
folder, which cuts the lineage so a lost executor recomputes one round, not the whole walk.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed as _cut

MOST_TABLES = 32
FILE_LINKS = 50_000


def reachable(edges: DataFrame, seeds: DataFrame, expandable: DataFrame) -> DataFrame:
    """Minimal hop counts from seeds over edges, per run.

    edges: ``import_id, src, dst``; seeds: ``import_id, node, hops``; expandable: ``import_id,
    node`` — only these nodes add their out-edges.  Seeds already count as visited; a node is
    reported once, at its smallest hop count; cycles end the walk.  A hop writes only the nodes it
    found; the tables of earlier hops are put together only once there are MOST_TABLES of them.
    """
    edges = _cut(edges.select("import_id", "src", "dst").distinct()
                 .repartition("import_id", "src"))
    expandable = expandable.select("import_id", "node").distinct()
    frontier = _cut(seeds.select("import_id", "node", "hops"))
    visited = [frontier]
    while True:
        step = (frontier.join(expandable, ["import_id", "node"], "left_semi")
                .join(edges, (frontier.import_id == edges.import_id) & (frontier.node == edges.src))
                .select(frontier.import_id, F.col("dst").alias("node"), (F.col("hops") + 1).alias("hops"))
                .groupBy("import_id", "node").agg(F.min("hops").alias("hops"))
                .join(reduce(DataFrame.unionByName, visited), ["import_id", "node"], "left_anti"))
        frontier = _cut(step)
        if frontier.isEmpty():
            return reduce(DataFrame.unionByName, visited)
        visited.append(frontier)
        if len(visited) == MOST_TABLES:
            visited = [_cut(reduce(DataFrame.unionByName, visited))]


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph: ``node -> component``, the smallest node it is linked to.

    edges: ``a, b`` of any orderable type; nodes without edges are not returned.  Each round links
    the larger neighbours of every node to its smallest neighbour, then the smaller ones, which
    roughly halves the length of every path; it ends when all nodes hang directly on their
    component's smallest.  A node with very many links costs one row per link and round, and its
    minimum is pre-aggregated, so no task has to hold them together.  The rounds' tables are written in
    as many files as their size needs, not one for each shuffle partition.
    """
    links = _cut(edges.filter("a <> b")
                 .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct())
    files = max(edges.sparkSession.sparkContext.defaultParallelism, links.count() // FILE_LINKS)
    state = None
    while True:
        both = links.unionByName(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        lowest = both.groupBy("node").agg(F.min("parent").alias("low"))
        larger = (both.filter("parent > node").join(lowest, "node")
                  .select(F.col("parent").alias("node"), F.least("low", "node").alias("parent")))
        larger = _cut(larger.distinct().coalesce(files))
        lowest = larger.groupBy("node").agg(F.min("parent").alias("low"))
        smaller = larger.join(lowest, "node").select(F.col("parent").alias("node"), F.col("low").alias("parent"))
        links = _cut(smaller.filter("node <> parent")
                     .unionByName(lowest.select("node", F.col("low").alias("parent"))).distinct().coalesce(files))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select("parent").distinct().select(F.col("parent").alias("node"), F.col("parent").alias("component"))
    return links.select("node", F.col("parent").alias("component")).unionByName(roots)

"""Near-duplicate documents: one-permutation MinHash, banded buckets, star-shaped candidates.

Texts are compared as sets of five-word shingles; two documents are linked when their sets have a
Jaccard similarity of at least 0.75, and linked documents form components.

1. Every text gets a signature by one-permutation hashing: the hash range is cut into bins, each
   bin keeps its smallest shingle, and empty bins borrow from a full one along a fixed random probe
   order (optimal densification), so short texts are as comparable as long ones.  Four bins make
   a band.  Two texts at the threshold share none of the 40 bands with a chance of about 3 in 10
   million.
2. Documents with equal shingle sets form one class, and only one of a class goes on.  A group of
   exact copies thus costs one row, whatever its size.
3. A bucket's candidates form a star: its most central document - the one with the smallest share
   of shingles found nowhere else - against each other one.  A bucket gives at most as many pairs
   as it has members.  Every candidate is checked on the full shingle sets.
4. Stars alone could miss a link between two outer documents.  So the pairs left over in a bucket -
   not compared, not yet in one component, and not ruled out by their counts of unshared
   shingles - are compared inside a join that returns the links only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import checkpointed
from .words import mix, shingle_sets, slices

BANDS = 40
ROWS = 4
SIMILARITY = 0.75


class Signer:
    """One-permutation MinHash signatures of sorted shingle sets, reduced to one key per band."""

    def __init__(self, bands: int = BANDS, rows: int = ROWS, seed: int = 7):
        self.bands, self.rows = bands, rows
        bins = bands * rows
        self.probe = np.argsort(np.random.default_rng(seed).random((bins, bins)), axis=1)
        self.salt = mix(np.arange(1, bands + 1, dtype=np.uint64))

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        bins = self.bands * self.rows
        place = ((shingles >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        full = place[first]
        lowest = np.zeros(bins, np.uint64)
        lowest[full] = shingles[first]
        if len(full) < bins:
            empty = np.ones(bins, bool)
            empty[full] = False
            empty = np.flatnonzero(empty)
            lowest[empty] = shingles[first[np.argmin(self.probe[empty][:, full], axis=1)]]
        keys = self.salt.copy()
        for row in lowest.reshape(self.bands, self.rows).T:
            keys = mix(keys ^ row)
        return keys


def _signatures(batches):
    signer = Signer()
    for batch in slices(batches):
        sizes, sets, keys = [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            sets.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            keys.append(signer.band_keys(shingles) if len(shingles) else np.zeros(0, np.uint64))
        ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys).view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), bands],
            ["doc_id", "n_shingles", "shingle_set", "bands"])


def _full_sets(batches):
    for batch in slices(batches):
        sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"))]
        ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets)))],
            ["doc_id", "shingles"])


def _similar(a: str, b: str, threshold: float):
    """Whether two columns of distinct shingles reach the similarity (100 * shared >= 75 * union)."""
    shared = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - shared
    return shared * 100 >= union * round(threshold * 100)


def _possible(threshold: float):
    """Whether documents ``a`` and ``b`` can reach the similarity, given what each shares with any other.

    They have in common at most the smaller count of shared shingles, and their union holds the
    unshared ones of both besides the larger count of shared ones.
    """
    return F.expr(f"""100 * least(a.shared, b.shared) >= {round(threshold * 100)} *
                      (a.alone + b.alone + greatest(a.shared, b.shared))""")


def near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    component_id is the smallest doc_id that can be reached over links, the document's own
    included; kept marks the document that carries it.  Texts that are null or have no word have
    no shingles and are linked with nothing; those of one to four words count as one shingle.  Rows
    that repeat a doc_id share its fate.  A row without doc_id belongs to its component but never
    represents it; if it has no linked row with an id, its component_id is null and it is kept.
    """
    signed = checkpointed(docs.select("doc_id", "text").mapInArrow(
        _signatures, "doc_id long, n_shingles long, shingle_set binary, bands array<long>"))
    classes = (signed.filter("n_shingles > 0 and doc_id is not null")
               .groupBy("shingle_set").agg(F.min("doc_id").alias("doc_id")))
    one_each = signed.join(classes, ["shingle_set", "doc_id"], "left_semi").dropDuplicates(["doc_id"])
    rows = one_each.select("doc_id", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    buckets = checkpointed(rows.join(shared, "bucket"))

    wanted = buckets.select("doc_id").distinct()
    sets = checkpointed(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
                        .dropDuplicates(["doc_id"]).mapInArrow(_full_sets, "doc_id long, shingles array<long>"))
    alone = (sets.select("doc_id", F.explode("shingles").alias("shingle"))
             .groupBy("shingle").agg(F.count("*").alias("times"), F.min("doc_id").alias("doc_id"))
             .filter("times = 1").groupBy("doc_id").agg(F.count("*").alias("alone")))
    counts = (sets.select("doc_id", F.size("shingles").alias("n")).join(alone, "doc_id", "left")
              .select("doc_id", F.coalesce("alone", F.lit(0)).alias("alone"), "n")
              .withColumn("shared", F.col("n") - F.col("alone"))
              .filter(F.col("shared") * 100 >= F.col("n") * round(threshold * 100)))
    members = checkpointed(buckets.select("bucket", "doc_id").join(counts, "doc_id"))

    centre = members.groupBy("bucket").agg(F.min(F.struct((F.col("alone") / F.col("n")).alias("share"), "doc_id",
                                                          "alone", "shared")).alias("c"))
    stars = (members.alias("a").join(centre.select("bucket", "c.*").alias("b"), "bucket")
             .filter(F.col("a.doc_id") != F.col("b.doc_id")).filter(_possible(threshold))
             .select(F.col("b.doc_id").alias("a"), F.col("a.doc_id").alias("b")).distinct())
    links = checkpointed(
        stars.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_set")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_set")), "b")
        .filter(_similar("a_set", "b_set", threshold)).select("a", "b"))
    links = links.unionByName(_left_over(members, sets, connected_components(links), threshold))

    components = connected_components(links).withColumnRenamed("node", "doc_id")
    named = (classes.join(components, "doc_id", "left")
             .select("shingle_set", F.coalesce("component", "doc_id").alias("component_id")))
    return (signed.select("doc_id", "n_shingles", "shingle_set").join(named, "shingle_set", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _left_over(members: DataFrame, sets: DataFrame, components: DataFrame, threshold: float) -> DataFrame:
    """Links between documents that share a bucket but have not been brought together by the stars."""
    placed = (members.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low < high").select("bucket"))
    placed = checkpointed(placed.join(mixed, "bucket", "left_semi"))
    apart = (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.component") != F.col("b.component"))
    open_rows = placed.alias("a").join(placed.alias("b"), apart & _possible(threshold), "left_semi")
    full = checkpointed(open_rows.join(sets, "doc_id"))
    return (full.alias("a").join(full.alias("b"), apart & (F.col("a.doc_id") < F.col("b.doc_id"))
                                 & _possible(threshold) & _similar("a.shingles", "b.shingles", threshold))
            .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct())


def keep_one_of_each(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs``, all columns, without those whose near duplicate with a smaller doc_id stays."""
    dropped = near_duplicates(docs, threshold).filter("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")

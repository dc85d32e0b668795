"""Whitening of integer vectors: uncorrelated components of unit variance, strongest first.

Equal vectors are grouped first, so that each distinct one is multiplied and projected once; how many
copies it has is its weight in the covariance.  The sums are exact; the covariance is added up block by
block from centred vectors, and only that matrix, whose size depends on the dimensions alone, reaches
the driver.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed

BLOCK_ROWS = 20_000


class Whitener(NamedTuple):
    """``sums / count`` is the mean; each row of ``components`` is a unit eigenvector, by falling eigenvalue."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray


def _matrix(lists: pa.Array, kind: type = np.int64) -> np.ndarray:
    return lists.flatten().to_numpy().astype(kind).reshape(len(lists), -1)


def _blocks(batches):
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            yield batch.slice(start, BLOCK_ROWS)


def _centred(vectors: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Distance from the mean; the difference is taken in integers, so nothing cancels out."""
    return (vectors * count - sums) / count


def _covariance(distinct: DataFrame, column: str, size: int, count: int, centre) -> np.ndarray:
    """The weighted covariance of ``column``, divisor ``count``; ``centre`` makes a batch's centred matrix."""
    def products(batches):
        total = np.zeros((size, size))
        for block in _blocks(batches):
            rows = centre(block.column(column))
            total += (rows * block.column("weight").to_numpy()[:, None]).T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total))], ["line", "part"])

    cells = (distinct.select(column, "weight").mapInArrow(products, "line int, part array<double>")
             .select("line", F.posexplode("part").alias("cell", "part"))
             .groupBy("line", "cell").agg(F.sum("part").alias("total")).toArrow())
    covariance = np.zeros((size, size))
    covariance[cells["line"].to_numpy(), cells["cell"].to_numpy()] = cells["total"].to_numpy()
    return covariance / count


def distinct_vectors(vectors: DataFrame, weigh_copies: bool = True) -> DataFrame:
    """``vector, weight``: each distinct vector, weighing as much as it has copies, or one.

    Only vectors without null, and of the length that most of them have (of several such lengths, the largest).
    """
    known = vectors.filter("forall(vector, x -> x is not null) and size(vector) > 0")
    distinct = checkpointed(known.groupBy("vector").agg(F.count("*").alias("copies")))
    usual = (distinct.groupBy(F.size("vector").alias("size")).agg(F.sum("copies").alias("copies"))
             .orderBy(F.desc("copies"), F.desc("size")).first())
    return (distinct.filter(F.size("vector") == (usual["size"] if usual else 0))
            .select("vector", (F.col("copies") if weigh_copies else F.lit(1).cast("long")).alias("weight")))


def fit(distinct: DataFrame, most: int = 32) -> Whitener | None:
    """Learn up to ``most`` components from ``vector, weight``; None without any vector.

    Directions in which the vectors don't vary are no components.  Of an eigenvector's two signs, the one that
    makes its largest entry positive is taken.
    """
    sums = (distinct.select("weight", F.posexplode("vector").alias("dimension", "x"))
            .groupBy("dimension").agg(F.sum(F.col("x") * F.col("weight")).alias("sum"), F.sum("weight").alias("count"))
            .orderBy("dimension").toArrow())
    if not len(sums):
        return None
    count, totals = sums["count"][0].as_py(), sums["sum"].to_numpy()
    covariance = _covariance(distinct, "vector", len(totals), count,
                             lambda rows: _centred(_matrix(rows), count, totals))
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions.T[::-1]
    used = (values > values.sum() * len(values) * np.finfo(float).eps)[:most]
    values, directions = values[:most][used], directions[:most][used]
    largest = np.take_along_axis(directions, np.abs(directions).argmax(axis=1, keepdims=True), axis=1)
    return Whitener(count, totals, directions * np.sign(largest), values, values / max(np.trace(covariance), 1e-300))


def whitened_vectors(distinct: DataFrame, model: Whitener) -> DataFrame:
    """``vector, weight, deviation, whitened``, one row per distinct vector.

    deviation is the exact sum over dimensions of ``(count * x - sum) ** 2``.
    """
    def project(batches):
        for block in _blocks(batches):
            away = _matrix(block.column("vector")) * model.count - model.sums
            high, low = away >> 26, away & (1 << 26) - 1  # squares of halves fit in 64 bits, those of wholes may not
            squares, crossed, rest = ((a * b).sum(axis=1).astype(object) for a, b in ((high, high), (high, low), (low, low)))
            exact = squares * (1 << 52) + crossed * (1 << 27) + rest
            found = away / model.count @ model.components.T / np.sqrt(model.eigenvalues)
            yield pa.RecordBatch.from_arrays(
                [block.column("vector"), block.column("weight"), pa.array(exact.tolist(), pa.decimal128(38, 0)),
                 pa.array(list(found), pa.list_(pa.float64()))], ["vector", "weight", "deviation", "whitened"])

    return distinct.mapInArrow(
        project, "vector array<long>, weight long, deviation decimal(38,0), whitened array<double>")


def whiten(vectors: DataFrame, most: int = 32, weigh_copies: bool = True) -> DataFrame:
    """Per row of ``vectors`` (``vec_id, vector``): ``vec_id, n, deviation, whitened, explained, identity_error``.

    vector: an array of integers.  whitened and explained have an entry per component, up to ``most``; explained
    is the component's share of the whole variance.  identity_error, measured on the whitened vectors, is how far
    their covariance is from the identity.  n counts the vectors that mean and covariance rest on: all of them, or
    each distinct one once if ``weigh_copies`` is off.

    Repeated rows stay.  Vectors that are null or empty, hold null, or have another length than most give no row;
    neither does an empty table.  Where all vectors are equal there is no component, and both arrays are empty.
    """
    rows = vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector"))
    distinct = distinct_vectors(rows, weigh_copies)
    model = fit(distinct, most)
    if model is None:
        model = Whitener(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    known = checkpointed(whitened_vectors(distinct, model))
    return rows.join(known, "vector").select(
        "vec_id", F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, model.explained.tolist())).cast("array<double>").alias("explained"),
        F.lit(identity_error(known, model)).alias("identity_error"))


def identity_error(known: DataFrame, model: Whitener) -> float:
    """The largest entry by which the covariance of ``whitened`` is off the identity matrix."""
    size = len(model.eigenvalues)
    if not size:
        return 0.0
    mean = (known.select("weight", F.posexplode("whitened").alias("component", "x")).groupBy("component")
            .agg((F.sum(F.col("x") * F.col("weight")) / model.count).alias("mean")).orderBy("component").toArrow())
    mean = mean["mean"].to_numpy()
    covariance = _covariance(known, "whitened", size, model.count, lambda rows: _matrix(rows, float) - mean)
    return float(np.abs(covariance - np.eye(size)).max())

"""Run layers on shared storage: raw, normalized, quarantine and manifest tables.

Every layer is a Parquet table partitioned by ``run_date``, ``import_id`` and ``attempt``.  An import
adds files under its own attempt and never removes any.  Manifests are written last: what an
interrupted import left behind has no manifest, so ``read_layer`` passes it over and the run can be
imported again, while a run that has a manifest is refused.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import utc_date
from ..session import path_exists, scratch_path

LAYERS = ("raw", "normalized", "payloads", "quarantine", "manifests")
PARTITIONS = "run_date date, import_id string, attempt string"


class Target(NamedTuple):
    """Where one import writes: the folder of the layers and the name of this attempt."""

    root: str
    attempt: str


def new_target(spark: SparkSession, out_root: str | None) -> Target:
    return Target((out_root or scratch_path(spark, "imports")).rstrip("/"), f"a{uuid.uuid4().hex[:12]}")


def layer_path(out_root: str, layer: str) -> str:
    return f"{out_root.rstrip('/')}/{layer}"


def partition_path(target: Target, layer: str, run_date: Column, import_id: Column) -> Column:
    """The folder of one run's partition in a layer, as a column."""
    return F.concat(F.lit(layer_path(target.root, layer) + "/run_date="), run_date.cast("string"),
                    F.lit("/import_id="), import_id, F.lit(f"/attempt={target.attempt}"))


def write_layer(df: DataFrame, target: Target, layer: str, dated_by: str) -> DataFrame:
    """Write rows partitioned by the UTC date of ``dated_by`` and by run; return them as read back.

    Rows are gathered by run before, so that a small run is one file; Spark divides a large run among
    several tasks.
    """
    path = layer_path(target.root, layer)
    dated = df.withColumn("run_date", utc_date(F.col(dated_by))).withColumn("attempt", F.lit(target.attempt))
    (dated.hint("rebalance", "run_date", "import_id")
     .write.mode("append").partitionBy("run_date", "import_id", "attempt").parquet(path))
    return (df.sparkSession.read.schema(dated.schema).parquet(path)
            .filter(F.col("attempt") == target.attempt).select(*df.columns))


def write_split(df: DataFrame, path: str, accepted: Column) -> DataFrame:
    """Write the tables ``table=valid`` and ``table=quarantine`` to a new folder in one pass; return all rows."""
    (df.withColumn("table", F.when(accepted, F.lit("valid")).otherwise(F.lit("quarantine")))
     .write.partitionBy("table").parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to the shared working folder and read it back.

    This cuts the lineage: later stages, and a retry after a lost executor, restart from the
    written table instead of recomputing the parse-and-normalize work.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finished_runs(spark: SparkSession, out_root: str) -> DataFrame:
    """``import_id, attempt`` of every run that has a manifest in the folder's layers."""
    path = layer_path(out_root, "manifests")
    if not path_exists(spark, path):
        return spark.createDataFrame([], "import_id string, attempt string")
    return spark.read.schema(PARTITIONS).parquet(path).select("import_id", "attempt").distinct()


def read_layer(spark: SparkSession, out_root: str, layer: str) -> DataFrame:
    """A layer's rows of all finished imports."""
    return spark.read.parquet(layer_path(out_root, layer)).join(
        finished_runs(spark, out_root), ["import_id", "attempt"], "left_semi")

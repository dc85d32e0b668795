"""The current-price table: one row per (store, source_id), merged from each run's valid records.

A merge is idempotent: merged record positions are kept in a ledger, and a batch is first
anti-joined against it, so replaying a run or re-running a batch changes nothing.  The state is
combined with new records by an aggregate (latest record by (captured_at, file_path,
record_pos), earliest capture, record count), which Spark pre-aggregates map-side; a product with
very many records costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists

CURRENT_COLUMNS = ["store", "source_id", "normalized_name", "price_amount", "quantity_value", "quantity_unit",
                   "captured_at", "first_seen_at", "observations", "import_id"]


def _as_state(valid: DataFrame) -> DataFrame:
    """Valid records as one-observation state rows."""
    return valid.filter(F.col("source_id").isNotNull()).select(
        "store", "source_id",
        F.struct("captured_at", "file_path", "record_pos", "normalized_name", "price_amount", "quantity_value",
                 "quantity_unit", "import_id").alias("latest"),
        F.col("captured_at").alias("first_seen_at"),
        F.lit(1).cast("bigint").alias("observations"))


def combine(state: DataFrame) -> DataFrame:
    """Fold state rows per key: the latest record wins, first_seen_at is the minimum, counts add up."""
    return (state.groupBy("store", "source_id")
            .agg(F.max("latest").alias("latest"), F.min("first_seen_at").alias("first_seen_at"),
                 F.sum("observations").cast("bigint").alias("observations")))


def merge(state: DataFrame | None, ledger: DataFrame | None, valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge valid records into ``(state, ledger)``; returns the new pair.

    ``ledger`` holds ``file_path, record_pos`` of every record merged so far; records already in it,
    and copies within the batch, are ignored.
    """
    fresh = valid.filter(F.col("source_id").isNotNull()).dropDuplicates(["file_path", "record_pos"])
    if ledger is not None:
        fresh = fresh.join(ledger, ["file_path", "record_pos"], "left_anti")
    incoming = _as_state(fresh)
    combined = combine(incoming if state is None else state.unionByName(incoming))
    new_ledger = fresh.select("file_path", "record_pos")
    if ledger is not None:
        new_ledger = ledger.unionByName(new_ledger)
    return combined, new_ledger


def current_view(state: DataFrame) -> DataFrame:
    """The state as the published current-price table."""
    return state.select("store", "source_id", "latest.normalized_name", "latest.price_amount",
                        "latest.quantity_value", "latest.quantity_unit", "latest.captured_at",
                        "first_seen_at", "observations", "latest.import_id")


def merge_into(spark: SparkSession, table_path: str, valid: DataFrame) -> DataFrame:
    """Merge valid records into the stored table at ``table_path`` and return the new table.

    Each merge writes a new numbered version (state and ledger) next to the old ones and then
    reads it back, so a failed merge leaves the previous version intact.
    """
    version = _latest_version(spark, table_path)
    state = ledger = None
    if version is not None:
        state = spark.read.parquet(f"{table_path}/state/version={version}")
        ledger = spark.read.parquet(f"{table_path}/ledger/version={version}")
    new_state, new_ledger = merge(state, ledger, valid)
    new = max(_versions(spark, f"{table_path}/ledger"), default=-1) + 1
    new_ledger.write.parquet(f"{table_path}/ledger/version={new}")
    new_state.write.parquet(f"{table_path}/state/version={new}")
    return current_view(spark.read.parquet(f"{table_path}/state/version={new}"))


def current_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored table after its last finished merge."""
    return current_view(spark.read.parquet(f"{table_path}/state/version={_latest_version(spark, table_path)}"))


def _latest_version(spark: SparkSession, table_path: str) -> int | None:
    return max((n for n, done in _versions(spark, f"{table_path}/state").items() if done), default=None)


def _versions(spark: SparkSession, folder: str) -> dict[int, bool]:
    """The numbers of the versions in a folder, and whether each was written to its end."""
    if not path_exists(spark, folder):
        return {}
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    names = [s.getPath().getName() for s in
             path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)]
    return {int(name.split("=", 1)[1]): path_exists(spark, f"{folder}/{name}/_SUCCESS")
            for name in names if name.startswith("version=")}

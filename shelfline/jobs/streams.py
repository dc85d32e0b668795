"""Streaming jobs run to the end of the available landed files; each returns its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import current_prices
from ..session import scratch_path
from ..streaming import landing


def _stream(spark: SparkSession, root: str) -> DataFrame:
    return landing.landed_stream(spark, f"{root.rstrip('/')}/raw_listings.parquet")


def stream_land_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "stream-bronze")
    landing.run_to_end(landing.land_records(_stream(spark, root), f"{out}/bronze", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/bronze").select(
        "import_id", "file_path", "record_pos", "landed_at", "run_date", "body")


def stream_normalize_listings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "stream-normalized")
    landing.run_to_end(landing.normalize_records(_stream(spark, root), f"{out}/normalized", f"{out}/quarantine",
                                                 f"{out}/_checkpoint"))
    valid = spark.read.parquet(f"{out}/normalized")
    rejected = spark.read.parquet(f"{out}/quarantine")
    return valid.unionByName(rejected).select(*landing.NORMALIZED_COLUMNS)


def stream_hourly_listing_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "stream-hourly")
    landing.run_to_end(landing.hourly_counts(_stream(spark, root), f"{out}/seen", f"{out}/_checkpoint"))
    return landing.hourly_totals(spark.read.parquet(f"{out}/seen"))


def stream_upsert_current_prices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "stream-current")
    landing.run_to_end(landing.upsert_prices(_stream(spark, root), f"{out}/table", f"{out}/_checkpoint"))
    return current_prices.current_table(spark, f"{out}/table")

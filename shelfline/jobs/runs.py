"""Jobs over run requests, manifests, offers and the file import."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import market, payloads
from ..operators import offers as offer_ops
from ..operators import runs as run_ops
from ..operators.analytics import first_request
from ..plans import imports, layers
from ..session import checkpointed, scratch_path
from ..tables import load
from . import catalog

# Defaults for the dated reports when no day or cutoff is given.
DEFAULT_OFFER_DAY = dt.date(2026, 2, 14)
DEFAULT_RETENTION_CUTOFF = dt.datetime(2026, 4, 1)


def validate_manifest_log(spark: SparkSession, root: str) -> DataFrame:
    return run_ops.validate_manifest_log(load(spark, root, "manifest_log"))


def manifest_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return run_ops.manifest_conflicts(load(spark, root, "manifest_log"))


def verify_artifact_layout(spark: SparkSession, root: str) -> DataFrame:
    return run_ops.verify_artifact_layout(load(spark, root, "manifest_log"))


def import_health(spark: SparkSession, root: str) -> DataFrame:
    return run_ops.import_health(load(spark, root, "manifest_log"))


def retention_plan(spark: SparkSession, root: str, cutoff=DEFAULT_RETENTION_CUTOFF) -> DataFrame:
    return run_ops.retention_plan(load(spark, root, "manifest_log"), cutoff)


def rerun_pending_imports(spark: SparkSession, root: str) -> DataFrame:
    return run_ops.rerun_pending_imports(load(spark, root, "import_runs"), load(spark, root, "manifest_log"))


def validate_offers(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Broken rules per offer; ``out_path``, a new folder, gets the tables of valid and quarantined offers."""
    checked = offer_ops.validate_offers(load(spark, root, "offer_rows"))
    return layers.write_split(checked, out_path or scratch_path(spark, "offers"), F.size("violations") == 0).select(
        "offer_row_id", "import_id", "violations")


def validate_batches(spark: SparkSession, root: str) -> DataFrame:
    """Check every requested price and offer batch before it is used."""
    requests = load(spark, root, "import_runs").filter(F.col("source_kind").isin("file", "offers"))
    offers = offer_ops.validate_offers(offer_ops.distinct_offers(load(spark, root, "offer_rows")))
    return run_ops.check_batches(first_request(requests), catalog.valid_catalog(spark, root),
                                 offers.filter(F.size("violations") == 0))


def offers_active_on_day(spark: SparkSession, root: str, day=DEFAULT_OFFER_DAY) -> DataFrame:
    return offer_ops.offers_active_on_day(load(spark, root, "offer_rows"), day)


def _valid_offers(spark: SparkSession, root: str) -> DataFrame:
    offers = offer_ops.validate_offers(load(spark, root, "offer_rows")).filter(F.size("violations") == 0)
    return offer_ops.distinct_offers(offers)


def apply_offers_to_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every valid price record that an offer covers on its day, with the best offer price."""
    return market.apply_offers(catalog.valid_catalog(spark, root), _valid_offers(spark, root))


def check_offer_discounts(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Whether offers are cheaper than the same products were before."""
    return market.offer_discounts(checkpointed(catalog.valid_catalog(spark, root)), _valid_offers(spark, root), days)


def assemble_payloads(spark: SparkSession, root: str, limit: int = payloads.MOST_RECORDS) -> DataFrame:
    """The valid records of every requested file run, nested by store under the run's header."""
    headers = first_request(load(spark, root, "import_runs").filter("source_kind = 'file'")).select(
        "import_id", F.col("started_at").alias("imported_at"), F.lit("scraper").alias("source_type"),
        F.col("source_path").alias("source_artifact_path"))
    return payloads.assemble_payloads(checkpointed(catalog.valid_catalog(spark, root)), headers, payloads.PRICE_FIELDS,
                                      by=("import_id", "store"), limit=limit)


def publish_price_feed(spark: SparkSession, root: str, out_root: str | None = None,
                       feed_path: str | None = None) -> DataFrame:
    """Import every source of prices and write the feed of newest prices to ``feed_path``, a new folder."""
    feed_path = feed_path or scratch_path(spark, "price-feed")
    market.price_feed(imports.feed_records(spark, root, out_root)).write.parquet(feed_path)
    return spark.read.parquet(feed_path)


def import_listing_files(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return imports.import_listing_files(spark, root, out_root).manifests


def write_run_layers(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    written = imports.import_listing_files(spark, root, out_root).written
    return written.filter(F.col("layer").isin("raw", "normalized", "manifests"))


def import_catalog_crawl(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return imports.import_catalog_crawl(spark, root, out_root).manifests


def import_api_catalog(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return imports.import_api_catalog(spark, root, out_root).manifests


def import_saved_pages(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return imports.import_saved_pages(spark, root, out_root).manifests


def import_offers(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return imports.import_offers(spark, root, out_root).manifests


def import_all(spark: SparkSession, root: str, out_root: str | None = None,
               store_slugs: list[str] | None = None) -> DataFrame:
    return imports.import_all(spark, root, out_root, store_slugs)


def runs_daily_summary(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return run_ops.runs_daily_summary(imports.import_all(spark, root, out_root))

"""Jobs over landed listing records: conforming, normalization steps, validation and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import analytics, market, normalize
from ..plans import layers
from ..session import checkpointed, scratch_path, spread
from ..sources import landed
from ..tables import load

RECORD_KEY = landed.RECORD_KEY


def landed_records(spark: SparkSession, root: str) -> DataFrame:
    return spread(load(spark, root, "raw_listings").select("import_id", "file_path", "record_pos", "body"))


def conformed(spark: SparkSession, root: str) -> DataFrame:
    """Conformed raw products, one row per distinct record position."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return landed.conform(landed_records(spark, root)).dropDuplicates(RECORD_KEY)


def catalog(spark: SparkSession, root: str, with_violations: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every landed record normalized, with its reject reason; one row per record position.

    Copies are removed after the narrow parse-and-normalize projection, so the one shuffle moves
    the compact normalized row rather than the landed JSON text.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = normalize.normalize_records(landed.conform(landed_records(spark, root), keep),
                                       with_violations=with_violations, keep=keep)
    return rows.dropDuplicates(RECORD_KEY)


def valid_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog(spark, root).filter(F.col("reject_reason").isNull())


def conform_raw_products(spark: SparkSession, root: str) -> DataFrame:
    return conformed(spark, root)


def resolve_stores(spark: SparkSession, root: str) -> DataFrame:
    return normalize.resolve_stores(conformed(spark, root))


def normalize_names(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalize_names(conformed(spark, root))


def normalize_prices(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalize_prices(conformed(spark, root))


def extract_quantities(spark: SparkSession, root: str) -> DataFrame:
    return normalize.extract_quantities(conformed(spark, root))


def slug_categories(spark: SparkSession, root: str) -> DataFrame:
    return normalize.slug_categories(conformed(spark, root))


def classify_category_groups(spark: SparkSession, root: str) -> DataFrame:
    return normalize.classify_category_groups(conformed(spark, root))


def normalize_catalog(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """All records normalized, and written to a new folder as tables of valid and of quarantined records."""
    return layers.write_split(catalog(spark, root), out_path or scratch_path(spark, "catalog"),
                              F.col("reject_reason").isNull())


def validate_price_records(spark: SparkSession, root: str) -> DataFrame:
    return normalize.validate_price_records(catalog(spark, root, with_violations=True))


def listing_quality_by_group(spark: SparkSession, root: str) -> DataFrame:
    return analytics.listing_quality_by_group(catalog(spark, root))


def reject_reasons_by_run(spark: SparkSession, root: str) -> DataFrame:
    return analytics.reject_reasons_by_run(catalog(spark, root))


def unit_prices(spark: SparkSession, root: str) -> DataFrame:
    return analytics.unit_prices(valid_catalog(spark, root))


def find_shrunken_packs(spark: SparkSession, root: str) -> DataFrame:
    """Hidden price rises: smaller packs at a higher price per unit."""
    return analytics.shrunken_packs(valid_catalog(spark, root))


def complete_price_records(spark: SparkSession, root: str) -> DataFrame:
    """Every valid record, its gaps filled from other records of the same store product."""
    return analytics.complete_records(checkpointed(valid_catalog(spark, root)))


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.price_changes(valid_catalog(spark, root))


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.price_outliers(valid_catalog(spark, root))


def approx_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_products(valid_catalog(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_price_quantiles(valid_catalog(spark, root))


def approx_top_names(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_top_names(valid_catalog(spark, root))


def duplicate_listings_in_run(spark: SparkSession, root: str) -> DataFrame:
    return analytics.duplicate_listings_in_run(conformed(spark, root))


def normalization_audit(spark: SparkSession, root: str, pairs_path: str | None = None) -> DataFrame:
    """Counts per run; ``pairs_path``, a new folder, gets every record as landed (``before``) and normalized."""
    pairs_path = pairs_path or scratch_path(spark, "audit")
    catalog(spark, root, keep=("body",)).withColumnRenamed("body", "before").write.parquet(pairs_path)
    return analytics.normalization_audit(spark.read.parquet(pairs_path))


def late_landings(spark: SparkSession, root: str, hours: float = 24) -> DataFrame:
    return analytics.late_landings(load(spark, root, "raw_listings"), load(spark, root, "import_runs"), hours)


def read_raw_batches(spark: SparkSession, root: str, errors_path: str | None = None) -> DataFrame:
    """Records of readable files; ``errors_path``, a new folder, gets the failed and missing files."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    records, errors = landed.read_raw_batches(load(spark, root, "raw_listings"), load(spark, root, "import_runs"))
    errors.write.parquet(errors_path or scratch_path(spark, "file-errors"))
    return records


def profile_raw_fields(spark: SparkSession, root: str) -> DataFrame:
    """Which fields and value types each store's landed records carry, and since when."""
    raw = load(spark, root, "raw_listings").select(*RECORD_KEY, "landed_at", "body")
    return landed.profile_fields(spread(raw))


def monthly_price_index(spark: SparkSession, root: str) -> DataFrame:
    return market.monthly_price_index(valid_catalog(spark, root))


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("F", "Window")]

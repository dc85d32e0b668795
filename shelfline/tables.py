"""Declared schemas of the landed tables and a loader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_LISTINGS = T.StructType([
    T.StructField("import_id", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("record_pos", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

IMPORT_RUNS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("import_id", T.StringType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("store_slug", T.StringType()),
    T.StructField("source_kind", T.StringType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("valid_on", T.DateType()),
])

CATALOG_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("import_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetch_seq", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("import_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("friendly_url", T.StringType()),
    T.StructField("page_offset", T.IntegerType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SAVED_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("import_id", T.StringType()),
    T.StructField("store_slug", T.StringType()),
    T.StructField("layout", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

OFFER_ROWS = T.StructType([
    T.StructField("offer_row_id", T.LongType()),
    T.StructField("import_id", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("record_pos", T.LongType()),
    T.StructField("store", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("offer_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("valid_from", T.StringType()),
    T.StructField("valid_to", T.StringType()),
    T.StructField("normalized_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("fixed_price_amount", T.DoubleType()),
    T.StructField("percentage_off", T.LongType()),
    T.StructField("buy_quantity", T.LongType()),
    T.StructField("pay_quantity", T.LongType()),
    T.StructField("source_reference", T.StringType()),
])

MANIFEST_LOG = T.StructType([
    T.StructField("import_id", T.StringType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("raw_artifact_path", T.StringType()),
    T.StructField("normalized_artifact_path", T.StringType()),
    T.StructField("total_records", T.LongType()),
    T.StructField("valid_records", T.LongType()),
    T.StructField("invalid_records", T.LongType()),
    T.StructField("error_message", T.StringType()),
])

LEGACY_OUTPUTS = T.StructType([
    T.StructField("output_id", T.LongType()),
    T.StructField("store_slug", T.StringType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("output_day", T.DateType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])

SCHEMAS = {
    "raw_listings": RAW_LISTINGS,
    "import_runs": IMPORT_RUNS,
    "catalog_pages": CATALOG_PAGES,
    "api_responses": API_RESPONSES,
    "saved_pages": SAVED_PAGES,
    "offer_rows": OFFER_ROWS,
    "manifest_log": MANIFEST_LOG,
    "legacy_outputs": LEGACY_OUTPUTS,
}


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema (never inferred)."""
    # A repeated key in landed JSON is legal, and its last value counts, whichever job reads it.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The JVM never compiles methods of more than 8000 bytes, which long chains of text steps exceed when fused into one.
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)

"""Jobs across runs: current prices, latest snapshots, assortment changes and category-tree changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.analytics import first_request
from ..plans import current_prices, imports, layers
from ..session import scratch_path
from ..sources import landed
from ..tables import load
from . import catalog as catalog_jobs
from .crawl import category_tree, unwrapped


def file_run_outcomes(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Outcome of every requested file run without writing anything: ``(manifests, catalog rows)``.

    The same decision rules as the file import: broken file, no rows, no valid record, several
    stores, or a store other than the job's slug names.
    """
    runs = imports.requested_runs(load(spark, root, "import_runs"), load(spark, root, "manifest_log"), "file")
    raw = load(spark, root, "raw_listings").select("import_id", "file_path", "record_pos", "body") \
        .join(runs.select("import_id"), "import_id", "left_semi")
    broken = (raw.filter(~landed.is_json_object(F.col("body"), landed.parse_body(F.col("body"))))
              .groupBy("import_id").agg(F.lit("file error: an element is not a JSON object").alias("reason")))
    rows = layers.staged(catalog_jobs.catalog(spark, root).join(runs.select("import_id"), "import_id", "left_semi"),
                         "run-records")
    counts = imports.run_counts(rows, F.col("reject_reason").isNull())
    r = runs.join(raw.select("import_id").distinct().withColumn("_landed", F.lit(True)), "import_id", "left") \
        .fillna({"_landed": False})
    manifests = imports.decide(r, counts, broken, F.col("job_name"), layers.Target("", ""), check_store=True)
    return layers.staged(manifests.join(runs.select("import_id", "store_slug"), "import_id"), "run-outcomes"), rows


def successful_file_runs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    manifests, rows = file_run_outcomes(spark, root)
    ok = manifests.filter(F.col("status") == "success").select(
        "import_id", "started_at", imports.slug_store(F.col("store_slug")).alias("store"))
    return ok, rows


def latest_store_snapshot(spark: SparkSession, root: str) -> DataFrame:
    ok, rows = successful_file_runs(spark, root)
    latest = (ok.groupBy("store").agg(F.max(F.struct("started_at", "import_id"))["import_id"].alias("import_id")))
    return (rows.filter(F.col("reject_reason").isNull())
            .join(latest, ["import_id", "store"], "left_semi")
            .select("import_id", "file_path", "record_pos", "store", "source_id", "normalized_name", "price_amount",
                    "quantity_value", "quantity_unit", "category_group", "category", "captured_at"))


def new_and_delisted_products(spark: SparkSession, root: str) -> DataFrame:
    ok, rows = successful_file_runs(spark, root)
    order = Window.partitionBy("store").orderBy("started_at", "import_id")
    pairs = ok.withColumn("previous_import_id", F.lag("import_id").over(order)).filter(
        F.col("previous_import_id").isNotNull())
    ids = (rows.filter(F.col("reject_reason").isNull() & F.col("source_id").isNotNull())
           .select("import_id", "store", "source_id").distinct())
    cur = pairs.join(ids, ["import_id", "store"])
    prev = pairs.join(ids.withColumnRenamed("import_id", "previous_import_id"), ["previous_import_id", "store"])
    new = cur.join(prev.select("import_id", "source_id"), ["import_id", "source_id"], "left_anti") \
        .withColumn("change", F.lit("new"))
    gone = prev.join(cur.select("import_id", "source_id"), ["import_id", "source_id"], "left_anti") \
        .withColumn("change", F.lit("delisted"))
    cols = ["store", "import_id", "previous_import_id", "source_id", "change"]
    return new.select(*cols).unionByName(gone.select(*cols))


def category_tree_diff(spark: SparkSession, root: str) -> DataFrame:
    tree = layers.staged(category_tree(layers.staged(unwrapped(spark, root).drop("body"), "responses"))
                         .select("import_id", "friendly_url").distinct(), "category-tree")
    req = first_request(load(spark, root, "import_runs")).select("import_id", "started_at")
    runs = tree.select("import_id").distinct().join(req, "import_id")
    order = Window.orderBy("started_at", "import_id")
    # One row per catalog run: this window runs over the small list of runs, not over records.
    pairs = runs.withColumn("previous_import_id", F.lag("import_id").over(order)).filter(
        F.col("previous_import_id").isNotNull()).select("import_id", "previous_import_id")
    cur = pairs.join(tree, "import_id")
    prev = pairs.join(tree.withColumnRenamed("import_id", "previous_import_id"), "previous_import_id")
    added = cur.join(prev.select("import_id", "friendly_url"), ["import_id", "friendly_url"], "left_anti") \
        .withColumn("change", F.lit("added"))
    removed = prev.join(cur.select("import_id", "friendly_url"), ["import_id", "friendly_url"], "left_anti") \
        .withColumn("change", F.lit("removed"))
    cols = ["import_id", "previous_import_id", "friendly_url", "change"]
    return added.select(*cols).unionByName(removed.select(*cols))


def upsert_current_prices(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Merge every run's valid records into the stored current-price table, one merge for all runs."""
    table_path = table_path or scratch_path(spark, "current-prices")
    valid = layers.staged(catalog_jobs.valid_catalog(spark, root), "valid-records")
    return current_prices.merge_into(spark, table_path, valid)

"""Import jobs: land, normalize, validate, write layers and record one manifest per run.

Every import follows the same plan, for all requested runs at once:

1. pick the requested runs of one source kind, refusing ids that already have a manifest;
2. write the run's raw records (dated by ``started_at``) before any normalization;
3. normalize from the written raw layer and stage the checked rows once;
4. count per run and decide success or failure per ``import_id`` — one run's failure never
   touches another run;
5. write normalized rows of successful runs and quarantined rows with their reason;
6. write the manifests last.

Run-level decisions come from partially aggregated counts, so a run holding a large share of the
rows costs one pre-aggregated row per task in the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import utc_date
from ..operators import normalize, payloads
from ..operators.analytics import first_request
from ..operators.runs import MANIFEST_COLUMNS
from ..sources import landed
from ..tables import load
from . import layers

# The canonical store each file-run store slug names.
SLUG_STORES = {"aldi": "ALDI", "jumbo": "Jumbo", "vomar": "Vomar", "ah": "Albert Heijn"}


@dataclass
class ImportResult:
    """Manifests of the runs imported, the rows written per (layer, run_date, import_id), and the valid
    records of successful runs."""

    manifests: DataFrame
    written: DataFrame
    records: DataFrame


def requested_runs(runs: DataFrame, manifest_log: DataFrame, source_kind: str,
                   store_slugs: list[str] | None = None) -> DataFrame:
    """Distinct requested runs of a source kind (first request wins), minus ids with a manifest."""
    wanted = runs.filter(F.col("source_kind") == source_kind)
    if store_slugs is not None:
        wanted = wanted.filter(F.col("store_slug").isin(*store_slugs))
    return first_request(wanted).join(manifest_log.select("import_id").distinct(), "import_id", "left_anti")


def new_runs(spark: SparkSession, root: str, target: layers.Target, source_kind: str,
             store_slugs: list[str] | None) -> DataFrame:
    """The requested runs that have a manifest neither in the landed log nor in the folder written to."""
    recorded = load(spark, root, "manifest_log").select("import_id").unionByName(
        layers.finished_runs(spark, target.root).select("import_id"))
    return layers.staged(requested_runs(load(spark, root, "import_runs"), recorded, source_kind, store_slugs), "requests")


def slug_store(slug: Column) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in SLUG_STORES.items() for x in kv]), slug)


def run_counts(checked: DataFrame, valid: Column) -> DataFrame:
    """Per run: records, valid records and the distinct stores among valid records."""
    return (checked.groupBy("import_id")
            .agg(F.count("*").alias("_total"),
                 F.count_if(valid).alias("_valid"),
                 F.count_distinct(F.when(valid, F.col("store"))).alias("_stores"),
                 F.min(F.when(valid, F.col("store"))).alias("_store")))


def decide(runs: DataFrame, counts: DataFrame, pre_failures: DataFrame | None, job_name: Column,
           target: layers.Target, check_store: bool = False, single_store: bool = True,
           extra_failure: tuple[Column, Column] | None = None) -> DataFrame:
    """Manifest rows for ``runs`` from their counts.

    ``pre_failures`` (``import_id, reason``) holds runs that failed before normalization (a
    broken file, an unusable response): they report zero records.  Other runs fail with no
    records, no valid record, several stores, or (``check_store``) a store other than the one
    their slug names.  A failed run reports ``valid_records = 0`` and an error message.
    """
    r = runs.join(counts, "import_id", "left")
    if pre_failures is not None:
        r = r.join(pre_failures.select("import_id", F.col("reason").alias("_pre")), "import_id", "left")
    else:
        r = r.withColumn("_pre", F.lit(None).cast("string"))
    total = F.when(F.col("_pre").isNotNull(), F.lit(0)).otherwise(F.coalesce(F.col("_total"), F.lit(0)))
    valid = F.when(F.col("_pre").isNotNull(), F.lit(0)).otherwise(F.coalesce(F.col("_valid"), F.lit(0)))
    reason = F.when(F.col("_pre").isNotNull(), F.col("_pre"))
    if extra_failure is not None:
        reason = reason.when(extra_failure[0], extra_failure[1])
    reason = reason.when(total == 0, F.lit("no records")).when(valid == 0, F.lit("no valid records"))
    if single_store:
        reason = reason.when(F.col("_stores") > 1, F.lit("records from more than one store"))
    if check_store:
        reason = reason.when(F.col("_store") != slug_store(F.col("store_slug")),
                             F.lit("records of another store than the job's"))
    started_date = utc_date(F.col("started_at"))
    failed = F.col("error_message").isNotNull()
    out = (r.withColumn("total_records", total.cast("bigint"))
           .withColumn("_valid_count", valid.cast("bigint"))
           .withColumn("error_message", reason)
           .withColumn("status", F.when(failed, F.lit("failed")).otherwise(F.lit("success")))
           .withColumn("valid_records", F.when(failed, F.lit(0)).otherwise(F.col("_valid_count")).cast("bigint"))
           .withColumn("invalid_records", (F.col("total_records") - F.col("_valid_count")).cast("bigint"))
           .withColumn("job_name", job_name)
           .withColumn("raw_artifact_path",
                       F.when(F.col("_landed"), layers.partition_path(target, "raw", started_date, F.col("import_id"))))
           .withColumn("normalized_artifact_path",
                       F.when(~failed, layers.partition_path(target, "normalized", started_date,
                                                             F.col("import_id")))))
    return out.select(*MANIFEST_COLUMNS)


def written_counts(df: DataFrame, layer: str, dated_by: str) -> DataFrame:
    return (df.groupBy(F.lit(layer).alias("layer"), utc_date(F.col(dated_by)).alias("run_date"), "import_id")
            .agg(F.count("*").alias("rows_written")))


def finish(spark: SparkSession, target: layers.Target, runs: DataFrame, checked: DataFrame, manifests: DataFrame,
           raw_written: DataFrame | None) -> ImportResult:
    """Write normalized and quarantined rows, then the manifests, and report what was written."""
    manifests = layers.staged(manifests, "manifests-stage")
    ok_runs = manifests.filter(F.col("status") == "success").select("import_id")
    dated = checked.join(runs.select("import_id", "started_at"), "import_id")
    normalized_rows = dated.filter(F.col("reject_reason").isNull()).join(ok_runs, "import_id", "left_semi")
    rejected_rows = dated.filter(F.col("reject_reason").isNotNull())
    normalized_rows = layers.write_layer(normalized_rows, target, "normalized", "started_at")
    layers.write_layer(rejected_rows, target, "quarantine", "started_at")
    layers.write_layer(manifests, target, "manifests", "finished_at")
    counts = [written_counts(normalized_rows, "normalized", "started_at"),
              written_counts(manifests, "manifests", "finished_at")]
    if raw_written is not None:
        counts.insert(0, raw_written)
    written = counts[0]
    for c in counts[1:]:
        written = written.unionByName(c)
    return ImportResult(manifests, written, normalized_rows)


def import_listing_files(spark: SparkSession, root: str, out_root: str | None = None,
                        store_slugs: list[str] | None = None) -> ImportResult:
    """Import every requested file run: raw layer, normalization, quarantine and one manifest each."""
    target = layers.new_target(spark, out_root)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    runs = new_runs(spark, root, target, "file", store_slugs)
    raw = (load(spark, root, "raw_listings").select("import_id", "file_path", "record_pos", "body")
           .join(runs.select("import_id"), "import_id", "left_semi"))
    records = landed.distinct_records(raw)
    broken = (records.filter(~landed.is_json_object(F.col("body"), landed.parse_body(F.col("body"))))
              .groupBy("import_id").agg(F.lit("file error: an element is not a JSON object").alias("reason")))
    landed_runs = raw.select("import_id").distinct().withColumn("_landed", F.lit(True))
    # Raw layer first, before any normalization; a run with a broken file writes nothing.
    raw_rows = records.join(broken, "import_id", "left_anti").join(runs.select("import_id", "started_at"), "import_id")
    raw_rows = layers.write_layer(raw_rows, target, "raw", "started_at")
    raw_written = written_counts(raw_rows, "raw", "started_at")
    checked = layers.staged(
        normalize.normalize_records(landed.conform(raw_rows.select("import_id", "file_path", "record_pos", "body"))),
        "checked-stage")
    counts = run_counts(checked, F.col("reject_reason").isNull())
    r = runs.join(landed_runs, "import_id", "left").fillna({"_landed": False})
    manifests = decide(r, counts, broken, F.col("job_name"), target, check_store=True)
    return finish(spark, target, runs, checked, manifests, raw_written)


RAW_PRODUCT_COLUMNS = ["import_id", "file_path", "record_pos", "store", "original_name", "price_text",
                       "price_number", "price_is_other", "captured_at", "source_id", "brand", "category_group",
                       "category", "quantity_text", "product_url", "image_url", "reject_reason"]


def as_raw_products(df: DataFrame, **given: Column) -> DataFrame:
    """Rows from an extractor, shaped like conformed raw products.

    Columns not given are null; optional text fields are trimmed and blank becomes null, as for
    landed records; no row is marked malformed.
    """
    from ..functions.text import trim_ws
    optional = {"source_id", "brand", "category_group", "category", "quantity_text", "product_url", "image_url"}
    cols = []
    for name in RAW_PRODUCT_COLUMNS:
        c = given.get(name, F.col(name) if name in df.columns else F.lit(None))
        if name in optional:
            c = F.nullif(trim_ws(c.cast("string")), F.lit(""))
        elif name == "price_is_other":
            c = F.lit(False)
        elif name == "reject_reason":
            c = F.lit(None).cast("string")
        cols.append(c.alias(name))
    typed = df.select(*cols)
    return typed.select(*[F.col(c).cast(t) for c, t in (
        ("import_id", "string"), ("file_path", "string"), ("record_pos", "bigint"), ("store", "string"),
        ("original_name", "string"), ("price_text", "string"), ("price_number", "double"),
        ("price_is_other", "boolean"), ("captured_at", "timestamp"), ("source_id", "string"),
        ("brand", "string"), ("category_group", "string"), ("category", "string"), ("quantity_text", "string"),
        ("product_url", "string"), ("image_url", "string"), ("reject_reason", "string"))])


def _landed(runs: DataFrame, table: DataFrame) -> DataFrame:
    return runs.join(table.select("import_id").distinct().withColumn("_landed", F.lit(True)), "import_id", "left") \
        .fillna({"_landed": False})


def import_catalog_crawl(spark: SparkSession, root: str, out_root: str | None = None,
                        store_slugs: list[str] | None = None) -> ImportResult:
    """Import crawled discounter runs: reachable pages, their hits, one listing per product, manifests."""
    from ..jobs.crawl import page_candidates, reachable_from_states
    from ..operators.dedupe import keep_deepest
    from ..sources import pages as page_src
    target = layers.new_target(spark, out_root)
    runs = new_runs(spark, root, target, "pages", store_slugs)
    landed_pages = load(spark, root, "catalog_pages").join(runs.select("import_id"), "import_id", "left_semi")
    states = layers.staged(page_src.page_state(landed_pages).drop("html"), "page-states")
    errors = states.filter(F.col("error").isNotNull()).select("import_id", "page_id", "url", "error", "captured_at")
    layers.write_layer(errors.join(runs.select("import_id", "started_at"), "import_id"), target,
                       "page_errors", "started_at")
    reached = reachable_from_states(states)
    cands = page_candidates(states, reached)
    keep_cols = ["origin", "origin_id", "item_pos", "import_id", "store", "source_id", "depth", "seq"]
    kept = keep_deepest(cands.select(*keep_cols)).select(F.col("origin_id").alias("page_id"),
                                                         F.col("item_pos").alias("hit_pos"))
    listings = cands.join(kept, ["page_id", "hit_pos"], "left_semi")
    records = as_raw_products(listings, file_path=F.concat(F.lit("page:"), F.col("page_id").cast("string")),
                              record_pos=F.col("hit_pos"), price_number=F.col("price"))
    raw_rows = layers.write_layer(records.join(runs.select("import_id", "started_at"), "import_id"), target, "raw", "started_at")
    checked = layers.staged(normalize.normalize_records(raw_rows.drop("started_at")), "crawl-checked")
    root_url = page_src.BASE_URL + page_src.ROOT_PATH
    readable_root = (states.filter(F.col("url") == root_url)
                     .groupBy("import_id").agg(F.min_by("has_state", "fetch_seq").alias("_ok"))
                     .filter("_ok").select("import_id"))
    no_root = runs.select("import_id").join(readable_root, "import_id", "left_anti") \
        .withColumn("reason", F.lit("no readable root page"))
    counts = run_counts(checked, F.col("reject_reason").isNull())
    r = _landed(runs, landed_pages).join(no_root.select("import_id", F.lit(True).alias("_no_root")), "import_id", "left") \
        .fillna({"_no_root": False})
    manifests = decide(r, counts, None, F.lit("run_aldi_import"), target,
                       extra_failure=(F.col("_no_root"), F.lit("no readable root page")))
    return finish(spark, target, runs, checked, manifests, written_counts(raw_rows, "raw", "started_at"))


def import_api_catalog(spark: SparkSession, root: str, out_root: str | None = None,
                        store_slugs: list[str] | None = None) -> ImportResult:
    """Import supermarket API runs: usable responses, category targets, products, one listing per id."""
    from ..jobs.crawl import response_candidates
    from ..operators.dedupe import keep_deepest
    from ..sources import api as api_src
    target = layers.new_target(spark, out_root)
    runs = new_runs(spark, root, target, "responses", store_slugs)
    responses = load(spark, root, "api_responses").join(runs.select("import_id"), "import_id", "left_semi")
    unwrapped = api_src.unwrap(responses)
    broken = (unwrapped.filter(~F.col("usable")).groupBy("import_id")
              .agg(F.concat(F.lit("unusable response: "), F.min("error")).alias("reason")))
    products = api_src.api_products(unwrapped, api_src.category_tree(unwrapped, api_src.root_categories(unwrapped)))
    cands = response_candidates(products)
    keep_cols = ["origin", "origin_id", "item_pos", "import_id", "store", "source_id", "depth", "seq"]
    kept = keep_deepest(cands.select(*keep_cols)).select(F.col("origin_id").alias("response_id"),
                                                         F.col("item_pos").alias("product_pos"))
    listings = cands.join(kept, ["response_id", "product_pos"], "left_semi").join(broken, "import_id", "left_anti")
    records = as_raw_products(listings, file_path=F.concat(F.lit("response:"), F.col("response_id").cast("string")),
                              record_pos=F.col("product_pos"), price_number=F.col("price").cast("double"))
    raw_rows = layers.write_layer(records.join(runs.select("import_id", "started_at"), "import_id"), target, "raw", "started_at")
    checked = layers.staged(normalize.normalize_records(raw_rows.drop("started_at")), "api-checked")
    counts = run_counts(checked, F.col("reject_reason").isNull())
    manifests = decide(_landed(runs, responses), counts, broken, F.lit("run_jumbo_import"), target)
    return finish(spark, target, runs, checked, manifests, written_counts(raw_rows, "raw", "started_at"))


def saved_page_records(tiles: DataFrame) -> DataFrame:
    """Saved-page product records and the contract rules each breaks (nullable price, no store)."""
    from ..functions.text import clean_name, nfkc, trim_ws
    from ..functions.values import is_absolute_url, price_from_text, quantity
    n = tiles.select("*", nfkc(F.col("original_name")).alias("_n_name"), nfkc(F.col("quantity_text")).alias("_n_qty"))
    q = quantity(clean_name(F.coalesce(F.col("_n_qty"), F.col("_n_name"))))
    rec = n.select("page_id", "tile_pos", "import_id", "original_name", "product_url", "captured_at",
                   clean_name(F.col("_n_name")).alias("normalized_name"),
                   price_from_text(F.col("price_text")).alias("price_amount"),
                   q["value"].alias("quantity_value"), q["unit"].alias("quantity_unit"))
    rules = [
        ("original_name", F.coalesce(trim_ws(F.col("original_name")), F.lit("")) == ""),
        ("normalized_name", F.col("normalized_name") == ""),
        ("price_amount", F.coalesce(F.col("price_amount") < 0, F.lit(False))),
        ("quantity_value", F.coalesce(F.col("quantity_value") <= 0, F.lit(False))),
        ("product_url", F.col("product_url").isNotNull() & ~F.coalesce(is_absolute_url(F.col("product_url")), F.lit(False))),
        ("captured_at", F.col("captured_at").isNull()),
    ]
    violations = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in rules]), lambda x: x.isNotNull())
    return rec.withColumn("violations", violations)


def import_saved_pages(spark: SparkSession, root: str, out_root: str | None = None,
                        store_slugs: list[str] | None = None) -> ImportResult:
    """Offline import of saved Albert Heijn pages: tiles, saved-page contract, manifests."""
    from ..sources import html as html_src
    target = layers.new_target(spark, out_root)
    runs = new_runs(spark, root, target, "saved_html", store_slugs)
    saved = load(spark, root, "saved_pages").join(runs.select("import_id"), "import_id", "left_semi")
    # The saved HTML itself is the raw artifact of the run.
    raw_rows = saved.filter(F.col("layout") == "ah_saved").join(runs.select("import_id", "started_at"), "import_id")
    raw_rows = layers.write_layer(raw_rows, target, "raw", "started_at")
    tiles = html_src.product_tiles(saved, ["ah_saved"])
    checked = layers.staged(
        saved_page_records(tiles).withColumn(
            "reject_reason", F.when(F.size("violations") > 0, F.lit("contract"))).withColumn("store", F.lit(None).cast("string")),
        "saved-checked")
    counts = run_counts(checked, F.col("reject_reason").isNull())
    manifests = decide(_landed(runs, raw_rows), counts, None, F.lit("run_ah_import"), target, single_store=False)
    return finish(spark, target, runs, checked, manifests, written_counts(raw_rows, "raw", "started_at"))


def import_offers(spark: SparkSession, root: str, out_root: str | None = None,
                        store_slugs: list[str] | None = None) -> ImportResult:
    """Validate landed offer files: quarantine rejected offers with every broken rule, one manifest per run.

    The layer ``payloads`` holds the valid offers of each successful run, nested under the run's header.
    """
    from ..operators import offers as offer_ops
    target = layers.new_target(spark, out_root)
    runs = new_runs(spark, root, target, "offers", store_slugs)
    rows = load(spark, root, "offer_rows").join(runs.select("import_id"), "import_id", "left_semi")
    raw_rows = rows.join(runs.select("import_id", "started_at"), "import_id")
    raw_rows = layers.write_layer(raw_rows, target, "raw", "started_at")
    checked = layers.staged(
        offer_ops.validate_offers(offer_ops.distinct_offers(rows))
        .withColumn("reject_reason", F.when(F.size("violations") > 0, F.concat_ws(",", "violations"))),
        "offers-checked")
    counts = run_counts(checked, F.col("reject_reason").isNull())
    headerless = runs.filter(F.col("valid_on").isNull()).select("import_id", F.lit(True).alias("_no_header"))
    r = _landed(runs, rows).join(headerless, "import_id", "left").fillna({"_no_header": False})
    manifests = decide(r, counts, None, F.lit("run_offer_import"), target, single_store=False,
                       extra_failure=(F.col("_no_header") & (F.coalesce(F.col("_total"), F.lit(0)) > 0),
                                      F.lit("incomplete batch header: valid_on is missing")))
    manifests = layers.staged(manifests, "offer-manifests")
    successful = manifests.filter("status = 'success'").select("import_id", "raw_artifact_path")
    headers = runs.join(successful, "import_id").select(
        "import_id", F.col("started_at").alias("imported_at"), "valid_on",
        F.col("raw_artifact_path").alias("source_artifact_path"))
    valid = offer_ops.typed_offers(checked.filter(F.col("reject_reason").isNull()))
    layers.write_layer(payloads.assemble_payloads(valid, headers, payloads.OFFER_FIELDS, one_store=False),
                       target, "payloads", "imported_at")
    return finish(spark, target, runs, checked, manifests, written_counts(raw_rows, "raw", "started_at"))


IMPORTERS = {
    "file": import_listing_files,
    "pages": import_catalog_crawl,
    "responses": import_api_catalog,
    "saved_html": import_saved_pages,
    "offers": import_offers,
}


def import_all(spark: SparkSession, root: str, out_root: str | None = None,
               store_slugs: list[str] | None = None) -> DataFrame:
    """Every requested import (optionally only some store slugs); failure is decided per run."""
    out_root = layers.new_target(spark, out_root).root
    manifests = None
    for importer in IMPORTERS.values():
        result = importer(spark, root, out_root, store_slugs).manifests
        manifests = result if manifests is None else manifests.unionByName(result)
    return manifests


def feed_records(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Import every source of prices; the valid records of all successful runs with their ``source_kind``."""
    out_root = layers.new_target(spark, out_root).root
    records = None
    for kind in ("file", "pages", "responses", "saved_html"):
        found = IMPORTERS[kind](spark, root, out_root).records
        # Saved pages are all of one store and do not name it.
        store = F.lit(SLUG_STORES["ah"]) if kind == "saved_html" else F.col("store")
        found = found.select(store.alias("store"), "normalized_name", "quantity_value", "quantity_unit",
                             "price_amount", "captured_at", "import_id", F.lit(kind).alias("source_kind"))
        records = found if records is None else records.unionByName(found)
    return records

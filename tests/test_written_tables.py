"""Jobs that write tables: what is written adds up, and nothing given is replaced."""

import pytest
from pyspark.sql import functions as F

from shelfline.jobs import catalog, crawl, history, runs, streams
from shelfline.plans import current_prices, layers
from shelfline.tables import load

KEY = ["file_path", "record_pos"]


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_catalog_is_split_into_valid_and_quarantined_records(spark, root, tmp_path):
    out = str(tmp_path / "catalog")
    rows = catalog.normalize_catalog(spark, root, out)
    valid, rejected = (spark.read.parquet(f"{out}/table={t}") for t in ("valid", "quarantine"))
    assert valid.filter("reject_reason is not null").count() == rejected.filter("reject_reason is null").count() == 0
    landed = load(spark, root, "raw_listings").select(*KEY).distinct().count()
    assert rows.count() == valid.count() + rejected.count() == landed
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        catalog.normalize_catalog(spark, root, out)


def test_audit_keeps_each_record_before_and_after(spark, root, tmp_path):
    report = catalog.normalization_audit(spark, root, str(tmp_path / "pairs"))
    pairs = spark.read.parquet(str(tmp_path / "pairs"))
    bodies = load(spark, root, "raw_listings").select(*KEY, F.col("body").alias("before")).distinct()
    assert pairs.select(*KEY, "before").exceptAll(bodies).count() == 0
    assert pairs.count() == report.agg(F.sum("input_records")).first()[0] == bodies.count()


def test_records_of_broken_files_are_reported_instead(spark, root, tmp_path):
    records = catalog.read_raw_batches(spark, root, str(tmp_path / "errors"))
    errors = spark.read.parquet(str(tmp_path / "errors"))
    raw = load(spark, root, "raw_listings").select(*KEY).distinct()
    broken = raw.join(errors, "file_path", "left_semi").count()
    assert broken > 0 and records.count() + broken == raw.count()
    assert {r.reason for r in errors.collect()} <= {"invalid_json", "not_an_object", "missing_file"}


def test_imported_runs_are_refused_and_interrupted_ones_repeated(spark, root, tmp_path):
    out = str(tmp_path / "layers")
    interrupted = layers.new_target(spark, out)
    request = load(spark, root, "import_runs").filter("source_kind = 'file'").limit(1)
    layers.write_layer(request, interrupted, "normalized", "started_at")  # an import that wrote no manifest
    manifests = runs.import_listing_files(spark, root, out)
    imported = manifests.count()
    good = manifests.filter("status = 'success'").agg(F.sum("valid_records")).first()[0]
    assert imported > 0 and layers.read_layer(spark, out, "normalized").count() == good
    assert runs.import_listing_files(spark, root, out).count() == 0
    assert layers.read_layer(spark, out, "manifests").count() == imported
    assert layers.read_layer(spark, out, "normalized").count() == good


def test_snapshot_and_tree_changes(spark, root):
    snapshot = history.latest_store_snapshot(spark, root)
    assert snapshot.groupBy("store").agg(F.count_distinct("import_id").alias("runs")).filter("runs <> 1").count() == 0
    tree = crawl.flatten_category_tree(spark, root).select("import_id", "friendly_url").distinct()
    changes = history.category_tree_diff(spark, root)
    assert changes.filter("change = 'added'").join(tree, ["import_id", "friendly_url"], "left_anti").count() == 0
    assert changes.filter("change = 'removed'").join(tree, ["import_id", "friendly_url"], "left_semi").count() == 0


def test_current_prices_pass_over_an_unfinished_version(spark, root, tmp_path):
    valid, path = catalog.valid_catalog(spark, root).persist(), str(tmp_path / "prices")
    first = current_prices.merge_into(spark, path, valid)
    valid.limit(1).write.parquet(f"{path}/ledger/version=1")  # a merge that ended before its state was written
    again = current_prices.merge_into(spark, path, valid)
    assert first.count() > 0 and first.exceptAll(again).count() == again.exceptAll(first).count() == 0


def test_streamed_prices_equal_merged_ones(spark, root, tmp_path):
    streamed = streams.stream_upsert_current_prices(spark, root, str(tmp_path / "stream"))
    merged = history.upsert_current_prices(spark, root, str(tmp_path / "merged"))
    assert streamed.count() == merged.count() > 0 and streamed.exceptAll(merged).count() == 0
    again = streams.stream_upsert_current_prices(spark, root, str(tmp_path / "stream"))  # a restart adds nothing
    assert again.exceptAll(merged).count() == 0

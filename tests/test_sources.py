"""Readers on small hand-made input.  All bodies and pages here are made up for the tests."""

import json

from pyspark.sql import functions as F

from shelfline.functions.values import iso_instant
from shelfline.operators import analytics, runs
from shelfline.sources import  landed


def test_body_must_be_exactly_one_json_value(spark):
    bodies = ['{"a": 1}', ' {"a": [1]} ', '{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}', '{"a": 1}] x', "",
              "[1, 2]", "1] [2", "null", '{"a": 1', '{"a": 1}} x]']
    df = spark.createDataFrame([(n, b) for n, b in enumerate(bodies)], "n int, body string")
    got = {r.n for r in df.filter(landed.parse_body(F.col("body")).isNotNull()).select("n").collect()}
    assert got == {0, 1, 7, 9}


def test_timestamp_with_trailing_newline_is_rejected(spark):
    df = spark.createDataFrame([("2026-01-05T10:00:00Z",), ("2026-01-05T10:00:00Z\n",)], "t string")
    assert [r.ok for r in df.select(iso_instant(F.col("t")).isNotNull().alias("ok")).collect()] == [True, False]


def test_exactly_ten_times_the_median_is_no_outlier(spark):
    rows = [("f", n, "A", "p", price) for n, price in enumerate(["0.57", "0.57", "0.57", "5.70", "5.71"])]
    df = (spark.createDataFrame(rows, "file_path string, record_pos long, store string, source_id string, p string")
          .withColumn("price_amount", F.col("p").cast("decimal(12,2)")))
    assert [r.record_pos for r in analytics.price_outliers(df).collect()] == [4]


def test_batches_fail_for_their_first_reason(spark):
    requests = spark.createDataFrame(
        [("good", "file", None), ("mixed", "file", None), ("empty", "file", None), ("o1", "offers", "2026-01-05"),
         ("o2", "offers", None), ("pages", "pages", None)], "import_id string, source_kind string, valid_on string")
    prices = spark.createDataFrame([("good", "A"), ("good", "A"), ("mixed", "A"), ("mixed", "B")],
                                   "import_id string, store string")
    offers = spark.createDataFrame([("o1",), ("o2",)], "import_id string")
    got = {r.import_id: (r.contract, r.valid_rows, r.store_count, r.batch_ok, r.reason)
           for r in runs.check_batches(requests, prices, offers).collect()}
    assert got == {"good": ("price", 2, 1, True, None), "mixed": ("price", 2, 2, False, "multiple_stores"),
                   "empty": ("price", 0, 0, False, "no_rows"), "o1": ("offer", 1, 0, True, None),
                   "o2": ("offer", 1, 0, False, "incomplete_header")}


def test_missing_fields_differ_from_null_ones(spark):
    at = '"captured_at": "2026-02-14"'
    bodies = ['{"store": null, "original_name": "melk", %s}' % at, '{"original_name": "melk", %s}' % at,
              '{"store": "ah", "original_name": null, %s}' % at, '{"store": 7, "original_name": 8, "group": "", "quantity": " 1 l ", %s}' % at,
              '{"store": "ah", "original_name": "melk", "captured_at": 20260214}', '["store", "original_name"]']
    rows = spark.createDataFrame([("r", "f", n, body) for n, body in enumerate(bodies)],
                                 "import_id string, file_path string, record_pos long, body string")
    found = {r.record_pos: (r.store, r.original_name, r.quantity_text, r.reject_reason) for r in landed.conform(rows).collect()}
    assert found == {0: (None, "melk", None, None), 1: (None, "melk", None, "malformed"), 2: ("ah", None, None, "malformed"),
                     3: ("7", "8", "1 l", None), 4: ("ah", "melk", None, "malformed"), 5: (None, None, None, "malformed")}

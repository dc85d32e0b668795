"""The landing stream over a folder of part files, stopped and started again."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shelfline.jobs import streams
from shelfline.operators import normalize
from shelfline.streaming import landing

SCHEMA = "import_id string, file_path string, record_pos long, landed_at timestamp, body string"


def land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_restarted_stream_adds_each_record_once(spark, tmp_path):
    day = dt.datetime(2026, 3, 1, 12)
    body = json.dumps({"store": "aldi", "original_name": "Melk 1 l", "price": "1,29", "captured_at": "2026-03-01"})
    rows = [("r1", "a.json", n, day + dt.timedelta(days=n), body) for n in range(4)]
    table, bronze, checkpoint = (str(tmp_path / name) for name in ("raw_listings.parquet", "bronze", "checkpoint"))
    land(spark, table, rows[:2])
    land(spark, table, rows[1:3])  # one record lands again in another file

    def run():
        landing.run_to_end(landing.land_records(landing.landed_stream(spark, table, 1), bronze, checkpoint))
        return sorted((r.record_pos, r.run_date) for r in spark.read.parquet(bronze).collect())

    assert run() == [(n, (day + dt.timedelta(days=n)).date()) for n in range(3)]
    land(spark, table, rows[2:])
    assert run() == [(n, (day + dt.timedelta(days=n)).date()) for n in range(4)]
    assert run() == [(n, (day + dt.timedelta(days=n)).date()) for n in range(4)]


def test_single_file_is_streamed_without_its_neighbours(spark, tmp_path):
    land(spark, str(tmp_path / "parts"), [("r1", "a.json", 0, dt.datetime(2026, 3, 1), "{}")])
    [file] = (tmp_path / "parts").glob("*.parquet")
    other = file.with_name("other.parquet")
    other.write_bytes(file.read_bytes())
    bronze = str(tmp_path / "bronze")
    landing.run_to_end(landing.land_records(landing.landed_stream(spark, str(file)), bronze, str(tmp_path / "checkpoint")))
    assert spark.read.parquet(bronze).count() == 1


@pytest.mark.parametrize("job", [streams.stream_normalize_listings, streams.stream_hourly_listing_counts,
                                 streams.stream_upsert_current_prices])
def test_each_record_is_normalized_once(spark, tmp_path, monkeypatch, job):
    body = json.dumps({"store": "aldi", "original_name": "Melk 1 l", "price": "1,29", "captured_at": "2026-03-01", "source_id": "7"})
    land(spark, str(tmp_path / "raw_listings.parquet"),
         [("r1", "a.json", n, dt.datetime(2026, 3, 1), body if n else "{}") for n in range(5)])
    worked_out, plain = spark.sparkContext.accumulator(0), normalize.normalize_records

    def count(reason):
        worked_out.add(1)
        return reason

    monkeypatch.setattr(normalize, "normalize_records", lambda *args, **options: plain(*args, **options).withColumn(
        "reject_reason", F.udf(count, "string")("reject_reason")))
    assert job(spark, str(tmp_path)).count() > 0
    assert worked_out.value == 5

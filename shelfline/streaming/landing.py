"""Structured Streaming versions of landing, normalization, hourly counts and current prices.

Landed files are read as a file stream.  Each micro-batch is written with ``foreachBatch`` as an
idempotent merge: rows are deduplicated on (file_path, record_pos) within the batch and
anti-joined against what the target already holds — restricted to the batch's ``run_date``
partitions, because copies of a record share its ``landed_at`` — so a copy arriving in a later
batch, or a batch replayed after a restart, adds nothing.  The checkpoint records which files each
batch consumed, so a restart resumes where it stopped without loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import utc_date, utc_hour
from ..operators import normalize
from ..plans import current_prices
from ..session import is_file, path_exists, spread
from ..sources import landed
from ..tables import RAW_LISTINGS

KEY = ["file_path", "record_pos"]
DAY_FILES = 4


def landed_stream(spark: SparkSession, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed records as a stream, oldest files first.  ``table``: a folder that files land in, or one file."""
    reader = spark.readStream.schema(RAW_LISTINGS).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, table):  # Spark streams folders only
        folder, _, name = table.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(table)


def _unseen(batch: DataFrame, target: str) -> DataFrame:
    """Batch rows whose key the target table does not hold yet (only the batch's dates are read)."""
    spark = batch.sparkSession
    rows = batch.dropDuplicates(KEY)
    if not path_exists(spark, target):
        return rows
    dates = [r.run_date for r in rows.select("run_date").distinct().collect()]
    held = spark.read.parquet(target).filter(F.col("run_date").isin(dates)).select(*KEY)
    return rows.join(held, KEY, "left_anti")


def _append(df: DataFrame, target: str) -> None:
    """Append to the table; a day's rows go to few tasks, as each task writes a file for every day it holds."""
    share = F.pmod(F.xxhash64(*KEY), F.lit(DAY_FILES))
    df.repartition("run_date", share).write.mode("append").partitionBy("run_date").parquet(target)


def land_records(stream: DataFrame, bronze: str, checkpoint: str):
    """Bronze table: one row per (file_path, record_pos), partitioned by the UTC date of landing."""
    def write(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.select("import_id", "file_path", "record_pos", "landed_at",
                            utc_date(F.col("landed_at")).alias("run_date"), "body")
        _append(_unseen(rows, bronze), bronze)

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def _normalized(batch: DataFrame) -> DataFrame:
    """A batch's records normalized on all cores, one per position.

    Copies go first: a filter right on the normalized columns would work them out again for its condition.
    """
    records = spread(batch.select("import_id", "file_path", "record_pos", "body"))
    return normalize.normalize_records(landed.conform(records)).dropDuplicates(KEY)


NORMALIZED_COLUMNS = ["import_id", "file_path", "record_pos", "store", "normalized_name", "price_amount",
                      "quantity_value", "quantity_unit", "category_group", "category", "captured_at", "reject_reason"]


def normalize_records(stream: DataFrame, normalized: str, quarantine: str, checkpoint: str):
    """Append valid price records to ``normalized`` and rejects with their reason to ``quarantine``."""
    def write(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        rows = _normalized(batch)
        dated = rows.join(batch.select(*KEY, utc_date(F.col("landed_at")).alias("run_date")).dropDuplicates(KEY), KEY)
        dated = dated.select(*NORMALIZED_COLUMNS, "run_date")
        fresh = _unseen(_unseen(dated, normalized), quarantine).persist()
        try:
            _append(fresh.filter(F.col("reject_reason").isNull()), normalized)
            _append(fresh.filter(F.col("reject_reason").isNotNull()), quarantine)
        finally:
            fresh.unpersist()

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def hourly_counts(stream: DataFrame, seen: str, checkpoint: str, late_hours: float = 48):
    """Valid listings tagged with store, UTC capture hour and lateness, once per record position.

    A record is late when it landed more than ``late_hours`` after its capture.  Counts are an
    aggregate over this exactly-once table (``hourly_totals``), so they do not depend on how
    files were split into batches.
    """
    def write(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        rows = _normalized(batch)
        late = (F.unix_micros("landed_at") - F.unix_micros("captured_at")) > F.lit(late_hours * 3.6e9)
        rows = (rows.filter(F.col("reject_reason").isNull())
                .join(batch.select(*KEY, "landed_at").dropDuplicates(KEY), KEY)
                .select(*KEY, "store", utc_hour(F.col("captured_at")).alias("window_start"), late.alias("late"),
                        utc_date(F.col("landed_at")).alias("run_date"))).persist()
        try:
            _append(_unseen(rows, seen), seen)
        finally:
            rows.unpersist()

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def hourly_totals(seen: DataFrame) -> DataFrame:
    return (seen.groupBy("store", "window_start")
            .agg(F.count_if(~F.col("late")).alias("records"), F.count_if(F.col("late")).alias("late_records")))


def upsert_prices(stream: DataFrame, table_path: str, checkpoint: str):
    """Merge each batch's valid records into the current-price table."""
    def write(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        valid = _normalized(batch).filter(F.col("reject_reason").isNull()).persist()
        try:
            current_prices.merge_into(spark, table_path, valid)
        finally:
            valid.unpersist()

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def run_to_end(writer) -> None:
    """Process everything available now, then stop (a restartable batch-style run of the stream)."""
    writer.trigger(availableNow=True).start().awaitTermination()

"""Reports over normalized price records: quality, rejects, unit prices, price history and sketches.

Aggregations use partial (map-side) aggregation, so a store or product holding a large share of
rows still reduces to a handful of rows per task before the shuffle.  Sketch-based reports
(HyperLogLog distinct counts, quantile summaries) keep fixed-size state per group.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.values import MONEY


def listing_quality_by_group(catalog: DataFrame) -> DataFrame:
    usable = F.col("reject_reason").isNull()
    price = F.when(usable, F.col("price_amount"))
    return (catalog.filter(F.col("store").isNotNull())
            .groupBy("store", "category_group")
            .agg(F.count_if(usable).alias("usable"),
                 F.count_if(~usable).alias("rejected"),
                 F.min(price).cast(MONEY).alias("min_price"),
                 F.max(price).cast(MONEY).alias("max_price"),
                 F.avg(price.cast("double")).alias("avg_price")))


def reject_reasons_by_run(catalog: DataFrame) -> DataFrame:
    per_reason = catalog.groupBy("import_id", "reject_reason").agg(F.count("*").alias("n"))
    run_total = F.sum("n").over(Window.partitionBy("import_id"))
    return (per_reason.withColumn("_total", run_total)
            .filter(F.col("reject_reason").isNotNull())
            .select("import_id", "reject_reason", F.col("n").alias("rejected"),
                    (F.col("n") / F.col("_total")).cast("double").alias("share")))


# Canonical unit -> (basis, divisor that turns the pack size into the basis quantity).
UNIT_BASIS = {"g": ("kg", 1000), "kg": ("kg", 1), "ml": ("l", 1000), "l": ("l", 1), "pc": ("pc", 1)}


def unit_prices(valid: DataFrame) -> DataFrame:
    basis = F.create_map(*[x for u, (b, _) in UNIT_BASIS.items() for x in (F.lit(u), F.lit(b))])
    divisor = F.create_map(*[x for u, (_, d) in UNIT_BASIS.items() for x in (F.lit(u), F.lit(float(d)))])
    base_qty = F.col("quantity_value").cast("double") / F.try_element_at(divisor, F.col("quantity_unit"))
    return (valid.filter(F.col("quantity_value") > 0)
            .select("file_path", "record_pos", "store", "normalized_name",
                    F.try_element_at(basis, F.col("quantity_unit")).alias("unit_basis"),
                    (F.col("price_amount").cast("double") / base_qty).alias("unit_price"))
            .filter(F.col("unit_basis").isNotNull()))


ORDER = ["captured_at", "file_path", "record_pos"]


def with_previous(records: DataFrame, values: list[str], bucket_seconds: int = 86400) -> DataFrame:
    """Records of store products with ``previous``: when the product's record before was captured, and its ``values``.

    The ordering window is split by capture day as well as by product, so a product with a very
    large share of records is spread over one task per day instead of one task.  The first
    record of each day takes its predecessor from the last record of the product's previous
    non-empty day, found on a small per-(product, day) table.  Records without source_id are left out.
    """
    keyed = (records.filter(F.col("source_id").isNotNull())
             .withColumn("_b", F.floor(F.unix_seconds("captured_at") / bucket_seconds)))
    record = F.struct(*ORDER, *values)
    w = Window.partitionBy("store", "source_id", "_b").orderBy(*ORDER)
    rows = keyed.withColumn("_rn", F.row_number().over(w)).withColumn("previous", F.lag(record).over(w))
    last = keyed.groupBy("store", "source_id", "_b").agg(F.max(record).alias("_last"))
    carry = last.select("store", "source_id", "_b",
                        F.lag("_last").over(Window.partitionBy("store", "source_id").orderBy("_b")).alias("_carry"))
    firsts = (rows.filter(F.col("_rn") == 1).join(carry, ["store", "source_id", "_b"], "left")
              .withColumn("previous", F.col("_carry")).drop("_carry"))
    return firsts.unionByName(rows.filter(F.col("_rn") > 1)).drop("_b", "_rn")


def price_changes(valid: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Each record whose price differs from the previous record of the same store product."""
    before = F.col("previous.price_amount")
    rows = with_previous(valid.select("store", "source_id", *ORDER, "price_amount"), ["price_amount"], bucket_seconds)
    return (rows.filter(before != F.col("price_amount"))
            .select("store", "source_id", F.col("previous.captured_at").alias("previous_captured_at"), "captured_at",
                    before.alias("previous_price"), "price_amount",
                    F.when(before != 0, (F.col("price_amount") - before).cast("double") / before.cast("double") * 100)
                    .alias("change_pct"),
                    "file_path", "record_pos"))


def shrunken_packs(valid: DataFrame) -> DataFrame:
    """Records whose pack is smaller than in the product's record before, but dearer per kilogram, liter or piece.

    Only records with a pack size are compared.  Sizes and prices per unit are compared as whole numbers, so that
    rounding makes no rise.
    """
    units = F.create_map(*[x for u, (basis, per) in UNIT_BASIS.items()
                           for x in (F.lit(u), F.struct(F.lit(basis).alias("basis"), F.lit(per).cast("int").alias("per")))])
    sized = (valid.filter("quantity_value > 0").withColumn("unit", F.try_element_at(units, F.col("quantity_unit")))
             .filter("unit is not null")
             .select("store", "source_id", *ORDER, "price_amount", F.col("unit.basis").alias("unit_basis"),
                     (F.col("quantity_value").cast("double") / F.col("unit.per")).alias("quantity"),
                     F.expr("cast(quantity_value * 1000 as decimal(18, 0)) * cast(1000 / unit.per as int)")
                     .cast("decimal(21, 0)").alias("size"),
                     F.expr("cast(price_amount * 100 as decimal(17, 0))").alias("cents")))
    rows = with_previous(sized, ["price_amount", "unit_basis", "quantity", "size", "cents"])
    rise = F.expr("(cents / cast(size as double)) / (previous.cents / cast(previous.size as double)) * 100 - 100")
    return (rows.filter("unit_basis = previous.unit_basis and size < previous.size")
            .filter("cents * previous.size > previous.cents * size")
            .select("file_path", "record_pos", "store", "source_id", "unit_basis",
                    F.col("previous.quantity").alias("previous_quantity"), "quantity",
                    F.col("previous.price_amount").alias("previous_price"), "price_amount",
                    F.when(F.col("previous.cents") > 0, rise).alias("rise_pct")))


FILLED = ["brand", "category_group", "category", "quantity"]


def complete_records(valid: DataFrame) -> DataFrame:
    """Valid records whose missing brand, categories and pack size come from other records of the same store product.

    The most frequent value fills a gap, of several the smallest; ``filled`` lists the fields.  Records without
    source_id, and fields that no record of the product has, stay as they are.
    """
    text, none = "string", F.lit(None)
    values = F.array(*[F.struct(F.lit(field).alias("field"), F.col(field).alias("text"), none.cast(text).alias("unit"),
                                none.cast("decimal(18,3)").alias("value")) for field in FILLED[:3]],
                     F.struct(F.lit("quantity").alias("field"), none.cast(text).alias("text"),
                              F.col("quantity_unit").alias("unit"), F.col("quantity_value").alias("value")))
    seen = (valid.filter("source_id is not null").select("store", "source_id", F.explode(values).alias("v"))
            .select("store", "source_id", "v.*").filter("text is not null or (unit is not null and value is not null)")
            .groupBy("store", "source_id", "field", "text", "unit", "value").count())
    usual = (seen.groupBy("store", "source_id", "field")
             .agg(F.min(F.struct((-F.col("count")).alias("times"), "text", "unit", "value")).alias("best"))
             .groupBy("store", "source_id")
             .agg(*[F.max(F.when(F.col("field") == field, F.col("best"))).alias(f"_{field}") for field in FILLED]))
    missing = {field: F.col(field).isNull() for field in FILLED[:3]}
    missing["quantity"] = F.col("quantity_value").isNull() | F.col("quantity_unit").isNull()
    filled = F.array_compact(F.array(*[F.when(missing[field] & F.col(f"_{field}").isNotNull(), F.lit(field))
                                       for field in FILLED]))
    gap = F.array_contains("filled", "quantity")
    return (valid.join(usual, ["store", "source_id"], "left").withColumn("filled", filled)
            .select("file_path", "record_pos", "store", "source_id", "normalized_name", "price_amount",
                    *[F.coalesce(field, f"_{field}.text").alias(field) for field in FILLED[:3]],
                    F.when(gap, F.col("_quantity.value")).otherwise(F.col("quantity_value")).alias("quantity_value"),
                    F.when(gap, F.col("_quantity.unit")).otherwise(F.col("quantity_unit")).alias("quantity_unit"),
                    "filled"))


def price_outliers(valid: DataFrame, factor: float = 10.0, min_records: int = 3) -> DataFrame:
    """Records priced more than ``factor`` times above or below their product's lower median.

    The median comes from an exact per-group aggregate whose state is a count per distinct
    price, so a product with very many records still aggregates map-side.
    """
    keyed = valid.filter(F.col("source_id").isNotNull())
    medians = (keyed.groupBy("store", "source_id")
               .agg(F.count("*").alias("_n"),
                    F.expr("percentile_disc(0.5) within group (order by price_amount)").cast(MONEY)
                    .alias("median_price"))
               .filter((F.col("_n") >= min_records) & (F.col("median_price") > 0)))
    joined = keyed.join(medians, ["store", "source_id"])
    times = F.lit(Decimal(str(factor)))  # compared as decimals: exactly ten times is not more than ten times
    out = joined.filter((F.col("price_amount") > F.col("median_price") * times)
                        | (F.col("price_amount") * times < F.col("median_price")))
    return out.select("file_path", "record_pos", "store", "source_id", "price_amount",
                      F.col("median_price").cast(MONEY).alias("median_price"),
                      (F.col("price_amount").cast("double") / F.col("median_price").cast("double")).alias("ratio"))


def approx_distinct_products(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct product ids per store (relative standard error ``rsd``)."""
    return valid.groupBy("store").agg(
        F.approx_count_distinct("source_id", rsd).cast("double").alias("approx_products"))


def approx_price_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles per category group from a bounded-size quantile summary (rank error ~ n/accuracy)."""
    q = F.percentile_approx("price_amount", [0.25, 0.5, 0.75], accuracy)
    return (valid.groupBy("category_group")
            .agg(F.count("*").alias("records"), q.alias("_q"))
            .select("category_group", "records",
                    F.col("_q")[0].cast(MONEY).alias("p25"),
                    F.col("_q")[1].cast(MONEY).alias("p50"),
                    F.col("_q")[2].cast(MONEY).alias("p75")))


def approx_top_names(valid: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent normalized names per store.

    Counts are exact (a partially aggregated count per name); the per-store ranking runs over
    those aggregates and Spark cuts each partition to k rows before its shuffle.
    """
    counts = valid.groupBy("store", "normalized_name").agg(F.count("*").alias("approx_count"))
    w = Window.partitionBy("store").orderBy(F.desc("approx_count"), "normalized_name")
    return (counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
            .select("store", "normalized_name", "approx_count"))


def duplicate_listings_in_run(conformed: DataFrame) -> DataFrame:
    from ..functions.values import price_amount
    ok = conformed.filter(F.col("reject_reason").isNull() & F.col("source_id").isNotNull())
    priced = ok.withColumn("_amount", price_amount(F.col("price_text"), F.col("price_number")))
    return (priced.groupBy("import_id", "source_id")
            .agg(F.count("*").alias("occurrences"),
                 F.count_distinct("_amount").alias("distinct_prices"),
                 F.min("record_pos").alias("first_pos"),
                 F.max("record_pos").alias("last_pos"))
            .filter(F.col("occurrences") >= 2))


def normalization_audit(catalog: DataFrame) -> DataFrame:
    valid = F.col("reject_reason").isNull()
    return (catalog.groupBy("import_id")
            .agg(F.count("*").alias("input_records"),
                 F.count_if(valid).alias("valid_records"),
                 F.count_distinct(F.when(valid, F.col("store"))).alias("payload_count"))
            .select("import_id", "input_records", "valid_records",
                    (F.col("input_records") - F.col("valid_records")).alias("invalid_records"),
                    "payload_count"))


def first_request(runs: DataFrame) -> DataFrame:
    """One request per import_id: the values of its smallest request_id."""
    cols = [c for c in runs.columns if c not in ("import_id", "request_id")]
    return (runs.groupBy("import_id")
            .agg(F.min_by(F.struct("request_id", *cols), F.col("request_id")).alias("_r"))
            .select("import_id", "_r.*"))


def late_landings(raw: DataFrame, runs: DataFrame, hours: float = 24) -> DataFrame:
    files = raw.groupBy("file_path").agg(F.min("import_id").alias("import_id"),
                                         F.max("landed_at").alias("landed_at"))
    req = first_request(runs).select("import_id", "finished_at")
    delay = (F.unix_micros("landed_at") - F.unix_micros("finished_at")) / F.lit(3.6e9)
    return (files.join(req, "import_id")
            .select("file_path", "import_id", "finished_at", "landed_at", delay.alias("delay_hours"))
            .filter(F.col("delay_hours") > hours))

"""Landed JSON records: read run files, fail broken files, and conform loose records to the raw schema.

A landed record is one element of a JSON-array run file, stored as a row of ``raw_listings``
with its file path and position.  Each body is parsed once into a Variant; every field is read
from that Variant, so a missing key, a JSON null and a value of the wrong type stay distinguishable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import trim_ws
from ..functions.values import iso_instant
from ..operators.normalize import store_of

RECORD_KEY = ["file_path", "record_pos"]

# The optional raw fields and, where one exists, the alias key read when the field is missing,
# null or ''.
OPTIONAL_FIELDS = [
    ("source_id", None),
    ("brand", None),
    ("category_group", "group"),
    ("category", None),
    ("quantity_text", "quantity"),
    ("product_url", None),
    ("image_url", None),
]

_JSON_OBJECT_START = r"^[ \t\n\r]*\{"


def parse_body(body: Column) -> Column:
    """The body as a Variant, or null when it is not exactly one valid JSON value.

    The parser ignores what follows a value.  So the body is parsed as the only element of an array;
    one that could close that array itself must also parse as an object's value.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    whole = ~body.contains("]") | F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}"))).isNotNull()
    single = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    return F.when(whole & single, F.try_variant_get(wrapped, "$[0]", "variant"))


def is_json_object(body: Column, parsed: Column) -> Column:
    return parsed.isNotNull() & body.rlike(_JSON_OBJECT_START)


def _optional(fields: Column, key: str, alias: str | None) -> Column:
    primary = fields[key]
    if alias is not None:
        primary = F.when(primary.isNull() | (primary == ""), fields[alias]).otherwise(primary)
    return F.nullif(trim_ws(primary), F.lit(""))


def conform(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project landed records (``import_id, file_path, record_pos, body``) onto the raw schema.

    ``reject_reason`` is 'malformed' when the body is not a JSON object, lacks the key ``store``
    or ``original_name``, has a null ``original_name``, or has a ``captured_at`` that is not an
    extended ISO-8601 string; such rows keep null ``captured_at``.  The price keeps its JSON
    type: ``price_text`` for strings, ``price_number`` for numbers, ``price_is_other`` for
    anything else present and non-null.  One output row per input row; nothing is shuffled.  Columns
    named in ``keep`` are passed on.
    """
    # Each stage is its own projection: Spark keeps a projection whose expensive results are
    # used more than once, so the parse, the fields, the type probe and the timestamp regex run once per row.
    parsed = records.select("import_id", "file_path", "record_pos", "body", *[c for c in keep if c != "body"],
                            parse_body(F.col("body")).alias("_v"))
    # All fields are taken in one walk over the object.  A store keeps its type, to tell a missing one from a JSON null.
    typed = {"store": "variant", "price": "variant"}
    names = ["store", "original_name", "price", "captured_at", *[n for pair in OPTIONAL_FIELDS for n in pair if n]]
    fields = "struct<" + ", ".join(f"{n}: {typed.get(n, 'string')}" for n in names) + ">"
    stage1 = parsed.select("import_id", "file_path", "record_pos", *keep,
                           is_json_object(F.col("body"), F.col("_v")).alias("_is_object"),
                           F.try_variant_get("_v", "$", fields).alias("_f"))
    f = F.col("_f")
    price, price_type = f["price"], F.col("_price_type")
    # Only a JSON string can read as an ISO-8601 instant.
    stage2 = stage1.select("*", F.schema_of_variant(price).alias("_price_type"), iso_instant(f["captured_at"]).alias("_instant"))
    malformed = (~F.col("_is_object") | f["store"].isNull() | f["original_name"].isNull() | F.col("_instant").isNull())
    numeric = price_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") \
        | price_type.startswith("DECIMAL")
    stage3 = stage2.select("*", malformed.alias("_malformed"))
    return stage3.select(
        "import_id", "file_path", "record_pos",
        F.try_variant_get(f["store"], "$", "string").alias("store"),
        f["original_name"].alias("original_name"),
        F.when(price_type == "STRING", F.try_variant_get(price, "$", "string")).alias("price_text"),
        F.when(numeric, F.try_variant_get(price, "$", "double")).alias("price_number"),
        (price.isNotNull() & ~F.is_variant_null(price) & (price_type != "STRING") & ~numeric)
        .alias("price_is_other"),
        F.when(~F.col("_malformed"), F.col("_instant")).alias("captured_at"),
        *[_optional(f, key, alias).alias(key) for key, alias in OPTIONAL_FIELDS],
        F.when(F.col("_malformed"), F.lit("malformed")).alias("reject_reason"), *keep,
    )


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per (file_path, record_pos): rows equal in those columns are exact copies."""
    return raw.dropDuplicates(RECORD_KEY)


def read_raw_batches(raw: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed records into readable records and a file-error table.

    A file fails as a whole when any of its bodies is not valid JSON or not a JSON object; a
    file-run request whose ``import_id`` landed nothing is a missing file.  Returns
    ``(records, file_errors)``; records keep the body exactly as landed, one row per position.
    """
    records = distinct_records(raw.select("import_id", "file_path", "record_pos", "body"))
    parsed = parse_body(F.col("body"))
    checked = records.withColumn(
        "_error", F.when(parsed.isNull(), F.lit("invalid_json"))
        .when(~is_json_object(F.col("body"), parsed), F.lit("not_an_object")))
    # Partial aggregation keeps this shuffle small even when one file holds a large share of rows.
    bad_files = (checked.filter(F.col("_error").isNotNull())
                 .groupBy("file_path")
                 .agg(F.min("import_id").alias("import_id"), F.min("_error").alias("reason")))
    good = checked.join(bad_files.select("file_path"), "file_path", "left_anti").drop("_error")
    missing = (runs.filter(F.col("source_kind") == "file")
               .select("import_id", F.col("source_path").alias("file_path")).dropDuplicates(["import_id"])
               .join(raw.select("import_id").distinct(), "import_id", "left_anti")
               .withColumn("reason", F.lit("missing_file")))
    errors = bad_files.select("import_id", "file_path", "reason").unionByName(missing)
    return good.select("import_id", "file_path", "record_pos", "body"), errors


def profile_fields(raw: DataFrame) -> DataFrame:
    """Per store, top-level field and JSON type: how many landed objects have it, their share, and since when.

    The store is the landed ``store`` value's canonical name; unknown stores are one group.
    """
    kind = F.schema_of_variant
    types = [("STRING", "string"), ("VOID", "null"), ("BOOLEAN", "boolean"), ("ARRAY", "array"), ("OBJECT", "object")]

    def json_type(value: Column) -> Column:
        named = F.lit("number")
        for prefix, name in types:
            named = F.when(kind(value).startswith(prefix), F.lit(name)).otherwise(named)
        return named

    fields = F.map_entries(F.try_variant_get("_v", "$", "map<string,variant>"))
    typed = F.transform(fields, lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("json_type")))
    objects = (raw.withColumn("_v", parse_body(F.col("body"))).filter(is_json_object(F.col("body"), F.col("_v")))
               .select(*RECORD_KEY, "landed_at", store_of(F.try_variant_get("_v", "$.store", "string")).alias("store"), typed.alias("_f"))
               .dropDuplicates(RECORD_KEY))
    # A row without a field stands for the object itself, so that objects are counted in the same pass.
    itself = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("json_type")))
    counts = (objects.select("store", "landed_at", F.explode(F.concat("_f", itself)).alias("_f"))
              .groupBy("store", "_f.field", "_f.json_type")
              .agg(F.count("*").alias("records"), F.min("landed_at").alias("first_landed_at"),
                   F.max("landed_at").alias("last_landed_at")))
    total = F.max(F.when(F.col("field").isNull(), F.col("records"))).over(Window.partitionBy("store"))
    return (counts.withColumn("share", F.col("records") / total).filter("field is not null")
            .select("store", "field", "json_type", "records", "share", "first_landed_at", "last_landed_at"))

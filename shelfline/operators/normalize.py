"""Record normalization: stores, names, prices, pack sizes, category slugs and groups.

Every step is a narrow, row-local projection (no shuffle).  ``normalize_catalog`` chains them and
computes a single ``reject_reason`` column, so valid and rejected rows come from one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_label, clean_name, nfkc, slug_of_clean, slugify, trim_ws
from ..functions.values import is_absolute_url, price_amount, quantity

# Store aliases (trimmed, lowercased) and the canonical store name each stands for.
STORE_ALIASES = {
    "aldi": "ALDI",
    "jumbo": "Jumbo",
    "vomar": "Vomar",
    "ah": "Albert Heijn",
    "albert heijn": "Albert Heijn",
}

STORES = ["ALDI", "Jumbo", "Vomar", "Albert Heijn"]

# Canonical category groups in rule order, each with the keywords that select it by substring.
GROUP_RULES = [
    ("zuivel-boter-en-eieren",
     ["zuivel", "dairy", "melk", "yoghurt", "kaas", "boter", "eieren", "eggs"]),
    ("aardappelen-groente-en-fruit",
     ["aardappel", "aardappelen", "groente", "groenten", "fruit", "produce", "vegetable",
      "vegetables", "salade"]),
    ("brood-en-gebak",
     ["brood", "bakery", "bakkerij", "bakken", "gebak", "ontbijt", "breakfast", "granen", "cereal",
      "beschuit", "crackers"]),
    ("frisdrank-en-sappen",
     ["drank", "drinks", "beverage", "beverages", "frisdrank", "sap", "sappen", "water", "koffie",
      "thee"]),
]

GROUPS = [g for g, _ in GROUP_RULES]


def store_of(alias: Column, aliases: dict[str, str] | None = None) -> Column:
    """Canonical store for an alias: trimmed and lowercased, then looked up; unknown gives null."""
    mapping = aliases or STORE_ALIASES
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(lookup, F.lower(trim_ws(alias)))


def group_of_label(cleaned: Column, rules=None) -> Column:
    """First rule whose keyword is a substring of the cleaned label, else null."""
    out = None
    for group, words in rules or GROUP_RULES:
        hit = F.lit(False)
        for w in words:
            hit = hit | cleaned.contains(w)
        out = F.when(hit, F.lit(group)) if out is None else out.when(hit, F.lit(group))
    return out


def category_group(group_nfkc: Column, category_nfkc: Column, rules=None) -> Column:
    """Group rules over the group label, then the leaf label; else the slug of the group label."""
    return F.coalesce(group_of_label(clean_label(group_nfkc), rules),
                      group_of_label(clean_label(category_nfkc), rules),
                      slugify(group_nfkc))


def with_nfkc(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``_n_<col>`` NFKC copies of text columns in one Arrow-batched Python stage."""
    return df.select("*", *[nfkc(F.col(c)).alias(f"_n_{c}") for c in columns])


def resolve_stores(conformed: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    return conformed.select("file_path", "record_pos", F.col("store").alias("store_raw"),
                            store_of(F.col("store"), aliases).alias("store"))


def normalize_names(conformed: DataFrame) -> DataFrame:
    n = with_nfkc(conformed, ["original_name"])
    return n.select("file_path", "record_pos", "original_name",
                    clean_name(F.col("_n_original_name")).alias("normalized_name"))


def normalize_prices(conformed: DataFrame) -> DataFrame:
    return conformed.select("file_path", "record_pos", "price_text", "price_number",
                            price_amount(F.col("price_text"), F.col("price_number")).alias("price_amount"))


def extract_quantities(conformed: DataFrame) -> DataFrame:
    n = with_nfkc(conformed, ["original_name", "quantity_text"])
    source = F.coalesce(F.col("quantity_text"), F.col("original_name"))
    q = quantity(clean_name(F.coalesce(F.col("_n_quantity_text"), F.col("_n_original_name"))))
    return n.select("file_path", "record_pos", source.alias("quantity_source"),
                    q["value"].alias("quantity_value"), q["unit"].alias("quantity_unit"))


def slug_categories(conformed: DataFrame) -> DataFrame:
    n = with_nfkc(conformed, ["category"])
    return n.select("file_path", "record_pos", F.col("category").alias("category_label"),
                    slugify(F.col("_n_category")).alias("category"))


def classify_category_groups(conformed: DataFrame) -> DataFrame:
    n = with_nfkc(conformed, ["category_group", "category"])
    return n.select("file_path", "record_pos", F.col("category_group").alias("group_label"),
                    F.col("category").alias("category_label"),
                    category_group(F.col("_n_category_group"), F.col("_n_category")).alias("category_group"))


def price_violations(store: Column, original_name: Column, normalized_name: Column,
                     amount: Column, qty: Column, product_url: Column, image_url: Column,
                     captured_at: Column) -> Column:
    """Price-record contract rules broken by a row, in rule order; empty means valid."""
    checks = [
        ("store", ~F.coalesce(store.isin(*STORES), F.lit(False))),
        ("original_name", F.coalesce(trim_ws(original_name), F.lit("")) == ""),
        ("normalized_name", F.coalesce(normalized_name, F.lit("")) == ""),
        ("price_amount", amount.isNull() | (amount < 0)),
        ("quantity_value", qty.isNotNull() & (qty <= 0)),
        ("product_url", product_url.isNotNull() & ~is_absolute_url(product_url)),
        ("image_url", image_url.isNotNull() & ~is_absolute_url(image_url)),
        ("captured_at", captured_at.isNull()),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                    lambda x: x.isNotNull())


CATALOG_COLUMNS = ["import_id", "file_path", "record_pos", "source_id", "store", "category_group",
                   "category", "brand", "original_name", "normalized_name", "price_amount",
                   "quantity_value", "quantity_unit", "product_url", "image_url", "captured_at",
                   "reject_reason"]


def normalize_records(conformed: DataFrame, aliases: dict[str, str] | None = None,
                      with_violations: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply every normalization to conformed rows and give each row one reject reason.

    Reasons, first match wins: 'malformed', 'unknown_store', 'empty_name', 'bad_price',
    'contract' (a price-record rule is broken); null means a valid price record.
    Columns named in ``keep`` are passed on.
    """
    n = with_nfkc(conformed, ["original_name", "quantity_text", "category_group", "category"])
    # Separate projections for results used more than once (cleaned texts, the parsed pack size,
    # the amount), so each expensive expression is evaluated once per row.
    cleaned = n.select(
        "*",
        clean_name(F.col("_n_original_name")).alias("normalized_name_"),
        F.when(F.col("_n_quantity_text").isNotNull(), clean_name(F.col("_n_quantity_text"))).alias("_clean_quantity"),
        clean_label(F.col("_n_category_group")).alias("_group_label"),
        clean_label(F.col("_n_category")).alias("_leaf_label"))
    # Without a quantity text the name, cleaned already, tells the pack size.
    q = quantity(F.coalesce("_clean_quantity", "normalized_name_"))
    parsed = cleaned.select("*", q.alias("_q"),
                            price_amount(F.col("price_text"), F.col("price_number")).alias("price_amount_"))
    out = parsed.select(
        "import_id", "file_path", "record_pos", "source_id",
        store_of(F.col("store"), aliases).alias("store"),
        F.coalesce(group_of_label(F.col("_group_label")), group_of_label(F.col("_leaf_label")),
                   slug_of_clean(F.col("_group_label"))).alias("category_group"),
        slug_of_clean(F.col("_leaf_label")).alias("category"),
        trim_ws(F.col("brand")).alias("brand"),
        trim_ws(F.col("original_name")).alias("original_name"),
        F.col("normalized_name_").alias("normalized_name"),
        F.col("price_amount_").alias("price_amount"),
        F.col("_q.value").alias("quantity_value"), F.col("_q.unit").alias("quantity_unit"),
        "product_url", "image_url", "captured_at",
        F.col("reject_reason").alias("_conform_reason"), *keep)
    violations = price_violations(F.col("store"), F.col("original_name"), F.col("normalized_name"),
                                  F.col("price_amount"), F.col("quantity_value"),
                                  F.col("product_url"), F.col("image_url"), F.col("captured_at"))
    out = out.select("*", violations.alias("violations"))
    reason = (F.when(F.col("_conform_reason").isNotNull(), F.col("_conform_reason"))
              .when(F.col("store").isNull(), F.lit("unknown_store"))
              .when(F.col("normalized_name") == "", F.lit("empty_name"))
              .when(F.col("price_amount").isNull(), F.lit("bad_price"))
              .when(F.size("violations") > 0, F.lit("contract")))
    out = out.withColumn("reject_reason", reason)
    cols = CATALOG_COLUMNS + (["violations"] if with_violations else [])
    return out.select(*cols, *keep)


def validate_price_records(catalog: DataFrame) -> DataFrame:
    """Candidate price records (reject reason null or 'contract') with the rules each breaks."""
    allowed = set(CATALOG_COLUMNS) | {"violations"}
    undeclared = [c for c in catalog.columns if c not in allowed]
    if undeclared:
        raise ValueError(f"undeclared columns in price records: {undeclared}")
    return (catalog.filter(F.col("reject_reason").isNull() | (F.col("reject_reason") == "contract"))
            .select("file_path", "record_pos", "violations"))

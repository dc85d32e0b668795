"""Value parsers as column expressions: prices, pack sizes, ISO timestamps, URLs and UTC calendar parts.

All of them are total: a value that cannot be read becomes null, never an error, so one bad
record cannot fail a task (ANSI mode is on, hence ``try_cast`` and ``try_element_at``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WS

MONEY = "decimal(18,2)"
QUANTITY = "decimal(18,3)"

# Known unit words, the canonical unit each maps to and the factor applied to its amount.
UNIT_WORDS = {
    "g": ("g", 1), "gram": ("g", 1), "grams": ("g", 1), "gr": ("g", 1),
    "kg": ("kg", 1), "kilo": ("kg", 1), "kilos": ("kg", 1), "kilogram": ("kg", 1),
    "kilograms": ("kg", 1),
    "ml": ("ml", 1), "milliliter": ("ml", 1), "milliliters": ("ml", 1), "millilitre": ("ml", 1),
    "millilitres": ("ml", 1),
    "cl": ("ml", 10), "centiliter": ("ml", 10), "centiliters": ("ml", 10),
    "centilitre": ("ml", 10), "centilitres": ("ml", 10),
    "l": ("l", 1), "liter": ("l", 1), "liters": ("l", 1), "litre": ("l", 1), "litres": ("l", 1),
    "pc": ("pc", 1), "piece": ("pc", 1), "pieces": ("pc", 1), "pcs": ("pc", 1), "stuk": ("pc", 1),
    "stuks": ("pc", 1), "stukken": ("pc", 1), "st": ("pc", 1), "stk": ("pc", 1),
}


def price_from_number(number: Column) -> Column:
    """A JSON number as an amount: half-even to 2 places, negative gives null."""
    d = number.try_cast("decimal(38,18)")
    return F.when(d >= 0, F.bround(d, 2).try_cast(MONEY))


def price_from_text(text: Column) -> Column:
    """A price string as an amount.

    Lowercase; drop 'euro', 'eur', '€' and ',-'; keep digits, ',', '.' and '-'.  The last
    separator is the decimal point only when one or two characters follow it; every other
    separator is dropped.  The rest must read as a decimal number; negative gives null.
    """
    t = F.lower(text)
    for token in ("euro", "eur", "€", ",-"):
        t = F.replace(t, F.lit(token), F.lit(""))
    t = F.regexp_replace(t, r"[^0-9,.\-]", "")
    # One chain in which each step is used once: Spark would work a step out again for every use of it.
    t = F.replace(F.regexp_replace(t, r"[,.](?![^,.]{1,2}$)", ""), F.lit(","), F.lit("."))
    return F.regexp_extract(t, r"^(?:\d+(?:\.\d*)?|\.\d+|-0+(?:\.0*)?|-\.0+)$", 0).try_cast(MONEY)


def price_amount(price_text: Column, price_number: Column) -> Column:
    return F.when(price_text.isNotNull(), price_from_text(price_text)) \
        .otherwise(price_from_number(price_number))


def unit_map() -> Column:
    items = []
    for word, (unit, factor) in UNIT_WORDS.items():
        items += [F.lit(word), F.struct(F.lit(unit).alias("unit"), F.lit(factor).alias("factor"))]
    return F.create_map(*items)


def quantity(cleaned: Column) -> Column:
    """Pack size of a cleaned text as struct(value decimal(18,3), unit).

    The first 'count x amount word' wins when its word is a known unit (value = count ×
    amount × factor); otherwise the leftmost 'amount word' with a known unit; else nulls.
    """
    units = unit_map()
    multi = rf"(\d+)[{WS}]*[x×][{WS}]*(\d+(?:[.,]\d+)?)[{WS}]*([a-z]+)\b"
    multi = "(?U)" + multi
    m_count = F.regexp_extract(cleaned, multi, 1)
    m_amount = F.regexp_extract(cleaned, multi, 2)
    m_unit = F.try_element_at(units, F.regexp_extract(cleaned, multi, 3))
    single = rf"(?U)(\d+(?:[.,]\d+)?)[{WS}]*([a-z]+)\b"
    pairs = F.arrays_zip(F.regexp_extract_all(cleaned, F.lit(single), 1).alias("amount"),
                         F.regexp_extract_all(cleaned, F.lit(single), 2).alias("word"))
    first_known = F.get(F.filter(pairs, lambda p: F.map_contains_key(units, p["word"])), 0)
    s_unit = F.try_element_at(units, first_known["word"])

    def amount(text: Column) -> Column:
        return F.replace(text, F.lit(","), F.lit(".")).try_cast("decimal(38,9)")

    multi_value = F.try_multiply(F.try_multiply(m_count.try_cast("decimal(38,0)"), amount(m_amount)),
                                 m_unit["factor"].cast("decimal(38,0)"))
    single_value = F.try_multiply(amount(first_known["amount"]), s_unit["factor"].cast("decimal(38,0)"))
    use_multi = m_unit.isNotNull()
    raw_value = F.when(use_multi, multi_value).otherwise(single_value)
    unit = F.when(use_multi, m_unit["unit"]).otherwise(s_unit["unit"])
    value = F.bround(raw_value, 3).try_cast(QUANTITY)
    return F.struct(value.alias("value"), F.when(value.isNotNull(), unit).alias("unit"))


# 'YYYY-MM-DD', optionally 'T' or ' ' and 'hh:mm', optional ':ss' with up to 6 fraction digits,
# optional 'Z' or '+hh:mm' / '-hh:mm'.
ISO_INSTANT = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?\z"


def iso_instant(text: Column) -> Column:
    """An extended ISO-8601 calendar date or date-time as an instant; naive text means UTC."""
    date = F.regexp_extract(text, ISO_INSTANT, 1)
    hm = F.regexp_extract(text, ISO_INSTANT, 2)
    sec = F.regexp_extract(text, ISO_INSTANT, 3)
    frac = F.regexp_extract(text, ISO_INSTANT, 4)
    zone = F.regexp_extract(text, ISO_INSTANT, 5)
    canonical = F.concat(
        date, F.lit(" "),
        F.when(hm == "", F.lit("00:00")).otherwise(hm), F.lit(":"),
        F.when(sec == "", F.lit("00")).otherwise(sec), frac,
        F.when(zone.isin("", "Z"), F.lit("+00:00")).otherwise(zone))
    return F.when(text.rlike(ISO_INSTANT), canonical.try_cast("timestamp"))


# An absolute http(s) URL: scheme in any case, a host without white space, '/', '?' or '#',
# then optionally '/', '?' or '#' and any text without white space.
ABSOLUTE_URL = rf"(?U)^[hH][tT][tT][pP][sS]?://[^{WS}/?#]+(?:[/?#][^{WS}]*)?\z"


def is_absolute_url(url: Column) -> Column:
    return url.rlike(ABSOLUTE_URL)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """An instant truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def is_real_date(text: Column) -> Column:
    """True when the text is a real calendar date written YYYY-MM-DD."""
    return text.rlike(r"^\d{4}-\d{2}-\d{2}\z") & F.try_to_date(text, "yyyy-MM-dd").isNotNull()

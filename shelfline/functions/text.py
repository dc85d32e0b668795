"""Text cleaning expressions: white space, NFKC, product names, category labels and slugs.

Everything here returns a Column built from built-in functions, except ``nfkc``, which is the one
Arrow-batched Python stage (Spark has no Unicode normalization function).  Only non-ASCII values
cross into Python: NFKC leaves ASCII text unchanged, so ASCII rows are sent as null and kept as is.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode white space as Python's str.isspace() sees it: the Unicode White_Space set plus the
# four ASCII separators U+001C..U+001F.  Used inside (?U) patterns.
WS = r"\s\x1c-\x1f"

# A Unicode word character: letters, numerics and underscore (Java's (?U)\w would also keep
# combining marks, which Python's word class does not).
WORD = r"\p{L}\p{N}_"

# Whole-word unit spellings and the short form each becomes, in the order they are applied.
UNIT_SPELLINGS = [
    ("kg", ["kilograms", "kilogram", "kilos", "kilo", "kg"]),
    ("g", ["grams", "gram", "gr", "g"]),
    ("ml", ["milliliters", "milliliter", "millilitres", "millilitre", "ml"]),
    ("cl", ["centiliters", "centiliter", "centilitres", "centilitre", "cl"]),
    ("l", ["liters", "liter", "litres", "litre", "l"]),
    ("pc", ["stukken", "stuks", "stuk", "stk", "st", "pcs", "pc", "pieces", "piece"]),
]


def _nfkc_values(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else None)


_nfkc_udf = F.pandas_udf(_nfkc_values, T.StringType())


def is_ascii(c: Column) -> Column:
    return c.rlike(r"^[\x00-\x7f]*$")


def nfkc(c: Column) -> Column:
    """Unicode NFKC of a string column; ASCII values skip the Python round trip."""
    return F.coalesce(_nfkc_udf(F.when(~is_ascii(c), c)), c)


def trim_ws(c: Column) -> Column:
    """Strip Unicode white space from both ends (Spark's trim strips only U+0020)."""
    return F.regexp_replace(c, rf"(?U)^[{WS}]+|[{WS}]+$", "")


def is_blank(c: Column) -> Column:
    return c.isNull() | (trim_ws(c) == "")


def clean_name(nfkc_text: Column) -> Column:
    """The normalized search name of a text that has already been NFKC-normalized.

    Steps, in order: null to ''; trim; lowercase; '&' to ' and '; decimal comma to point;
    runs of '/', '_', '-' to a space; 'x' or '×' between digits to ' x '; whole-word unit
    spellings to their short form; one space between a number and a following unit; anything
    but word characters, white space, '.' and '%' to a space; collapse white space and trim.
    """
    t = F.lower(trim_ws(F.coalesce(nfkc_text, F.lit(""))))
    t = F.regexp_replace(t, "&", " and ")
    t = F.regexp_replace(t, r"(?U)(?<=\d),(?=\d)", ".")
    t = F.regexp_replace(t, r"[/_-]+", " ")
    t = F.regexp_replace(t, rf"(?U)(?<=\d)[{WS}]*[x×][{WS}]*(?=\d)", " x ")
    for short, spellings in UNIT_SPELLINGS:
        t = F.regexp_replace(t, r"(?U)\b(?:" + "|".join(spellings) + r")\b", short)
    t = F.regexp_replace(t, rf"(?U)(\d+(?:\.\d+)?)[{WS}]*(kg|g|ml|cl|l|pc)\b", "$1 $2")
    t = F.regexp_replace(t, rf"(?U)[^{WORD}{WS}.%]+", " ")
    t = F.regexp_replace(t, rf"(?U)[{WS}]+", " ")
    return F.trim(t)


def clean_label(nfkc_text: Column) -> Column:
    """A category label cleaned for keyword tests: lowercase, punctuation to spaces, trimmed."""
    t = trim_ws(F.lower(F.coalesce(nfkc_text, F.lit(""))))
    t = F.regexp_replace(t, rf"(?U)[^{WORD}{WS}-]+", " ")
    t = F.regexp_replace(t, rf"(?U)[_{WS}]+", " ")
    return F.trim(t)


def slugify(nfkc_text: Column) -> Column:
    """Slug of a category label, see ``slug_of_clean``."""
    return slug_of_clean(clean_label(nfkc_text))


def slug_of_clean(label: Column) -> Column:
    """Slug of a cleaned category label: spaces to '-', '-' runs collapsed and stripped; '' to null."""
    t = F.regexp_replace(F.replace(label, F.lit(" "), F.lit("-")), "-+", "-")
    t = F.regexp_replace(t, "^-+|-+$", "")
    return F.nullif(t, F.lit(""))

"""Price feed, offers, comparisons, indexes and matches judged by product codes, on rows made up for the tests."""

import datetime as dt
import itertools
import json
import math
from decimal import Decimal

from shelfline.operators import analytics
from shelfline.sources import landed

KEY = "store string, normalized_name string, quantity_value decimal(18,3), quantity_unit string"
PRICE = "price_amount decimal(18,2), captured_at timestamp"


def at(month, day, hour=12):
    return dt.datetime(2026, month, day, hour)


def _codes(spark):
    # One code on very many keys, some keys with several codes, and keys without a pack size.
    rows = [(s, f"melk {i}", Decimal(1), "l", "1") for s in ("ALDI", "Jumbo", "Vomar") for i in range(30)]
    rows += [("ALDI", "melk 1", Decimal(1), "l", "2"), ("Jumbo", "melk 2", Decimal(1), "l", "2"),
             ("Jumbo", "kaas", None, None, "3"), ("Vomar", "jonge kaas", None, None, "3"), ("Vomar", "brood", None, None, "4")]
    return rows, spark.createDataFrame(rows, f"{KEY}, code string")


def test_fields_are_profiled_by_type(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    bodies = ['{"store": " Aldi", "a b\'\\"": 1, "x": null}', '{"store": "aldi", "x": [1], "x": {"y": 1}}',
              '{}', '{"store": "aldi", "x": 1.5, "X": true}', '[1]', '{"broken"']
    rows = [("f", i, at(1, 1 + i), b) for i, b in enumerate(bodies)] + [("f", 0, at(1, 1), bodies[0])]
    df = spark.createDataFrame(rows, "file_path string, record_pos long, landed_at timestamp, body string")
    got = {(r.store, r.field, r.json_type): (r.records, r.share) for r in landed.profile_fields(df).collect()}
    third = 1 / 3
    assert got == {("ALDI", "store", "string"): (3, 1.0), ("ALDI", "a b'\"", "number"): (1, third),
                   ("ALDI", "x", "null"): (1, third), ("ALDI", "x", "object"): (1, third),
                   ("ALDI", "x", "number"): (1, third), ("ALDI", "X", "boolean"): (1, third)}


RECORD = ("file_path string, record_pos long, store string, source_id string, normalized_name string, "
          "price_amount decimal(18,2), quantity_value decimal(18,3), quantity_unit string, captured_at timestamp, "
          "brand string, category_group string, category string")


def record(pos, source_id, price, size, unit, day, brand=None, group=None, category=None, store="ALDI", name="melk"):
    return ("f", pos, store, source_id, name, Decimal(price), size and Decimal(size), unit, at(1, day), brand, group, category)


def test_smaller_packs_at_a_higher_price_per_unit(spark):
    rows = [record(0, "p", "2.00", "1", "l", 1), record(1, "p", "1.50", "750", "ml", 2),  # the same per liter
            record(2, "p", "1.50", "500", "ml", 3), record(3, "p", "1.50", None, None, 4),
            record(4, "p", "1.40", "400", "ml", 5), record(5, "p", "9.00", "100", "g", 6),  # another basis
            record(6, "q", "0.00", "2", "pc", 1), record(7, "q", "1.00", "1", "pc", 2),
            record(8, None, "1.00", "2", "pc", 1), record(9, None, "5.00", "1", "pc", 2)]
    found = {r.record_pos: r for r in analytics.shrunken_packs(spark.createDataFrame(rows, RECORD)).collect()}
    assert set(found) == {2, 4, 7}
    assert (found[2].previous_quantity, found[2].quantity, found[2].unit_basis) == (0.75, 0.5, "l")
    assert math.isclose(found[2].rise_pct, 50) and math.isclose(found[4].rise_pct, 100 * (3.5 / 3 - 1))
    assert found[7].rise_pct is None and found[4].previous_price == Decimal("1.50")


def test_gaps_are_filled_with_the_usual_value(spark):
    rows = [record(0, "p", "1", None, None, 1), record(1, "p", "1", "1", "l", 1, "B", "g", "b"),
            record(2, "p", "1", "1000", "ml", 1, "b", "g", "a"), record(3, "p", "1", "1", "l", 1, "b"),
            record(4, "q", "1", None, None, 1, None, "other"), record(5, None, "1", None, None, 1)]
    found = {r.record_pos: r for r in analytics.complete_records(spark.createDataFrame(rows, RECORD)).collect()}
    values = {n: (r.brand, r.category_group, r.category, r.quantity_value, r.quantity_unit, r.filled) for n, r in found.items()}
    assert values == {
        0: ("b", "g", "a", Decimal("1"), "l", ["brand", "category_group", "category", "quantity"]),
        1: ("B", "g", "b", Decimal("1"), "l", []), 2: ("b", "g", "a", Decimal("1000"), "ml", []),
        3: ("b", "g", "a", Decimal("1"), "l", ["category_group", "category"]),
        4: (None, "other", None, None, None, []), 5: (None, None, None, None, None, [])}

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfline.functions.values import price_from_text
from shelfline.operators import normalize
from shelfline.sources import landed


def records(spark, bodies):
    rows = [("run-1", "f.json", i, b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "import_id string, file_path string, record_pos bigint, body string")


def base(**kw):
    rec = {"store": "Jumbo", "original_name": "Melk", "price": "1,00", "captured_at": "2026-03-01T10:00:00Z"}
    rec.update(kw)
    return rec


def normalized(spark, bodies):
    conformed = landed.conform(records(spark, bodies))
    return normalize.normalize_records(conformed, with_violations=True).orderBy("record_pos").collect()


def test_names(spark):
    names = [" Campina Halfvolle-Melk 1L ", "Crème fraîche 30% 500gram", "St. Paulin",
             "Chips & Dip 2,5 kilo", "Cola 6×33cl", "ＡＢＣ １２ gram"]
    rows = normalized(spark, [base(original_name=n) for n in names])
    assert [r.normalized_name for r in rows] == [
        "campina halfvolle melk 1 l", "crème fraîche 30% 500gram", "pc. paulin",
        "chips and dip 2.5 kg", "cola 6 x 33 cl", "abc 12 g"]


@pytest.mark.parametrize("price,expected", [
    ("€ 1,99", "1.99"), ("EUR 1.234,56", "1234.56"), ("1.234", "1234.00"), (1.234, "1.23"),
    ("2,-", "2.00"), ("2.-", None), (",99", "0.99"), ("2 voor 3,00", "23.00"), ("gratis", None),
    (True, None), (-1, None), (0, "0.00"), (2.675, "2.68"), (None, None), ("-0,50", None),
    ("99999999999999999999", None),
])
def test_prices(spark, price, expected):
    rows = normalized(spark, [base(price=price)])
    got = rows[0].price_amount
    assert (str(got) if got is not None else None) == expected
    assert rows[0].reject_reason == (None if expected is not None else "bad_price")


@pytest.mark.parametrize("text,value,unit", [
    ("6 x 33 cl", "1980.000", "ml"), ("2 x 3 x 100 g", "100.000", "g"), ("1/2 l", "2.000", "l"),
    ("1.000 g", "1.000", "g"), ("0 g", "0.000", "g"), ("4 X 400gr", "1600.000", "g"),
    ("1,5 liter", "1.500", "l"), ("per stuk", None, None), ("10 stuks", "10.000", "pc"),
])
def test_quantities(spark, text, value, unit):
    rows = normalized(spark, [base(quantity_text=text)])
    got = rows[0].quantity_value
    assert (str(got) if got is not None else None, rows[0].quantity_unit) == (value, unit)


def test_quantity_falls_back_to_name_only_when_missing(spark):
    rows = normalized(spark, [base(original_name="Melk 1 l"),
                              base(original_name="Melk 1 l", quantity_text="los"),
                              base(original_name="Melk 1 l", quantity="2 l")])
    assert [(r.quantity_value, r.quantity_unit) for r in rows] == [
        (Decimal("1.000"), "l"), (None, None), (Decimal("2.000"), "l")]


def test_categories(spark):
    rows = normalized(spark, [
        base(category="Verse zuivel"), base(category="Aanbiedingen & acties"),
        base(category="Sinaasappels"), base(category_group="Diepvries", category="Pizza"),
        base(group="Zuivel, boter en eieren", category="Kaas"), base(category_group="   ", group="Brood"),
    ])
    assert [r.category for r in rows][:2] == ["verse-zuivel", "aanbiedingen-acties"]
    assert rows[2].category_group == "frisdrank-en-sappen"
    assert rows[3].category_group == "diepvries"
    assert rows[4].category_group == "zuivel-boter-en-eieren"
    # A blank value blocks the alias and then becomes null.
    assert rows[5].category_group is None


def test_reject_reasons(spark):
    rows = normalized(spark, [
        "not json", [1, 2], {"original_name": "x", "price": 1, "captured_at": "2026-01-01"},
        base(original_name=None), base(captured_at="20260101T100000"), base(store="Lidl"),
        base(original_name="!!!"), base(price="gratis"), base(product_url="/p/1"),
        base(quantity_text="0 g"), base(store=" AH ", captured_at="2026-01-01 10:00+01:00"),
        base(store=None),
    ])
    assert [r.reject_reason for r in rows] == [
        "malformed", "malformed", "malformed", "malformed", "malformed", "unknown_store",
        "empty_name", "bad_price", "contract", "contract", None, "unknown_store"]
    assert rows[8].violations == ["product_url"]
    assert rows[9].violations == ["quantity_value"]
    assert rows[10].store == "Albert Heijn"
    assert str(rows[10].captured_at.isoformat()) in ("2026-01-01T09:00:00",)


def test_conform_keeps_price_type(spark):
    conformed = landed.conform(records(spark, [base(price="1.5"), base(price=1.5), base(price=True),
                                               base(price=None), base(source_id=12345)]))
    rows = conformed.orderBy("record_pos").collect()
    assert [(r.price_text, r.price_number, r.price_is_other) for r in rows] == [
        ("1.5", None, False), (None, 1.5, False), (None, None, True), (None, None, False),
        ("1,00", None, False)]
    assert rows[4].source_id == "12345"


def test_a_price_text_is_parsed_in_one_chain(spark):
    parsed = price_from_text(F.col("t"))
    assert str(parsed).count("lower(") == 1  # a step that stands there twice is worked out twice for every record
    texts = {"€ 1.234,5": "1234.50", "1,234": "1234.00", "2,-": "2.00", ",99": "0.99", "-0,00": "0.00", "-1": None, "1-2": None,
             "": None, "9" * 17: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parsed.cast("string").alias("p")).collect()
    assert {r.t: r.p for r in rows} == texts

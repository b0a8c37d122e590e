from datetime import date

from tallyworks.functions import text
from tests.support import evaluate


def test_extract_product_name(spark):
    cases = {
        "Gold Tier - 12": "Gold",
        "Premium - Plus 6": "Premium Plus",
        "Tier 1 - Gold": "",
        "Tier A": " A",
        "12 ÉLAN-Tier": "Élan",
        "Frontier": "Fron",
        "slate  flex/max": "Slate  Flex/max",
        "123": None,
        "": None,
        None: None,
    }
    assert evaluate(
        spark, text.extract_product_name("tier"), "tier string", list(cases)
    ) == list(cases.values())


def test_parse_iso_date_returns_null_for_invalid_input(spark):
    invalid_dates = ["2019-02-29", "2020-1-5", "0000-00-00", "0000-01-01", "", None]
    invalid_dates += [" 2020-01-05", "2020-01-05\n", "2020-01-05 10:00"]
    parsed_dates = evaluate(
        spark, text.parse_iso_date("day"), "day string", ["2020-02-29", *invalid_dates]
    )
    assert parsed_dates == [date(2020, 2, 29)] + [None] * len(invalid_dates)


def test_format_code_label_keeps_separator_for_nulls(spark):
    rows = [("A", "Farms"), ("A", None), (None, None)]
    assert evaluate(
        spark, text.format_code_label("a", "b"), "a string, b string", rows
    ) == ["A - Farms", "A - ", " - "]

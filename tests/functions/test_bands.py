from math import inf, nan

import pytest

from tallyworks.functions import bands
from tests.support import evaluate

EXPECTED_LABELS = {
    "DELINQUENCY": {
        0: "0-3",
        3.9: "0-3",
        4: "4-14",
        18: "15-29",
        179.9: "150-179",
        180: "180+",
        nan: None,
        None: None,
    },
    "REVENUE": {
        -1: "0-119K",
        120_000: "120-174K",
        300_000: "200-499K",
        1e7: ">=10M",
        None: "No Rev Info",
    },
    "REVENUE_COARSE": {
        140_000: "0-174K",
        175_000: "175-199K",
        200_000: "200K+",
        None: "No Rev Info",
    },
    "YEARS_IN_BUSINESS": {
        **{-1: "0", 0: "0", 0.5: "1", 9: "9", 9.5: "10-14", 23: "20-24", 99: "50-99"},
        **{inf: "100+", nan: "No Info"},
    },
    "CREDIT_SCORE": {
        399: None,
        400: "400-449",
        425: "400-449",
        851: "850-899",
        900: None,
        None: None,
    },
    "CREDIT_SCORE_SHIFTED": {
        399: "400-449",
        400: "400-449",
        425: "450-499",
        850: "850-899",
        851: None,
    },
    "LOAN_AMOUNT": {
        -0.01: None,
        0: "$0-49K",
        50_000: "$50-99K",
        849_999: "$800-849K",
        850_000: None,
    },
    "TERM_MONTHS": {-1: None, 0: "1-3", 4: "4-6", 18: "16-18", 19: ">18"},
    "DEAL_SIZE": {
        -5: "0-99K",
        100_000: "100-199K",
        349_999.99: "200-349K",
        350_000: "350K+",
        None: None,
    },
}


@pytest.mark.parametrize("name", EXPECTED_LABELS)
def test_labels_at_band_boundaries(spark, name):
    values = [
        None if value is None else float(value) for value in EXPECTED_LABELS[name]
    ]
    assert evaluate(spark, getattr(bands, name).label("x"), "x double", values) == list(
        EXPECTED_LABELS[name].values()
    )


def test_rank_supports_descending_order(spark):
    ranks = evaluate(
        spark,
        bands.LOAN_AMOUNT.rank("x", descending=True),
        "x int",
        [0, 50_000, 849_999, 850_000, None],
    )
    assert ranks == [17, 16, 1, None, None]


def test_range_label_uses_default_outside_ranges(spark):
    expression = bands.range_label("x", {"low": (4, 9), "high": (18, 20)}, "other")
    assert evaluate(spark, expression, "x int", [3, 4, 9, 17, 20]) == [
        "other",
        "low",
        "low",
        "other",
        "high",
    ]


def test_rejects_non_increasing_boundaries():
    with pytest.raises(ValueError, match="must rise"):
        bands.Bands({"a": 2, "b": 2})

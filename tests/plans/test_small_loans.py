"""Test ranks, bands, box plots, the calendar and streaming totals against hand-computed results for synthetic loans."""

from datetime import date

import pytest

from tallyworks.cli import get_entry_points
from tests.support import assert_rows, add_table_file, records

TERMS = {
    "amt_owed": 1000,
    "refinance_fee": 10,
    "carried_in_balance": 200,
    "refinance_interest": 5,
}
LOANS = records(
    "loan_id business_id loan_date annual_revenue years_in_business credit_score credit_score2",
    (2, 1, "2019-01-01", 119_999, 0, 400, 899),
    (3, 1, "2020-08-14", 120_000, 9.5, 449, 900),
    (4, 1, "2020-08-14", 10_000_000, 99, 450, 399),
    (5, 1, "2020-08-15", 175_000, 100),
    (34, 1, "2020-06-01"),
    (6, None, "2018-01-01"),
    (7, None, None),
)
TABLES = {
    "loans": [loan | TERMS | {"forwarded_balance": 300} for loan in LOANS],
    "bank_transactions": records(
        "loan_id trans_date amt_paid",
        *(
            (2, "2020-07-02", amount)
            for amount in (1, 50, 50, 52, 54, 56, 65, 65.5, -4)
        ),
        (3, "2020-07-06", 20),
    ),
    "adjustments": records(
        "loan_id trans_date trans_code amt_paid",
        (3, "2020-07-07", 18, 5),
        (3, "2020-07-07", 4, 9),
    ),
    "offers": records(
        "app_id offer_amt product_tier rnk_lastoffer",
        (1, 90, "Jade", 2),
        (1, 70, "AMBER-Tier-6", 1),
    ),
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("loans")
    for name, rows in TABLES.items():
        add_table_file(folder, name, rows)
    return lambda query, **options: get_entry_points()[query](
        spark, str(folder), **options
    )


def test_forwarded_balance_is_ignored_only_for_latest_started_loan_per_business(run):
    ranked_df = run("loan_adjusted_owed").select(
        "loan_id", "loan_rank", "adjusted_owed"
    )
    assert_rows(
        ranked_df,
        (4, 1, 1215),
        (3, 2, 915),
        (2, 3, 915),
        (5, None, 915),
        (6, 1, 1215),
        (7, None, 915),
    )


def test_risk_band_boundaries(run):
    assert_rows(
        run("loan_risk_bands").where("loan_id <= 6"),
        (2, "0-119K", "0-174K", "0", "400-449", "850-899"),
        (3, "120-174K", "0-174K", "10-14", "400-449", None),
        (4, ">=10M", "200K+", "50-99", "450-499", None),
        (5, "175-199K", "175-199K", "100+", None, None),
        (6, "No Rev Info", "No Rev Info", "No Info", None, None),
    )


def test_payment_quartiles_and_outliers_per_loan(run):
    assert_rows(
        run("payment_outliers_by_loan"),
        (2, 8, 50, 53, 60.5, 1, 0),
        (3, 1, 20, 20, 20, 0, 0),
    )


def test_saturday_holiday_is_observed_on_friday(run):
    calendar_df = run(
        "business_calendar", first_day=date(2020, 7, 2), last_day=date(2020, 7, 6)
    )
    assert_rows(
        calendar_df.select(
            "day", "is_holiday", "is_business_day", "analysis_date", "bank_rows"
        ),
        ("2020-07-02", False, True, "2020-06-30", 9),
        ("2020-07-03", True, False, "2020-07-01", 0),
        ("2020-07-04", False, False, "2020-07-02", 0),
        ("2020-07-05", False, False, "2020-07-02", 0),
        ("2020-07-06", False, True, "2020-07-02", 1),
    )


def test_streaming_totals(run):
    paid_df = run("stream_paid_to_date")
    assert_rows(
        paid_df,
        (2, 9, 389.5, "2020-07-02", "2020-07-02"),
        (3, 2, 25, "2020-07-06", "2020-07-06"),
    )
    assert_rows(run("stream_offer_summary"), (1, 2, 90, "Amber"))

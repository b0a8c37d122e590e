"""Test the reports and their dashboards against hand-computed results for a small synthetic lender."""

from math import nan

import pytest

from tallyworks.cli import get_entry_points
from tests.support import assert_rows, add_table_file, records

TABLES = {
    "industries": records(
        "industry4 industry2 industry2_major_group industry1 industry1_division",
        ("0111", "01", "Crops", "A", "Farming"),
        ("5812", "58", None, "G", "Retail"),
    ),
    "representatives": records(
        "rep_id rep_name last_name rep_type",
        (1, "Kim", "Outside", "Outsouced"),
        (2, None, "Lee", "Outsouced"),
        (3, "Ash", "Roy", "Staff"),
    ),
    "accounts": records(
        "account_id prospect_id industry_id prospect_industry_id rep_id business_name",
        (1, 1, "0111", "0111", 1, "Acme"),
        (2, 2, "5812", "9999", None, " test"),
        (3, None, "5812", "5812", 3, "tEsT"),
        (4, 4, None, "5812", 2, "Diner"),
        (5, 5, "0111", None, 1, None),
    ),
    "applications": records(
        "app_id account_id rep_id application_date app_type years_in_business app_status status loan_id process_stage",
        (1, 1, 1, "2018-01-01 00:00", "Resubmitted", 400, 5, "Sold", 101, "Loan"),
        (2, 1, 1, "2020-08-17 23:59", "new", 401, 6, "sold", 999),
        (3, 2, 2, "2020-08-16 10:00", None, nan, 24, "Offered"),
        (4, 3, 3, "2020-08-18 12:00"),
        (5, 1, 1, "2017-12-31 23:59"),
        (6, 4, 9, "2020-08-18 09:00", "New"),
        (7, None, 2, None),
        (8, 5, None, "2020-08-16 00:00"),
    ),
    "loans": records(
        "loan_id business_id account_id app_id loan_date beginning_amt_owed daily_payment loan_term loan_amt "
        "amt_owed refinance_fee carried_in_balance refinance_interest forwarded_balance",
        (101, 10, 1, 1, "2020-01-15", 6300, 100, 12, 50_000, 60_000, 0, 0, None, 100),
        (102, 10, 1, 1, "2020-01-15", 6301, 100, 12, 100_000, 1000, None, 0, 0, 0),
        (103, 20, 2, None, "2020-02-01", -1, 100, 19, 850_000, 500, 0, 0, 0, 0),
        (104, 30, 3, None, "2020-01-31", 0),
    ),
    "credit_reports": records(
        "account_id loan_id credit_score credit_score2",
        (1, 101, 700, 751),
        (1, 101, 700, 751),
        (2, 103, None, 900),
    ),
    "adjustments": records(
        "business_id trans_code trans_date amt_paid",
        (10, 81, "2020-03-31", "10.005"),
        (10, 81, "2019-12-31", 5),
        (20, 81, "2020-02-01", 7),
        (20, 81, "2020-02-02", -7),
    ),
    "offers": records(
        "app_id offer_amt product_tier rnk_lastoffer",
        (1, "99999.99", "Amber Tier - 12", 1),
        (1, 100_000, "Blue", 2),
        (3, 350_000, None, 1),
        (3, 350_000, None, 1),
    ),
    "rating_trials": records("participant dim_0 bright_4", (1, 0, None), (2, 0, 100)),
    "survey_responses": records(
        "respondent_id cohort p1 s14",
        (1, 1, 5, 2),
        (2, 1, 5),
        (3, 1, 9),
        (4, 1),
        (5, 3, 1),
    ),
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("lender")
    for name, rows in TABLES.items():
        add_table_file(folder, name, rows)
    return lambda query: get_entry_points()[query](spark, str(folder))


def test_write_off_report(run):
    farming_industry = ("A - Farming", "01 - Crops")
    unknown_industry = (" - ", " - ")
    assert_rows(
        run("write_off_report").drop("loan_date", "loan_amt"),
        *[
            (
                101,
                59_900,
                1,
                15.01,
                *farming_industry,
                3,
                "700-749",
                7,
                "$50-99K",
                16,
                "1-3",
                1,
                1,
            )
        ]
        * 2,
        (
            102,
            None,
            1,
            15.01,
            *farming_industry,
            4,
            None,
            None,
            "$100-149K",
            15,
            "4-6",
            2,
            1,
        ),
        (
            103,
            500,
            None,
            None,
            *unknown_industry,
            19,
            None,
            None,
            None,
            None,
            ">18",
            7,
            2,
        ),
    )


def test_applications_report(run):
    assert_rows(
        run("applications_report").drop(
            "annual_revenue", "application_date", "bankrupt", "process_id"
        ),
        *[("01 - Crops", 1, 1, 0, 1, 400, "New", "Outside", 725, 1, 101, 50_000, 0)]
        * 2,
        *[
            (
                "01 - Crops",
                1,
                1,
                0,
                2,
                None,
                "Subsequent",
                "Outside",
                725,
                0,
                None,
                None,
                0,
            )
        ]
        * 2,
        (" - ", 0, 0, 0, 3, None, "Subsequent", "InHouse", 900, 1, None, None, 0),
        ("58 - ", 1, 0, 0, 6, None, "New", "InHouse", None, 0, None, None, 1),
    )


def test_sales_rep_report(run):
    columns = "app_id approval_count underwritten rep_name top10_app_count top10_avg_loan loan_id loan_band offer_band"
    assert_rows(
        run("sales_rep_report").select(*columns.split(), "standardized_product_tier"),
        (1, 1, 1, "Kim", 1, None, 101, "0-99K", "100-199K", "Amber"),
        (1, 1, 1, "Kim", 1, None, 102, "100-199K", "100-199K", "Amber"),
        (2, 0, 0, "Kim", 1, None, None, None, None, None),
        (3, 1, 0, None, None, None, None, None, "350K+", None),
        (5, 0, 0, "Kim", 1, None, None, None, None, None),
        (7, 0, 0, None, None, None, None, None, None, None),
    )


def test_effective_terms(run):
    assert_rows(
        run("loan_effective_terms"),
        (101, 3, "1-3", 1, "1-3", "$50-99K", 16),
        (102, 4, "4-6", 2, "4-6", "$100-149K", 15),
        (103, 19, ">18", 7, None, None, None),
        (104, None, None, None, None, None, None),
    )


def test_write_off_rates_count_each_loan_once_per_segment(run):
    assert_rows(
        run("write_off_rates_by_band").where(
            "dimension IN ('credit_band', 'month_rank')"
        ),
        ("credit_band", "700-749", 1, 1, 1, 50_000, 50_000),
        ("credit_band", None, 2, 1, 0.5, 950_000, 100_000),
        ("month_rank", "1", 2, 2, 1, 150_000, 150_000),
        ("month_rank", "2", 1, 0, 0, 850_000, 0),
    )


def test_write_off_vintages(run):
    assert_rows(
        run("write_off_vintages").drop("loss_rate"),
        ("2020-01-01", -1, 5, 5, 150_000),
        ("2020-01-01", 2, 10.01, 15.01, 150_000),
        ("2020-02-01", 0, 0, 0, 850_000),
    )


def test_daily_funnel(run):
    assert_rows(
        run("application_daily_funnel"),
        ("2018-01-01", "New", "Outside", 1, 1, 0, 1, 50_000, 1),
        ("2020-08-16", "Subsequent", "InHouse", 1, 1, 0, 0, 0, 1),
        ("2020-08-17", "Subsequent", "Outside", 1, 0, 0, 0, 0, 0),
        ("2020-08-18", "New", "InHouse", 1, 0, 0, 0, 0, 0),
    )


def test_industry_rank_history(run):
    assert_rows(
        run("industry_rank_history"),
        ("2018-01-01", 1, "01", 1, None),
        ("2020-08-16", 1, "01", 1, None),
        ("2020-08-16", 2, "58", 1, None),
        ("2020-08-17", 1, "01", 1, 1),
        ("2020-08-18", 1, "58", 1, None),
    )


def test_leaderboard_uses_90_day_lookback_excluding_as_of_date(run):
    assert_rows(
        run("rep_leaderboard_history").where("board = 'app_count'").drop("board"),
        ("2018-01-01", 1, "Kim", 1),
        ("2018-02-01", 1, "Kim", 3),
        ("2018-03-01", 1, "Kim", 3),
        ("2018-04-01", 1, "Kim", 2),
    )


def test_tier_conversion(run):
    assert_rows(
        run("product_tier_conversion"),
        ("Amber", "100-199K", 1, 1, 1, 100_000, 150_000),
        (None, "350K+", 1, 0, 0, 350_000, 0),
    )


def test_lookup_audit(run):
    assert_rows(
        run("lookup_integrity_audit").where("source LIKE 'applications.%'"),
        ("applications.account_id", "accounts", 8, 1, 0, 0, 7),
        ("applications.account_id", "credit_reports", 8, 1, 3, 3, 7),
        ("applications.app_id", "loans", 8, 0, 7, 1, 2),
        ("applications.rep_id", "representatives", 8, 1, 1, 0, 6),
    )


def test_long_format_ratings(run):
    assert_rows(
        run("ratings_long").where("groups IN ('dim_0', 'bright_4')"),
        *[
            (participant, "dim_0", 0, "0 Pints", "Dim", -3, 0, 0, -1)
            for participant in (1, 2)
        ],
        (1, "bright_4", None, "4 Pints", "Bright", 1, 1, -1, 1),
        (2, "bright_4", 100, "4 Pints", "Bright", 1, 1, -1, 1),
    )


def test_response_shares(run):
    assert_rows(
        run("item_response_shares"),
        (1, "p1", 5, 2, 2 / 3, 0.25),
        (1, "p1", 9, 1, 1 / 3, 0.25),
    )

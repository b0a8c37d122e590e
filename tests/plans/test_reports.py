"""Test the write-off, application and sales rules against hand-computed results."""

from datetime import date
from decimal import Decimal

from tallyworks.plans.applications.industries import get_top_industries
from tallyworks.plans.loans.chains import build_refinance_chains
from tallyworks.plans.sales import scorecards
from tallyworks.plans.write_offs.attribution import attribute_write_offs
from tests.support import collect_by_key, records, table


def test_write_offs_are_rounded_per_row_and_attributed_to_each_tied_loan(spark):
    loans = records(
        "loan_id business_id loan_date",
        (1, 10, "2019-01-01"),
        (2, 10, "2020-01-01"),
        (3, 10, "2020-01-01"),
        (4, 10, None),
        (5, 20, "2020-01-01"),
        (6, None, "2020-01-01"),
    )
    adjustments = records(
        "business_id trans_code amt_paid",
        (10, 81, "0.005"),
        (10, 81, "0.005"),
        (10, 18, 500),
        (20, 81, 70),
        (20, 81, -70),
        (None, 81, 5),
    )
    attributed_df = attribute_write_offs(
        table(spark, "loans", *loans), table(spark, "adjustments", *adjustments)
    )
    assert sorted(attributed_df.collect()) == [
        (loan_id, 10, date(2020, 1, 1), Decimal("0.02"), 2) for loan_id in (2, 3)
    ]


def test_loan_without_carried_in_balance_starts_new_refinance_chain(spark):
    loans = records(
        "loan_id business_id loan_date loan_amt carried_in_balance forwarded_balance",
        (9, 1, "2018-01-01", 100, 5, 40),
        (2, 1, "2019-01-01", None, 45, None),
        (3, 1, "2019-01-01", 300, 10, 0),
        (4, 1, "2020-01-01", 400, None, 0),
    )
    chains = {
        key: row[2:]
        for key, row in collect_by_key(
            build_refinance_chains(table(spark, "loans", *loans)), "loan_id"
        ).items()
    }
    assert chains == {
        9: (None, 9, 0, 100, None),
        2: (9, 9, 1, 100, 5),
        3: (2, 9, 2, 400, None),
        4: (None, 4, 0, 400, None),
    }


def test_top_industries_ranks_previous_day_separately(spark):
    industries_df = table(
        spark,
        "industries",
        *records("industry4 industry2", ("1", "b"), ("2", "a"), ("3", None))
    )
    accounts_df = table(
        spark,
        "accounts",
        *records("account_id industry_id", (1, "1"), (2, "2"), (3, "3"), (4, "9"))
    )
    accounts_by_timestamp = {
        "2020-08-17 23:59:59": (1, 2, 3, 4, 4),
        "2020-08-18 00:00:00": (3, 3, 1),
        "2017-12-31": (2, 2, 2),
    }
    rows = [
        (account_id, ts)
        for ts, account_ids in accounts_by_timestamp.items()
        for account_id in account_ids
    ]
    applications_df = table(
        spark, "applications", *records("account_id application_date", *rows)
    )
    top_industries_df = get_top_industries(
        applications_df, accounts_df, industries_df, date(2020, 8, 18), places=2
    )
    assert sorted(top_industries_df.collect()) == [
        ("last_day", 1, "a", 1),
        ("last_day", 2, "b", 1),
        ("overall", 1, None, 3),
        ("overall", 2, "b", 2),
    ]


def test_scorecard_groups_reps_by_name_and_computes_exact_metrics(spark):
    reps_df = table(
        spark,
        "representatives",
        *records("rep_id rep_name rep_type", (0, "Kim", "A"), (1, "Kim", "A"))
    )
    sold_rows = [
        (app_id, app_id % 2, "Sold" if app_id < 28 else "sold", "2020-05-20")
        for app_id in range(199)
    ]
    out_of_window_row = (999, 1, "Sold", "2020-05-19 23:59:59")
    applications_df = table(
        spark,
        "applications",
        *records("app_id rep_id status application_date", *sold_rows, out_of_window_row)
    )
    loans_df = table(
        spark,
        "loans",
        *records("loan_id app_id loan_amt", (1, 0, 399), (2, 0, None), (3, 999, 5))
    )
    scorecard_df = scorecards.build_current_scorecard(
        scorecards.get_sold_applications(applications_df, reps_df, "A"),
        loans_df,
        date(2020, 8, 18),
    )
    assert scorecard_df.collect() == [("Kim", 200, 29, Decimal("0.15"), 399, 399.0, 1)]

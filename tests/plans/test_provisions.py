"""Test instalment settlement and the loss allowance against hand-computed results for a few synthetic loans."""

from datetime import date

import pytest

from tallyworks.functions.dates import latest_month_ends
from tallyworks.plans.delinquency.allowance import estimate_allowance
from tallyworks.plans.delinquency.positions import LoanBook
from tallyworks.plans.delinquency.settlement import settle_instalments
from tests.plans.test_small_book import NOT_REFINANCED
from tests.support import assert_rows, records, table


def make_loan_book(
    spark, loans: list[tuple], payments: list[tuple], adjustments: list[tuple]
) -> LoanBook:
    loan_rows = records(
        "loan_id loan_date amt_owed daily_payment payment_schedule", *loans
    )
    return LoanBook(
        table(
            spark,
            "loans",
            *(
                loan | NOT_REFINANCED | {"business_id": loan["loan_id"]}
                for loan in loan_rows
            )
        ),
        table(
            spark,
            "bank_transactions",
            *records("loan_id trans_date amt_paid amt_charged", *payments)
        ),
        table(
            spark,
            "adjustments",
            *records("business_id loan_id trans_date trans_code amt_paid", *adjustments)
        ),
    )


def test_instalments_are_settled_fifo_and_reopened_by_returned_payment(spark):
    loans = [
        (2, "2020-07-01", 450, 100),
        (3, "2020-06-20", 9000, 10, "WEEKLY"),
        (4, "2020-07-01", 500, 100),
    ]
    payments = [
        (2, "2020-07-01", 300),
        (2, "2020-07-02", None, 150),
        (2, "2020-07-10", 99),
        (3, "2020-06-27", 120),
    ]
    adjustments = [(2, 2, "2020-07-05", 18, "170.0025"), (2, 2, "2020-07-06", 4, 500)]
    # Friday, July 3 is a holiday, and loan 2's instalments reach the total owed on July 8.
    assert_rows(
        settle_instalments(
            make_loan_book(spark, loans, payments, adjustments), date(2020, 7, 9)
        ),
        (2, 1, "2020-07-01", 100, 0, "2020-07-01", 0),
        (2, 2, "2020-07-02", 100, 0, "2020-07-05", 3),
        (2, 3, "2020-07-06", 100, 0, "2020-07-05", -1),
        (2, 4, "2020-07-07", 100, 79.9975, None, 2),
        (2, 5, "2020-07-08", 50, 50, None, 1),
        (3, 1, "2020-06-27", 50, 0, "2020-06-27", 0),
        (3, 2, "2020-07-04", 50, 0, "2020-06-27", -7),
    )


def test_allowance_uses_markov_chain_of_historical_transitions(spark, tmp_path):
    # Of four loans current in June, two stay current, one is written off and one is repaid. A fifth is new and overdue.
    loans = [
        *((loan_id, "2020-06-01", 1000, 10) for loan_id in (2, 3, 4, 5)),
        (6, "2020-08-03", 1000, 10),
    ]
    payments = [(5, "2020-07-20", 1000), (6, "2020-08-03", 10)]
    write_offs = [
        (4, None, "2020-07-31", 81, 700),
        (3, None, "2020-07-01", 81, 50),
        (3, None, "2020-07-02", 81, -50),
    ]
    allowance_df = estimate_allowance(
        make_loan_book(spark, loans, payments, write_offs),
        date(2020, 8, 14),
        2,
        2,
        str(tmp_path),
    )
    write_off_probability = 1 / 4 + 1 / 2 * 1 / 4
    assert_rows(
        allowance_df,
        (2, "0-3", 1000, 4, write_off_probability, 375),
        (3, "0-3", 1000, 4, write_off_probability, 375),
        (4, "written_off", 1000, 0, 1, 1000),
        (6, "4-14", 990, 0, 0, 0),
    )
    transitions_df, summary_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("transitions", "allowance_by_state")
    )
    assert_rows(
        transitions_df,
        ("0-3", "0-3", 2, 0.5),
        ("0-3", "closed", 1, 0.25),
        ("0-3", "written_off", 1, 0.25),
    )
    assert_rows(
        summary_df,
        ("0-3", 2, 2000, 750),
        ("written_off", 1, 1000, 1000),
        ("4-14", 1, 990, 0),
        ("total", 4, 3990, 1750),
    )


def test_allowance_requires_at_least_two_month_ends(spark, tmp_path):
    with pytest.raises(ValueError, match="two month ends"):
        estimate_allowance(
            make_loan_book(spark, [], [], []), date(2020, 8, 14), 1, 12, str(tmp_path)
        )


def test_latest_month_ends_includes_as_of_date_only_at_month_end():
    assert latest_month_ends(date(2020, 2, 29), 3) == [
        date(2019, 12, 31),
        date(2020, 1, 31),
        date(2020, 2, 29),
    ]
    assert latest_month_ends(date(2020, 2, 28), 25)[::24] == [
        date(2018, 1, 31),
        date(2020, 1, 31),
    ]

"""Hand-computed delinquency cases. By default, each loan owes 10,000 and pays 100 a day, as of Friday 2020-08-14."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tallyworks.functions.dates import month_ends
from tallyworks.operators.reshape import union_by_name
from tallyworks.plans.delinquency import queries
from tallyworks.plans.delinquency.positions import LoanBook, get_excluded_loans
from tallyworks.plans.delinquency.snapshot import (
    MONTH_END_SCHEMA,
    compute_arrears,
    build_month_end_snapshots,
    build_snapshot,
)
from tallyworks.plans.policy import Policy, Renegotiation
from tests.support import assert_same_rows, collect_by_key, table

FRIDAY = date(2020, 8, 14)
TEN_DAYS_AGO = "2020-08-03"

# loan_id -> (column overrides, date of the loan's only bank transaction, amount paid).
CASES = {
    2: ({}, TEN_DAYS_AGO, 100),
    3: ({}, TEN_DAYS_AGO, 50),
    4: ({}, TEN_DAYS_AGO, 500),
    5: ({}, TEN_DAYS_AGO, 1500),
    6: ({}, TEN_DAYS_AGO, "999.93"),
    7: ({}, TEN_DAYS_AGO, "999.99"),
    8: ({"payment_schedule": "WEEKLY"}, "2020-07-31", 1000),
    9: ({"payment_schedule": " weekly"}, "2020-07-01", 100),
    10: ({"loan_date": "2010-01-01", "loan_term": 6.0}, "2010-12-31", 9000),
    11: ({"first_transaction": "2020-08-17"}, "2020-08-15", 100),
    12: ({"amt_owed": 300}, TEN_DAYS_AGO, 100),
    13: ({}, TEN_DAYS_AGO, 100),
    14: ({"business_id": 500, "forwarded_balance": 4000, "refinance_fee": 50}, None, 0),
    15: (
        {"business_id": 500, "forwarded_balance": None, "carried_in_balance": 4000},
        None,
        0,
    ),
    16: ({"business_id": 500, "loan_date": "2020-08-15"}, None, 0),
    17: ({"daily_payment": 1}, None, 0),
    18: ({"refinance_interest": None}, None, 0),
    19: ({}, TEN_DAYS_AGO, 9999),
    20: ({}, TEN_DAYS_AGO, "10000.01"),
    21: ({"loan_date": None}, None, 0),
    27: ({"amt_owed": 99999}, None, 0),
    34: ({"business_id": 500}, None, 0),
    56: ({"amt_owed": 99999}, "2020-02-18", 0),
    99: ({"payment_schedule": "Weekly"}, TEN_DAYS_AGO, 100),
}

ADJUSTMENTS = [
    {"loan_id": 13, "trans_date": "2020-08-05", "trans_code": code, "amt_paid": amount}
    for code, amount in ((4, 1), (15, 2), (18, 4), (91, 8), (97, 16), (None, 32))
] + [
    {"loan_id": 13, "trans_date": day, "trans_code": 34, "amt_paid": 64}
    for day in ("2020-09-01", None)
]


@pytest.fixture(scope="module")
def book(spark):
    defaults = {
        "loan_date": "2020-01-01",
        "loan_term": 12.0,
        "amt_owed": 10_000,
        "daily_payment": 100,
    }
    defaults |= dict.fromkeys(
        (
            "refinance_fee",
            "carried_in_balance",
            "refinance_interest",
            "forwarded_balance",
        ),
        0,
    )
    loan_rows = [
        {"loan_id": key, "business_id": key, **defaults, **overrides}
        for key, (overrides, _, _) in CASES.items()
    ]
    bank_rows = [
        {"loan_id": key, "trans_date": day, "amt_paid": paid}
        for key, (_, day, paid) in CASES.items()
    ]
    return LoanBook(
        table(spark, "loans", *loan_rows),
        table(spark, "bank_transactions", *bank_rows),
        table(spark, "adjustments", *ADJUSTMENTS),
    )


@pytest.fixture(scope="module")
def loans(book):
    return collect_by_key(compute_arrears(book, FRIDAY), "loan_id")


@pytest.mark.parametrize(
    ("loan_id", "expected"),
    [
        (
            2,
            {
                "days_passed": 10,
                "delinquent_payments": 9,
                "calendar_days": 11,
                "delinquency_band": "4-14",
            },
        ),
        (
            3,
            {
                "minutes_behind": 13_680,
                "calendar_days": 13.5,
                "remaining_term": pytest.approx(12 - 226 / 30.436875),
            },
        ),
        (4, {"calendar_days": 5}),
        (
            5,
            {
                "signed_amount": -500,
                "delinquent_amount": 0,
                "calendar_days": 0,
                "delinquency_band": "0-3",
            },
        ),
        (6, {"minutes_behind": 1, "calendar_days": None, "delinquency_band": None}),
        (7, {"delinquent_amount": Decimal("0.01"), "calendar_days": 0}),
        (8, {"days_passed": None, "weeks_passed": 3, "expected_amount": 1500}),
        (8, {"paid_payments": 2, "delinquent_payments": 5}),
        (9, {"days_passed": 32, "weeks_passed": None}),
        (
            10,
            {
                "days_passed": 0,
                "weeks_passed": 0,
                "days_left": 14,
                "remaining_term": 14 / 30,
            },
        ),
        (
            11,
            {
                "first_bank_date": None,
                "start_date": date(2020, 8, 17),
                "days_passed": 0,
                "paid_to_date": 0,
            },
        ),
        (
            12,
            {
                "scheduled_amount": 1000,
                "expected_amount": 300,
                "delinquent_amount": 200,
            },
        ),
        (
            13,
            {
                "converted": True,
                "ledger_paid": 128,
                "paid_to_date": 107,
                "loan_balance": 9872,
            },
        ),
        (14, {"forwarded_balance": 4000, "adjusted_owed": 6050}),
        (15, {"forwarded_balance": 0, "adjusted_owed": 14_000}),
        (27, {"overridden": True, "expected_amount": 73_100}),
        (56, {"days_passed": 127, "expected_amount": 32_600}),
        (99, {"expected_amount": None, "delinquent_amount": 9900}),
    ],
)
def test_arrears_metrics(loans, loan_id, expected):
    assert {name: loans[loan_id][name] for name in expected} == expected


def test_every_excluded_loan_has_a_reason(book, loans):
    reasons = {
        row.loan_id: row.reason for row in get_excluded_loans(book, FRIDAY).collect()
    }
    assert reasons == {
        16: "not_started",
        17: "no_payment",
        18: "owed_unknown",
        19: "paid_off",
        20: "overpaid",
        21: "no_date",
        34: "excluded_id",
    }
    assert sorted([*reasons, *loans]) == list(CASES)


def test_custom_policy_overrides_defaults(book):
    policy = Policy(
        excluded_loans=(),
        renegotiations=(Renegotiation(2, rate=Decimal("12.50")),),
        show_prepayment=True,
    )
    arrears = collect_by_key(
        compute_arrears(replace(book, policy=policy), FRIDAY), "loan_id"
    )
    assert 34 in arrears and not arrears[27].overridden
    assert (
        arrears[2].expected_amount,
        arrears[5].delinquent_amount,
        arrears[5].calendar_days,
    ) == (125, -500, 0)


def test_single_pass_month_end_snapshots_match_separate_runs(spark, awkward_folder):
    book = LoanBook.read(spark, awkward_folder)
    snapshot_dates = [date(2019, 8, 31), date(2020, 5, 31), date(2020, 8, 31)]
    expected_df = union_by_name(
        build_snapshot(book, as_of).to(MONTH_END_SCHEMA) for as_of in snapshot_dates
    )
    assert_same_rows(build_month_end_snapshots(book, snapshot_dates), expected_df)
    with pytest.raises(ValueError, match="month ends"):
        build_month_end_snapshots(book, [FRIDAY])

"""Test the ledger and portfolio queries against hand-computed results for four synthetic loans paying 100 a day."""

from datetime import date
from decimal import Decimal

import pytest

from tallyworks.cli import get_entry_points
from tallyworks.plans.delinquency.schedules import SCHEDULE_SCHEMA
from tallyworks.plans.ledger.incremental import merge_ledger_batch, open_paid_table
from tallyworks.plans.ledger.totals import paid_to_date
from tallyworks.plans.policy import AS_OF, STANDARD_POLICY
from tests.support import assert_rows, add_table_file, records, table

NOT_REFINANCED = dict.fromkeys(
    ("refinance_fee", "carried_in_balance", "refinance_interest", "forwarded_balance"),
    0,
)
LOANS = records(
    "loan_id business_id loan_date amt_owed app_type industry1 industry2 first_transaction",
    (2, 1, "2020-08-03", 10_000, "New", "A", "01"),
    (3, 2, "2020-06-15", 10_000, "New", "A"),
    (4, 3, "2020-06-01", 500),
    (5, 4, "2020-08-14", 1200, None, None, None, "2020-08-26"),
)
TABLES = {
    "loans": [loan | NOT_REFINANCED | {"daily_payment": 100} for loan in LOANS],
    "bank_transactions": records(
        "loan_id trans_date amt_paid amt_charged posted_at",
        (2, "2020-08-03", 100),
        (2, "2020-08-04", 100, 100),
        (2, "2020-08-08", 50),
        (2, "2020-08-11", 25),
        (2, "2020-08-11", 25),
        (2, "2020-08-15", 100),
        (3, "2020-06-29", 100, None, "2020-07-01 00:00"),
        (4, "2020-06-30", 100, None, "2020-06-30 23:59"),
        (4, "2020-07-01", "399.5"),
        (None, "2020-08-01", -5),
        (77,),
    ),
    "adjustments": records(
        "business_id loan_id trans_date trans_code amt_paid memo",
        (1, 2, "2020-08-02", 4, "0.005"),
        (2, 3, "2020-07-31", 81, 300),
        (2, None, "2020-08-14", 18),
        *[(2, 78, "2020-08-14", 18, 0, memo) for memo in ("twice", "twice", "once")],
    ),
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("book")
    for name, rows in TABLES.items():
        add_table_file(folder, name, rows)
    return lambda query, **options: get_entry_points()[query](
        spark, str(folder), **options
    )


def test_paid_to_date_treats_missing_ledger_entries_as_zero(spark):
    columns = "loan_id trans_date amt_paid amt_charged trans_code"
    bank_rows = [
        (1, "2020-01-01", 100, 10),
        (1, "2020-02-01", 200, 20),
        (2, "2019-12-31"),
        (2, "2020-01-15"),
    ]
    bank_rows += [
        (3, "2020-08-14", 300, 30),
        (3, "2020-08-14", 400, 40),
        (3, "2020-08-15", 1),
    ]
    adjustments = [
        (1, "2020-01-01", None, None, 18),
        (2, "2020-01-01", 300, 30, 18),
        (3, "2020-01-01", 700, 70, 18),
    ]
    ledgers = [table(spark, "bank_transactions", *records(columns, *bank_rows))]
    ledgers += [
        table(
            spark,
            "adjustments",
            *records(columns, *adjustments, (4, "2020-01-01", 9, None, 18)),
        )
    ]
    assert_rows(
        paid_to_date(*ledgers, AS_OF, STANDARD_POLICY),
        (1, 270, 0, 270, "2020-01-01"),
        (2, 0, 270, 270, "2019-12-31"),
        (3, 630, 630, 1260, "2020-08-14"),
        (4, 0, 9, 9, None),
    )


def test_batch_merge_is_idempotent_and_late_data_updates_first_date(spark, tmp_path):
    paid_table = open_paid_table(spark, str(tmp_path / "paid"))
    columns = "loan_id trans_date amt_paid trans_code"
    batches = {
        1: (
            [(1, "2020-07-02", 10), (1, "2020-07-02", 10), (None, "2020-07-02", 99)],
            [(2, "2020-07-01", 5, 18)],
        ),
        2: (
            [(1, "2020-06-01", None), (3, "2020-08-14", 7), (3, "2020-08-15", 99)],
            [(2, "2020-07-01", 99, 4)],
        ),
    }

    def merge_batch(batch_id: int) -> bool:
        ledgers = zip(("bank_transactions", "adjustments"), batches[batch_id])
        return merge_ledger_batch(
            paid_table,
            batch_id,
            *(table(spark, name, *records(columns, *rows)) for name, rows in ledgers),
            AS_OF,
        )

    assert [merge_batch(batch_id) for batch_id in (1, 2, 1)] == [True, True, False]
    assert_rows(
        paid_table.read(),
        (1, 20, "2020-06-01", 3, 2),
        (2, 5, None, 1, 1),
        (3, 7, "2020-08-14", 1, 2),
    )


def test_running_paid_totals(run):
    assert_rows(
        run("loan_running_paid").where("loan_id = 2"),
        (2, "2020-08-03", 1, 100, 100, None),
        (2, "2020-08-04", 1, 0, 100, 1),
        (2, "2020-08-08", 1, 50, 150, 4),
        (2, "2020-08-11", 2, 50, 200, 3),
        (2, "2020-08-15", 1, 100, 300, 4),
    )


def test_late_posting_cutoff_is_midnight_after_month_end(run):
    assert_rows(run("late_posting_restatement"), ("2020-06-30", 3, 1, 0, 100, 100))


def test_adjustment_ranks(run):
    duplicate_rows = [(2, 78, 18, 0, 0, 1)] * 3
    assert_rows(
        run("adjustment_loan_ranks"),
        *duplicate_rows,
        (2, 3, 81, 300, 0, 2),
        (2, None, 18, 0, 0, 3),
    )


def test_ledger_audit(run):
    bank_checks = "null_loan unknown_loan null_date no_amount negative_amount posted_late repeated"
    adjustment_checks = "null_loan before_loan no_amount fraction_of_cent repeated"
    assert_rows(
        run("ledger_quality_audit").where("row_count > 0"),
        ("bank_transactions", "all", 11),
        *(("bank_transactions", check, 1) for check in bank_checks.split()),
        ("adjustments", "all", 6),
        ("adjustments", "unknown_loan", 3),
        *(("adjustments", check, 1) for check in adjustment_checks.split()),
    )


def test_returned_and_saturday_payments_do_not_end_missed_payment_streak(run):
    assert_rows(run("missed_payment_streaks"), (2, 10, 8, 5, 3), (3, 34, 33, 33, 33))


def test_aging(run):
    assert_rows(
        run("delinquency_aging_summary"),
        ("0-3", 1, 1200, 0, 12 / 206, 0),
        ("4-14", 1, 9800, 800, 98 / 206, 10),
        ("30-59", 1, 9600, 3000, 96 / 206, 42),
    )


def test_delinquency_by_segment(run):
    by_app_type_df = (
        run("delinquency_by_segment").where("dimension = 'app_type'").drop("dimension")
    )
    assert_rows(
        by_app_type_df, ("New", 2, 19_400, 1, 9600, 96 / 194), (None, 1, 1200, 0, 0, 0)
    )


def test_rollup_distinguishes_null_industry_from_subtotal(run):
    assert_rows(
        run("industry_exposure_rollup")
        .where("depth <= 2")
        .select("depth", "industry1", "industry2", "loan_balance"),
        (0, None, None, 20_600),
        (1, "A", None, 19_400),
        (1, None, None, 1200),
        (2, "A", "01", 9800),
        (2, "A", None, 9600),
        (2, None, None, 1200),
    )


def test_roll_rates(run):
    assert_rows(
        run("delinquency_roll_rates"),
        ("2020-06-30", "0-3", "15-29", 1, 9900, 0.5),
        ("2020-06-30", "0-3", "closed", 1, 400, 0.5),
    )


def test_vintages(run):
    assert_rows(
        run("delinquency_vintages", last_month=date(2020, 8, 1))
        .where("month(vintage) = 6")
        .drop("vintage"),
        (0, 2, 10_300, 0, 0, 0),
        (1, 1, 9600, 0, 0, 0),
        (2, 1, 9600, 1, 9600, 1),
    )


def test_new_loan_forecast_runs_from_planned_start_to_payoff_and_skips_holidays(run):
    assert_rows(
        run("collections_forecast")
        .where("delinquency_band = '0-3' AND due > 0")
        .drop("delinquency_band"),
        ("2020-08-28", 300, 300),
        ("2020-09-04", 500, 800),
        ("2020-09-11", 400, 1200),
    )


def test_roll_forward(run, caplog):
    assert_rows(
        run("portfolio_roll_forward"),
        ("2020-06-30", "new", 2, 0, 10_500, 0, 200, 0, 0, 0, 10_300),
        ("2020-07-31", "continuing", 1, 9900, 0, 0, 0, 300, 0, 0, 9600),
        ("2020-07-31", "closed", 1, 400, 0, 0, 399.5, 0, 0, 0.5, 0),
    )
    assert "reconcile" not in caplog.text


def test_schedule_table_overrides_terms_of_matching_loans(spark, run, tmp_path):
    steps = [
        (2, 0, 50, 0, 10, None),
        (2, 0, 999, 0, None, None),
        (3, 0, 999, 0, 1, date(2020, 8, 7)),
    ]
    steps += [(3, 500, 250, 1, None, date(2020, 8, 7))] * 2
    schedule_rows = [
        (loan_id, Decimal(base), Decimal(rate), *rest)
        for loan_id, base, rate, *rest in steps
    ]
    spark.createDataFrame(schedule_rows, SCHEDULE_SCHEMA).write.parquet(
        f"{tmp_path}/steps"
    )
    assert_rows(
        run("run_renegotiation_impact", schedules=f"{tmp_path}/steps"),
        (2, True, 500, 800, 300, "4-14", "0-3"),
        (3, True, 750, 3000, 350, "30-59", "0-3"),
        (5, False, 0, 0, 0, "0-3", "0-3"),
    )

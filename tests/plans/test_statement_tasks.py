"""Tests for how statements over unbucketed ledgers are partitioned across tasks."""

from datetime import date, timedelta

import pytest

from tallyworks.plans.definitions import load_sql_definition
from tallyworks.plans.ledger import statements
from tallyworks.plans.ledger.queries import LEDGER_TABLES, loan_running_paid
from tallyworks.plans.warehouse.queries import run_warehouse_load
from tests.support import (
    assert_same_rows,
    add_table_file,
    largest_share,
    records,
    run_sql,
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write ten payment dates for loans 0-199, with 100x skew on loan 7, and load them into the `plain` schema."""
    data_dir = tmp_path_factory.mktemp("statements")
    days = [date(2020, 1, 1) + timedelta(3 * n) for n in range(10)]
    payments = [
        (loan, day, "10.0001")
        for loan in [*range(200), *[7] * 100, None]
        for day in [*days, None]
    ]
    add_table_file(
        data_dir, "bank_transactions", records("loan_id trans_date amt_paid", *payments)
    )
    charges = [
        (loan, day, code, 5)
        for loan in (7, 8)
        for day in (days[1], "2020-06-01")
        for code in (1, 4, None)
    ]
    add_table_file(
        data_dir,
        "adjustments",
        records("loan_id trans_date trans_code amt_charged", *charges),
    )
    run_warehouse_load(
        spark,
        str(data_dir),
        "plain",
        str(data_dir / "plain"),
        buckets=0,
        tables=list(LEDGER_TABLES),
    )
    return str(data_dir)


@pytest.mark.parametrize("source", [None, "catalog:plain"])
def test_unskewed_loans_are_not_aggregated_before_shuffle(
    spark, folder, configure, capsys, source
):
    configure({"spark.sql.shuffle.partitions": "1"})
    statement_df = loan_running_paid(spark, source or folder)
    statement_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange") == 1 and "Aggregate" not in plan.partition("Exchange")[2]
    )
    assert_same_rows(
        statement_df, run_sql(load_sql_definition("loan_running_paid"), folder)
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_partition_count_scales_with_ledger_size(
    spark, folder, configure, monkeypatch, adaptive
):
    configure(
        {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": adaptive}
    )
    monkeypatch.setattr(statements, "ENTRIES_PER_TASK", 100)
    statement_df = loan_running_paid(spark, folder)
    expected = run_sql(load_sql_definition("loan_running_paid"), folder)
    assert largest_share(statement_df) * expected.num_rows <= 200
    assert_same_rows(statement_df, expected)


def test_skewed_loan_stays_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(statements, "ENTRIES_PER_TASK", 100)
    df = spark.range(0, 1000, 1, 10).selectExpr(
        "CASE WHEN id % 2 = 1 THEN 7 WHEN id > 0 THEN id END AS loan_id"
    )
    unskewed_df, skewed_df = statements.split_by_loan(df)
    assert_same_rows(unskewed_df, df.where("NOT loan_id <=> 7"))
    assert_same_rows(skewed_df, df.where("loan_id = 7"))
    assert largest_share(skewed_df) == 0.1


def test_empty_ledgers(spark, tmp_path):
    for name in LEDGER_TABLES:
        add_table_file(tmp_path, name, [])
    assert loan_running_paid(spark, str(tmp_path)).collect() == []

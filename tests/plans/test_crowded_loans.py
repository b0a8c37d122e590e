"""Test skewed bucketed ledgers: one loan has a third of the transactions, and a sixth have a null loan ID."""

import re

import duckdb
import pytest

from tallyworks.cli import get_entry_points
from tallyworks.plans.definitions import load_sql_definition
from tallyworks.plans.warehouse.queries import (
    run_warehouse_analysis,
    run_warehouse_load,
)
from tallyworks.sources.warehouse import LOAN_SORT_COLUMNS, Warehouse, create_schema
from tests.support import (
    assert_rows,
    assert_same_rows,
    add_table_file,
    largest_share,
    records,
    run_sql,
    sample_folder,
    table,
)

ONE_FILE_PER_TASK = {"spark.sql.files.maxPartitionBytes": "1m"}


@pytest.fixture(scope="module")
def crowded_folder(spark, tmp_path_factory) -> str:
    """Load skewed data into the `crowded` schema, at most 300 rows per file, and return the source directory."""
    data_dir = tmp_path_factory.mktemp("crowded")
    writer_session = spark.newSession()
    loan_id_expr = "CASE row_number() OVER () % 6 WHEN 0 THEN 7 WHEN 3 THEN 7 WHEN 1 THEN NULL ELSE loan_id END"
    for table_name in LOAN_SORT_COLUMNS:
        replace_clause = (
            f"REPLACE ({loan_id_expr} AS loan_id)"
            if table_name == "bank_transactions"
            else ""
        )
        relation = duckdb.sql(
            f"SELECT * {replace_clause} FROM '{sample_folder('sf0.001')}/{table_name}.parquet'"
        )
        add_table_file(data_dir, table_name, relation.to_arrow_table())
    writer_session.conf.set("spark.sql.files.maxRecordsPerFile", "300")
    run_warehouse_load(
        writer_session,
        str(data_dir),
        "crowded",
        str(data_dir / "run [1]"),
        buckets=8,
        tables=list(LOAN_SORT_COLUMNS),
    )
    return str(data_dir)


def test_load_records_skewed_loan_ids(spark, crowded_folder):
    assert [*map(Warehouse(spark, "crowded").crowded_loans, LOAN_SORT_COLUMNS)] == [
        [],
        [7, None],
        [],
    ]


@pytest.mark.parametrize(
    "name", ["loan_running_paid", "loan_paid_to_date", "active_loan_balances"]
)
def test_results_match_sql_definitions(spark, crowded_folder, name):
    assert_same_rows(
        get_entry_points()[name](spark, "catalog:crowded"),
        run_sql(load_sql_definition(name), crowded_folder),
    )


def test_skewed_loan_reads_are_distributed_across_tasks(
    spark, crowded_folder, configure
):
    configure(ONE_FILE_PER_TASK)
    warehouse = Warehouse(spark, "crowded")
    bucketed_df = spark.table("crowded.bank_transactions")
    assert (
        largest_share(bucketed_df.selectExpr("count(*) OVER (PARTITION BY loan_id)"))
        > 1 / 3
    )
    (non_skewed_df,), (skewed_df,) = warehouse.read_by_loan("bank_transactions")
    assert (
        max(
            map(
                largest_share,
                (non_skewed_df, skewed_df, warehouse.read("bank_transactions")),
            )
        )
        < 0.1
    )
    assert_same_rows(non_skewed_df.union(skewed_df), bucketed_df)


def test_only_daily_totals_of_skewed_loans_are_shuffled(
    spark, crowded_folder, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    get_entry_points()["loan_running_paid"](spark, "catalog:crowded").explain()
    _, non_skewed_plan, skewed_plan = re.split(r"\n   [:+]- ", capsys.readouterr().out)
    assert (
        "Exchange" not in non_skewed_plan
        and "Not(EqualNullSafe(loan_id,7))" in non_skewed_plan
    )
    (bank_scan,) = [
        line for line in skewed_plan.splitlines() if "bank_transactions" in line
    ]
    assert (
        "Bucketed: true" not in bank_scan
        and "partial_sum" in skewed_plan.rpartition("Exchange")[2]
    )


def test_appended_loan_totals_are_correct_before_and_after_skew_detection(
    spark, tmp_path
):
    def make_payments_df(*loan_ids: int):
        payments = records(
            "loan_id trans_date amt_paid",
            *((loan_id, "2020-08-03", 10) for loan_id in loan_ids),
        )
        return table(spark, "bank_transactions", *payments)

    create_schema(spark, "outgrown", str(tmp_path))
    warehouse = Warehouse(spark, "outgrown")
    ledger_tables = ["bank_transactions", "adjustments"]
    warehouse.create("bank_transactions", make_payments_df(1, 2, 3), buckets=2)
    warehouse.create("adjustments", table(spark, "adjustments"))
    assert_rows(run_warehouse_analysis(spark, "outgrown", ledger_tables))

    def query_paid_to_date():
        return get_entry_points()["loan_running_paid"](
            spark, "catalog:outgrown"
        ).select("loan_id", "paid_to_date")

    warehouse.append("bank_transactions", make_payments_df(2, 2, 2))
    assert_rows(query_paid_to_date(), (1, 10), (2, 40), (3, 10))
    assert_rows(
        run_warehouse_analysis(spark, "outgrown", ledger_tables),
        ("outgrown.bank_transactions", 2),
    )
    warehouse.append("bank_transactions", make_payments_df(2, 3))
    assert_rows(query_paid_to_date(), (1, 10), (2, 50), (3, 20))

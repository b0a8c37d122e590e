"""Test reports under data skew: one key holds a third of a table, with no broadcast joins or adaptive execution."""

import duckdb
import pytest

from tallyworks.cli import get_entry_points
from tallyworks.plans.definitions import load_sql_definition
from tallyworks.plans.warehouse.queries import LENDING_TABLES
from tests.operators.test_joins import WITHOUT_ADAPTIVE_EXECUTION
from tests.support import (
    assert_same_rows,
    add_table_file,
    largest_share,
    run_sql,
    sample_folder,
)


@pytest.mark.parametrize(
    ("report", "crowded_table", "key", "reported"),
    [
        ("write_off_report", "credit_reports", "loan_id", "report"),
        ("sales_rep_report", "loans", "app_id", "report"),
        (
            "applications_report",
            "credit_reports",
            "account_id",
            "applications SEMI JOIN report USING (app_id)",
        ),
    ],
)
def test_skewed_report_balances_tasks_and_matches_sql(
    spark, tmp_path, configure, report, crowded_table, key, reported
):
    configure(WITHOUT_ADAPTIVE_EXECUTION)
    source = sample_folder("sf0.1")
    hot_key = run_sql(
        f"WITH report AS ({load_sql_definition(report)}) SELECT min({key}) FROM {reported}",
        source,
    )[0][0]
    for name in set(LENDING_TABLES) - {"bank_transactions"}:
        replace_clause = (
            f"REPLACE (IF(row_number() OVER () % 3 = 0, {hot_key}, {key}) AS {key})"
            if name == crowded_table
            else ""
        )
        add_table_file(
            tmp_path,
            name,
            duckdb.sql(
                f"SELECT * {replace_clause} FROM '{source}/{name}.parquet'"
            ).to_arrow_table(),
        )
    report_df = get_entry_points()[report](spark, str(tmp_path))
    assert largest_share(report_df) < 2 / 16
    assert_same_rows(report_df, run_sql(load_sql_definition(report), str(tmp_path)))

"""Tests for reports and jobs that read catalog tables, and for the report views."""

from datetime import date, timedelta

import pytest

from tallyworks.cli import build_parser, get_entry_points
from tallyworks.plans.definitions import load_sql_definition
from tallyworks.plans.policy import EXTRACT_DAY
from tallyworks.plans.warehouse.queries import (
    LENDING_TABLES,
    run_report_views,
    run_warehouse_load,
)
from tallyworks.sources.warehouse import Warehouse, create_schema
from tests.support import assert_rows, assert_same_rows, records, run_sql, table

REPORTS = ["write_off_report", "applications_report", "sales_rep_report"]


@pytest.fixture(scope="module")
def loaded(spark, awkward_folder, tmp_path_factory) -> str:
    counts_df = run_warehouse_load(
        spark,
        awkward_folder,
        "loaded",
        str(tmp_path_factory.mktemp("loaded")),
        buckets=4,
    )
    assert len([name for name, row_count in counts_df.collect() if row_count]) == len(
        LENDING_TABLES
    )
    run_report_views(spark, "loaded", "loaded_reports", EXTRACT_DAY)
    return "catalog:loaded"


def make_small_warehouse(
    spark, schema: str, folder, names=None, **tables: list[dict]
) -> Warehouse:
    create_schema(spark, schema, str(folder / "run[1]"))
    warehouse = Warehouse(spark, schema, names or {})
    for name, rows in tables.items():
        warehouse.create(name, table(spark, name, *rows))
    return warehouse


@pytest.mark.parametrize("name", REPORTS)
def test_report_views_are_readable_from_new_session(
    spark, awkward_folder, loaded, name
):
    view_df = spark.newSession().sql(f"SELECT * FROM loaded_reports.{name}")
    assert_same_rows(view_df, run_sql(load_sql_definition(name), awkward_folder))


@pytest.mark.parametrize(
    "name", ["write_off_report", "loan_running_paid", "stream_paid_to_date"]
)
def test_entry_points_accept_catalog_tables(spark, awkward_folder, loaded, name):
    assert_same_rows(
        get_entry_points()[name](spark, loaded),
        run_sql(load_sql_definition(name), awkward_folder),
    )


@pytest.mark.parametrize("name", ["loan_running_paid", "loan_paid_to_date"])
def test_bucketed_ledgers_are_not_shuffled(spark, loaded, capsys, name):
    get_entry_points()[name](spark, loaded).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_loan_id_filter_prunes_to_one_bucket(spark, loaded, capsys):
    get_entry_points()["loan_running_paid"](spark, loaded).where(
        "loan_id = 7"
    ).explain()
    assert capsys.readouterr().out.count("SelectedBucketsCount: 1 out of 4") == 2


def test_views_reflect_appended_rows_and_current_date(spark, tmp_path):
    today = spark.sql("SELECT current_date()").first()[0]
    app_rows = [(1, 1, str(today - timedelta(5))), (2, 2, str(today - timedelta(1)))]
    earlier_app, later_app = records("app_id account_id application_date", *app_rows)
    rows_by_table = dict.fromkeys(set(LENDING_TABLES) - {"bank_transactions"}, []) | {
        "applications": [earlier_app],
        "industries": records("industry4 industry2", ("0111", "01"), ("5812", "58")),
        "accounts": records(
            "account_id industry_id prospect_industry_id business_name",
            (1, "0111", "0111", "A"),
            (2, "5812", "5812", "B"),
        ),
    }
    warehouse = make_small_warehouse(
        spark,
        "growing",
        tmp_path,
        {"applications": "growing.crm_apps"},
        **rows_by_table,
    )
    for as_of_date in (date(2020, 1, 1), None):
        run_report_views(
            spark.newSession(), "growing", "growing", as_of_date, warehouse.names
        )
    reader_session = spark.newSession()
    flags_query = "SELECT app_id, is_today, top10_industry_last_day FROM growing.applications_report"
    assert_rows(reader_session.sql(flags_query), (1, 1, 0))
    warehouse.append("applications", table(spark, "applications", later_app))
    assert_rows(reader_session.sql(flags_query), (1, 0, 0), (2, 1, 1))


def test_individual_table_names_can_be_overridden(spark):
    warehouse = Warehouse.at(spark, "catalog:lending,loans=crm.book,offers=crm.quotes")
    assert [*map(warehouse.name, ("loans", "offers", "accounts"))] == [
        "crm.book",
        "crm.quotes",
        "lending.accounts",
    ]
    args = build_parser().parse_args(
        ["run_report_views", "lending", "--names", "loans=crm.book"]
    )
    assert args.names == {"loans": "crm.book"}

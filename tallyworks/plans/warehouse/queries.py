"""Entry points for the warehouse. Table `t` resolves to `<schema>.t` unless overridden in `names`."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.expressions import literal
from tallyworks.operators.concurrency import run_concurrently
from tallyworks.operators.reshape import union_by_name
from tallyworks.plans.delinquency.positions import LoanBook
from tallyworks.plans.policy import EXTRACT_DAY
from tallyworks.plans.warehouse.views import define_report_views
from tallyworks.sources.tables import create_local_table, read_table
from tallyworks.sources.warehouse import LOAN_SORT_COLUMNS, Warehouse, create_schema

LENDING_TABLES = (
    "loans",
    "bank_transactions",
    "adjustments",
    "accounts",
    "applications",
    "offers",
    "credit_reports",
    "industries",
    "representatives",
)


def run_warehouse_load(
    spark: SparkSession,
    folder: str,
    schema: str,
    location: str | None = None,
    buckets: int = 0,
    tables: Sequence[str] = LENDING_TABLES,
) -> DataFrame:
    """Load a data folder into new catalog tables, optionally bucketed and sorted by loan, and return row counts."""
    create_schema(spark, schema, location)
    warehouse = Warehouse(spark, schema)
    run_concurrently(
        spark,
        *(
            partial(warehouse.create, name, read_table(spark, folder, name), buckets)
            for name in tables
        ),
    )
    return union_by_name(
        warehouse.read(name).selectExpr(
            f"{literal(warehouse.name(name))} AS table_name", "count(*) AS row_count"
        )
        for name in tables
    )


def run_warehouse_analysis(
    spark: SparkSession,
    schema: str,
    tables: Sequence[str] = tuple(LOAN_SORT_COLUMNS),
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Refresh and return the list of skewed loans (too large for a bucket), so later jobs spread them across tasks."""
    warehouse = Warehouse(spark, schema, names or {})
    skewed_loans = run_concurrently(
        spark, *(partial(warehouse.note_crowded_loans, name) for name in tables)
    )
    rows = [
        (warehouse.name(name), loan_id)
        for name, loan_ids in zip(tables, skewed_loans)
        for loan_id in loan_ids
    ]
    return create_local_table(spark, rows, "table_name string, loan_id long")


def run_report_views(
    spark: SparkSession,
    schema: str,
    publish_in: str = "reports",
    today: date | None = None,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish the write-off, applications and sales reports as persistent views over catalog tables, and list them.

    If `today` is None, the views use the current date at query time.
    """
    views = define_report_views(
        Warehouse(spark, schema, names or {}), publish_in, today
    )
    rows = [(name, view.columns) for name, view in views.items()]
    return create_local_table(spark, rows, "view_name string, columns array<string>")

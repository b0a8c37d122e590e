"""Warehouse views for the three reports. Each view uses the same query as the report's entry point."""

from datetime import date

from pyspark.sql import DataFrame

from tallyworks.plans.applications import report as applications
from tallyworks.plans.sales import report as sales
from tallyworks.plans.write_offs import report as write_offs
from tallyworks.sources.warehouse import Warehouse, create_schema, define_view


def define_report_views(
    warehouse: Warehouse, target_schema: str, today: date | None
) -> dict[str, DataFrame]:
    """Create or replace the report views in `target_schema` and return them keyed by qualified name.

    Top-10 rankings and the latest date are computed from the current data at query time. "Yesterday" and "the last
    90 days" are relative to `today`, or to the query date if `today` is None.
    """
    get_relation = warehouse.relation
    reports = {
        "write_off_report": write_offs.build_write_off_report(
            *map(get_relation, write_offs.REPORT_TABLES)
        ),
        "applications_report": applications.build_application_report(
            *map(get_relation, applications.REPORT_TABLES), today
        ),
        "sales_rep_report": sales.build_sales_report(
            *map(get_relation, sales.REPORT_TABLES), today
        ),
    }
    create_schema(warehouse.spark, target_schema)
    return {
        f"{target_schema}.{name}": define_view(f"{target_schema}.{name}", query)
        for name, query in reports.items()
    }

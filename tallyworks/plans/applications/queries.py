"""Entry points for the application reports."""

from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.integrity import audit_lookups
from tallyworks.operators.scoring import Scorecard, train_and_score
from tallyworks.plans.applications.approval import (
    APPLICATION_FEATURES,
    label_applications,
)
from tallyworks.plans.applications.industries import (
    compute_daily_counts,
    compute_daily_ranks,
    get_top_industries,
)
from tallyworks.plans.applications.lookups import REPORT_LOOKUPS
from tallyworks.plans.applications.report import (
    REPORT_TABLES,
    build_application_report,
    compute_daily_funnel,
    filter_valid_accounts,
)
from tallyworks.plans.policy import EXTRACT_DAY
from tallyworks.sources.folders import resolve_output_folder
from tallyworks.sources.tables import publish, read_table, read_tables

_INDUSTRY_TABLES = ("applications", "accounts", "industries")


def applications_report(
    spark: SparkSession,
    folder: str,
    today: date = EXTRACT_DAY,
    view: str = "applications_report",
) -> DataFrame:
    """Publish a view of cleaned applications since 2018, flagging the top ten industries overall and yesterday."""
    return publish(
        build_application_report(*read_tables(spark, folder, *REPORT_TABLES), today),
        view,
    )


def top_industries(
    spark: SparkSession, folder: str, today: date = EXTRACT_DAY, places: int = 10
) -> DataFrame:
    """Return the top industries by application count, both since 2018 and for yesterday."""
    return get_top_industries(
        *read_tables(spark, folder, *_INDUSTRY_TABLES), today, places
    )


def industry_rank_history(
    spark: SparkSession, folder: str, places: int = 10
) -> DataFrame:
    """Return the top industries for each day since 2018, with their previous day's rank."""
    return compute_daily_ranks(
        compute_daily_counts(*read_tables(spark, folder, *_INDUSTRY_TABLES)), places
    )


def application_daily_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate applications, approvals and funding by day, application type and sales channel."""
    applications, loans = read_tables(spark, folder, "applications", "loans")
    return compute_daily_funnel(
        applications,
        filter_valid_accounts(
            *read_tables(spark, folder, "accounts", "representatives")
        ),
        loans,
    )


def lookup_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows dropped or duplicated by each lookup join in the reports."""
    return audit_lookups(cache(partial(read_table, spark, folder)), REPORT_LOOKUPS)


def approval_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Predict the approval probability of each application.

    Uses the saved `model` if provided; otherwise fits a new one and saves it to `<output>/approval_model`.
    """
    applications = label_applications(
        *read_tables(spark, folder, "applications", "credit_reports")
    )
    output_columns = ["app_id", "split", "label", "account_score"]
    if model:
        return (
            Scorecard.load(spark, model, APPLICATION_FEATURES)
            .score(applications)
            .select(*output_columns, "probability")
        )
    path = f"{resolve_output_folder(spark, output)}/approval_model"
    return train_and_score(
        applications, APPLICATION_FEATURES, output_columns, path
    ).scores

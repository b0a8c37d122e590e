"""Entry points for the sales reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.dates import month_starts
from tallyworks.plans.applications.rules import REPORT_START_DATE
from tallyworks.plans.policy import EXTRACT_DAY
from tallyworks.plans.sales import scorecards
from tallyworks.plans.sales.offers import summarize_offers
from tallyworks.plans.sales.report import (
    REPORT_TABLES,
    build_sales_report,
    compute_tier_conversion,
)
from tallyworks.plans.sales.scorecards import OUTSOURCED
from tallyworks.sources.tables import publish, read_table, read_tables


def sales_rep_report(
    spark: SparkSession,
    folder: str,
    today: date = EXTRACT_DAY,
    rep_type: str = OUTSOURCED,
    view: str = "sales_rep_report",
) -> DataFrame:
    """Publish a view of sold applications with their loan, largest offer, product and four leaderboard flags."""
    return publish(
        build_sales_report(
            *read_tables(spark, folder, *REPORT_TABLES), today, rep_type
        ),
        view,
    )


def offer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each application's largest offer and the standardized product tier of its latest offer."""
    return summarize_offers(read_table(spark, folder, "offers"))


def rep_scorecard(
    spark: SparkSession,
    folder: str,
    today: date = EXTRACT_DAY,
    rep_type: str = OUTSOURCED,
) -> DataFrame:
    """Return application, approval and funding metrics per representative over the last 90 days."""
    return scorecards.build_current_scorecard(
        _read_sold_applications(spark, folder, rep_type),
        read_table(spark, folder, "loans"),
        today,
    )


def rep_leaderboards(
    spark: SparkSession,
    folder: str,
    today: date = EXTRACT_DAY,
    rep_type: str = OUTSOURCED,
    places: int = 10,
) -> DataFrame:
    """Return the top representatives by funding per application, average loan, approval rate and application count."""
    return scorecards.build_leaderboards(
        rep_scorecard(spark, folder, today, rep_type), places=places
    )


def rep_leaderboard_history(
    spark: SparkSession,
    folder: str,
    first_month: date = REPORT_START_DATE,
    last_month: date = EXTRACT_DAY,
    rep_type: str = OUTSOURCED,
) -> DataFrame:
    """Return snapshots of the four leaderboards at the start of each month."""
    sold_applications = _read_sold_applications(spark, folder, rep_type)
    loans = read_table(spark, folder, "loans")
    monthly_scorecards = scorecards.compute_historical_scorecards(
        sold_applications, loans, month_starts(first_month, last_month)
    )
    return scorecards.build_leaderboards(monthly_scorecards, by=["date"])


def product_tier_conversion(
    spark: SparkSession, folder: str, rep_type: str = OUTSOURCED
) -> DataFrame:
    """Return offer-to-loan conversion rates by standardized product tier and offer size."""
    return compute_tier_conversion(
        _read_sold_applications(spark, folder, rep_type),
        *read_tables(spark, folder, "loans", "offers")
    )


def _read_sold_applications(
    spark: SparkSession, folder: str, rep_type: str
) -> DataFrame:
    return scorecards.get_sold_applications(
        *read_tables(spark, folder, "applications", "representatives"), rep_type
    )

"""The sales report and offer-to-loan conversion rates by product."""

from datetime import date

from pyspark.sql import DataFrame

from tallyworks.functions.bands import DEAL_SIZE
from tallyworks.functions.expressions import (
    with_columns,
    literal,
    aliased_columns,
    summarize,
)
from tallyworks.functions.numbers import cast_money
from tallyworks.functions.relations import Rows
from tallyworks.operators.joins import salted_join
from tallyworks.plans.sales.offers import aggregate_offers, with_product
from tallyworks.plans.sales.scorecards import (
    LEADERBOARD_METRICS,
    OUTSOURCED,
    build_current_scorecard,
    aggregate_funding_by_application,
    build_leaderboards,
    get_sold_applications,
)

_LEADERBOARD_FLAGS = {
    f"top10_{metric}": f"max(IF(board = {literal(metric)}, 1, NULL))"
    for metric in LEADERBOARD_METRICS
}

REPORT_TABLES = ("applications", "representatives", "loans", "offers")

REPORT_COLUMNS = (
    "app_id",
    "approval_count",
    "loan_id",
    "loan_amt",
    "amt_owed",
    "rep_name",
    "outsourced_group",
    "application_date",
    "offer_amt",
    "loan_band",
    "loan_rank",
    "offer_band",
    "offer_rank",
    "standardized_product_tier",
    "underwritten",
    *_LEADERBOARD_FLAGS,
)


def build_sales_report(
    applications: Rows,
    representatives: Rows,
    loans: Rows,
    offers: Rows,
    today: date | None,
    rep_type: str = OUTSOURCED,
) -> Rows:
    """Return one row per sold application and loan, with its largest offer and representative's leaderboard flags."""
    sold_applications = get_sold_applications(applications, representatives, rep_type)
    # Safe to broadcast: the scorecard has one row per representative and the leaderboards have a fixed size.
    leaderboards = build_leaderboards(
        build_current_scorecard(sold_applications, loans, today).coalesce(1)
    )
    rep_flags = summarize(leaderboards, ["rep_name"], **_LEADERBOARD_FLAGS).hint(
        "broadcast"
    )
    apps_with_offers = with_product(
        sold_applications.join(aggregate_offers(offers), "app_id", "left")
    )
    loan_amounts = loans.where("app_id IS NOT NULL").selectExpr(
        "app_id", "loan_id", "loan_amt", "amt_owed"
    )
    apps_with_loans = salted_join(
        apps_with_offers,
        loan_amounts,
        "app_id",
        crowded="right",
        left_id="app_id",
        right_id="loan_id",
    )
    return with_columns(
        apps_with_loans.join(rep_flags, "rep_name", "left"),
        loan_band=DEAL_SIZE.label("loan_amt"),
        loan_rank=DEAL_SIZE.rank("loan_amt"),
        offer_band=DEAL_SIZE.label("offer_amt"),
        offer_rank=DEAL_SIZE.rank("offer_amt"),
    ).selectExpr(*REPORT_COLUMNS)


def compute_tier_conversion(
    sold_applications: DataFrame, loans: DataFrame, offers: DataFrame
) -> DataFrame:
    """Compute offered and funded application counts, amounts and conversion rates by product and offer size."""
    apps_with_offers = with_product(
        sold_applications.join(
            aggregate_offers(offers).where("offer_amt IS NOT NULL"), "app_id"
        )
    )
    apps_with_funding = apps_with_offers.join(
        aggregate_funding_by_application(loans), "app_id", "left"
    )
    return apps_with_funding.groupBy(
        "standardized_product_tier",
        *aliased_columns(offer_band=DEAL_SIZE.label("offer_amt")),
    ).agg(
        *aliased_columns(
            app_count="count(*)",
            funded_apps="count(loan_count)",
            conversion_rate="count(loan_count) / count(*)",
            offered_amt=cast_money("sum(offer_amt)"),
            funded_amt=cast_money("coalesce(sum(funded_amt), 0)"),
        )
    )

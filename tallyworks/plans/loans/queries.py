"""Entry points for queries over loan records and credit reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.expressions import aliased_columns
from tallyworks.functions.text import parse_iso_date
from tallyworks.plans.loans.chains import build_refinance_chains
from tallyworks.plans.loans.owed import (
    OWED_COMPONENTS,
    filter_serviced_loans,
    with_adjusted_owed,
    with_loan_rank,
)
from tallyworks.plans.loans.profile import (
    RISK_BANDS,
    with_credit_bands,
    with_effective_terms,
)
from tallyworks.plans.policy import AS_OF, STANDARD_POLICY, Policy
from tallyworks.sources.tables import read_table


def loan_adjusted_owed(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Return each loan's amount owed after refinancing, recency rank within its business and scheduled dates."""
    scheduled_dates = {
        name: parse_iso_date(name) for name in ("first_transaction", "last_transaction")
    }
    loans = filter_serviced_loans(read_table(spark, folder, "loans"), policy)
    ranked = with_loan_rank(
        loans.select(
            "loan_id",
            "business_id",
            "loan_date",
            *OWED_COMPONENTS,
            *aliased_columns(**scheduled_dates)
        ),
        as_of,
    )
    return with_adjusted_owed(ranked, is_newest="loan_rank = 1").selectExpr(
        "loan_id",
        "business_id",
        "loan_rank",
        "forwarded_balance",
        "adjusted_owed",
        *scheduled_dates
    )


def loan_risk_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loan's bands for revenue, years in business and both credit scores."""
    return read_table(spark, folder, "loans").select(
        "loan_id", *aliased_columns(**RISK_BANDS)
    )


def loan_effective_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the term implied by each loan's opening balance and payment, with sortable term and amount bands."""
    return with_effective_terms(read_table(spark, folder, "loans")).selectExpr(
        "loan_id",
        "term_months",
        "term_band",
        "term_rank",
        "term_band_as_written",
        "loan_amt_band",
        "loan_amt_rank",
    )


def credit_score_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return each credit report's blended score with its current and legacy bands."""
    return with_credit_bands(read_table(spark, folder, "credit_reports")).selectExpr(
        "account_id",
        "loan_id",
        "avg_credit_score",
        "credit_band",
        "credit_rank",
        "credit_band_as_written",
    )


def refinance_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loan's refinance lineage and any discrepancy between forwarded and carried-in balances."""
    return build_refinance_chains(read_table(spark, folder, "loans"))

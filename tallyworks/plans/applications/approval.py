"""Features and labels for predicting approval probability from historical decisions."""

from datetime import date

from pyspark.sql import DataFrame

from tallyworks.functions.expressions import flag, literal, aliased_columns
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.scoring import FeatureSpec, NumericFeature
from tallyworks.plans.applications.rules import IS_APPROVED, IS_BANKRUPT
from tallyworks.plans.loans.profile import BLENDED_SCORE

TEST_START_DATE = date(2020, 1, 1)

# Use only pre-decision data to avoid target leakage. Out-of-range values are placeholders and count as missing.
APPLICATION_FEATURES = FeatureSpec(
    measures=(
        NumericFeature("account_score", low=300, high=900, typical=650, unit=35),
        NumericFeature("log1p(years_in_business)", low=0, high=6, typical=2, unit=2),
        NumericFeature("ln(annual_revenue)", low=5, high=25, typical=13, unit=3),
        NumericFeature(flag(IS_BANKRUPT), low=0, high=1, typical=0, unit=0.25),
    ),
    categories=("lower(trim(app_type))",),
)


def label_applications(
    applications: DataFrame,
    credit_reports: DataFrame,
    test_start_date: date = TEST_START_DATE,
) -> DataFrame:
    """Return each application with its `label`, date-based train/test `split` and account's mean credit score."""
    account_scores = credit_reports.groupBy("account_id").agg(
        *aliased_columns(account_score=f"avg({BLENDED_SCORE})")
    )
    labelled = applications.selectExpr(
        "app_id",
        "account_id",
        "years_in_business",
        "annual_revenue",
        "app_type",
        "bankrupt",
        f"IF(application_date < {literal(test_start_date)}, 'train', 'test') AS split",
        f"{flag(IS_APPROVED)} AS label",
    )
    return lookup_join(labelled, account_scores, "account_id")

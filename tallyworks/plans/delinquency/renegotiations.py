"""Impact analysis for renegotiated repayment schedules."""

from pyspark.sql import DataFrame

from tallyworks.functions.expressions import with_columns
from tallyworks.plans.delinquency.arrears import with_amount_due
from tallyworks.plans.delinquency.schedules import with_agreed_amount
from tallyworks.plans.policy import Policy


def compute_schedule_impact(
    arrears: DataFrame, schedules: DataFrame, policy: Policy
) -> DataFrame:
    """Compare each active loan's arrears and delinquency band before and after applying any steps in `schedules`."""
    baseline = with_columns(
        with_agreed_amount(arrears, schedules),
        delinquent_before="delinquent_amount",
        band_before="delinquency_band",
    )
    comparison_columns = (
        "delinquent_before",
        "delinquent_amount",
        "band_before",
        "delinquency_band",
    )
    recalculated = with_amount_due(
        baseline, "IF(renegotiated, agreed_amount, scheduled_amount)", policy
    )
    return recalculated.select(
        "loan_id", "renegotiated", "expected_amount", *comparison_columns
    )

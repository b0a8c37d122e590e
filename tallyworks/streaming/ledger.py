"""Streaming ingestion of bank transactions and running payment totals per loan."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.functions.expressions import with_columns, aliased_columns
from tallyworks.functions.numbers import cast_ledger_money
from tallyworks.operators.joins import lookup_join
from tallyworks.plans.ledger.totals import NET_AMOUNT, get_eligible_entries
from tallyworks.plans.policy import STANDARD_POLICY, Policy
from tallyworks.sources.batches import AppendTable
from tallyworks.sources.folders import working_tables
from tallyworks.sources.schemas import BANK_TRANSACTIONS

_OUTCOME_EXPR = """CASE
    WHEN loan_id IS NULL THEN 'null_loan'
    WHEN is_unknown THEN 'unknown_loan'
    WHEN trans_date IS NULL THEN 'null_date'
    ELSE 'accepted'
END"""


@dataclass(frozen=True)
class LandingTables:
    """The ledger and quarantine tables under `path` for incoming bank transactions."""

    spark: SparkSession
    path: str

    @property
    def ledger(self) -> AppendTable:
        """Accepted transactions, stored unchanged."""
        return AppendTable(self.spark, f"{self.path}/ledger", BANK_TRANSACTIONS)

    @property
    def quarantine(self) -> AppendTable:
        """Rejected transactions, with the rejection reason in `outcome`."""
        schema = StructType(list(BANK_TRANSACTIONS)).add("outcome", "string")
        return AppendTable(self.spark, f"{self.path}/quarantine", schema)

    def land(self, batch_df: DataFrame, loans_df: DataFrame, batch_id: int) -> None:
        """Route each row of a micro-batch to the ledger or quarantine table.

        The batch's distinct unknown loan ids are materialized first so that Spark knows their size. There are usually
        few enough to broadcast, in which case the rows are written without a shuffle.
        """
        loan_ids_df = batch_df.select("loan_id").distinct()
        with working_tables(self.spark) as materialize:
            unknown_df = materialize(
                loan_ids_df.join(loans_df, "loan_id", "left_anti").selectExpr(
                    "loan_id", "true AS is_unknown"
                )
            )
            routed_df = with_columns(
                lookup_join(batch_df, unknown_df, "loan_id"), outcome=_OUTCOME_EXPR
            )
            self.ledger.append(routed_df.where("outcome = 'accepted'"), batch_id)
            self.quarantine.append(routed_df.where("outcome <> 'accepted'"), batch_id)

    def summary(self) -> DataFrame:
        """Return the row count and net amount across both tables by outcome and posting month."""
        landed_df = with_columns(self.ledger.read(), outcome="'accepted'").unionByName(
            self.quarantine.read()
        )
        grouped = landed_df.groupBy(
            "outcome", *aliased_columns(posted_month="trunc(date(posted_at), 'month')")
        )
        return grouped.agg(
            *aliased_columns(
                row_count="count(*)", net_amount=cast_ledger_money(f"sum({NET_AMOUNT})")
            )
        )


def compute_running_totals(
    bank_df: DataFrame, adjustments_df: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compute each loan's eligible row count, net amount and bank date range. This is the only streaming state."""
    aggregates = aliased_columns(
        row_count="count(*)",
        paid_to_date=cast_ledger_money("sum(net)"),
        first_bank_date="min(bank_date)",
        last_bank_date="max(bank_date)",
    )
    return (
        get_eligible_entries(bank_df, adjustments_df, None, policy)
        .groupBy("loan_id")
        .agg(*aggregates)
    )

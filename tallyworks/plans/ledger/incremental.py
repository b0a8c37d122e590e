"""Incrementally update the paid-to-date table from newly posted batches, avoiding full ledger scans."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.expressions import aliased_columns
from tallyworks.plans.ledger.totals import get_eligible_entries
from tallyworks.plans.policy import STANDARD_POLICY, Policy
from tallyworks.sources.batches import KeyedTable
from tallyworks.sources.schemas import COUNT, DATE, ID, INTEGER, LEDGER_TOTAL, schema_of

PAID_SCHEMA = schema_of(
    loan_id=ID,
    paid_to_date=LEDGER_TOTAL,
    first_bank_date=DATE,
    row_count=COUNT,
    last_batch=INTEGER,
)

_MERGE_AGGREGATES = {
    "paid_to_date": "sum",
    "first_bank_date": "min",
    "row_count": "sum",
    "last_batch": "max",
}


def open_paid_table(
    spark: SparkSession, path: str, num_buckets: int = 32
) -> KeyedTable:
    """Open the per-loan table at `path`, empty until the first merge. A batch reads only its loans' buckets."""
    return KeyedTable(spark, path, PAID_SCHEMA, ["loan_id"], key_folders=num_buckets)


def merge_ledger_batch(
    table: KeyedTable,
    batch_id: int,
    bank: DataFrame,
    adjustments: DataFrame,
    as_of: date | None = None,
    policy: Policy = STANDARD_POLICY,
) -> bool:
    """Merge a ledger batch into the table idempotently. Return False without changes if it was already merged."""
    aggregates = aliased_columns(
        paid_to_date="sum(net)",
        first_bank_date="min(bank_date)",
        row_count="count(*)",
        last_batch=str(batch_id),
    )
    increments = (
        get_eligible_entries(bank, adjustments, as_of, policy)
        .groupBy("loan_id")
        .agg(*aggregates)
    )
    return table.accumulate(increments, batch_id, _MERGE_AGGREGATES)

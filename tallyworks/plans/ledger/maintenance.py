"""Small-file compaction and control totals for a stored bank ledger."""

import logging

from pyspark.sql import DataFrame

from tallyworks.functions.expressions import aliased_columns
from tallyworks.functions.numbers import cast_ledger_money
from tallyworks.plans.ledger.totals import NET_AMOUNT
from tallyworks.sources.batches import AppendTable
from tallyworks.sources.tables import create_local_table

log = logging.getLogger(__name__)


def compact_ledger(ledger: AppendTable) -> DataFrame:
    """Compact the table's small files and return its row and file counts before and after."""

    def collect_stats(phase: str) -> tuple[str, int, int]:
        stats = phase, ledger.row_count(), len(ledger.read().inputFiles())
        log.info("%s %s compaction: %d rows in %d files", ledger.path, *stats)
        return stats

    stats_before = collect_stats("before")
    ledger.compact()
    return create_local_table(
        ledger.spark,
        [stats_before, collect_stats("after")],
        "moment string, row_count long, files long",
    )


def compute_control_totals(bank: DataFrame) -> DataFrame:
    """Compute control totals per loan ID, including null. Maintenance operations must preserve these totals."""
    return bank.groupBy("loan_id").agg(
        *aliased_columns(
            row_count="count(*)",
            net_amount=cast_ledger_money(f"sum({NET_AMOUNT})"),
            first_date="min(trans_date)",
            last_date="max(trans_date)",
            last_posted_at="max(posted_at)",
        )
    )

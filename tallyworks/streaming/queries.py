"""Entry points for the streaming queries.

Each processes the available files and returns its output table. Calling it again with the same `output` resumes from
the checkpoint. With an `interval`, it runs until stopped. Without an `output`, it starts from scratch in a new shared
folder.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.applications.industries import compute_daily_counts
from tallyworks.plans.instrument.design import INSTRUMENT
from tallyworks.plans.sales.offers import summarize_offers
from tallyworks.sources.folders import resolve_output_folder
from tallyworks.sources.tables import read_table, read_tables, stream_table
from tallyworks.streaming import tables
from tallyworks.streaming.ledger import compute_running_totals
from tallyworks.streaming.reliability import (
    compute_current_reliability,
    compute_running_scale_sums,
)
from tallyworks.streaming.runner import upsert_stream, run_stream, upsert_aggregate


def stream_ledger_ingest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest bank transactions into a ledger table, quarantine invalid rows, and summarize both."""
    landing = tables.bank_landing(spark, resolve_output_folder(spark, output))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        landing.land(batch_df, read_table(spark, folder, "loans"), batch_id)

    run_stream(
        stream_table(spark, folder, "bank_transactions"),
        write_batch,
        landing.path,
        "append",
        interval,
    )
    return landing.summary()


def stream_paid_to_date(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each loan's paid-to-date amount as bank transactions and adjustments arrive."""
    totals_df = compute_running_totals(
        *(
            stream_table(spark, folder, name)
            for name in ("bank_transactions", "adjustments")
        )
    )
    return upsert_stream(
        tables.paid_to_date(spark, resolve_output_folder(spark, output)),
        totals_df,
        interval,
    )


def stream_offer_summary(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each application's best offer and latest product as offers arrive."""
    summary_df = summarize_offers(stream_table(spark, folder, "offers"))
    return upsert_stream(
        tables.offer_summary(spark, resolve_output_folder(spark, output)),
        summary_df,
        interval,
    )


def stream_industry_daily_counts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update application counts per day and industry as applications arrive.

    Each micro-batch is aggregated as a batch query against the latest accounts, then added to the stored counts.
    """
    table = tables.industry_daily_counts(spark, resolve_output_folder(spark, output))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = compute_daily_counts(
            batch_df, *read_tables(spark, folder, "accounts", "industries")
        )
        table.accumulate(counts_df, batch_id, {"app_count": "sum", "approved": "sum"})

    run_stream(
        stream_table(spark, folder, "applications"),
        write_batch,
        table.path,
        "append",
        interval,
    )
    return table.read()


def stream_scale_reliability(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each scale's respondent counts and alphas as responses arrive."""
    table = tables.scale_reliability(spark, resolve_output_folder(spark, output))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_aggregate(
            table, compute_current_reliability(batch_df, INSTRUMENT), batch_id
        )

    sums_df = compute_running_scale_sums(
        stream_table(spark, folder, "survey_responses"), INSTRUMENT
    )
    run_stream(sums_df, write_batch, table.path, "complete", interval)
    return table.read()

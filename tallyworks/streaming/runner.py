"""Helpers for writing a streaming query to a table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tallyworks.sources.batches import KeyedTable


def run_stream(
    rows: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    table_path: str,
    mode: str,
    interval: str | None,
) -> None:
    """Pass each micro-batch and its id to `write_batch`, which must be idempotent as a restart may replay the last one.

    The checkpoint is stored under `table_path`, since it is only valid together with the target table.
    Without an `interval` (e.g. '1 minute'), this returns once all available files are processed; with one, it runs
    until stopped.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        rows.writeStream.outputMode(mode).foreachBatch(write_batch).trigger(**trigger)
    )
    query = writer.option("checkpointLocation", f"{table_path}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_aggregate(table: KeyedTable, rows: DataFrame, batch: int) -> None:
    """Upsert a batch of a streaming aggregate. An already written batch is still executed to commit its state."""
    if not table.upsert(rows, batch):
        rows.write.format("noop").mode("append").save()


def upsert_stream(
    table: KeyedTable, aggregate_df: DataFrame, interval: str | None
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into `table` and return the table's contents."""
    run_stream(
        aggregate_df, partial(upsert_aggregate, table), table.path, "update", interval
    )
    return table.read()

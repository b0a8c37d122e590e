import os
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyworks.plans.definitions import load_sql_definition
from tallyworks.plans.sales.offers import summarize_offers
from tallyworks.sources.batches import KeyedTable
from tallyworks.sources.tables import stream_table
from tallyworks.streaming import queries, tables
from tallyworks.streaming.ledger import LandingTables
from tallyworks.streaming.runner import upsert_stream
from tests.support import assert_same_rows, add_table_file, run_sql

STREAMED_TABLES = {
    "stream_ledger_ingest": ["bank_transactions"],
    "stream_paid_to_date": ["bank_transactions", "adjustments"],
    "stream_offer_summary": ["offers"],
    "stream_industry_daily_counts": ["applications"],
    "stream_scale_reliability": ["survey_responses"],
}

OLD_TIMESTAMP = 1_000_000_000


def stop_after_write(write_fn):
    def write_then_fail(*args):
        write_fn(*args)
        raise InterruptedError("stopped for the test")

    return write_then_fail


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_rows_are_processed_exactly_once_across_restart(
    spark, awkward_folder, tmp_path, monkeypatch, configure, name
):
    """Deliver the input in two halves, the second very late, and fail the stream between a write and its commit."""
    configure({"spark.sql.shuffle.partitions": "2"})
    input_dir = tmp_path / "inbox"
    for static_table in ("loans", "accounts", "industries"):
        add_table_file(
            input_dir,
            static_table,
            pq.read_table(f"{awkward_folder}/{static_table}.parquet"),
        )

    def write_input_half(offset: int) -> None:
        for streamed_table in STREAMED_TABLES[name]:
            rows = pq.read_table(f"{awkward_folder}/{streamed_table}.parquet")
            add_table_file(
                input_dir,
                streamed_table,
                rows.take(list(range(offset, rows.num_rows, 2))),
            )

    def run_stream():
        return getattr(queries, name)(spark, str(input_dir), str(tmp_path / "output"))

    write_input_half(1)
    run_stream()
    write_input_half(0)
    for late_file in input_dir.glob("*/part-001.parquet"):
        os.utime(late_file, (OLD_TIMESTAMP, OLD_TIMESTAMP))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(KeyedTable, "upsert", stop_after_write(KeyedTable.upsert))
        patch.setattr(LandingTables, "land", stop_after_write(LandingTables.land))
        run_stream()
    assert_same_rows(run_stream(), run_sql(load_sql_definition(name), awkward_folder))


def test_backlog_is_processed_in_multiple_micro_batches(
    spark, awkward_folder, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    offers = pq.read_table(f"{awkward_folder}/offers.parquet")
    num_files = KeyedTable.rewrite_every + 2
    for i in range(num_files):
        add_table_file(
            tmp_path, "offers", offers.take(list(range(i, offers.num_rows, num_files)))
        )
    summary_df = summarize_offers(
        stream_table(spark, str(tmp_path), "offers", files_per_batch=1)
    )
    table = tables.offer_summary(spark, str(tmp_path))
    stored_df = upsert_stream(table, summary_df, interval=None)
    assert (
        table.applied_batches() == list(range(num_files)) and table.obsolete_folders()
    )
    assert_same_rows(
        stored_df, run_sql(load_sql_definition("stream_offer_summary"), awkward_folder)
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    add_table_file(tmp_path, "offers", [{"app_id": 1, "offer_amt": 10}])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            queries.stream_offer_summary, spark, str(tmp_path), None, "100 milliseconds"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_table_file(tmp_path, "offers", [{"app_id": 1, "offer_amt": 30}])
            query.processAllAvailable()
        finally:
            query.stop()
    assert future.result().collect() == [(1, 2, 30, None)]

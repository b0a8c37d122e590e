import json
import shutil
import uuid
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallyworks.plans.ledger.maintenance import compact_ledger
from tallyworks.sources import manifests, paths
from tallyworks.sources.batches import AppendTable, KeyedTable
from tallyworks.sources.schemas import COUNT, TEXT, schema_of

SCHEMA = schema_of(name=TEXT, total=COUNT)


@pytest.fixture
def totals(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "run[1]"), SCHEMA, ["name"], rewrite_every=2
    )


def add(table: KeyedTable, batch_id: int, increments: dict) -> bool:
    return table.accumulate(
        table.spark.createDataFrame(list(increments.items()), SCHEMA),
        batch_id,
        {"total": "sum"},
    )


def copy_without_obsolete_folders(
    table: KeyedTable | AppendTable,
) -> KeyedTable | AppendTable:
    """Return a copy of the table that excludes its obsolete folders."""
    obsolete = [Path(folder).name for folder in table.obsolete_folders()]
    assert obsolete
    return replace(
        table,
        path=shutil.copytree(
            table.path, f"{table.path} copy", ignore=lambda *_: obsolete
        ),
    )


def test_batches_are_idempotent_across_rewrite(totals):
    assert totals.read().collect() == []
    increments = {5: {"a": 1, None: 1}, 3: {"a": 2, "b": 2}, 9: {None: 4}, 10: {"b": 8}}
    batches = [(batch_id, increments[batch_id]) for batch_id in (5, 3, 3, 9, 10, 5)]
    assert [add(totals, *batch) for batch in batches] == [
        True,
        True,
        False,
        True,
        True,
        False,
    ]
    assert dict(totals.read().collect()) == {"a": 3, "b": 10, None: 5}
    assert totals.applied_batches() == [3, 5, 9, 10]
    active_folders = {path.rpartition("/")[0] for path in totals.read().inputFiles()}
    assert len(active_folders) == len(totals.obsolete_folders()) == 2


def test_batch_is_not_visible_before_manifest_commit(totals, monkeypatch):
    add(totals, 1, {"a": 1})
    with monkeypatch.context() as patch:
        patch.setattr(manifests, "commit", lambda *_: None)
        add(totals, 2, {"a": 2})
    assert dict(totals.read().collect()) == {"a": 1}
    assert add(totals, 2, {"a": 2})
    assert dict(totals.read().collect()) == {"a": 3}


def test_replayed_batch_is_skipped_after_folder_cleanup(totals):
    for batch_id in (1, 2, 3):
        add(totals, batch_id, {"a": 10})
    cleaned_table = copy_without_obsolete_folders(totals)
    assert not add(cleaned_table, 2, {"a": 10})
    assert dict(cleaned_table.read().collect()) == {"a": 30}


def test_key_lookup_pushes_down_bucket_filter(spark, totals, capsys):
    add(totals, 1, {str(i): i for i in range(100)})
    stored_df = totals.stored_rows_for(
        spark.createDataFrame([("7", 0), ("8", 0), ("new", 0)], SCHEMA)
    )
    stored_df.explain()
    assert "PushedFilters: [In(_bucket" in capsys.readouterr().out
    assert dict(stored_df.collect()) == {"7": 7, "8": 8}


def test_append_cost_does_not_grow_with_batch_history(spark, tmp_path, monkeypatch):
    ledger = AppendTable(spark, str(tmp_path), SCHEMA, merge_every=3)
    df = spark.sql("SELECT 'a' name, 1L total")
    monkeypatch.setattr(
        paths, "names_in", lambda *_: pytest.fail("the table's folder was listed")
    )
    part_counts = []
    for batch_id in range(10):
        ledger.append(df, batch_id)
        part_counts.append(len(manifests.latest(spark, ledger.path).parts))
    assert part_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert manifests.latest(spark, ledger.path).batches == ((0, 9),)
    assert ledger.read().count() == 10


def test_retried_compaction_preserves_rows_and_batch_history(
    spark, tmp_path, monkeypatch
):
    ledger = AppendTable(spark, str(tmp_path / "ledger"), SCHEMA)
    rows = [("a", 1), ("a", 1), (None, None)]
    for batch_id in range(3):
        ledger.append(spark.createDataFrame(rows, SCHEMA).coalesce(1), batch_id)
    with monkeypatch.context() as patch:
        patch.setattr(manifests, "commit", lambda *_: None)
        ledger.compact()
    assert compact_ledger(ledger).collect() == [("before", 9, 3), ("after", 9, 1)]
    cleaned_table = copy_without_obsolete_folders(ledger)
    assert not cleaned_table.append(spark.createDataFrame(rows, SCHEMA), 1)
    assert cleaned_table.read().collect() == rows * 3


def compact_and_count_jobs(ledger: AppendTable) -> tuple[list[tuple], int]:
    """Compact the ledger and return the report rows and the number of Spark jobs triggered."""
    sc = ledger.spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "compacting a ledger")
    report_df = compact_ledger(ledger)
    sc.setLocalProperty("spark.jobGroup.id", None)
    return report_df.collect(), len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_compaction_reads_rows_only_to_rewrite_them(spark, tmp_path):
    ledger = AppendTable(spark, str(tmp_path), SCHEMA)
    rows = [("a", 1), ("a", 1), (None, None)]
    for batch_id in (0, 1, 1):
        ledger.append(spark.createDataFrame(rows, SCHEMA).coalesce(1), batch_id)
    assert compact_and_count_jobs(ledger) == ([("before", 6, 2), ("after", 6, 1)], 1)
    assert compact_and_count_jobs(ledger) == ([("before", 6, 1), ("after", 6, 1)], 0)
    assert ledger.read().collect() == rows * 2


def test_compaction_reports_empty_tables_empty_batches_and_merged_parts(
    spark, tmp_path
):
    ledger = AppendTable(spark, str(tmp_path), SCHEMA, merge_every=3)
    nulls_df = spark.createDataFrame([(None, None)] * 2, SCHEMA).coalesce(1)
    assert compact_ledger(ledger).collect() == [("before", 0, 0), ("after", 0, 0)]
    ledger.append(nulls_df.where("false"), 0)
    assert compact_ledger(ledger).collect() == [("before", 0, 1), ("after", 0, 1)]
    for batch_id in (1, 2, 3):
        ledger.append(nulls_df, batch_id)
    assert compact_ledger(ledger).collect() == [("before", 6, 2), ("after", 6, 1)]


def test_compaction_handles_manifest_without_row_counts(spark, tmp_path):
    ledger = AppendTable(spark, str(tmp_path), SCHEMA)
    df = spark.createDataFrame([("a", 1)] * 2, SCHEMA).coalesce(1)
    ledger.append(df, 0)
    manifest = json.loads((tmp_path / "_manifests/000000000001.json").read_text())
    manifest_without_counts = manifest | {
        "number": 2,
        "parts": [part[:4] for part in manifest["parts"]],
    }
    (tmp_path / "_manifests/000000000002.json").write_text(
        json.dumps(manifest_without_counts)
    )
    assert [ledger.append(df, batch_id) for batch_id in (0, 1)] == [False, True]
    assert compact_ledger(ledger).collect() == [("before", 4, 2), ("after", 4, 1)]


def test_compaction_report_shows_data_loss(spark, tmp_path, monkeypatch):
    ledger = AppendTable(spark, str(tmp_path), SCHEMA)
    store = AppendTable._store
    for batch_id in (0, 1):
        ledger.append(
            spark.createDataFrame([("a", batch_id)], SCHEMA).coalesce(1), batch_id
        )
    monkeypatch.setattr(
        AppendTable,
        "_store",
        lambda table, df, *args: store(table, df.where("total = 0"), *args),
    )
    assert compact_ledger(ledger).collect() == [("before", 2, 2), ("after", 1, 1)]


def read_by_name(spark, view_name: str) -> list[tuple]:
    """Query the view with plain SQL from a new session and return the sorted rows."""
    return sorted(
        spark.newSession().sql(f"SELECT * FROM {view_name}").collect(), key=str
    )


def test_published_ledger_returns_each_row_once_across_appends_and_compaction(
    spark, tmp_path
):
    ledger = AppendTable(spark, str(tmp_path / "run[1] `a`"), SCHEMA, merge_every=3)
    rows = [("a", 1), (None, None)]
    assert ledger.publish("named_ledger").collect() == []
    ledger.append(spark.createDataFrame([], SCHEMA), 0)
    for batch_id in (1, 2, 3):
        ledger.append(spark.createDataFrame(rows, SCHEMA), batch_id)
        assert read_by_name(spark, "named_ledger") == sorted(rows * batch_id, key=str)
    before_df = spark.table("named_ledger")
    AppendTable(spark, ledger.path, SCHEMA).compact()
    assert len(spark.table("named_ledger").inputFiles()) == 1
    assert (
        read_by_name(spark, "named_ledger")
        == sorted(before_df.collect(), key=str)
        == sorted(rows * 3, key=str)
    )


def test_published_keyed_table_excludes_superseded_rows(spark, totals):
    add(totals, 1, {"a": 1, None: 1})
    totals.publish("named_totals")
    for batch_id in (2, 3):
        add(totals, batch_id, {"a": 1})
        assert read_by_name(spark, "named_totals") == [("a", batch_id), (None, 1)]


def test_replayed_batch_refreshes_stale_view(spark, totals, monkeypatch):
    totals.publish("lagging_totals")
    with monkeypatch.context() as patch:
        patch.setattr("tallyworks.sources.batches.define_view", lambda *_: None)
        add(totals, 1, {"a": 1})
    assert read_by_name(spark, "lagging_totals") == []
    assert not add(totals, 1, {"a": 1})
    assert read_by_name(spark, "lagging_totals") == [("a", 1)]


def test_does_not_overwrite_unrelated_or_reassigned_view(spark, totals, tmp_path):
    spark.sql("CREATE VIEW someone_elses AS SELECT 1 AS one")
    with pytest.raises(ValueError, match="not a published batch table"):
        totals.publish("someone_elses")
    totals.publish("handed_over")
    replace(totals, path=str(tmp_path / "successor")).publish("handed_over")
    add(totals, 1, {"a": 1})
    assert read_by_name(spark, "handed_over") == []


def test_direct_parquet_read_fails_instead_of_returning_superseded_rows(spark, totals):
    for batch_id in (1, 2):
        add(totals, batch_id, {"a": 1})
    for reader in (spark.read, spark.read.schema(SCHEMA)):
        with pytest.raises(
            (PySparkException, Py4JJavaError),
            match="read-this-table-by-its-published-name",
        ):
            reader.parquet(paths.literal_path(totals.path)).collect()


def test_small_batch_prunes_partitions_by_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], key_folders=16)
    add(table, 1, {str(i): i for i in range(500)})
    files = list(tmp_path.glob("_parts/*/key_folder=*/*.parquet"))
    unrelated_files = [
        file
        for file in files
        if "7" not in pq.ParquetFile(file).read()["name"].to_pylist()
    ]
    assert (len(files), len(unrelated_files)) == (16, 15)
    # Corrupt the unrelated files so that the batch fails if it opens any of them.
    for file in unrelated_files:
        file.write_bytes(b"not Parquet")
    reopened_table = replace(table, key_folders=3)
    add(reopened_table, 2, {"7": 100})
    assert reopened_table.stored_rows_for(
        spark.createDataFrame([("7", 0)], SCHEMA)
    ).collect() == [("7", 107)]

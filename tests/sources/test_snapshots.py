import sys
from datetime import date
from itertools import count

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallyworks.sources import paths
from tallyworks.sources.schemas import DATE, ID, TEXT, schema_of
from tallyworks.sources.snapshots import SnapshotTable

MONDAY = date(2020, 8, 10)
TUESDAY = date(2020, 8, 11)
SCHEMA = schema_of(id=ID, date=DATE, note=TEXT)
INITIAL_ROWS = [(1, MONDAY, "first"), (2, TUESDAY, "first")]


@pytest.fixture
def snapshots(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "run[1]"), SCHEMA)
    assert table.dates() == []
    assert (
        table.replace([MONDAY, TUESDAY], spark.createDataFrame(INITIAL_ROWS, SCHEMA))
        == 2
    )
    return table


def test_partition_overwrite_resolves_columns_by_name(spark, snapshots):
    corrected_df = spark.createDataFrame(
        [("second", TUESDAY, 3)], "note string, date date, id long"
    )
    assert [snapshots.replace([TUESDAY], corrected_df) for _ in range(2)] == [1, 1]
    assert sorted(snapshots.read().collect()) == [
        INITIAL_ROWS[0],
        (3, TUESDAY, "second"),
    ]
    assert snapshots.append([TUESDAY], corrected_df) == 1
    assert (snapshots.read([TUESDAY]).count(), len(snapshots.obsolete_folders())) == (
        2,
        4,
    )
    assert sorted(
        row.id
        for row in spark.read.parquet(paths.literal_path(snapshots.path)).collect()
    ) == [1, 3, 3]


def test_rejects_missing_column(spark, snapshots):
    with pytest.raises(PySparkException, match="note"):
        snapshots.replace(
            [MONDAY], spark.createDataFrame(INITIAL_ROWS[:1], SCHEMA).drop("note")
        )


def test_empty_snapshot_clears_date_partition(spark, snapshots):
    assert snapshots.replace([MONDAY], spark.createDataFrame([], SCHEMA)) == 0
    assert snapshots.read().collect() == INITIAL_ROWS[1:]
    assert snapshots.read([MONDAY]).collect() == []
    assert snapshots.dates() == [MONDAY, TUESDAY]


def test_staged_write_is_not_visible_before_commit(spark, snapshots, monkeypatch):
    monkeypatch.setattr(paths, "move", lambda *_: None)
    snapshots.replace(
        [TUESDAY], spark.createDataFrame([(3, TUESDAY, "second")], SCHEMA)
    )
    assert sorted(snapshots.read().collect()) == INITIAL_ROWS


@pytest.mark.parametrize(
    ("day", "note"),
    [
        (f"DATE '{TUESDAY}'", "IF(id = 7, raise_error('stopped'), 'second')"),
        (f"DATE '{TUESDAY}' - int(id = 7)", "'second'"),
    ],
    ids=["a task fails", "a row has another date"],
)
def test_failed_write_leaves_table_unchanged(spark, snapshots, day, note):
    with pytest.raises((PySparkException, Py4JJavaError)):
        snapshots.replace(
            [TUESDAY],
            spark.range(0, 8, 1, 4).selectExpr(
                "id", f"{day} AS date", f"{note} AS note"
            ),
        )
    assert sorted(snapshots.read().collect()) == INITIAL_ROWS


def fail_after_moves(monkeypatch, max_moves: int) -> None:
    """Patch `paths.move` to allow `max_moves` calls, then simulate a crash by raising SystemExit."""
    counter, original_move = count(), paths.move
    monkeypatch.setattr(
        paths,
        "move",
        lambda *args: original_move(*args) if next(counter) < max_moves else sys.exit(),
    )


@pytest.mark.parametrize("moves_made", [1, 2, 3, 4, 5, 6])
def test_reopening_table_completes_interrupted_commit(
    spark, snapshots, monkeypatch, moves_made
):
    monkeypatch.setattr("tallyworks.sources.snapshots._GRACE_SECONDS", 0)
    days = [MONDAY, TUESDAY, date(2020, 8, 12)]
    corrected_rows = [(3, TUESDAY, "second"), (4, days[2], "second")]
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        fail_after_moves(patch, moves_made)
        snapshots.replace(days, spark.createDataFrame(corrected_rows, SCHEMA))
    assert SnapshotTable(spark, snapshots.path, SCHEMA).dates() == days
    assert (
        sorted(
            spark.read.parquet(paths.literal_path(snapshots.path)).to(SCHEMA).collect()
        )
        == corrected_rows
    )


def test_write_can_be_retried_after_interrupted_partition_swap(
    spark, snapshots, monkeypatch
):
    corrected_df = spark.createDataFrame([(3, TUESDAY, "second")], SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        fail_after_moves(patch, 2)
        snapshots.replace([TUESDAY], corrected_df)
    assert paths.names_in(spark, snapshots.path) == [f"date={MONDAY}"]
    snapshots.replace([TUESDAY], corrected_df)
    assert sorted(snapshots.read().collect()) == [
        INITIAL_ROWS[0],
        (3, TUESDAY, "second"),
    ]


def test_publish_rejects_name_of_unrelated_table(spark, snapshots):
    spark.range(1).write.saveAsTable("taken")
    with pytest.raises(ValueError, match="not a published snapshot table"):
        snapshots.publish("taken")

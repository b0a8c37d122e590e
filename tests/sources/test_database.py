from datetime import date
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from tallyworks.sources.database import Database, embedded_database
from tallyworks.sources.schemas import DATE, ID, INTEGER, LEDGER_TOTAL, schema_of
from tallyworks.sources.tables import read_table

MONDAY = date(2020, 8, 10)
TUESDAY = date(2020, 8, 11)
INPUT_SCHEMA = schema_of(id=ID, amount=LEDGER_TOTAL, code=INTEGER)
STORED_SCHEMA = schema_of(date=DATE, id=ID, amount=LEDGER_TOTAL, code=INTEGER)


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


def test_replace_date_overwrites_only_target_date(spark, database):
    row1 = (1, Decimal("123456789012345678.0001"), None)
    row2 = (2, None, 81)
    assert (
        database.replace_date(
            "balances", MONDAY, spark.createDataFrame([row1], INPUT_SCHEMA)
        )
        == 1
    )
    assert (
        database.replace_date(
            "balances", TUESDAY, spark.createDataFrame([row1], INPUT_SCHEMA)
        )
        == 1
    )
    reordered_df = spark.createDataFrame([row2], INPUT_SCHEMA).select(
        "code", "amount", "id"
    )
    assert database.replace_date("balances", TUESDAY, reordered_df) == 1

    failing_df = spark.range(4).selectExpr(
        "id", "IF(id = 3, raise_error('stopped'), 1.0) AS amount", "4 AS code"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        database.replace_date("balances", TUESDAY, failing_df)
    assert sorted(database.read("balances", STORED_SCHEMA, "id").collect()) == [
        (MONDAY, *row1),
        (TUESDAY, *row2),
    ]

    assert (
        database.replace_date(
            "balances", MONDAY, spark.createDataFrame([], INPUT_SCHEMA)
        )
        == 0
    )
    assert database.read("balances", STORED_SCHEMA, "id").collect() == [
        (TUESDAY, *row2)
    ]


def test_deduplicates_rows_staged_by_task_retry(spark, database, monkeypatch):
    original_append = Database.append
    monkeypatch.setattr(
        Database,
        "append",
        lambda self, name, df: original_append(self, name, df.unionAll(df)),
    )
    assert (
        database.replace_date(
            "balances",
            MONDAY,
            spark.createDataFrame([(1, None, 4), (2, None, 4)], INPUT_SCHEMA),
        )
        == 2
    )

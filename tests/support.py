"""Helpers for building test inputs and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyworks.sources.schemas import TABLES


def sample_folder(size: str) -> str:
    """Return the path to the sample dataset of the given size."""
    return f"{os.environ['TEST_DATA_DIR']}/{size}"


def records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by column name. Rows may omit trailing columns."""
    return [dict(zip(columns.split(), row)) for row in rows]


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table in Arrow. Missing columns are null; dates and decimals may be passed as strings."""
    schema = to_arrow_schema(TABLES[name])

    def cast_value(value, data_type: pa.DataType):
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_temporal(data_type):
            return (
                date.fromisoformat(value)
                if pa.types.is_date(data_type)
                else datetime.fromisoformat(value)
            )
        return value

    records = [
        {
            column: cast_value(value, schema.field(column).type)
            for column, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, *rows: Mapping) -> DataFrame:
    """Build an input table as a Spark DataFrame using `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def add_table_file(
    folder: Path | str, name: str, rows: pa.Table | Iterable[Mapping]
) -> None:
    """Atomically add a Parquet file to a table, so a running stream never reads a partial file."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
    final_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(arrow_table, table_dir / "_writing")
    (table_dir / "_writing").rename(final_path)


def evaluate(
    spark: SparkSession, expression: str, schema: str, inputs: Sequence
) -> list:
    """Evaluate a SQL expression for each input, in order. Each input is a single value or a tuple of values."""
    rows = [values if isinstance(values, tuple) else (values,) for values in inputs]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).selectExpr(expression).collect()
    ]


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that each key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[column] for column in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key


def largest_share(rows: DataFrame) -> float:
    """Measure skew as the fraction of rows in the largest output partition."""
    partition_ids = rows.selectExpr("*", "spark_partition_id() AS task").toArrow()[
        "task"
    ]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB statement against the tables in a data folder."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_rows(actual: DataFrame, *expected: tuple) -> None:
    """Assert that rows match exactly, ignoring order. Dates are compared as strings and decimals as floats."""

    def normalize(value):
        return (
            str(value)
            if isinstance(value, date)
            else float(value) if isinstance(value, Decimal) else value
        )

    actual_rows = Counter(tuple(map(normalize, row)) for row in actual.collect())
    expected_rows = Counter(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected {list(actual_rows - expected_rows)}, missing {list(expected_rows - actual_rows)}"


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats must be within `tolerance`."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    sort_keys = [(column.name, "ascending") for column in sort_fields]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        mismatches = {
            name: expected_row[name]
            for name, value in actual_row.items()
            if not _values_match(value, expected_row[name], tolerance)
        }
        assert not mismatches, f"expected {mismatches} in {actual_row}"


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected

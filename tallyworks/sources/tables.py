"""Input table access. In a data folder, table `name` is the Parquet file or folder `<folder>/<name>.parquet`.

Pass `catalog:<schema>` in place of any data folder to read the tables of a `Warehouse` by name.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.sources.paths import literal_path
from tallyworks.sources.schemas import TABLES, conform_to_schema
from tallyworks.sources.warehouse import CATALOG_PREFIX, Warehouse


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid opening files for schema inference."""
    if folder.startswith(CATALOG_PREFIX):
        return Warehouse.at(spark, folder).read(name)
    return spark.read.schema(TABLES[name]).parquet(
        literal_path(f"{folder}/{name}.parquet")
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, folder, name) for name in names]


def read_by_loan(
    spark: SparkSession, folder: str, *names: str
) -> list[list[DataFrame]]:
    """Read tables in groups with disjoint loan ids, so per-loan operations can use each group's physical layout."""
    if folder.startswith(CATALOG_PREFIX):
        return Warehouse.at(spark, folder).read_by_loan(*names)
    return [read_tables(spark, folder, *names)]


def bucketed_by_loan(spark: SparkSession, folder: str, *names: str) -> bool:
    """Return whether the tables can be joined on `loan_id` without a shuffle. Always false for a data folder."""
    return folder.startswith(CATALOG_PREFIX) and Warehouse.at(
        spark, folder
    ).bucketed_by_loan(*names)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files.

    A backlog is processed `files_per_batch` files at a time.
    """
    # By default, Spark skips new files whose modification time is more than a week old.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    if folder.startswith(CATALOG_PREFIX):
        return conform_to_schema(
            reader.table(Warehouse.at(spark, folder).name(name)), TABLES[name]
        )
    # A glob pattern can match a single file; a plain path would have to be a folder.
    return reader.schema(TABLES[name]).parquet(
        f"{literal_path(folder)}/{{{name}}}.parquet"
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few configuration rows, so the planner knows its size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to a new Parquet folder and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))


def publish(report_df: DataFrame, name: str) -> DataFrame:
    """Create or replace the temporary view `name` for a report and return it."""
    report_df.createOrReplaceTempView(name)
    return report_df.sparkSession.table(name)

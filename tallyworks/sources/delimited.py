"""Read and write CSV and TSV files with a header row, in the format exported by statistics packages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallyworks.sources.paths import has_file_larger_than, literal_path
from tallyworks.sources.records import read_records

NULL_VALUE = "NA"

BYTES_PER_TASK = 32 << 20

# Quotes are escaped by doubling, backslashes are literal, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "nullValue": NULL_VALUE,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    separator: str = ",",
    task_bytes: int = BYTES_PER_TASK,
) -> DataFrame:
    """Read delimited files with an explicit schema. `NA` and empty strings are read as null.

    The read fails on a header that does not match the schema or a value of the wrong type, since either would
    silently misalign or drop values. Strings may span lines, which forces Spark's reader to use one task per file.
    If any file exceeds `task_bytes`, `read_records` splits the input into records in parallel instead.
    """
    string_columns = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    options = _CSV_OPTIONS | {"sep": separator, "mode": "FAILFAST"}
    if string_columns and has_file_larger_than(spark, path, task_bytes):
        df = _parse_records(read_records(spark, path), schema, options)
    else:
        # With column pruning, only the header names of the columns that a query uses would be validated.
        reader = spark.read.schema(schema).options(
            **options, enforceSchema=False, columnPruning=False
        )
        df = reader.csv(literal_path(path), multiLine=bool(string_columns))
    return df.replace("", None, string_columns) if string_columns else df


def infer_schema(spark: SparkSession, path: str, separator: str = ",") -> StructType:
    """Infer the schema of delimited files, at the cost of an extra pass over the data."""
    reader = spark.read.options(
        **_CSV_OPTIONS, sep=separator, multiLine=True, inferSchema=True
    )
    return reader.csv(literal_path(path)).schema


def write_delimited(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write one file per partition in the format `read_delimited` expects. The path must not already exist."""
    df.write.options(**_CSV_OPTIONS, sep=separator).csv(path)


def select_by_position(df: DataFrame, *positions: int) -> DataFrame:
    """Select columns by 1-based position."""
    column_names = df.columns
    if not all(1 <= position <= len(column_names) for position in positions):
        raise ValueError(
            f"positions {positions} are not all between 1 and {len(column_names)}"
        )
    return df.select(*(f"`{column_names[position - 1]}`" for position in positions))


def _parse_records(records: DataFrame, schema: StructType, options: dict) -> DataFrame:
    """Validate each file's header against the schema and parse the remaining records into columns."""
    name_patterns = (f'"?\\Q{name}\\E"?' for name in schema.names)
    is_valid_header = F.col("record").rlike(
        "(?i)\\A" + f"\\Q{options['sep']}\\E".join(name_patterns) + "\\z"
    )
    header_error = F.raise_error(
        F.concat(F.lit("the header differs from the schema: "), "record")
    )
    is_data_row = (
        F.when(~F.col("is_first"), F.col("record") != "")
        .when(is_valid_header, False)
        .otherwise(header_error)
    )
    values = F.from_csv(
        "record", schema.toDDL(), {name: str(value) for name, value in options.items()}
    )
    # Wrap the parser in a generator so it runs once per record, regardless of how the columns are used.
    return records.where(is_data_row).select(F.inline_outer(F.array(values)))

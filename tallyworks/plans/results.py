"""Helpers for writing and combining a study's result tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from tallyworks.functions.expressions import literal
from tallyworks.operators.concurrency import run_concurrently
from tallyworks.operators.reshape import melt, union_by_name
from tallyworks.sources.tables import store


def store_results(
    spark: SparkSession, results: Mapping[str, DataFrame], output: str
) -> dict[str, DataFrame]:
    """Write each result to `<output>/<name>`, which must not already exist, and return the stored tables."""
    write_tasks = (
        partial(store, df, f"{output}/{name}") for name, df in results.items()
    )
    return dict(zip(results, run_concurrently(spark, *write_tasks)))


def combine_results(
    results: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Unpivot and union the numeric columns of the tables in `keys` into (section, subject, statistic, value) rows.

    `section` is the table name and `subject` is the row's key values joined by '/'.
    """

    def unpivot_section(section: str) -> DataFrame:
        df, key_columns = results[section], keys[section]
        stat_columns = [
            c.name
            for c in df.schema
            if isinstance(c.dataType, NumericType) and c.name not in key_columns
        ]
        concat_args = ", ".join(
            ["'/'", *(f"string({column})" for column in key_columns)]
        )
        id_exprs = [
            f"{literal(section)} AS section",
            f"concat_ws({concat_args}) AS subject",
        ]
        return melt(df, id_exprs, stat_columns, "statistic", "value", "DOUBLE")

    return union_by_name(map(unpivot_section, keys))

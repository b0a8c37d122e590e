"""Helpers for unpivoting and unioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tallyworks.functions.expressions import literal
from tallyworks.functions.relations import Rows


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def melt(
    df: Rows,
    id_cols: Sequence[str],
    value_cols: Iterable[str],
    var_name: str,
    value_name: str,
    sql_type: str,
) -> Rows:
    """Unpivot `value_cols` into `var_name` and `value_name` columns, casting values to `sql_type`. Nulls are kept."""
    pairs = [
        f"{literal(column)}, CAST({column} AS {sql_type})" for column in value_cols
    ]
    return df.selectExpr(
        *id_cols,
        f"stack({len(pairs)}, {', '.join(pairs)}) AS ({var_name}, {value_name})",
    )


def explode_dimensions(
    df: DataFrame, dimensions: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot `dimensions` into `dimension` and string `segment` columns, so one aggregation covers every breakdown."""
    return melt(df, id_cols, dimensions, "dimension", "segment", "STRING")

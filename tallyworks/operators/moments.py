"""Sums of squares and cross products, the sufficient statistics for the models.

The sums are additive across tasks, groups and streaming batches. They are exact for integer responses; center a
variable first if its mean is much larger than its standard deviation.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.functions.expressions import with_columns, aliased_columns
from tallyworks.functions.numbers import safe_sqrt

PAIR_SUM_COLUMNS = (
    "group_rows",
    "n",
    "sum_a",
    "sum_b",
    "squares_a",
    "squares_b",
    "products",
)

_MAX_BUFFERED_GROUPS = 512


def cross_products_expr(terms: Sequence[str], weight: str = "1") -> str:
    """Build an aggregate for the row-major upper triangle of the cross-product matrix of a small set of terms."""
    sums = (
        f"sum({weight} * {left} * {right})"
        for left, right in combinations_with_replacement(terms, 2)
    )
    return f"array({', '.join(sums)})"


def to_symmetric_matrix(upper_triangle: Sequence) -> np.ndarray:
    """Expand the upper triangle produced by `cross_products_expr` into a full symmetric matrix."""
    size = int((2 * len(upper_triangle)) ** 0.5)
    indices = np.zeros((size, size), int)
    indices[np.triu_indices(size)] = np.arange(len(upper_triangle))
    return np.array(upper_triangle)[np.maximum(indices, indices.T)]


def compute_pair_sums(
    df: DataFrame, items: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute `PAIR_SUM_COLUMNS` per task, group and ordered item pair, over rows where both items are present.

    Thirty items with missing values need thousands of sums. Each task computes them with a few matrix products per
    Arrow batch and emits only partial aggregates, so no input row is shuffled and group size does not matter.
    `group_rows` counts all of the group's rows. Supports batch and streaming input.
    """
    selected_df = df.selectExpr(*by, *items)
    sums_schema = StructType.fromDDL(
        ", ".join(
            [
                "item_a string",
                "item_b string",
                *(f"{name} double" for name in PAIR_SUM_COLUMNS),
            ]
        )
    )
    schema = StructType([*selected_df.schema[: len(by)], *sums_schema]).toNullable()
    arrow_schema = to_arrow_schema(schema)
    pair_labels = [np.repeat(items, len(items)), np.tile(items, len(items))]

    def flush(totals: dict[tuple, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for key, matrices in totals.items():
            key_columns = ([part] * len(items) ** 2 for part in key)
            yield pa.record_batch(
                [
                    *key_columns,
                    *pair_labels,
                    *matrices.reshape(len(PAIR_SUM_COLUMNS), -1),
                ],
                schema=arrow_schema,
            )
        totals.clear()

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, np.ndarray] = {}
        for batch in batches:
            values = np.column_stack(
                [batch[item].to_numpy(zero_copy_only=False) for item in items]
            ).astype(float)
            for key, row_indices in _iter_groups(batch, by):
                totals[key] = totals.get(key, 0) + _sum_pairs(values[row_indices])
            if len(totals) > _MAX_BUFFERED_GROUPS:
                yield from flush(totals)
        yield from flush(totals)

    return selected_df.mapInArrow(accumulate, schema)


def aggregate_pair_sums(
    sums_df: DataFrame, by: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Aggregate `compute_pair_sums` output to one row per group and pair. `by` may omit some grouping columns."""
    agg_exprs = aliased_columns(
        **{name: f"coalesce(sum({name}), 0)" for name in PAIR_SUM_COLUMNS}, **extra_aggs
    )
    return sums_df.groupBy(*by, "item_a", "item_b").agg(*agg_exprs)


def with_pair_statistics(totals_df: DataFrame) -> DataFrame:
    """Add means, sample covariance and correlation to `aggregate_pair_sums` output; null where undefined."""
    centered_ss_product = "(squares_a - sum_a * mean_a) * (squares_b - sum_b * mean_b)"
    # Use the same operands for (a, b) and (b, a) so that the matrix is exactly symmetric.
    comoment = "(products - IF(item_a < item_b, sum_a * mean_b, sum_b * mean_a))"
    return with_columns(
        totals_df,
        group_rows="bigint(group_rows)",
        n="bigint(n)",
        mean_a="try_divide(sum_a, n)",
        mean_b="try_divide(sum_b, n)",
        covariance=f"try_divide(IF({centered_ss_product} = 0, 0, {comoment}), n - 1)",
        correlation=f"try_divide({comoment}, {safe_sqrt(centered_ss_product)})",
    )


def pairs_to_matrices(
    pairs_df: DataFrame, by: Sequence[str], value_col: str, **extra_aggs: str
) -> DataFrame:
    """Aggregate `with_pair_statistics` output per group into sorted `items` and a row-major `matrix` of `value_col`.

    The matrix is null if any entry is null. Its size depends only on the number of items.
    """
    entries_expr = (
        f"sort_array(collect_list(struct(item_a, item_b, {value_col} AS entry))).entry"
    )
    matrix_expr = f"IF(count({value_col}) = count(*), {entries_expr}, NULL)"
    return pairs_df.groupBy(*by).agg(
        *aliased_columns(
            items="sort_array(collect_set(item_a))", matrix=matrix_expr, **extra_aggs
        )
    )


def matrix_of(group: dict) -> np.ndarray:
    """Return the square matrix stored in a `pairs_to_matrices` row."""
    return np.reshape(group["matrix"], (len(group["items"]), -1))


def _iter_groups(
    batch: pa.RecordBatch, by: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield each distinct group key in a batch with its row indices."""
    group_ids = np.zeros(batch.num_rows, np.int64)
    for name in by:
        encoded = batch[name].dictionary_encode(null_encoding="encode")
        group_ids = np.unique(
            group_ids * len(encoded.dictionary) + encoded.indices.to_numpy(),
            return_inverse=True,
        )[1]
    sorted_indices = np.argsort(group_ids, kind="stable")
    for row_indices in np.split(sorted_indices, np.cumsum(np.bincount(group_ids)))[:-1]:
        yield tuple(batch[name][row_indices[0]].as_py() for name in by), row_indices


def _sum_pairs(values: np.ndarray) -> np.ndarray:
    missing = np.isnan(values)
    present = 1.0 - missing
    filled = np.where(missing, 0.0, values)
    counts = present.T @ present
    sums = filled.T @ present
    squares = (filled * filled).T @ present
    return np.stack(
        [
            np.full_like(counts, len(values)),
            counts,
            sums,
            sums.T,
            squares,
            squares.T,
            filled.T @ filled,
        ]
    )

"""Internal consistency of a scale, computed from the `with_pair_statistics` output for its items.

A statistic is null if any covariance or correlation it depends on is null.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from tallyworks.functions.expressions import with_columns, aliased_columns
from tallyworks.functions.numbers import safe_sqrt
from tallyworks.operators.fitting import fit_per_row
from tallyworks.operators.moments import pairs_to_matrices, matrix_of


def _item_count_expr(condition: str) -> str:
    return f"count_if({condition} AND item_a = item_b)"


def _strict_sum_expr(column: str, condition: str) -> str:
    return f"IF(count_if({condition} AND {column} IS NULL) = 0, sum({column}) FILTER (WHERE {condition}), NULL)"


def _cronbach_alpha_expr(column: str, condition: str) -> str:
    """Build an aggregate expression for Cronbach's alpha over the pairs that satisfy `condition`."""
    item_count = _item_count_expr(condition)
    trace = _strict_sum_expr(column, f"{condition} AND item_a = item_b")
    return f"try_divide({item_count}, {item_count} - 1) * (1 - try_divide({trace}, {_strict_sum_expr(column, condition)}))"


# Raw and standardized Cronbach's alpha, as aggregates over one scale's item pairs.
ALPHA_AGGREGATES = {
    "raw_alpha": _cronbach_alpha_expr("covariance", "true"),
    "std_alpha": _cronbach_alpha_expr("correlation", "true"),
}


def compute_scale_reliability(pairs_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute item count `k`, both alphas, mean correlation, signal-to-noise ratio and Guttman's lambda 6 per scale."""
    agg_exprs = {
        "k": f"int({_item_count_expr('true')})",
        **ALPHA_AGGREGATES,
        "total_r": _strict_sum_expr("correlation", "true"),
    }
    scales_df = pairs_to_matrices(pairs_df, by, "correlation", **agg_exprs)
    return with_columns(
        fit_per_row(
            scales_df,
            [*by, *agg_exprs],
            _compute_unexplained_variance,
            "unexplained double",
        ),
        mean_r="try_divide(total_r - k, k * (k - 1))",
        signal_noise="try_divide(k * mean_r, 1 - mean_r)",
        g6="1 - try_divide(unexplained, total_r)",
    ).drop("total_r", "unexplained")


def compute_item_statistics(pairs_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each item's count, mean, SD, item-total and item-rest correlations, and alphas if it is dropped."""
    with_members_df = with_columns(
        pairs_df, members=f"collect_set(item_a) OVER (PARTITION BY {', '.join(by)})"
    )
    is_item_diagonal = "item_a = item AND item_b = item"
    excludes_item = "item NOT IN (item_a, item_b)"
    agg_exprs = aliased_columns(
        n=f"max(n) FILTER (WHERE {is_item_diagonal})",
        mean=f"max(mean_a) FILTER (WHERE {is_item_diagonal})",
        variance=_strict_sum_expr("covariance", is_item_diagonal),
        with_scale=_strict_sum_expr("covariance", "item_a = item"),
        scale_variance=_strict_sum_expr("covariance", "true"),
        rest_variance=_strict_sum_expr("covariance", excludes_item),
        alpha_if_dropped=_cronbach_alpha_expr("covariance", excludes_item),
        std_alpha_if_dropped=_cronbach_alpha_expr("correlation", excludes_item),
    )
    derived_cols = aliased_columns(
        sd=safe_sqrt("variance"),
        item_total_r=f"try_divide(with_scale, {safe_sqrt('variance * scale_variance')})",
        item_rest_r=f"try_divide(with_scale - variance, {safe_sqrt('variance * rest_variance')})",
    )
    items_df = (
        with_columns(with_members_df, item="explode(members)")
        .groupBy(*by, "item")
        .agg(*agg_exprs)
    )
    return items_df.select(
        *by,
        "item",
        "n",
        "mean",
        *derived_cols,
        "alpha_if_dropped",
        "std_alpha_if_dropped",
    )


def _compute_unexplained_variance(scale: dict) -> dict:
    """Sum the residual variances from regressing each standardized item on the others."""
    if (
        scale["matrix"] is None
        or np.linalg.matrix_rank(correlations := matrix_of(scale)) < scale["k"]
    ):
        return {}
    return {"unexplained": float(np.sum(1 / np.linalg.inv(correlations).diagonal()))}

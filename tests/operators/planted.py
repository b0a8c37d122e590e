"""Synthetic matrices with a known factor structure."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

ITEMS = list("abcdefghi")

LOADINGS = np.zeros((9, 3))
LOADINGS[0:3, 0], LOADINGS[3:6, 1], LOADINGS[6:9, 2] = (
    (0.9, 0.8, 0.7),
    (0.8, -0.5, 0.7),
    (0.6, 0.5, 0.4),
)


def implied_correlations(loadings: np.ndarray) -> np.ndarray:
    """Return the correlation matrix implied by the loadings, assuming uncorrelated factors."""
    return np.where(np.eye(len(loadings)) == 1, 1, loadings @ loadings.T)


def make_pair_stats_df(
    spark: SparkSession, covariances: dict[str, np.ndarray], n: int
) -> DataFrame:
    """Convert each `batch`'s sample covariance matrix to pairwise statistics; undefined (NaN) entries become null."""
    rows = [
        (
            group,
            a,
            b,
            n,
            n,
            0.0,
            float(matrix[i, j]),
            float(matrix[i, j] / np.sqrt(matrix[i, i] * matrix[j, j])),
        )
        for group, matrix in covariances.items()
        for i, a in enumerate(ITEMS)
        for j, b in enumerate(ITEMS)
    ]
    columns = [
        "batch",
        "item_a",
        "item_b",
        "group_rows",
        "n",
        "mean_a",
        "covariance",
        "correlation",
    ]
    return spark.createDataFrame(rows, columns).replace(float("nan"), None)

"""Exploratory factor analysis (EFA) per group, computed from the output of `with_pair_statistics`."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyworks.functions.expressions import with_columns, aliased_columns
from tallyworks.operators.factoring import (
    FULL_COMMUNALITY,
    fit_minres,
    compute_off_diagonal_residuals,
    varimax,
)
from tallyworks.operators.fitting import fit_per_row, log_determinant, log_fit_warnings
from tallyworks.operators.moments import pairs_to_matrices, matrix_of
from tallyworks.operators.rmsea import RMSEA_COLUMNS, with_rmsea
from tallyworks.sources.folders import checkpoint

SALIENT_LOADING = 0.3

_FIT_SCHEMA = """
    converged boolean, full_items array<string>, loadings array<array<double>>, weights array<array<double>>,
    variance_share double, rmsr double, discrepancy double, log_det double
"""


def run_parallel_analysis(
    pairs: DataFrame,
    by: Sequence[str],
    replicates: int = 20,
    percentile: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Run Horn's parallel analysis, marking leading eigenvalues as `retained` while they exceed those of random data.

    The scatter matrix of n rows of independent normal values follows a Wishart distribution, so each replicate samples
    its correlations directly, at a cost that does not depend on n.
    """
    matrices = pairs_to_matrices(pairs, by, "correlation", n="max(group_rows)")
    draws = with_columns(matrices, replicate=f"explode(sequence(0, {replicates}))")
    spectra = fit_per_row(
        draws,
        [*by, "replicate"],
        partial(reduced_spectrum, seed=seed),
        "spectrum array<double>",
    )
    eigenvalues = spectra.selectExpr(
        *by, "replicate", "posexplode(spectrum) AS (place, root)"
    )
    with_thresholds = eigenvalues.groupBy(
        *by, *aliased_columns(position="place + 1")
    ).agg(
        *aliased_columns(
            eigenvalue="max(root) FILTER (WHERE replicate = 0)",
            threshold=f"percentile(root, {percentile}) FILTER (WHERE replicate > 0)",
        )
    )
    cumulative_window = f"OVER (PARTITION BY {', '.join(by)} ORDER BY position)"
    return with_columns(
        with_thresholds,
        retained=f"bool_and((eigenvalue > threshold) IS TRUE) {cumulative_window}",
    )


def fit_exploratory(
    pairs: DataFrame, by: Sequence[str], num_factors_expr: str
) -> DataFrame:
    """Fit a varimax-rotated minres model per group, with the factor count given by a SQL expression.

    Groups with an undefined correlation are skipped. Fits that do not converge and Heywood cases (items whose
    communality reaches 1) are logged.
    """
    item_stats = "sort_array(collect_list(struct(item_a, mean_a, sqrt(covariance) AS sd)) FILTER (WHERE item_a = item_b))"
    matrices = with_columns(
        pairs_to_matrices(
            pairs,
            by,
            "correlation",
            n="max(group_rows)",
            means=f"{item_stats}.mean_a",
            sds=f"{item_stats}.sd",
        ),
        k=num_factors_expr,
        p="size(items)",
        df="int((p * (p - 1) + k * (k - 1)) div 2 - p * k)",
        effective_n="n - 1 - (2 * p + 5) / 6 - 2 * k / 3",
    )
    keep_columns = [*by, "n", "k", "p", "df", "effective_n", "items", "means", "sds"]
    fits = checkpoint(
        fit_per_row(
            matrices.where("matrix IS NOT NULL AND k > 0"),
            keep_columns,
            _fit_factors,
            _FIT_SCHEMA,
        )
    )
    log_fit_warnings(
        fits, "NOT converged", by, "exploratory factor analysis did not converge"
    )
    log_fit_warnings(
        fits, "size(full_items) > 0", [*by, "full_items"], "communalities reached 1"
    )
    return fits


def build_loading_table(fits: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per item and factor, with item communality and complexity and the factor's explained variance."""
    items = fits.selectExpr(
        *by,
        "p",
        "loadings",
        "inline(arrays_zip(items, loadings)) AS (item, item_loadings)",
    )
    return items.selectExpr(
        "*", "posexplode(item_loadings) AS (place, loading)"
    ).select(
        *by,
        "item",
        *aliased_columns(
            factor="place + 1",
            loading="loading",
            communality=_array_sum_expr("pow(each, 2)", "item_loadings"),
            uniqueness="1 - communality",
            complexity=f"try_divide(pow(communality, 2), {_array_sum_expr('pow(each, 4)', 'item_loadings')})",
            factor_ss=_array_sum_expr("pow(each[place], 2)", "loadings"),
            variance_share="factor_ss / p",
        ),
    )


def filter_salient_loadings(
    loadings: DataFrame, by: Sequence[str], cutoff: float = SALIENT_LOADING
) -> DataFrame:
    """Keep the rows of `build_loading_table` whose absolute loading is at least `cutoff`.

    Also flags each item's primary loading and counts its salient factors.
    """
    item_partition = f"PARTITION BY {', '.join([*by, 'item'])}"
    return loadings.where(f"abs(loading) >= {cutoff}").selectExpr(
        *by,
        "item",
        "factor",
        "loading",
        f"row_number() OVER ({item_partition} ORDER BY abs(loading) DESC, factor) = 1 AS is_primary",
        f"int(count(*) OVER ({item_partition})) AS factor_count",
    )


def compute_exploratory_fit_indices(fits: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute Bartlett's corrected chi-square, BIC, TLI and RMSEA with its 90% confidence interval for each fit."""
    null_discrepancy_per_dof = "(-log_det / (p * (p - 1) / 2))"
    return with_columns(
        with_rmsea(with_columns(fits, chi_square="effective_n * discrepancy"), "n - 1"),
        bic="chi_square - df * ln(n)",
        tli=f"try_divide({null_discrepancy_per_dof} - try_divide(discrepancy, df), {null_discrepancy_per_dof} - try_divide(1, effective_n))",
    ).selectExpr(
        *by,
        "n",
        "k",
        "variance_share",
        "rmsr",
        "chi_square",
        "df",
        "bic",
        "tli",
        *RMSEA_COLUMNS,
    )


def compute_factor_scores(
    df: DataFrame,
    fits: DataFrame,
    group: str,
    keep_columns: Sequence[str],
    num_factors: int,
) -> DataFrame:
    """Compute Thurstone's regression scores for each row that has values for all of its group's items.

    Scores are named `score_1` to `score_<num_factors>`; those beyond a group's own factor count are null. Intended for
    a small number of groups: the weights are collected to the driver and shipped in the task closure, so each Arrow
    batch is scored without a shuffle.
    """
    models = (
        fits.where("weights IS NOT NULL")
        .select(group, "items", "means", "sds", "weights")
        .collect()
    )
    scoring_params = [
        (key, items, np.array(means), weights / np.c_[sds])
        for key, items, means, sds, weights in models
    ]
    selected = df.selectExpr(
        *keep_columns,
        group,
        *sorted({item for model in models for item in model["items"]}),
    )
    output_columns = [
        *keep_columns,
        group,
        *(f"score_{i + 1}" for i in range(num_factors)),
    ]
    score_schema = StructType.fromDDL(
        ", ".join(f"{name} double" for name in output_columns[-num_factors:])
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, items, means, weights in scoring_params:
                responses = np.array(
                    [batch[item].to_numpy(zero_copy_only=False) for item in items],
                    float,
                )
                row_mask = (
                    batch[group].to_numpy(zero_copy_only=False) == key
                ) & ~np.isnan(responses).any(0)
                # Sum item by item instead of using a matrix product, so identical responses get identical scores.
                scores = sum(
                    map(np.outer, weights, responses[:, row_mask] - means[:, None])
                )
                null_padding = [pa.nulls(row_mask.sum(), pa.float64())] * (
                    num_factors - len(scores)
                )
                yield pa.record_batch(
                    [
                        *batch.select([*keep_columns, group]).filter(row_mask).columns,
                        *scores,
                        *null_padding,
                    ],
                    output_columns,
                )

    return selected.mapInArrow(
        score_batches,
        StructType(
            [*selected.schema[: len(keep_columns) + 1], *score_schema]
        ).toNullable(),
    )


def _array_sum_expr(term: str, array: str) -> str:
    """Build a SQL expression that sums `term` over `array`. `term` refers to the current element as `each`."""
    return f"aggregate({array}, 0D, (total, each) -> total + {term})"


def _fit_factors(group: dict) -> dict:
    correlations = matrix_of(group)
    extraction = fit_minres(correlations, group["k"])
    loadings, rotation_converged = varimax(extraction.loadings)
    communalities = np.sum(loadings**2, 1)
    num_items = len(loadings)
    fit = {
        "converged": extraction.converged and rotation_converged,
        "full_items": [
            item
            for item, communality in zip(group["items"], communalities)
            if communality >= FULL_COMMUNALITY
        ],
        "loadings": loadings.tolist(),
        "variance_share": communalities.mean(),
        "rmsr": np.sqrt(extraction.misfit / (num_items * (num_items - 1))),
    }
    if np.linalg.matrix_rank(correlations) < num_items:
        return fit
    fit["weights"] = np.linalg.solve(correlations, loadings).tolist()
    fitted = correlations - compute_off_diagonal_residuals(correlations, loadings)
    try:
        log_det, fitted_log_det = log_determinant(np.array([correlations, fitted]))
    except np.linalg.LinAlgError:
        return fit
    discrepancy = (
        np.trace(np.linalg.solve(fitted, correlations))
        - log_det
        + fitted_log_det
        - num_items
    )
    return fit | {"discrepancy": discrepancy, "log_det": log_det}


def reduced_spectrum(draw: dict, seed: int) -> dict:
    """Return the eigenvalues of the reduced correlation matrix in descending order.

    The diagonal holds one-factor communalities. Replicate 0 uses the observed matrix; the others are simulated.
    """
    num_items = len(draw["items"])
    n = draw["n"]
    replicate = draw["replicate"]
    if replicate and n > 1:
        correlations = sample_correlation_matrix(
            n, num_items, np.random.default_rng([seed, replicate, n])
        )
    elif not replicate and draw["matrix"]:
        correlations = matrix_of(draw)
    else:
        return {"spectrum": [None] * num_items}
    np.fill_diagonal(correlations, fit_minres(correlations, 1).loadings ** 2)
    return {"spectrum": np.linalg.eigvalsh(correlations)[::-1].tolist()}


def sample_correlation_matrix(
    n: int, num_items: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the correlation matrix of n rows of independent standard normal values using Bartlett's decomposition."""
    rank = min(n - 1, num_items)
    factor = np.triu(rng.normal(size=(rank, num_items)), 1)
    np.fill_diagonal(factor, np.sqrt(rng.chisquare(n - 1 - np.arange(rank))))
    factor /= np.linalg.norm(factor, axis=0)
    return factor.T @ factor

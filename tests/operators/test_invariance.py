import numpy as np
import pytest

from tallyworks.functions.expressions import array_of, with_columns
from tallyworks.operators.invariance import INVARIANCE_LEVELS, compute_invariance_tests
from tallyworks.plans.instrument import queries
from tests.operators.planted import ITEMS, make_pair_stats_df
from tests.operators.test_confirmatory import (
    MODEL,
    TRUE_PARAMETERS,
    SAMPLE_SIZE,
    implied,
)
from tests.support import collect_by_key, sample_folder


def compare_groups(spark, second_cov: np.ndarray, second_means: list[float]) -> list:
    """Compare the true model (zero means) with a second group and return one row per invariance level."""
    pair_stats_df = make_pair_stats_df(
        spark,
        {
            "first": implied(TRUE_PARAMETERS) * SAMPLE_SIZE / (SAMPLE_SIZE - 1),
            "second": second_cov * SAMPLE_SIZE / (SAMPLE_SIZE - 1),
        },
        SAMPLE_SIZE,
    )
    mean_expr = f"element_at(map_from_arrays({array_of(ITEMS)}, {array_of(second_means)}), item_a)"
    pair_stats_df = with_columns(
        pair_stats_df, study="1", mean_a=f"IF(batch = 'second', {mean_expr}, 0D)"
    )
    rows = collect_by_key(
        compute_invariance_tests(
            pair_stats_df, ["study"], "batch", lambda _, model=MODEL: model
        ),
        "level",
    )
    return [rows[level] for level in INVARIANCE_LEVELS]


def test_invariance_holds_when_factor_means_and_residuals_differ(spark):
    shifted_means = [
        0.7 * TRUE_PARAMETERS.get(("loading", "y", item), 0) for item in ITEMS
    ]
    rows = compare_groups(
        spark, implied(TRUE_PARAMETERS | {("residual", "c", "c"): 0.9}), shifted_means
    )
    assert [row.chi_square for row in rows] == pytest.approx([0, 0, 0], abs=1e-6)
    assert [(row.n, row.df, row.df_diff) for row in rows] == [
        (800, 46, None),
        (800, 53, 7),
        (800, 59, 6),
    ]


def test_biased_intercept_fails_only_scalar_invariance(spark):
    _, metric, scalar = compare_groups(
        spark, implied(TRUE_PARAMETERS), [0.6 * (item == "h") for item in ITEMS]
    )
    assert metric.p_value == pytest.approx(1)
    assert scalar.p_value < 1e-6


def test_unequal_loading_fails_metric_invariance(spark):
    configural, metric, scalar = compare_groups(
        spark, implied(TRUE_PARAMETERS | {("loading", "x", "b"): 0.2}), [0.0] * 9
    )
    assert (configural.chi_square, scalar.chi_square_diff) == pytest.approx(
        (0, 0), abs=1e-6
    )
    assert metric.p_value < 1e-6


def test_non_converging_group_returns_nulls_and_warns(spark, caplog):
    rows = compare_groups(spark, np.ones((9, 9)), [0.0] * 9)
    assert {(row.chi_square, row.cfi, row.rmsea, row.p_value) for row in rows} == {
        (None,) * 4
    }
    assert "did not converge in 3" in caplog.text


def test_configural_level_matches_separate_group_fits(spark):
    data_dir = sample_folder("sf0.01")
    rows = collect_by_key(
        queries.measurement_invariance_study(spark, data_dir), "cohort", "level"
    )
    multigroup_indices = collect_by_key(
        queries.cfa_multigroup_indices(spark, data_dir), "cohort"
    )
    for cohort, expected_dof in {1: [586, 608, 627], 2: [770, 805, 830]}.items():
        levels = [rows[cohort, level] for level in INVARIANCE_LEVELS]
        assert [row.df for row in levels] == expected_dof
        assert levels[0].chi_square <= levels[1].chi_square <= levels[2].chi_square
        for statistic in ("n", "chi_square", "cfi", "rmsea"):
            assert levels[0][statistic] == pytest.approx(
                multigroup_indices[cohort][statistic]
            )

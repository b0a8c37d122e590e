import math
from statistics import NormalDist

import numpy as np
import pytest

from tallyworks.functions import distributions
from tests.support import evaluate


def test_p_values_at_tabulated_critical_values(spark):
    expressions = [
        distributions.chi_square_sf("7.814727903", "3"),
        distributions.normal_two_sided_p_value("-1.959963985"),
        distributions.t_two_sided_p_value("2.228138852", "10"),
        distributions.t_two_sided_p_value("1.959963985", "1000000000000"),
        distributions.f_sf("3.098391212", "3", "20"),
    ]
    assert list(spark.range(1).selectExpr(*expressions).first()) == pytest.approx(
        [0.05] * 5, rel=1e-8
    )


def test_small_p_values_retain_precision(spark):
    p_values = evaluate(
        spark,
        distributions.f_sf("f", "2", "df"),
        "f double, df long",
        [(25.0, 40), (20.0, 1_000_000)],
    )
    assert p_values == pytest.approx(
        [(1 + 50 / 40) ** -20, (1 + 40 / 1e6) ** -500_000], rel=1e-8, abs=0
    )


def test_p_value_is_null_for_undefined_statistics(spark):
    cases = [(None, 3), (1.0, 0), (1.0, None), (math.nan, 3), (0.0, 3), (-1.0, 3)]
    assert evaluate(
        spark, distributions.chi_square_sf("x", "df"), "x double, df int", cases
    ) == [None] * 4 + [1, 1]
    assert evaluate(
        spark,
        distributions.t_two_sided_p_value("x", "df"),
        "x double, df int",
        cases[:5],
    ) == [None] * 4 + [1]


def test_negligible_probabilities_are_reported_as_zero(spark):
    assert evaluate(
        spark, distributions.zero_if_negligible("p"), "p double", [9e-13, 1e-12, None]
    ) == [0, 1e-12, None]


def test_t_critical_values(spark):
    values = evaluate(
        spark, distributions.t_critical("df"), "df long", [1, 10, 10**12, 0, -1]
    )
    assert values[:3] == pytest.approx(
        [12.706204736, 2.228138852, 1.959963985], rel=1e-8
    )
    assert values[3:] == [None, None]


@pytest.mark.parametrize("statistic", [6.0, 50.0, 4e3, 9e6, 4e9])
@pytest.mark.parametrize("percentile", [0.05, 0.95])
def test_noncentrality_with_one_degree_of_freedom(statistic, percentile):
    normal = NormalDist(
        math.sqrt(distributions.solve_noncentrality(statistic, 1, percentile))
    )
    assert normal.cdf(math.sqrt(statistic)) - normal.cdf(
        -math.sqrt(statistic)
    ) == pytest.approx(percentile, abs=1e-6)


@pytest.mark.parametrize("statistic", [300.0, 784.4, 20_000.0])
def test_noncentrality_matches_simulation(statistic):
    noncentrality = distributions.solve_noncentrality(statistic, 293, 0.05)
    samples = np.random.default_rng(0).noncentral_chisquare(293, noncentrality, 400_000)
    assert np.mean(samples < statistic) == pytest.approx(0.05, abs=0.002)


def test_noncentrality_is_zero_for_small_statistics():
    assert (
        distributions.solve_noncentrality(250, 293, 0.95)
        == distributions.solve_noncentrality(0, 293, 0.05)
        == 0
    )

"""Tail probabilities and quantiles for test statistics.

Intended for aggregated results rather than fact tables. The incomplete beta and gamma functions come from the Commons
Math library bundled with Spark. The result is null if the statistic is undefined or has no degrees of freedom.
"""

import math
from statistics import NormalDist

import numpy as np

from tallyworks.functions.numbers import nan_to_null

NEGLIGIBLE_PROBABILITY = 1e-12

# Above these thresholds, the asymptotic distribution is more accurate than the exact formula in double precision.
_CHI_SQUARE_LIMIT_DF = 1e9
_NORMAL_LIMIT_STATISTIC = 1e7

_BISECTION_STEPS = 60


def _special(class_name: str, method: str, *arguments: str) -> str:
    doubles = ", ".join(
        f"coalesce(double({argument}), double('NaN'))" for argument in arguments
    )
    return nan_to_null(
        f"double(try_reflect('org.apache.commons.math3.special.{class_name}', '{method}', {doubles}))"
    )


def chi_square_sf(statistic: str, df: str) -> str:
    """Return the chi-square survival function (upper tail), or 1 for a negative statistic."""
    return _special(
        "Gamma",
        "regularizedGammaQ",
        f"({df}) / 2",
        f"IF({statistic} < 0, 0, {statistic}) / 2",
    )


def normal_two_sided_p_value(z: str) -> str:
    """Return the two-sided p-value of `z` under the standard normal distribution."""
    return chi_square_sf(f"pow({z}, 2)", "1")


def f_sf(statistic: str, df_between: str, df_within: str) -> str:
    """Return the survival function (upper tail) of the F distribution."""
    chi_square = f"({df_between}) * ({statistic})"
    beta_x = f"try_divide({df_within}, {df_within} + {chi_square})"
    exact = _special(
        "Beta", "regularizedBeta", beta_x, f"({df_within}) / 2", f"({df_between}) / 2"
    )
    return f"IF({df_within} > {_CHI_SQUARE_LIMIT_DF}, {chi_square_sf(chi_square, df_between)}, {exact})"


def t_two_sided_p_value(t: str, df: str) -> str:
    """Return the two-sided p-value of `t` under Student's t distribution."""
    return f_sf(f"pow({t}, 2)", "1", df)


def t_critical(df: str, confidence: float = 0.95) -> str:
    """Return the critical t value for a two-sided confidence interval.

    Bisects on arctan(t) so that the search covers the heavy tails at low degrees of freedom.
    """
    midpoint = "angle + pi() / pow(2, step + 1)"
    next_angle = f"IF({t_two_sided_p_value(f'tan({midpoint})', df)} > {1 - confidence}D, {midpoint}, angle)"
    return f"IF({df} > 0, tan(aggregate(sequence(1, {_BISECTION_STEPS}), 0D, (angle, step) -> {next_angle})), NULL)"


def zero_if_negligible(probability: str) -> str:
    """Replace probabilities below `NEGLIGIBLE_PROBABILITY` with 0, as reported in the studies."""
    return f"transform(array({probability}), tail -> IF(tail < {NEGLIGIBLE_PROBABILITY}, 0D, tail))[0]"


def solve_noncentrality(statistic: float, df: float, percentile: float) -> float:
    """Solve for the noncentrality at which the noncentral chi-square CDF of `statistic` equals `percentile`.

    Returns 0 if the central CDF is already below `percentile`. The distribution is a Poisson mixture of central
    chi-square distributions, so their CDFs are computed once and only reweighted at each bisection step.
    """
    if not (df > 0 and math.isfinite(statistic)):
        return math.nan
    if statistic <= 0:
        return 0.0
    if statistic > _NORMAL_LIMIT_STATISTIC:
        z = NormalDist().inv_cdf(percentile)
        return max((math.sqrt(max(statistic - df + 1, 0.0)) - z) ** 2, 0.0)

    half_stat = statistic / 2
    margin = 15 * math.sqrt(half_stat) + 50
    counts = np.arange(
        max(int(half_stat - df / 2 - margin), 0), int(half_stat + margin)
    )
    log_gamma = np.vectorize(math.lgamma)
    shapes = df / 2 + counts
    central_cdfs = np.cumsum(
        np.exp(shapes * math.log(half_stat) - half_stat - log_gamma(shapes + 1))[::-1]
    )[::-1]
    log_factorials = log_gamma(counts + 1)

    low, high = float(counts[0]), float(counts[-1])
    for _ in range(_BISECTION_STEPS):
        rate = (low + high) / 2
        weights = np.exp(counts * math.log(rate) - rate - log_factorials)
        low, high = (
            (rate, high)
            if weights @ central_cdfs > percentile * weights.sum()
            else (low, rate)
        )
    return 2 * low

"""Compare means across factor levels. Input is aggregated in one pass to a count, mean and sum of squares per level."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyworks.functions.distributions import (
    f_sf,
    zero_if_negligible,
    t_critical,
    t_two_sided_p_value,
)
from tallyworks.functions.expressions import with_columns, aliased_columns
from tallyworks.functions.numbers import safe_sqrt


def summarize_levels(
    df: DataFrame, by: Sequence[str], level_col: str, value_col: str
) -> DataFrame:
    """Compute `n`, `mean` and the sum of squared deviations (`squares`) per group and level.

    Rows with a null level or value are excluded.
    """
    # Summing a constant such as 0.1 introduces floating-point error that would look like a difference between levels.
    mean_expr = f"IF(var_pop({value_col}) = 0, min(double({value_col})), avg(double({value_col})))"
    aggs = aliased_columns(
        n=f"count({value_col})",
        mean=mean_expr,
        squares=f"var_pop({value_col}) * count({value_col})",
    )
    return (
        df.where(f"{level_col} IS NOT NULL")
        .groupBy(*by, level_col)
        .agg(*aggs)
        .where("n > 0")
    )


def anova_table(
    summaries: DataFrame, by: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute a one-way ANOVA per group from `summarize_levels` output, with the effect size and any `extra_aggs`.

    A summary row with a null `n` does not affect the statistics, but ensures its group appears in the result.
    """
    window = f"OVER (PARTITION BY {', '.join(by)})"
    # Shift by the smallest mean so that equal means have a deviation of exactly 0.
    shifted = with_columns(summaries, shift=f"mean - min(mean) {window}")
    deviations = with_columns(
        shifted,
        deviation=f"shift - try_divide(sum(n * shift) {window}, sum(n) {window})",
    )
    sums = deviations.groupBy(*by).agg(
        *aliased_columns(
            n="coalesce(sum(n), 0)",
            group_count="int(count(n))",
            ss_between="sum(n * deviation * deviation)",
            ss_within="sum(squares)",
            **extra_aggs,
        )
    )
    return with_columns(
        sums,
        f_value="try_divide(ss_between * (n - group_count), ss_within * (group_count - 1))",
        p_value=zero_if_negligible(
            f_sf("f_value", "group_count - 1", "n - group_count")
        ),
        eta_squared="try_divide(ss_between, ss_between + ss_within)",
    )


def treatment_contrasts(
    summaries: DataFrame, by: Sequence[str], level_col: str
) -> DataFrame:
    """Compute the treatment-coded coefficients of the model behind `anova_table`.

    The lowest level is the baseline, and its estimate is its mean. Other estimates are differences from that mean.
    """
    window = f"OVER (PARTITION BY {', '.join(by)})"
    with_baseline = with_columns(
        summaries,
        is_baseline=f"{level_col} = min({level_col}) {window}",
        baseline=f"min_by(struct(n, mean), {level_col}) {window}",
        df=f"sum(n - 1) {window}",
        ss_within=f"sum(squares) {window}",
    )
    return with_columns(
        with_baseline,
        estimate="IF(is_baseline, mean, mean - baseline.mean)",
        std_error="sqrt(try_divide(ss_within, df) * (1 / n + IF(is_baseline, 0, 1 / baseline.n)))",
        t_value="try_divide(estimate, std_error)",
        p_value=zero_if_negligible(t_two_sided_p_value("t_value", "df")),
    ).selectExpr(
        *by,
        level_col,
        "n",
        "mean",
        "is_baseline",
        "estimate",
        "std_error",
        "t_value",
        "p_value",
    )


def marginal_means(
    summaries: DataFrame, factors: Sequence[str], confidence: float = 0.95
) -> DataFrame:
    """Compute cell means and each factor's marginal means, with error bars, from `summarize_levels` output.

    Factors that are aggregated over are null. `ci` is the half-width of the confidence interval. The error bars extend
    one standard error on each side of the mean.
    """
    pooled = summaries.groupingSets(
        [list(factors), *([factor] for factor in factors)], *factors
    ).agg(
        *aliased_columns(
            n="coalesce(sum(n), 0)",
            mean="sum(n * mean) / sum(n)",
            within="sum(squares)",
            cells="collect_list(struct(n, mean)) FILTER (WHERE n > 0)",
        )
    )
    ss_total_expr = "aggregate(cells, within, (total, cell) -> total + cell.n * pow(cell.mean - mean, 2))"
    return with_columns(
        pooled,
        sd=safe_sqrt(f"try_divide({ss_total_expr}, n - 1)"),
        se="try_divide(sd, sqrt(n))",
        ci=f"se * {t_critical('n - 1', confidence)}",
        bar_low="mean - se",
        bar_high="mean + se",
    ).drop("within", "cells")

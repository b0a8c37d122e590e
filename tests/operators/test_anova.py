import numpy as np
import pytest

from tallyworks.operators import anova
from tests.support import collect_by_key

LEVELS = {"a": [6, 8, 4, 5, 3, 4], "b": [8, 12, 9, 11, 6, 8], "c": [13, 9, 11, 8, 7]}


@pytest.fixture(scope="module")
def summaries(spark):
    groups = {
        "three levels": {**LEVELS, None: [99], "d": [None]},
        "far from zero": {
            level: [value + 1e9 for value in values] for level, values in LEVELS.items()
        },
        "one level": {"a": [1, 2]},
        "constant": {"a": [0.1] * 3, "b": [0.1] * 7},
    }
    rows = [
        (g, level, x and float(x))
        for g, levels in groups.items()
        for level in levels
        for x in levels[level]
    ]
    return anova.summarize_levels(
        spark.createDataFrame(rows, "g string, level string, x double"),
        ["g"],
        "level",
        "x",
    )


def test_anova_table_matches_reference_formulas(summaries):
    table = collect_by_key(anova.anova_table(summaries, ["g"]), "g")
    ss_total = 17 * np.var(np.concatenate(list(LEVELS.values())))
    ss_within = sum(len(values) * np.var(values) for values in LEVELS.values())
    f_value = (ss_total - ss_within) / 2 / (ss_within / 14)
    expected = (
        17,
        3,
        ss_total - ss_within,
        ss_within,
        f_value,
        (1 + f_value / 7) ** -7,
        1 - ss_within / ss_total,
    )
    assert table["three levels"][1:] == pytest.approx(expected)
    assert table["far from zero"][1:] == pytest.approx(expected, rel=1e-5)
    assert table["one level"][1:] == (2, 1, 0, 0.5, None, None, 0)
    assert table["constant"][1:] == (10, 2, 0, 0, None, None, None)


def test_contrasts_match_dummy_regression_coefficients(summaries):
    rows = collect_by_key(
        anova.treatment_contrasts(
            summaries.where("g = 'three levels'"), ["g"], "level"
        ),
        "level",
    )
    design = np.array(
        [
            [1, level == "b", level == "c"]
            for level, values in LEVELS.items()
            for _ in values
        ],
        float,
    )
    estimates, (ss_residual,), *_ = np.linalg.lstsq(
        design, np.concatenate(list(LEVELS.values()))
    )
    std_errors = np.sqrt(ss_residual / 14 * np.linalg.inv(design.T @ design).diagonal())
    assert [rows[level].estimate for level in LEVELS] == pytest.approx(estimates)
    assert [rows[level].std_error for level in LEVELS] == pytest.approx(std_errors)

import random

import numpy as np
import pytest

from tallyworks.operators import running
from tallyworks.operators.quantiles import box_plot, describe, count_by_values
from tests.support import collect_by_key


@pytest.fixture(params=["one slice", "many slices"], autouse=True)
def slicing(request, configure):
    if request.param == "many slices":
        configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("by", [["key"], []])
def test_window_aggregates_match_python_reference(spark, by):
    rng = random.Random(3)
    keys = [None] * 60 + [1] * 60 + list(range(30))
    values = [None] * 30 + [-4, 7, 9]
    rows = [(rng.choice(keys), position, rng.choice(values)) for position in range(600)]
    result_df = running.with_window_aggregates(
        spark.createDataFrame(rows, "key int, place int, value int"),
        by,
        ["place"],
        so_far=running.sum_preceding("value"),
        earliest=running.first_preceding("value"),
        latest=running.last_preceding("value"),
        size=running.group_sum("1"),
    )
    actual = collect_by_key(result_df, "place")
    for key, position, _ in rows:
        group_rows = [row for row in rows if not by or row[0] == key]
        preceding = [
            value
            for _, other_position, value in group_rows
            if other_position < position and value is not None
        ]
        first_and_last = (preceding[0], preceding[-1]) if preceding else (None, None)
        assert actual[position][3:] == (
            sum(preceding),
            *first_and_last,
            len(group_rows),
        )


def test_quartiles_and_hinges_match_sorted_reference(spark):
    rng = random.Random(5)
    groups = {
        size: [rng.randrange(-20, 400) for _ in range(size)]
        for size in (1, 2, 3, 4, 5, 7, 8, 900)
    }
    groups[6] = [1, 2, 3, 4, 5, 6]
    rows = [
        (key, value) for key, values in groups.items() for value in (*values, None)
    ] + [(0, None)]
    counts_df = count_by_values(
        spark.createDataFrame(rows, "key int, value int"), "key", "value"
    )
    summaries, box_plots = (
        collect_by_key(summarize(counts_df, ["key"], "value"), "key")
        for summarize in (describe, box_plot)
    )
    for key, values in groups.items():
        quartiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
        assert summaries[key][1:] == pytest.approx(
            (key, 1, np.mean(values), *quartiles)
        )
        sorted_values = sorted(values)
        half_size = (key + 1) // 2
        assert box_plots[key].lower_hinge == np.median(sorted_values[:half_size])
        assert box_plots[key].upper_hinge == np.median(sorted_values[-half_size:])
    assert (
        summaries[6].q1,
        summaries[6].q3,
        box_plots[6].lower_fence,
        box_plots[6].upper_fence,
    ) == (2.25, 4.75, -2.5, 9.5)
    assert summaries[0][1:] == (0, 1, *[None] * 6)

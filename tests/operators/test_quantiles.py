import random
import re
from decimal import Decimal
from fractions import Fraction
from math import inf, nextafter
from statistics import median

import numpy as np
import pytest

from tallyworks.operators.quantiles import (
    QUARTILE_POSITIONS,
    describe,
    compute_order_statistics,
    count_by_values,
    with_box_plot_stats,
)
from tests.support import collect_by_key

RNG = random.Random(8)

# Edge cases: extreme values, values that differ only in the last digit, and values on range boundaries.
SAMPLES = {
    "int": [-(2**31), 2**31 - 1, *range(2**21 - 3, 2**21 + 3), *range(-3, 3)],
    "long": [
        -(2**63),
        2**63 - 1,
        *range(2**42 - 3, 2**42 + 3),
        *range(2**62, 2**62 + 5),
        -1,
        0,
    ],
    "double": [
        -1e300,
        1e300,
        5e-324 * 4,
        0.0,
        -0.0,
        1.0,
        nextafter(1, 2),
        nextafter(1, 0),
        -2.5,
        1e-9,
        0.1,
    ],
    "decimal(19, 4)": list(
        map(
            Decimal,
            "-999999999999999.9999 -0.0001 0 99.9999 100 100.0001 100000000 7.5".split(),
        )
    ),
}


@pytest.mark.parametrize("few_groups", [True, False])
@pytest.mark.parametrize("kind", SAMPLES)
def test_order_statistics_match_sorted_reference(spark, kind, few_groups):
    groups = {
        key: RNG.choices(SAMPLES[kind], k=RNG.randrange(1, 30))
        for key in [None, *range(40)]
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    counts_df = count_by_values(
        spark.createDataFrame(rows, f"key int, value {kind}"), "key", "value"
    )
    actual = collect_by_key(
        compute_order_statistics(
            counts_df, ["key"], "value", QUARTILE_POSITIONS, few_groups
        ),
        "key",
    )
    for key, values in groups.items():
        sorted_values = sorted(map(Fraction, values))
        positions = [
            divmod(Fraction(quartile * (len(values) - 1), 4), 1)
            for quartile in range(5)
        ]
        expected = [
            sorted_values[index] * (1 - weight)
            + sorted_values[index + bool(weight)] * weight
            for index, weight in positions
        ]
        assert actual[key][1:3] == (len(values), 1)
        assert list(actual[key][4:]) == (
            pytest.approx(expected, rel=1e-15, abs=0) if kind == "double" else expected
        )


def test_infinities_are_ordered_correctly(spark):
    counts_df = count_by_values(
        spark.createDataFrame(zip([-inf, -1.7e308, 3.0, 1.7e308, inf]), "value double"),
        "value",
    )
    assert describe(counts_df, [], "value").first()[3:] == (
        -inf,
        -1.7e308,
        3.0,
        1.7e308,
        inf,
    )


def test_describe_plan_is_lazy_size_independent_and_avoids_global_sort(spark, capsys):
    spark.sparkContext.setJobGroup("selection", "building the plans")
    sample_dfs = [
        spark.range(size, numPartitions=4).selectExpr("exp(randn(1)) - 1 AS value")
        for size in (10, 200_000)
    ]
    result_dfs = [
        describe(count_by_values(sample_df, "value"), [], "value")
        for sample_df in sample_dfs
    ]
    plan_shapes = set()
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("selection") == []
    for result_df in result_dfs:
        result_df.explain()
        plan = capsys.readouterr().out
        assert not re.search("rangepartitioning|ExistingRDD", plan)
        plan_shapes.add(tuple(re.findall(r"- (\w+)", re.sub(r"[\[(].*", "", plan))))
    assert len(plan_shapes) == 1
    expected = np.quantile(sample_dfs[1].toArrow()["value"], [0, 0.25, 0.5, 0.75, 1])
    assert result_dfs[1].first()[3:] == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("task_values", [0, 5, 1_000])
def test_box_plot_stats_are_independent_of_group_size_threshold(spark, task_values):
    group_sizes = {None: 20} | {key: key for key in range(15)}
    rows = [
        (key, RNG.randrange(-9, 9) ** 9 if n else None)
        for key, size in group_sizes.items()
        for n in range(size + 1)
    ]
    counts_df = count_by_values(
        spark.createDataFrame(rows, "key int, value int"), "key", "value"
    )
    actual = with_box_plot_stats(counts_df, ["key"], "value", task_values).collect()
    assert sorted(row.copies for row in actual) == sorted(map(rows.count, set(rows)))
    for row in actual:
        values = sorted(
            value for key, value in rows if key == row.key and value is not None
        )
        half_size = (len(values) + 1) // 2
        hinges = [
            median(subset) if values else None
            for subset in (values[:half_size], values, values[-half_size:])
        ]
        assert [row.n, row.lower_hinge, row.median, row.upper_hinge] == [
            len(values),
            *hinges,
        ]
        assert row.upper_fence == (
            hinges[2] + 1.5 * (hinges[2] - hinges[0]) if values else None
        )


def test_skewed_group_stays_distributed_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 500) AS key", "int(id) AS value"
    )
    box_plot_df = with_box_plot_stats(
        count_by_values(skewed_df, "key", "value"), ["key"], "value", task_values=1_000
    )
    partition_ids_df = box_plot_df.selectExpr(
        "key", "median", "spark_partition_id() AS task"
    )
    partition_counts = (
        partition_ids_df.where("key = -1").groupBy("task", "median").count().collect()
    )
    assert {row.median for row in partition_counts} == {median(range(0, 30_000, 3))}
    assert max(row["count"] for row in partition_counts) < 2_000


def test_box_plot_stats_use_one_shuffle_for_non_skewed_groups(spark, capsys):
    counts_df = count_by_values(
        spark.range(1_000).selectExpr("id % 50 AS key", "id AS value"), "key", "value"
    )
    with_box_plot_stats(counts_df, ["key"], "value").groupBy("key").max(
        "median"
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1

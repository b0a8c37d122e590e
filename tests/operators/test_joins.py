from itertools import product

import pytest

from tallyworks.operators import joins, running
from tallyworks.operators.ranking import get_top_n_per_group
from tests.support import assert_same_rows, largest_share

ROW_COUNT = 60_000

# Scale down the size thresholds so that a small table behaves like a large one.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
WITHOUT_ADAPTIVE_EXECUTION = LARGE_TABLE_SETTINGS | {
    "spark.sql.adaptive.enabled": "false",
    joins.STRIPE_SETTING: "50",
}


def make_skewed_df(spark, hot_key: str):
    """Return a DataFrame in which a third of the rows share one key."""
    return spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, id) AS key"
    )


@pytest.fixture
def sides(spark):
    left_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")], "key int, name string"
    )
    return left_df, spark.createDataFrame(
        [(1, 10), (1, 10), (2, None), (None, 40), (5, 50)], "key int, detail int"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_lookup_join_matches_plain_join(sides, configure, how, adaptive):
    configure({"spark.sql.adaptive.enabled": adaptive, joins.STRIPE_SETTING: "1"})
    assert_same_rows(
        joins.lookup_join(*sides, "key", how), sides[0].join(sides[1], "key", how)
    )


@pytest.mark.parametrize(
    ("how", "crowded"),
    [
        *product(["left", "inner"], ["left", "right", "both"]),
        ("left_semi", "both"),
        ("left_anti", "right"),
    ],
)
def test_salted_join_matches_plain_join(spark, configure, how, crowded):
    configure({joins.STRIPE_SETTING: "2"})
    # Cover keys that are skewed on either or both sides, unmatched, or null. Duplicate rows leave salt buckets empty.
    key_counts = {
        1: (9, 1),
        2: (1, 9),
        3: (12, 12),
        4: (9, 0),
        5: (0, 9),
        6: (1, 0),
        7: (2, 2),
        None: (9, 9),
    }
    left_df, right_df = (
        spark.createDataFrame(
            [
                (n % 3 or None, key)
                for key, counts in key_counts.items()
                for n in range(counts[side])
            ],
            schema,
        )
        for side, schema in enumerate(["name int, key int", "detail int, key int"])
    )
    expected_df = left_df.join(right_df, "key", how)
    expected_df = expected_df.select("name", *expected_df.drop("name").columns)
    assert_same_rows(
        joins.salted_join(left_df, right_df, "key", how, crowded), expected_df
    )


def test_hot_keys_beyond_split_limit_are_still_joined(spark, configure, monkeypatch):
    configure({joins.STRIPE_SETTING: "2"})
    monkeypatch.setattr(joins, "MAX_SPLIT_KEYS", 3)
    left_df, right_df = (
        spark.range(60).selectExpr("id % 10 AS key", f"id AS {name}")
        for name in ("name", "detail")
    )
    assert_same_rows(
        joins.salted_join(left_df, right_df, "key"),
        left_df.join(right_df, "key", "left"),
    )


def test_group_stats_join_is_null_safe(sides):
    result_df = joins.with_group_stats(sides[0], sides[1].distinct(), ["key"])
    assert {row.name: row.detail for row in result_df.collect()} == {
        "a": 10,
        "b": None,
        "c": None,
        "d": 40,
    }


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_join_has_less_skew_than_plain_join(spark, configure, hot_key):
    configure(LARGE_TABLE_SETTINGS)
    skewed_df = make_skewed_df(spark, hot_key)
    totals_df = (
        spark.range(ROW_COUNT).selectExpr("id div 2 AS key").groupBy("key").count()
    )
    assert largest_share(skewed_df.join(totals_df, "key", "left")) > 1 / 3
    assert largest_share(joins.lookup_join(skewed_df, totals_df, "key")) < 0.15


def test_lookup_join_mitigates_skew_for_inner_join_and_duplicate_rows(spark, configure):
    configure(LARGE_TABLE_SETTINGS)
    skewed_df = make_skewed_df(spark, "0")
    keys_df = spark.range(ROW_COUNT).toDF("key")
    assert largest_share(joins.lookup_join(skewed_df, keys_df, "key", "inner")) < 0.1
    # Duplicate rows compress so well that the advisory partition size must be reduced further.
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    duplicates_df = spark.range(10 * ROW_COUNT, numPartitions=8).selectExpr(
        "IF(id < 1000, id, 0) AS key"
    )
    assert largest_share(joins.lookup_join(duplicates_df, keys_df, "key")) < 0.2


@pytest.mark.parametrize("hot", ["left", "right", "both", "unmatched", "null"])
def test_salted_join_mitigates_skew_on_either_side_without_aqe(spark, configure, hot):
    configure(WITHOUT_ADAPTIVE_EXECUTION)
    uniform_df = spark.range(ROW_COUNT).selectExpr(
        "id", f"IF(id < {12 if hot == 'both' else 1}, 0, id) AS key"
    )
    skewed_df = make_skewed_df(spark, {"unmatched": "-1", "null": "NULL"}.get(hot, "0"))
    left_df, right_df = (
        (uniform_df, skewed_df) if hot in ("right", "both") else (skewed_df, uniform_df)
    )
    right_df = right_df.withColumnRenamed("id", "detail")
    plain_df = left_df.join(right_df, "key", "left")
    salted_df = joins.salted_join(left_df, right_df, "key")
    assert largest_share(plain_df) > 0.25 and largest_share(salted_df) < 0.1
    checksum_exprs = ["count(*)", "sum(hash(key, id, detail))"]
    assert (
        salted_df.selectExpr(*checksum_exprs).first()
        == plain_df.selectExpr(*checksum_exprs).first()
    )


def test_salted_join_reuses_key_counts_for_both_sides(spark, configure, capsys):
    configure(WITHOUT_ADAPTIVE_EXECUTION)
    joins.salted_join(
        spark.range(ROW_COUNT).toDF("key"),
        make_skewed_df(spark, "0"),
        "key",
        crowded="right",
    ).explain()
    assert capsys.readouterr().out.count("partial_count") == 1


def test_salted_join_distributes_duplicate_rows(spark, configure):
    configure(WITHOUT_ADAPTIVE_EXECUTION)
    duplicates_df = spark.range(ROW_COUNT, numPartitions=64).selectExpr(
        "IF(id < 1000, id, 0) AS key", "'same' AS detail"
    )
    assert (
        largest_share(
            joins.salted_join(
                spark.range(ROW_COUNT).toDF("key"),
                duplicates_df,
                "key",
                crowded="right",
            )
        )
        < 0.2
    )


def test_lookup_join_mitigates_skew_without_aqe(spark, configure):
    configure(WITHOUT_ADAPTIVE_EXECUTION)
    skewed_df = make_skewed_df(spark, "0")
    keys_df = spark.range(1000).toDF("key")
    assert largest_share(joins.lookup_join(skewed_df, keys_df, "key")) < 0.1


def test_window_aggregates_distribute_skewed_group(spark, configure):
    configure(LARGE_TABLE_SETTINGS)
    ranked_df = running.with_window_aggregates(
        make_skewed_df(spark, "0"), ["key"], ["id"], place=running.sum_preceding("1")
    )
    assert largest_share(ranked_df) < 0.25


def test_top_n_breaks_ties_by_name_with_nulls_last(spark):
    rows = [(1, None, 5), (1, "b", 5), (1, "B", 5), (1, "a", None), (1, "z", 9)]
    df = spark.createDataFrame(rows, "g int, name string, x int")
    assert [
        row.name
        for row in get_top_n_per_group(df, ["g"], "x", "name", 3)
        .orderBy("place")
        .collect()
    ] == ["z", "B", "b"]

"""Tests for conversation repair. All chat turns are synthetic."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm.auction import AuctionSolver, collapse_layers, best_path_states
from tallyworks.llm.conversations import (
    RepairRules,
    repair_conversations,
    apply_edits,
    summarize_repairs,
)
from tests.llm.by_hand import compute_repair_summaries, sha256
from tests.llm.texts import bag, generate_prose, with_extra_columns

ARCS = st.lists(st.tuples(st.integers(0, 3), st.integers(2, 3)), min_size=1, max_size=3)
LATTICES = st.lists(st.tuples(ARCS, ARCS), min_size=2, max_size=5)


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return with_extra_columns(df, "key segment place edit cost")


@given(LATTICES)
@settings(deadline=None, max_examples=200)
def test_auction_finds_lexicographically_first_shortest_path(layers):
    paths = []
    for choices in product(range(3), repeat=len(layers)):
        cost, state = 0, 0
        for layer, choice in zip(layers, choices):
            if choice >= len(layer[state]):
                break
            cost = cost + layer[state][choice][0]
            state = layer[state][choice][1] - 2
        else:
            paths += [(cost, list(choices))] * (state == 1)
    actual = AuctionSolver(layers, 1).cheapest_path(0)
    assert (actual and (actual[0], [move.arc for move in actual[1]])) == min(
        paths, default=None
    )
    if actual:
        collapsed_layers = [collapse_layers(layers[:1]), collapse_layers(layers[1:])]
        assert (
            best_path_states(collapsed_layers, 0, 1)[:2]
            == best_path_states(layers, 0, 1)[:2]
        )


def test_repair_matches_hand_computed_example(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Why?"),
        ("user", "Why?"),
        ("user", "Because."),
    ]
    turns += [("user", " "), ("user", "So")]
    edits_df = repair_conversations(
        make_turns_df(
            spark, [(1, 2 * index, *turn) for index, turn in enumerate(turns)]
        )
    )
    assert [row[2:] for row in sorted(apply_edits(edits_df).collect())] == [
        *turns[:2],
        ("assistant", "Because."),
    ]
    assert sorted(
        summarize_repairs(
            edits_df, expected=spark.range(1, 3).toDF("conv_id")
        ).collect()
    ) == [
        (
            1,
            5,
            1,
            1,
            1,
            4,
            15,
            "KKDRDD",
            sha256("system:Be brief.\nuser:Why?\nassistant:Because."),
        ),
        (2, 0, 0, 0, 0, 0, 0, "", sha256("")),
    ]


def make_irregular_turn_rows() -> list[tuple]:
    rng = random.Random(11)
    roles = (
        ["user"] * 5
        + ["assistant"] * 5
        + ["system", "supervisor", "agent", "User", "tool", "", None]
    )
    texts = [
        None,
        "",
        " \t\n",
        "\xa0",
        "Yes.",
        "No!\n",
        "Why? ",
        "and",
        "日本語。",
        *(f"Line {n}." for n in range(30)),
    ]
    turn_counts = {
        **{conv_id: rng.randrange(1, 10) for conv_id in range(300)},
        None: 20,
        777: 150,
    }
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-2, 2 * num_turns)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id, num_turns in turn_counts.items()
        for _ in range(num_turns)
    ]
    return [
        *rows,
        *rows[::17],
        (800, 0, "user", generate_prose(1, 60_000)),
        *[(801, None, "user", "Again.")] * 30,
    ]


@pytest.mark.parametrize(
    "rules",
    [RepairRules(), RepairRules(whole_turns=6, segment_turns=4)],
    ids=["whole", "cut"],
)
def test_summaries_match_reference_implementation(spark, rules):
    summary_df = summarize_repairs(
        repair_conversations(make_turns_df(spark, make_irregular_turn_rows()), rules)
    )
    assert bag(summary_df.collect()) == bag(
        compute_repair_summaries(make_irregular_turn_rows())
    )


def test_long_conversation_is_split_across_partitions(spark):
    rows = [
        (1, turn, ("user", "assistant", "user")[turn % 3], f"Line {turn}.")
        for turn in range(3000)
    ]
    partition_counts_df = (
        repair_conversations(make_turns_df(spark, rows))
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(count for _, count in partition_counts_df.collect()) < 2000


def test_empty_input(spark):
    assert (
        summarize_repairs(repair_conversations(make_turns_df(spark, []))).collect()
        == []
    )

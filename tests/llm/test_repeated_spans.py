import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm.anchors import extract_phrases
from tallyworks.llm.repeated_spans import (
    MatchConfig,
    flag_repeated_windows,
    remove_repeated_spans,
)
from tallyworks.llm.run_length_index import RunLengthIndex, Strings
from tests.llm.by_hand import without_repeats
from tests.llm.texts import bag, documents, make_edge_case_rows, generate_prose

STRINGS = st.lists(
    st.tuples(st.integers(0, 2), st.text("ab\x00", min_size=1, max_size=25)),
    min_size=1,
    max_size=7,
)


def make_strings(rows: list[tuple[int, str]]) -> Strings:
    groups, texts = zip(*rows)
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    return Strings.cut(data, offsets[:-1], np.diff(offsets), np.array(groups))


@given(STRINGS, STRINGS, st.integers(1, 12))
@settings(deadline=None, max_examples=300)
def test_matching_statistics_match_brute_force(indexed, patterns, max_length):
    def get_match_length(group: int, text: str) -> int:
        lengths = (
            n
            for n in range(len(text) + 1)
            for g, candidate in indexed
            if g == group and text[:n] in candidate
        )
        return max(lengths, default=0)

    expected = [
        get_match_length(group, text[i : i + max_length])
        for group, text in patterns
        for i in range(len(text) + 1)
    ]
    assert (
        RunLengthIndex(make_strings(indexed))
        .matching_statistics(make_strings(patterns), max_length)
        .tolist()
        == expected
    )


def test_duplicates_add_at_most_two_index_runs():
    single_runs, duplicated_runs = (
        RunLengthIndex(make_strings([(0, generate_prose(1, 300))] * copies)).runs
        for copies in (1, 50)
    )
    assert duplicated_runs <= single_runs + 2


@given(STRINGS, st.randoms(), st.integers(8, 20))
@settings(deadline=None, max_examples=200)
def test_flags_only_windows_seen_at_lower_rank_in_same_group(rows, rng, width):
    ranked = [
        (group, rng.randrange(9), "".join(letter * 3 for letter in text))
        for group, text in rows
    ]
    groups, ranks, texts = zip(*ranked)
    expected = [
        i + width <= len(text)
        and any(
            g == group and r < rank and text[i : i + width] in t for g, r, t in ranked
        )
        for group, rank, text in ranked
        for i in range(len(text))
    ]
    assert (
        flag_repeated_windows(
            pa.array(texts), np.array(groups), np.array(ranks), width
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("anchor_bytes", [8, 26, 50])
def test_each_window_maps_to_one_phrase_and_anchor(anchor_bytes):
    texts = [
        generate_prose(1, 200),
        "",
        "short",
        "x" + generate_prose(1, 150),
        "ab" * 100,
        "y" * 50,
        "",
    ]
    anchors = {}
    positions = []
    for row, start, n_windows, anchor in zip(
        *extract_phrases(pa.array(texts), 50, anchor_bytes)
    ):
        for offset in range(start, start + n_windows):
            positions.append((row, offset))
            assert (
                anchors.setdefault(texts[row][offset : offset + 50], anchor) == anchor
            )
    assert positions == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 49)
    ]


def make_repetitive_rows() -> list[tuple]:
    """Build shuffled rows with exact and near duplicates, shared substrings and spans at or just below match length."""
    rng = random.Random(3)
    page = generate_prose(2, 400)
    line = generate_prose(3, 12)
    texts = [page] * 6 + [
        page[: rng.randrange(3000)] + "ü" + page[rng.randrange(3000) :]
        for _ in range(25)
    ]
    texts += [
        f"{generate_prose(seed, 9)} {line} {generate_prose(-seed, 9)[::-1]}"
        for seed in range(100, 160)
    ]
    texts += [
        f"{generate_prose(seed, 9)} the same forty bytes in every one of them {seed}"
        for seed in range(200, 260)
    ]
    texts += [
        "<" + generate_prose(4, 99)[:size] + suffix
        for size, suffix in ((48, "1"), (48, "2"), (49, "3"), (49, "4"))
    ]
    texts += [
        "é" * 40 + "è",
        "é" * 40 + "ê",
        "a" * 70,
        generate_prose(5, 20) * 3,
        generate_prose(0, 40_000)[1000:],
    ]
    rng.shuffle(texts)
    return [
        *make_edge_case_rows(),
        *enumerate(texts, 100),
        (None, page),
        (900, line),
        (900, line),
        (900, page),
        (-5, page[:80]),
    ]


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(index_bytes=1500)],
    ids=["usual", "groups cut finer"],
)
def test_span_removal_matches_brute_force(spark, matching):
    rows = make_repetitive_rows()
    actual = remove_repeated_spans(
        documents(spark, rows, "row marks spans kept start"), matching
    ).collect()
    assert bag(
        (*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in actual
    ) == bag(without_repeats(rows))


@pytest.mark.parametrize(
    "rows",
    [[], [(1, generate_prose(1, 50)), (2, generate_prose(2, 50))]],
    ids=["no rows", "nothing shared"],
)
def test_input_without_repeated_spans_is_unchanged(spark, rows):
    assert sorted(remove_repeated_spans(documents(spark, rows)).collect()) == [
        (n, len(t), [], t.encode()) for n, t in rows
    ]

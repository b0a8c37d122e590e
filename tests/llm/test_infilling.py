import pytest

from tallyworks.llm.infilling import InfillingConfig, fill_in_middle, restore_texts
from tests.llm.by_hand import apply_infilling
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    bag,
    documents,
    make_edge_case_rows,
    generate_prose,
)

SENTINEL_LIKE_TEXTS = [
    "a <P> b",
    "<S>",
    "x<M>",
    "a < P> <S <M b< >",
    "< <",
    "P> S> M> <",
]
ROWS = [
    *make_edge_case_rows(),
    *enumerate((EDGE_CASE_TEXTS + SENTINEL_LIKE_TEXTS) * 8, 100),
    *((-n, generate_prose(n, 3000)) for n in range(1, 9)),
]


@pytest.mark.parametrize("piece_units", [3, 1024])
def test_outputs_match_reference_implementation(spark, piece_units):
    actual = fill_in_middle(
        documents(spark, ROWS * 2, "n form output"),
        InfillingConfig(piece_units=piece_units),
    ).collect()
    assert bag(actual) == bag(apply_infilling(*row) for row in ROWS * 2)
    assert {row.form for row in actual} == {"plain", "psm", "spm"}


def test_digests_are_computed_without_output_column(spark):
    actual = fill_in_middle(documents(spark, ROWS), with_output=False).collect()
    assert bag(actual) == bag(
        row[:5] + row[6:] for row in (apply_infilling(*row) for row in ROWS)
    )


def test_restore_texts_recovers_original_text(spark):
    config = InfillingConfig(
        seed=7,
        percent=100,
        prefix_mark="<|pre|>",
        middle_mark="<|mid|>",
        suffix_mark="<|suf|>",
    )
    restored_df = restore_texts(fill_in_middle(documents(spark, ROWS), config), config)
    assert bag(restored_df.collect()) == bag(
        (doc_id, text or "") for doc_id, text in ROWS
    )


def test_second_sort_does_not_shuffle(spark):
    lineage = fill_in_middle(documents(spark, ROWS[:3])).rdd.toDebugString().decode()
    assert lineage.count("ShuffledRDD") == 1


def test_empty_input(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []

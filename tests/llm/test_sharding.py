import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations, product

from tallyworks.llm.sharding import (
    link_by_sentence,
    compute_move_quotas,
    shard_documents,
)
from tests.llm.texts import bag, documents, make_edge_case_rows, generate_prose


def get_shard_sizes(assignments: list) -> Counter:
    """Return the total bytes per shard, asserting that each shard's slots are contiguous from zero."""
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in assignments:
        sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_move_quotas_swap_first_then_split_spare_capacity():
    requested = {(0, 1): 100, (1, 0): 40, (2, 1): 20, (0, 2): 7}
    assert compute_move_quotas(requested, [0, 40, 99]) == {
        (0, 1): 70,
        (1, 0): 40,
        (2, 1): 10,
        (0, 2): 7,
    }
    assert compute_move_quotas(requested, [0, -10, 0]) == {
        (0, 1): 30,
        (1, 0): 40,
        (2, 1): 0,
        (0, 2): 0,
    }


def test_colocates_duplicates_and_balances_shards(spark):
    texts = [generate_prose(n, 5 + n % 40) for n in range(900)] + [
        generate_prose(n % 25, 5 + n % 25) for n in range(100)
    ]
    docs_df = documents(spark, enumerate(texts))
    assignments = shard_documents(docs_df, 6).collect()
    sizes = get_shard_sizes(assignments)
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == 900
    assert set(sizes) == set(range(6))
    assert all(
        abs(size - sizes.total() / 6) <= max(row.size for row in assignments)
        for size in sizes.values()
    )
    assert bag(shard_documents(docs_df.repartition(5), 6).collect()) == bag(assignments)


def test_oversized_group_fills_one_shard_and_overflows(spark):
    texts = [generate_prose(0 if n % 3 == 0 else n, 10) for n in range(1_500)]
    assignments = shard_documents(documents(spark, enumerate(texts)), 8).collect()
    sizes = get_shard_sizes(assignments)
    assert max(sizes.values()) <= 1.01 * sizes.total() / 8
    assert (
        max(Counter(row.shard for row in assignments if row.doc_id % 3 == 0).values())
        > 160
    )


def test_groups_that_fit_are_not_split_when_all_documents_are_duplicated(spark):
    rng = random.Random(4)
    texts = [
        text
        for n in range(600)
        for text in [generate_prose(n, rng.randint(20, 200))] * rng.randint(2, 12)
    ]
    assignments = shard_documents(documents(spark, enumerate(texts)), 24).collect()
    sizes = get_shard_sizes(assignments)
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == 600
    assert (
        0.99
        < 24 * min(sizes.values()) / sizes.total()
        <= 24 * max(sizes.values()) / sizes.total()
        < 1.01
    )


def test_edge_cut_matches_brute_force_minimum(spark):
    edges = [*combinations(range(5), 2), *combinations(range(5, 10), 2), (4, 5)]
    # The linked documents are equal in size; a shard fits seven of them alongside the small documents.
    rows = [(n, f"{n:03d}".ljust(992 if n < 10 else 12)) for n in range(220)]
    assignments_df = shard_documents(
        documents(spark, rows),
        2,
        spark.createDataFrame(edges, "doc_id long, other_id long"),
    )
    shard_by_doc = {row.doc_id: row.shard for row in assignments_df.collect()}
    feasible_splits = (
        split for split in product((0, 1), repeat=10) if 3 <= sum(split) <= 7
    )
    cut_sizes = [
        sum(split[src] != split[dst] for src, dst in edges)
        for split in (shard_by_doc, *feasible_splits)
    ]
    assert cut_sizes[0] == min(cut_sizes[1:]) == 1


def test_links_near_duplicates_by_shared_sentence(spark):
    rows = [
        (1, generate_prose(1, 300)),
        (2, generate_prose(1, 300) + " More."),
        (3, generate_prose(3, 300)),
        (4, None),
        (5, "Short."),
        (6, ""),
    ]
    assert sorted(link_by_sentence(documents(spark, rows, "pick")).collect()) == [
        (1, 1),
        (2, 1),
    ]


def test_label_propagation_finds_communities(spark):
    rng = random.Random(1)
    edges = [
        (n, rng.randrange(20) + n // 20 * 20) for n in range(800) for _ in range(5)
    ] + [(1, None), (2, 9_999)]
    docs_df = documents(spark, ((n, f"page {n:03d}") for n in range(800)))
    assignments = shard_documents(
        docs_df, 4, spark.createDataFrame(edges, "doc_id long, other_id long"), 0.05, 4
    ).collect()
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges[:-2]
    ) < 0.2 * len(edges)
    assert max(get_shard_sizes(assignments).values()) <= 1.05 * 200 * 16


def test_assigns_all_edge_case_rows(spark):
    assignments = shard_documents(
        documents(spark, make_edge_case_rows(), "size shard node digest"), 24
    ).collect()
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()
    ]
    assert bag(row[:3] for row in assignments) == bag(
        (n, len(data) + 8, zlib.crc32(data)) for n, data in encoded
    )
    assert set(get_shard_sizes(assignments)) <= set(range(24))


def test_empty_input(spark):
    assert shard_documents(documents(spark, []), 24).collect() == []

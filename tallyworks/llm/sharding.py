"""Partition documents into evenly sized shards, co-locating linked documents by balanced label propagation.

Follows Ugander and Backstrom (2013), with quotas based on pairwise exchange. Documents are processed only with
DataFrame operations; the data collected to the driver is bounded by the number of shards.
"""

import heapq
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.expressions import (
    array_of,
    with_columns,
    literal,
    aliased_columns,
    summarize,
)
from tallyworks.llm.corpus import TEXT_EXPR, TEXT_DIGEST_EXPR
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.running import sum_preceding, with_window_aggregates
from tallyworks.sources.folders import (
    Materializer,
    limit_partitions,
    materialize,
    estimate_task_count,
    working_tables,
)

# Bytes used by a document's id, in addition to its text.
RECORD_OVERHEAD = 8

# A group is heavy if it exceeds 1 / _HEAVY_PARTS of the mean shard size.
_HEAVY_PARTS = 200


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    links: DataFrame | None = None,
    slack: float = 0.01,
    max_rounds: int = 10,
) -> DataFrame:
    """Return doc_id, byte `size`, `text_crc32`, `shard` and zero-based `slot` for each row of `docs` (doc_id, text).

    Exact duplicates form one node, and the pairs (doc_id, other_id) in `links` are edges between nodes to co-locate;
    unknown ids are ignored. Linked nodes may fill a shard to `slack` above the mean, and a duplicate group may exceed
    that by one document. A group that fits in no shard is split into individual documents linked to each other.
    Unlinked documents are assigned last to balance the shards.

    Null text is treated as empty, and text is never truncated. Every row is assigned, even with a null or duplicate
    id, and slots are ordered by doc_id, nulls first. The result is deterministic. Other columns are ignored. Empty
    input gives no rows.
    """
    size_expr = f"bigint(octet_length({TEXT_EXPR})) + {RECORD_OVERHEAD}"
    with working_tables(docs.sparkSession, estimate_task_count(docs)) as materializer:
        rows = materializer(
            docs.select(
                *aliased_columns(
                    doc_id="doc_id",
                    size=size_expr,
                    text_crc32=f"crc32({TEXT_EXPR})",
                    digest=TEXT_DIGEST_EXPR,
                )
            )
        )
        rows = materializer(
            with_window_aggregates(
                rows,
                [],
                ["doc_id", "digest"],
                materializer.tasks,
                number=sum_preceding("1"),
            )
        )
        groups = materializer(
            summarize(
                rows,
                ["digest"],
                hub="min(number)",
                each="min(size)",
                together="sum(size)",
            )
        )
        nodes = with_columns(
            lookup_join(
                rows,
                materializer(_assign_initial_shards(groups, num_shards, slack)),
                "digest",
            ),
            node="IF(spills, number, hub)",
        )
        rows = materializer(
            nodes.select(
                "doc_id", "size", "text_crc32", "number", "node", "hub", "shard"
            )
        )
        pairs = rows.selectExpr("node", "hub AS neighbour")
        if links is not None:
            pairs = pairs.union(
                _build_node_pairs(
                    rows,
                    materializer(summarize(rows, ["doc_id"], first="min(node)")),
                    links,
                )
            )
        weighted_nodes = summarize(rows, ["node"], size="sum(size)", shard="min(shard)")
        assignments = materializer(
            assign_balanced_shards(
                weighted_nodes, pairs, num_shards, slack, max_rounds, materializer
            ).drop("size")
        )
        rows = materializer(lookup_join(rows.drop("shard"), assignments, "node"))
        rows_with_slots = with_window_aggregates(
            rows, ["shard"], ["number"], materializer.tasks, slot=sum_preceding("1")
        )
        return rows_with_slots.select("doc_id", "size", "text_crc32", "shard", "slot")


def link_by_sentence(docs: DataFrame) -> DataFrame:
    """Return (doc_id, other_id) for documents whose long sentences share a MinHash, as near-duplicates usually do."""
    sentences_expr = f"filter(split(replace({TEXT_EXPR}, char(10), '.'), '[.]'), sentence -> octet_length(sentence) >= 60)"
    min_hashes = docs.selectExpr(
        "doc_id",
        f"array_min(transform({sentences_expr}, sentence -> xxhash64(sentence))) AS pick",
    )
    min_hashes = materialize(min_hashes)
    representatives = summarize(
        min_hashes, ["pick"], other_id="min(doc_id)", last_id="max(doc_id)"
    ).where("other_id < last_id")
    return materialize(
        lookup_join(min_hashes, representatives, "pick", "inner").select(
            "doc_id", "other_id"
        ),
        estimate_task_count(min_hashes),
    )


def assign_balanced_shards(
    nodes: DataFrame,
    pairs: DataFrame,
    num_shards: int,
    slack: float,
    max_rounds: int,
    materializer: Materializer,
) -> DataFrame:
    """Assign shards to `nodes` (node, size, shard), aiming for a small edge cut over `pairs` (node, neighbour).

    Node ids must be unique. Preassigned nodes start in their shard, and other linked nodes are distributed evenly. In
    each round, nodes propose moving to the shard with most of their neighbours, and the highest-gain moves are accepted
    up to the quotas. To keep two neighbours from swapping indefinitely, rounds alternate between moves towards a
    neighbour with a lower id and moves towards one with a higher id.
    """
    symmetric_pairs = pairs.selectExpr(
        "inline(array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour)))"
    )
    edges = materializer(symmetric_pairs.where("node != neighbour").distinct())
    nodes = nodes.join(
        materializer(edges.selectExpr("node", "true AS linked").distinct()),
        "node",
        "left",
    )
    kind_expr = "CASE WHEN shard IS NOT NULL THEN 'placed' WHEN linked THEN 'linked' ELSE 'free' END AS kind"
    nodes = materializer(nodes.selectExpr("node", "size", "shard", kind_expr))
    preassigned, linked, unlinked = (
        nodes.where(f"kind = '{kind}'").drop("kind")
        for kind in ("placed", "linked", "free")
    )
    size_by_kind = Counter(dict(nodes.groupBy("kind").sum("size").collect()))
    capacity = (1 + slack) * size_by_kind.total() / num_shards
    assignments = materializer(
        preassigned.unionByName(
            _fill_shards(
                linked,
                size_by_kind["linked"],
                _compute_shard_loads(preassigned, num_shards),
                materializer.tasks,
            )
        )
    )
    loads, idle_rounds = _compute_shard_loads(assignments, num_shards), 0
    for round_index in range(max_rounds):
        if not idle_rounds:
            proposals = materializer(
                _propose_moves(assignments, edges, materializer.tasks)
            )
        eligible_proposals = proposals.where(
            "highest > node" if round_index % 2 else "lowest < node"
        )
        moves = _select_moves_within_quota(
            eligible_proposals, [capacity - load for load in loads], materializer.tasks
        )
        if moves is not None:
            assignments = materializer(
                with_columns(
                    assignments.join(moves, "node", "left"),
                    shard="coalesce(target, shard)",
                ).drop("target")
            )
            loads, idle_rounds = _compute_shard_loads(assignments, num_shards), 0
        elif (idle_rounds := idle_rounds + 1) == 2:
            break
    return assignments.unionByName(
        _fill_shards(unlinked, size_by_kind["free"], loads, materializer.tasks)
    )


def compute_move_quotas(
    requested: Mapping[tuple[int, int], int], free_capacity: Sequence[float]
) -> dict[tuple[int, int], int]:
    """Return the byte quota per (source, target) pair, given the `requested` bytes and each shard's `free_capacity`.

    Reciprocal requests between two shards are exchanged. The remaining requests share the target's free capacity
    proportionally. A shard that is over capacity receives less than it sends, by the amount of its excess.
    """
    exchanged = {
        pair: min(size, requested.get(pair[::-1], 0))
        for pair, size in requested.items()
    }
    unmatched_inflow = Counter()
    exchanged_inflow = Counter()
    for pair, size in requested.items():
        unmatched_inflow[pair[1]] += size - exchanged[pair]
        exchanged_inflow[pair[1]] += exchanged[pair]

    def compute_quota(source: int, target: int) -> int:
        exchanged_bytes = exchanged[source, target]
        unmatched_bytes = requested[source, target] - exchanged[source, target]
        if free_capacity[target] < 0:
            return int(
                exchanged_bytes
                * max(0, 1 + free_capacity[target] / max(1, exchanged_inflow[target]))
            )
        return exchanged_bytes + int(
            unmatched_bytes
            * min(1, free_capacity[target] / max(1, unmatched_inflow[target]))
        )

    return {pair: compute_quota(*pair) for pair in requested}


def _assign_initial_shards(
    groups: DataFrame, num_shards: int, slack: float
) -> DataFrame:
    """Add each heavy group's initial `shard`, or set `spills` if no shard has capacity for it.

    Heavy groups would skew the shard sizes, so they are assigned up front, largest first, to the least-loaded shard.
    There are at most `_HEAVY_PARTS` of them per shard. A single document that fits within the slack is not heavy.
    """
    mean_load = groups.selectExpr(f"coalesce(sum(together), 0) / {num_shards}").first()[
        0
    ]
    is_heavy = f"together > {literal(mean_load / _HEAVY_PARTS)} AND (together > each OR each > {literal(slack * mean_load)})"
    heavy_groups = groups.where(is_heavy).select("hub", "each", "together").collect()
    load_heap = [(0, shard) for shard in range(num_shards)]
    value_rows = ["(bigint(NULL), int(NULL), false)"]
    for group_id, doc_size, group_size in sorted(
        heavy_groups, key=lambda group: (-group.together, group.hub)
    ):
        load, shard = load_heap[0]
        if load + group_size - doc_size <= (1 + slack) * mean_load:
            heapq.heapreplace(load_heap, (load + group_size, shard))
            value_rows.append(f"({group_id}L, {shard}, false)")
        else:
            value_rows.append(f"({group_id}L, NULL, true)")
    assignments = groups.sparkSession.sql(
        f"SELECT * FROM VALUES {', '.join(value_rows)} AS starts(hub, shard, spills)"
    )
    return groups.join(F.broadcast(assignments), "hub", "left").select(
        "digest", "hub", "shard", "spills"
    )


def _build_node_pairs(
    rows: DataFrame, first_nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Map document links to node pairs. Each id is represented by its first node, to which its other nodes link."""
    endpoints = lookup_join(
        links.select("doc_id", "other_id"),
        first_nodes.toDF("doc_id", "node"),
        "doc_id",
        "inner",
    )
    endpoints = lookup_join(
        endpoints, first_nodes.toDF("other_id", "neighbour"), "other_id", "inner"
    )
    return endpoints.select("node", "neighbour").union(
        rows.join(first_nodes, "doc_id").select("node", "first")
    )


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, num_tasks: int | None
) -> DataFrame:
    """Find nodes with more neighbours in a `target` shard than in their own, with those neighbours' min and max ids."""
    neighbour_shards = limit_partitions(
        num_tasks,
        edges.join(
            assignments.selectExpr("node AS neighbour", "shard AS target"), "neighbour"
        ),
    )
    vote_aggs = aliased_columns(
        votes="count(*)", lowest="min(neighbour)", highest="max(neighbour)"
    )
    votes = limit_partitions(
        num_tasks, neighbour_shards.groupBy("node", "target").agg(*vote_aggs)
    )
    best_move_aggs = aliased_columns(
        best="max_by(struct(target, lowest, highest), struct(votes, -lowest))",
        gain="max(votes) - max(IF(target = shard, votes, 0))",
    )
    proposals = (
        votes.join(assignments, "node")
        .groupBy("node", "size", "shard")
        .agg(*best_move_aggs)
    )
    return proposals.where("gain > 0").select("node", "size", "shard", "gain", "best.*")


def _select_moves_within_quota(
    proposals: DataFrame, free_capacity: Sequence[float], num_tasks: int | None
) -> DataFrame | None:
    """Return (node, target) for the proposals that fit their quota, prioritized by gain, or None if none fit."""
    flows = (
        proposals.groupBy("shard", "target")
        .agg(*aliased_columns(asked="sum(size)", smallest="min(size)"))
        .collect()
    )
    quotas = compute_move_quotas(
        {(flow.shard, flow.target): flow.asked for flow in flows}, free_capacity
    )
    feasible_pairs = [
        (flow.shard, flow.target)
        for flow in flows
        if flow.smallest <= quotas[flow.shard, flow.target]
    ]
    if not feasible_pairs:
        return None
    values_sql = ", ".join(
        f"({shard}, {target}, {quotas[shard, target]}L)"
        for shard, target in feasible_pairs
    )
    quotas_df = proposals.sparkSession.sql(
        f"SELECT * FROM VALUES {values_sql} AS limits(shard, target, quota)"
    )
    candidates = proposals.join(F.broadcast(quotas_df), ["shard", "target"]).where(
        "size <= quota"
    )
    order_by = [F.desc("gain"), "lowest", "node"]
    ranked = with_window_aggregates(
        candidates,
        ["shard", "target"],
        order_by,
        num_tasks,
        ahead=sum_preceding("size"),
    )
    return limit_partitions(
        num_tasks, ranked.where("ahead + size <= quota").select("node", "target")
    )


def _compute_shard_loads(assignments: DataFrame, num_shards: int) -> list[int]:
    loads = dict(assignments.groupBy("shard").sum("size").collect())
    return [loads.get(shard, 0) for shard in range(num_shards)]


def _fill_shards(
    nodes: DataFrame, total_size: int, loads: Sequence[int], num_tasks: int | None
) -> DataFrame:
    """Order nodes by hash and split them by cumulative size so that the least-loaded shards reach an equal load."""
    target_load = min(
        (total_size + cumulative_load) / count
        for count, cumulative_load in enumerate(accumulate(sorted(loads)), 1)
    )
    boundaries = [0.0, *accumulate(max(0.0, target_load - load) for load in loads[:-1])]
    nodes_with_offsets = with_window_aggregates(
        nodes, [], [F.xxhash64("node"), "node"], num_tasks, before=sum_preceding("size")
    )
    return with_columns(
        nodes_with_offsets,
        shard=f"size(filter({array_of(boundaries)}, cut -> cut <= before + size / 2)) - 1",
    ).drop("before")

"""Cluster near-duplicate documents by the weighted Jaccard similarity of their bags of word shingles.

Identical texts are deduplicated into one node. Nodes whose BagMinHash signatures match in a band share an LSH bucket,
and two nodes in a bucket are connected by an edge if their exact similarity meets the threshold. The clusters are the
connected components, found without enumerating all pairs: each member is first compared with its bucket's leader,
which resolves a group of duplicates in linear time, and only members outside the leader's cluster are then compared
with the whole bucket. Pages that share a template create large buckets without being duplicates, so prefix filtering
compares them only with texts that share their rarest shingles.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyworks.functions.expressions import (
    with_columns,
    literal,
    aliased_columns,
    summarize,
)
from tallyworks.llm.bagminhash import (
    compute_band_hashes,
    build_shingle_bags,
    compute_signatures,
)
from tallyworks.llm.components import connected_components, relabel
from tallyworks.llm.corpus import TEXT_EXPR, TEXT_DIGEST_EXPR, WORDS_EXPR
from tallyworks.llm.screening import approx_is_in
from tallyworks.llm.workers import slice_batches
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.reshape import union_by_name
from tallyworks.sources.folders import (
    Materializer,
    materialize,
    estimate_task_count,
    working_tables,
)

# Distinguishes rows with the same text. The struct makes the join key null-safe when doc_id is null.
_ROW_KEY = f"struct({TEXT_DIGEST_EXPR} AS digest, bigint(doc_id) AS doc_id)"

_LINKS_PER_BATCH = 100_000
_SHINGLES_PER_TASK = 1 << 20

# For smaller buckets, comparing members directly is cheaper than computing shingle frequencies.
_LARGE_BUCKET_THRESHOLD = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the probability that a pair shares no bucket is 3e-6 at the threshold and 4e-13 at 0.9.
    Large buckets are compared in tiles of two blocks, each with about `block_shingles` shingles. A task holds only
    one tile in memory at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows_per_band: int = 5
    block_shingles: int = 1 << 17


def duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id and `class_id`, the smallest doc_id in its cluster, for each row of `docs` (doc_id, text).

    Matching is sensitive to case and punctuation. Texts shorter than one shingle match texts with the same words, so
    null, empty and blank texts form one cluster. Texts are never truncated. Rows are clustered by text alone, even if
    ids are null or duplicated; `class_id` is null only if every id in the cluster is null. Other columns are ignored,
    and empty input produces empty output.
    """
    doc_digests = docs.select(
        *aliased_columns(doc_id="doc_id", digest=TEXT_DIGEST_EXPR)
    )
    return lookup_join(
        doc_digests, _find_canonical_rows(docs, similarity), "digest"
    ).selectExpr("doc_id", "keeper.doc_id AS class_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row with the smallest doc_id from each `duplicate_classes` cluster, preserving all columns.

    Most rows have no duplicates. A bitmap filter of the duplicated texts lets those rows bypass the shuffle.
    """
    clusters = _find_canonical_rows(docs, similarity)
    may_have_duplicates = approx_is_in(
        clusters.where("class_rows > 1").select("digest"), TEXT_DIGEST_EXPR
    )
    tie_breaker_expr = "xxhash64(to_json(struct(* EXCEPT (text))))"
    candidates = docs.where(may_have_duplicates).select(
        *aliased_columns(
            document="struct(*)", keeper=_ROW_KEY, tie_breaker=tie_breaker_expr
        )
    )
    ranked = with_columns(
        candidates, copy="row_number() OVER (PARTITION BY keeper ORDER BY tie_breaker)"
    )
    canonical_keys = clusters.where("digest = keeper.digest").select("keeper")
    canonical_docs = (
        ranked.where("copy = 1")
        .join(canonical_keys, "keeper", "left_semi")
        .select("document.*")
    )
    return docs.where(~may_have_duplicates).union(canonical_docs)


def _find_canonical_rows(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Map each distinct text digest to its cluster's canonical row key (`keeper`) and row count (`class_rows`)."""
    with working_tables(docs.sparkSession, estimate_task_count(docs)) as keep:
        nodes = keep(_build_signature_nodes(_select_keyed_texts(docs), similarity))
        members = nodes.selectExpr("node", "explode(buckets) AS bucket", "shingles")
        buckets = members.groupBy("bucket").agg(
            *aliased_columns(leader="min(node)", members="count(*)")
        )
        candidates = keep(
            lookup_join(members, keep(buckets.where("members > 1")), "bucket", "inner")
        )
        bodies = keep(
            _lookup_node_texts(
                keep(nodes.select("key", "node").join(candidates, "node", "left_semi")),
                docs,
            )
        )

        leader_groups = candidates.selectExpr(
            "leader AS group", "node", "shingles"
        ).distinct()
        leader_groups = with_columns(leader_groups, label="node", probes="node = group")
        first_pass_labels = keep(
            connected_components(_links(leader_groups, bodies, similarity, keep), keep)
        )

        labelled = candidates.where("members > 2 AND node != leader").selectExpr(
            "*", "node AS label"
        )
        labelled = relabel(
            relabel(labelled, "label", first_pass_labels), "leader", first_pass_labels
        )
        remaining = _prune_probes(
            keep(with_columns(labelled, probes="label != leader")),
            bodies,
            similarity,
            keep,
        )
        remaining = remaining.selectExpr(
            "bucket AS group", "node", "shingles", "label", "probes"
        )
        second_pass_labels = connected_components(
            _links(remaining, bodies, similarity, keep), keep
        )

        clustered_nodes = nodes.selectExpr("key", "copies", "node AS label")
        clustered_nodes = keep(
            relabel(
                relabel(clustered_nodes, "label", first_pass_labels),
                "label",
                second_pass_labels,
            )
        )
        canonical_key_expr = "min(struct(key.doc_id IS NULL, key.doc_id, key)).key"
        clusters = keep(
            clustered_nodes.groupBy("label").agg(
                *aliased_columns(keeper=canonical_key_expr, class_rows="sum(copies)")
            )
        )
        canonical_mapping = lookup_join(clustered_nodes, clusters, "label", "inner")
        return materialize(
            canonical_mapping.select("key.digest", "keeper", "class_rows"), keep.tasks
        )


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*aliased_columns(key=_ROW_KEY, text=TEXT_EXPR))


def _lookup_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Return (node, text) for the given nodes, prefiltering `docs` so that few other texts are shuffled."""
    candidate_docs = docs.where(
        approx_is_in(nodes.select("key.doc_id"), "bigint(doc_id)")
    )
    return (
        _select_keyed_texts(candidate_docs)
        .join(nodes, "key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )


def _build_signature_nodes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build one node per distinct text, with a node id, its first row's key, LSH buckets, and shingle and row counts."""

    def compute_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            bags = build_shingle_bags(batch["text"], similarity.shingle_words)
            hashes = compute_band_hashes(
                compute_signatures(bags, similarity.bands * similarity.rows_per_band),
                similarity.bands,
            )
            buckets = pa.FixedSizeListArray.from_arrays(
                hashes.ravel(), similarity.bands
            ).cast(pa.list_(pa.int64()))
            yield pa.record_batch(
                {"key": batch["key"], "shingles": bags.sizes, "buckets": buckets}
            )

    hashed_texts = texts.mapInArrow(
        compute_buckets,
        texts.select("key").schema.toDDL() + ", shingles long, buckets array<long>",
    )
    distinct_texts = hashed_texts.groupBy("key.digest", "shingles", "buckets").agg(
        *aliased_columns(doc_id="min(key.doc_id)", copies="count(*)")
    )
    return distinct_texts.selectExpr(
        "monotonically_increasing_id() AS node",
        "struct(digest, doc_id) AS key",
        "shingles",
        "buckets",
        "copies",
    )


def _prune_probes(
    members: DataFrame,
    bodies: DataFrame,
    similarity: SimilarityConfig,
    keep: Materializer,
) -> DataFrame:
    """Reduce the number of members that probe large buckets without missing any edges.

    The shorter of two similar texts can find the other by probing either its LSH buckets or its prefix buckets (see
    `_build_prefix_buckets`), so each text can use the cheaper strategy. `share` is that cost relative to probing the
    LSH buckets. A bucket switches to this rule only if the total cost is lower than that of its current probes.
    """
    is_large_bucket = f"members > {_LARGE_BUCKET_THRESHOLD}"
    unresolved_buckets = keep(
        members.where(f"{is_large_bucket} AND probes").select("bucket").distinct()
    )
    if unresolved_buckets.isEmpty():
        return members
    large_bucket_members = lookup_join(
        members, unresolved_buckets, "bucket", "left_semi"
    )
    lsh_costs = keep(summarize(large_bucket_members, ["node"], met="sum(members)"))
    prefix_buckets = keep(
        _build_prefix_buckets(
            keep(bodies.join(lsh_costs.select("node"), "node")), similarity, keep
        )
    )
    is_common = f"bool_or(bucket IS NULL) OR count(*) > {similarity.bands}"
    prefix_costs = summarize(
        prefix_buckets.where("probes"),
        ["node"],
        is_common=is_common,
        partners="sum(holders)",
    )
    cost_ratio_expr = "IF(is_common, 1, least(coalesce(partners, 0) / met, 1)) AS share"
    member_costs = keep(
        large_bucket_members.join(
            lsh_costs.join(prefix_costs, "node", "left").selectExpr(
                "node", cost_ratio_expr
            ),
            "node",
        )
    )
    bucket_strategies = keep(
        summarize(member_costs, ["bucket"], changes="sum(share) < count_if(probes)")
    )
    lsh_members = with_columns(
        lookup_join(member_costs, bucket_strategies, "bucket"),
        probes="IF(changes, share = 1, probes)",
    )
    node_strategies = summarize(
        lsh_members,
        ["node", "shingles", "label"],
        by_prefix="bool_or(changes AND share < 1)",
    )
    prefix_members = with_columns(
        prefix_buckets.where("bucket IS NOT NULL").join(node_strategies, "node"),
        probes="probes AND by_prefix",
    )
    member_dfs = (members.where(f"NOT {is_large_bucket}"), lsh_members, prefix_members)
    return union_by_name(
        df.select("bucket", "node", "shingles", "label", "probes") for df in member_dfs
    )


def _build_prefix_buckets(
    texts: DataFrame, similarity: SimilarityConfig, keep: Materializer
) -> DataFrame:
    """Assign `texts` (node, text) to buckets using prefix filtering (Xiao et al., 2008).

    Any two similar texts share a bucket that the shorter one `probes`. Shingles that occur in the same set of texts
    form one bucket, and buckets are ordered by ascending document frequency (`holders`). For any two texts, all
    shingles `rarer` than their first shared bucket lie outside their intersection. A text is therefore added to buckets
    only while its remaining shingles could reach the threshold, and probes only while they could do so against a text
    of the same length.

    Shingles frequent enough to form a large bucket are only counted. A final null bucket represents all of them, and
    a text that probes it needs a different search strategy.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            bags = build_shingle_bags(batch["text"], similarity.shingle_words)
            nodes = np.repeat(batch["node"].to_numpy(), bags.sizes)
            shingles = bags.shingles.view(np.int64)
            _, first_indices, shingle_ids, counts = np.unique(
                shingles, return_index=True, return_inverse=True, return_counts=True
            )
            is_common = counts > _LARGE_BUCKET_THRESHOLD
            doc_counts = np.where(is_common[shingle_ids], 0, 1)
            doc_counts[first_indices[is_common]] = counts[is_common]
            columns = {
                "node": nodes,
                "shingle": shingles,
                "uses": bags.counts,
                "texts": doc_counts,
            }
            yield pa.record_batch(columns).filter(doc_counts > 0)

    postings = texts.mapInArrow(
        explode_shingles, "node long, shingle long, uses long, texts long"
    )
    agg_exprs = {
        "holders": "sum(texts)",
        "bucket": "bit_xor(xxhash64(node))",
        "node": "min(node)",
        "uses": "min(uses)",
    }
    rare_shingles = keep(
        summarize(postings, ["shingle"], **agg_exprs).where(
            f"holders <= {_LARGE_BUCKET_THRESHOLD}"
        )
    )
    shared_postings = lookup_join(
        postings,
        rare_shingles.where("holders > 1").drop("node", "uses"),
        "shingle",
        "inner",
    )
    bucket_weights = summarize(
        union_by_name([rare_shingles.where("holders = 1"), shared_postings]),
        ["node", "holders", "bucket"],
        weight="sum(uses)",
    )
    total_expr = (
        f"greatest(size({WORDS_EXPR}) - {similarity.shingle_words - 1}, 1) AS total"
    )
    cumulative_weights = with_columns(
        union_by_name(
            [bucket_weights, texts.selectExpr("node", "0L AS weight", total_expr)]
        ),
        total="max(total) OVER (PARTITION BY node)",
        rarer="sum(weight) OVER (PARTITION BY node ORDER BY holders NULLS LAST, bucket) - weight",
    )
    threshold = literal(similarity.threshold)
    prefix_condition, probe_condition = (
        f"(total - rarer) / {union_size} >= {threshold}"
        for union_size in ("total", "(total + rarer)")
    )
    prefix_entries = cumulative_weights.where(
        f"holders IS DISTINCT FROM 1 AND {prefix_condition}"
    )
    return prefix_entries.select(
        "bucket", "node", "holders", *aliased_columns(probes=probe_condition)
    )


def _links(
    entries: DataFrame,
    bodies: DataFrame,
    similarity: SimilarityConfig,
    keep: Materializer,
) -> DataFrame:
    """Return edges (a, b) between labels that connect each probing member to all similar members of its group.

    A group's probing members are hash-partitioned across the rows of a grid, and all its members across the columns.
    Each tile of the grid is compared independently, so a group of any size can be distributed across many tasks.
    """
    entries = keep(entries)
    grids = entries.groupBy("group").agg(
        *aliased_columns(
            height=f"ceil(sum(IF(probes, shingles, 0)) / {similarity.block_shingles})",
            width=f"least(count(*), ceil(sum(shingles) / {similarity.block_shingles}))",
            probers="count_if(probes)",
            shingles="sum(shingles)",
        )
    )
    grids = keep(
        with_columns(grids.where("probers > 0"), height="least(height, probers)")
    )
    total_shingles = grids.selectExpr("coalesce(sum(height * shingles), 0)").first()[0]
    column_tiles_expr = "transform(sequence(0, height - 1), i -> i * width + pmod(xxhash64(node), width))"
    row_tiles_expr = (
        "transform(sequence(0, width - 1), j -> pmod(hash(node), height) * width + j)"
    )
    tiled = with_columns(
        lookup_join(entries, grids.drop("shingles"), "group", "inner"),
        in_row=f"IF(probes, {row_tiles_expr}, array())",
    )
    tiled = with_columns(
        tiled, tile=f"explode(array_union(in_row, {column_tiles_expr}))"
    )
    tiled = tiled.selectExpr(
        "group", "tile", "node", "label", "array_contains(in_row, tile) AS probes"
    )

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            member
            for batch in slice_batches(batches)
            for member in _iter_bucket_members(batch, similarity.shingle_words)
        )
        edges = set()
        for _, tile_members in groupby(
            members, lambda member: (member.group, member.tile)
        ):
            edges.update(_find_spanning_edges(list(tile_members), similarity.threshold))
            if len(edges) >= _LINKS_PER_BATCH:
                yield pa.record_batch(list(zip(*edges)), names=["a", "b"])
                edges.clear()
        if edges:
            yield pa.record_batch(list(zip(*edges)), names=["a", "b"])

    num_partitions = max(keep.tasks, total_shingles // _SHINGLES_PER_TASK)
    sorted_tiles = (
        tiled.join(bodies, "node")
        .repartition(num_partitions, "group", "tile")
        .sortWithinPartitions("group", "tile")
    )
    return replace(keep, tasks=None)(
        sorted_tiles.mapInArrow(find_edges, "a long, b long")
    )


class _BucketMember(NamedTuple):
    group: int
    tile: int
    label: int
    probes: bool
    shingles: np.ndarray
    counts: np.ndarray


def _iter_bucket_members(
    batch: pa.RecordBatch, shingle_words: int
) -> Iterator[_BucketMember]:
    bags = build_shingle_bags(batch["text"], shingle_words)
    columns = (batch[name].to_pylist() for name in ("group", "tile", "label", "probes"))
    return map(
        _BucketMember,
        *columns,
        *(
            np.split(values, bags.starts()[1:])
            for values in (bags.shingles, bags.counts)
        ),
    )


def _find_spanning_edges(
    members: list[_BucketMember], threshold: float
) -> Iterator[tuple[int, int]]:
    """Compare each probing member with the whole tile in one vectorized step, yielding one edge per label merge."""
    labels = np.array([member.label for member in members])
    unique_shingles, shingle_ids = np.unique(
        np.concatenate([member.shingles for member in members]), return_inverse=True
    )
    counts = np.concatenate([member.counts for member in members], dtype=np.int32)
    offsets = np.cumsum([0, *(len(member.counts) for member in members)])
    totals = np.add.reduceat(counts, offsets[:-1])
    probe_counts = np.zeros(len(unique_shingles), np.int32)
    for i, member in enumerate(members):
        probe_label = int(labels[i])
        if member.probes and (labels != probe_label).any():
            probe_shingle_ids = shingle_ids[offsets[i] : offsets[i + 1]]
            probe_counts[probe_shingle_ids] = member.counts
            overlaps = np.add.reduceat(
                np.minimum(probe_counts[shingle_ids], counts),
                offsets[:-1],
                dtype=np.int32,
            )
            probe_counts[probe_shingle_ids] = 0
            matched_labels = set(
                labels[overlaps / (totals + totals[i] - overlaps) >= threshold].tolist()
            ) - {probe_label}
            if matched_labels:
                labels[np.isin(labels, list(matched_labels))] = probe_label
                yield from ((probe_label, label) for label in matched_labels)

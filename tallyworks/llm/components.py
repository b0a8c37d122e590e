"""Distributed connected components using iterative graph contraction."""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyworks.functions.expressions import with_columns, aliased_columns
from tallyworks.operators.joins import lookup_join
from tallyworks.sources.folders import Materializer

_MAX_EDGES_PER_TASK = 1 << 20


def connected_components(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Return (node, label) for each node in `edges` (a, b), ignoring self-loops. The label is a node in its component.

    Each iteration first contracts every task's local edges into stars, then merges each node into the lowest-hash node
    in its neighbourhood. Hashes are reseeded per iteration, so the node count shrinks geometrically for any topology.
    """
    mappings = []
    while not (
        edges := materializer(_contract_partitions(edges, len(mappings)))
    ).isEmpty():
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        label_expr = (
            f"min(least(named_struct('draw', xxhash64(a, {len(mappings)}), 'node', a), "
        )
        label_expr += (
            f"named_struct('draw', xxhash64(b, {len(mappings)}), 'node', b))).node"
        )
        mappings.append(
            materializer(
                symmetric_edges.groupBy(*aliased_columns(node="a")).agg(
                    *aliased_columns(label=label_expr)
                )
            )
        )
        edges = (
            relabel(relabel(edges, "a", mappings[-1]), "b", mappings[-1])
            .where("a != b")
            .distinct()
        )
    empty_labels = edges.selectExpr("a AS node", "b AS label")
    return (
        reduce(lambda acc, mapping: relabel(mapping, "label", acc), reversed(mappings))
        if mappings
        else empty_labels
    )


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its entry in `labels`, if any. Skewed nodes are spread across tasks."""
    joined = lookup_join(
        df, labels.selectExpr(f"node AS {column}", "label AS _label"), column
    )
    return with_columns(joined, **{column: f"coalesce(_label, {column})"}).select(
        *df.columns
    )


def _contract_partitions(edges: DataFrame, iteration: int) -> DataFrame:
    def contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _MAX_EDGES_PER_TASK:
                yield _contract_to_stars(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(pa.concat_batches(buffer))

    hashed_edges = edges.selectExpr(
        "a",
        "b",
        f"xxhash64(a, {iteration}) AS draw_a",
        f"xxhash64(b, {iteration}) AS draw_b",
    )
    return hashed_edges.mapInArrow(contract_batches, "a long, b long")


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Rewrite each component as a star, with an edge from every other node to its lowest-hash node."""
    nodes, first_idx, endpoints = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_index=True, return_inverse=True
    )
    hash_order = np.argsort(
        np.concatenate([edges["draw_a"], edges["draw_b"]])[first_idx]
    )
    nodes, endpoints, root = (
        nodes[hash_order],
        np.argsort(hash_order)[endpoints].reshape(2, -1),
        np.arange(len(nodes)),
    )
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_leaf], "b": nodes[root[is_leaf]]})

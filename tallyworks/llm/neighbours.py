"""Approximate maximum inner product search using shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001).

Rows and queries are sorted along each curve. Each query is scored against the rows in a window around its position,
and the top candidates from all curves are merged. The window is the smallest that reaches the target recall on a sample
of queries with brute-force ground truth: narrow for clustered vectors, wide for unstructured ones.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyworks.functions.expressions import with_columns, aliased_columns
from tallyworks.llm.corpus import bounded_sample
from tallyworks.llm.hilbert import ShiftedCurves
from tallyworks.llm.workers import find_key_runs
from tallyworks.operators.running import sum_preceding, with_window_aggregates
from tallyworks.sources.folders import materialize, estimate_task_count, working_tables

_log = logging.getLogger(__name__)

_CANDIDATE_SCHEMA = "point long, neighbour long, vec_id long, score double"
_QUERIES_PER_TILE = 256
_MAX_CANDIDATES_PER_TASK = 1 << 20


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters. Each curve is processed in segments of `segment_rows` rows, which bounds task memory."""

    neighbours: int = 20
    target_recall: float = 0.96
    calibration_queries: int = 500
    curves: ShiftedCurves = ShiftedCurves()
    segment_rows: int = 4096


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's nearest neighbours in `vectors`, excluding self-matches, as (query_id, rank, vec_id, score).

    Both inputs need vec_id and embedding; other columns are ignored. The score is the inner product, summed
    sequentially in double precision, with ties broken by the smaller vec_id. A query with too few candidates gets all
    of them. Rows are dropped if their id is null or their vector is null, zero, or has a null or non-finite component.
    Duplicate ids keep their highest score. Shorter vectors are zero-padded. Empty input gives an empty result.
    """
    k = config.neighbours + 1
    with working_tables(
        vectors.sparkSession, estimate_task_count(vectors)
    ) as checkpoint:
        queries = _filter_valid_vectors(queries)
        points = checkpoint(_build_points(_filter_valid_vectors(vectors), queries, k))
        width, max_norm = points.selectExpr(
            "max(size(embedding))", "max(IF(is_query, 0, norm))"
        ).first()
        indexed = checkpoint(
            points.join(
                _compute_curve_positions(
                    points, width, max_norm, config.curves, checkpoint.tasks
                ),
                "point",
            )
        )
        window = max(k, _calibrate_window(indexed, width, config))
        _log.info(
            "searching %d rows to either side on each of %d curves",
            window,
            config.curves.count,
        )
        candidates = _rank_top_k(
            _scan_windows(indexed, width, window, config), "point", k
        )
        query_points = queries.join(
            points.where("is_query").select("embedding", "point"), "embedding"
        )
        matches = query_points.selectExpr("point", "vec_id AS query_id").join(
            checkpoint(candidates), "point"
        )
        nearest = _rank_top_k(
            matches.where("vec_id != query_id"), "query_id", config.neighbours
        )
        return materialize(
            nearest.select("query_id", "rank", "vec_id", "score"), checkpoint.tasks
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    norm_expr = "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x))"
    with_norm = vectors.select(
        *aliased_columns(vec_id="bigint(vec_id)", embedding="embedding", norm=norm_expr)
    )
    return with_norm.where("vec_id IS NOT NULL AND norm > 0 AND norm < double('inf')")


def _build_points(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Union rows and deduplicated queries and assign point ids. Only the `k` smallest ids per embedding can rank."""
    ranked = with_columns(
        vectors.distinct(),
        copy="row_number() OVER (PARTITION BY embedding ORDER BY vec_id)",
    )
    data_points = with_columns(
        ranked.where(f"copy <= {k}").drop("copy"), is_query="false"
    )
    query_points = queries.groupBy("embedding", "norm").agg(
        *aliased_columns(vec_id="min(vec_id)", is_query="true")
    )
    return with_columns(
        data_points.unionByName(query_points), point="monotonically_increasing_id()"
    )


def _compute_curve_positions(
    points: DataFrame,
    width: int,
    max_norm: float,
    curves: ShiftedCurves,
    num_tasks: int,
) -> DataFrame:
    """Compute each point's position on every curve, as the number of non-query rows that precede it.

    An extra dimension maps all rows onto the unit sphere, where the nearest neighbour has the largest inner product.
    """

    def compute_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scale = np.where(batch["is_query"], batch["norm"], max_norm)
            scaled = _to_matrix(batch["embedding"], width) / scale[:, None]
            augmented = np.column_stack(
                [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
            )
            for curve in range(curves.count):
                keys = [key.tobytes() for key in curves.keys(augmented, curve)]
                columns = {
                    name: batch[name] for name in ("point", "vec_id", "is_query")
                }
                yield pa.record_batch(
                    columns | {"curve": np.full(len(keys), curve), "key": keys}
                )

    entries = points.mapInArrow(
        compute_keys,
        "point long, vec_id long, is_query boolean, curve long, key binary",
    )
    rows_before = sum_preceding("int(NOT is_query)")
    ranked = with_window_aggregates(
        entries,
        ["curve"],
        ["key", "vec_id", "is_query"],
        num_tasks,
        position=rows_before,
    )
    return ranked.groupBy("point").agg(
        *aliased_columns(
            positions="sort_array(collect_list(struct(curve, position))).position"
        )
    )


def _calibrate_window(indexed: DataFrame, width: int, config: SearchConfig) -> int:
    """Return the window radius that covers `target_recall` of sampled queries' true neighbours on at least one curve."""
    sample = bounded_sample(
        indexed.where("is_query"), config.calibration_queries, "embedding"
    ).toArrow()
    if not sample.num_rows:
        return 0
    query_batch = sample.combine_chunks().to_batches()[0]
    k = config.neighbours + 1

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = _VectorBlock(batch, width)
            for start in range(0, len(query_batch), _QUERIES_PER_TILE):
                yield block.best(query_batch[start : start + _QUERIES_PER_TILE], k)

    data_points = indexed.where("NOT is_query")
    candidates = data_points.select("point", "vec_id", "embedding").mapInArrow(
        score_batches, _CANDIDATE_SCHEMA
    )
    ground_truth = with_columns(
        candidates,
        rank="row_number() OVER (PARTITION BY point ORDER BY score DESC, vec_id)",
    )
    pairs = ground_truth.where(f"rank <= {k}").join(
        data_points.selectExpr("point AS neighbour", "positions"), "neighbour"
    )
    queries = {
        query["point"]: query for query in sample.drop_columns("embedding").to_pylist()
    }
    curve_distances = [
        np.abs(np.subtract(pair.positions, queries[pair.point]["positions"])).min()
        for pair in pairs.collect()
        if pair.vec_id != queries[pair.point]["vec_id"]
    ]
    return int(
        np.quantile(curve_distances or [0], config.target_recall, method="higher")
    )


def _scan_windows(
    indexed: DataFrame, width: int, window: int, config: SearchConfig
) -> DataFrame:
    """Partition rows by curve segment, and score each query in every segment that its windows overlap."""
    segment_size = config.segment_rows
    k = config.neighbours + 1

    def scan_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tiles in _iter_segments(batches):
            block = _VectorBlock(rows, width)
            first_position = rows["position"][0].as_py()
            for tile in tiles:
                centres = tile["position"].to_numpy() - first_position
                yield block.best(tile, k, (centres - window, centres + window + 1))

    radius = f"IF(is_query, {window}, 0)"
    segments = f"sequence(greatest(position - {radius}, 0) div {segment_size}, (position + {radius}) div {segment_size})"
    entries = (
        indexed.selectExpr(
            "point",
            "vec_id",
            "is_query",
            "embedding",
            "posexplode(positions) AS (curve, position)",
        )
        .selectExpr(
            "*",
            f"explode(transform({segments}, s -> s * {config.curves.count} + curve)) AS segment",
        )
        .repartitionByRange("curve", "segment")
        .sortWithinPartitions("curve", "segment", "is_query", "position")
    )
    return entries.mapInArrow(
        lambda batches: _combine_candidates(scan_segments(batches), k),
        _CANDIDATE_SCHEMA,
    )


def _combine_candidates(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Combine candidates from adjacent segments map-side, so that only the top `k` per query are shuffled."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= _MAX_CANDIDATES_PER_TASK:
            yield _top_k_in_batch(pa.concat_batches(buffer), k)
            buffer, num_rows = [], 0
    if num_rows:
        yield _top_k_in_batch(pa.concat_batches(buffer), k)


def _top_k_in_batch(candidates: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Return the top `k` distinct candidates for each query."""
    candidates = candidates.sort_by(
        [("point", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    points = candidates["point"].to_numpy()
    neighbours = candidates["neighbour"].to_numpy()
    distinct_idx = np.flatnonzero(
        np.diff(points, prepend=-1) | np.diff(neighbours, prepend=-1)
    )
    ranks = np.arange(len(distinct_idx)) - np.searchsorted(
        points[distinct_idx], points[distinct_idx]
    )
    return candidates.take(distinct_idx[ranks < k])


def _iter_segments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[pa.RecordBatch]]]:
    """Yield (segment rows, query tiles) as queries stream in. Input must be sorted by segment, rows before queries."""
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in find_key_runs(
            2 * batch["segment"].to_numpy() + np.asarray(batch["is_query"])
        )
    )
    for _, segment_runs in groupby(runs, lambda run: run["segment"][0].as_py()):
        row_batches = []
        for run in segment_runs:
            if not run["is_query"][0].as_py():
                row_batches.append(run)
            elif row_batches:
                starts = range(0, len(run), _QUERIES_PER_TILE)
                yield pa.concat_batches(row_batches), [
                    run[start : start + _QUERIES_PER_TILE] for start in starts
                ]


def _rank_top_k(candidates: DataFrame, query_col: str, k: int) -> DataFrame:
    """Deduplicate candidates and rank the top `k` ids for each query."""
    window_spec = f"OVER (PARTITION BY {query_col} ORDER BY score DESC, vec_id)"
    top_k = with_columns(candidates, rank=f"dense_rank() {window_spec}").where(
        f"rank <= {k}"
    )
    return with_columns(
        top_k.groupBy(query_col, "vec_id").agg(*aliased_columns(score="max(score)")),
        rank=f"row_number() {window_spec}",
    )


class _VectorBlock:
    """A block of vectors that queries are scored against."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        self.points = batch["point"].to_numpy()
        self.ids = batch["vec_id"].to_numpy()
        self.vectors = _to_matrix(batch["embedding"], width)
        self.rounding = (
            4 * width * np.finfo(float).eps * np.linalg.norm(self.vectors, axis=1).max()
        )

    def best(
        self,
        tile: pa.RecordBatch,
        k: int,
        windows: tuple[np.ndarray, ...] | None = None,
    ) -> pa.RecordBatch:
        """Return the top `k` rows for each query, optionally restricted to its [start, stop) window.

        A matrix multiplication shortlists candidates. Their scores are then recomputed by sequential summation, so
        that a pair gets the same score regardless of which block it is scored in.
        """
        queries = _to_matrix(tile["embedding"], self.vectors.shape[1])
        approx_scores = queries @ self.vectors.T
        positions = np.arange(len(self.ids))
        if windows:
            approx_scores[
                (positions < windows[0][:, None]) | (positions >= windows[1][:, None])
            ] = -np.inf
        kth = max(0, len(positions) - k)
        threshold = np.partition(approx_scores, kth, axis=1)[
            :, kth
        ] - self.rounding * np.linalg.norm(queries, axis=1)
        query_idx, row_idx = np.nonzero(approx_scores > threshold[:, None])
        scores = np.zeros(len(row_idx))
        for query_components, row_components in zip(queries.T, self.vectors.T):
            scores += query_components[query_idx] * row_components[row_idx]
        columns = [
            tile["point"].take(query_idx),
            self.points[row_idx],
            self.ids[row_idx],
            scores,
        ]
        return _top_k_in_batch(
            pa.record_batch(columns, names=["point", "neighbour", "vec_id", "score"]), k
        )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix

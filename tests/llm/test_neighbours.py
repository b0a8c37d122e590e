import logging
from itertools import product

import numpy as np
import pytest

from tallyworks.llm.hilbert import hilbert_keys
from tallyworks.llm.neighbours import SearchConfig, find_nearest_neighbours
from tests.llm.texts import with_extra_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)), np.uint32)
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)].astype(int)
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def generate_vectors(kind: str) -> np.ndarray:
    rng = np.random.default_rng(4)
    if kind == "scattered":
        return rng.normal(size=(3_000, 24)) * rng.lognormal(0, 0.3, (3_000, 1))
    vectors = rng.normal(size=(60, 24))[rng.integers(0, 60, 3_000)] + 0.1 * rng.normal(
        size=(3_000, 24)
    )
    vectors[::3] = vectors[0]
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(
    ("kind", "widest_window"), [("clustered, a third equal", 60), ("scattered", 1_500)]
)
def test_recall_against_brute_force(spark, caplog, kind, widest_window):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    vectors = generate_vectors(kind).astype(np.float32).astype(float)
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    config = SearchConfig(calibration_queries=60, segment_rows=500)
    with caplog.at_level(logging.INFO, "tallyworks.llm.neighbours"):
        results = sorted(
            find_nearest_neighbours(
                vectors_df, vectors_df.where("vec_id % 10 = 0"), config
            ).collect()
        )
    assert [row[:2] for row in results] == list(
        product(range(0, 3_000, 10), range(1, 21))
    )
    hits = 0
    for query_id in range(0, 3_000, 10):
        scores, neighbours = (
            np.cumsum(vectors * vectors[query_id], axis=1)[:, -1],
            results[2 * query_id : 2 * query_id + 20],
        )
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:21]
            if vec_id != query_id
        ][:20]
        assert [(-row.score, row.vec_id) for row in neighbours] == sorted(
            (-scores[r.vec_id], r.vec_id) for r in neighbours
        )
        hits += len({row.vec_id for row in neighbours} & set(expected_ids))
    assert hits / len(results) >= 0.9
    assert caplog.records[-1].args[0] <= widest_window


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (1, [-1.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = with_extra_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "score rank point norm"
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id >= 10 OR vec_id IS NULL")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


def test_empty_input(spark):
    vectors_df = spark.createDataFrame([], VECTORS_SCHEMA)
    assert find_nearest_neighbours(vectors_df, vectors_df).collect() == []

"""Tests for HNSW nearest-neighbour search, using brute-force search as the reference."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from cartlake.llm import queries
from cartlake.llm.hnsw import HnswGraph
from cartlake.llm.neighbours import build_index, measure_recall, find_nearest_neighbours
from cartlake.sources.local import create_small_df
from tests.support import physical_plan, get_sample_dir, to_sorted_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def find_exact_neighbours(
    points: np.ndarray, query_ids: range
) -> dict[tuple[int, int], float]:
    nearest = {}
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        neighbour_ids = [
            vec_id
            for vec_id in distances.argsort(kind="stable")[:11].tolist()
            if vec_id != query_id
        ]
        nearest |= {
            (query_id, vec_id): distances[vec_id] for vec_id in neighbour_ids[:10]
        }
    return nearest


def assert_recall(results: list[tuple], points: np.ndarray, query_ids: range) -> None:
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 11)
    ]
    assert results == sorted(results, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, vec_id, distance in results:
        assert distance == pytest.approx(
            np.linalg.norm(points[query_id] - points[vec_id]), rel=1e-14
        )
    exact = find_exact_neighbours(points, query_ids)
    assert (
        np.mean([(query_id, vec_id) in exact for query_id, _, vec_id, _ in results])
        >= 0.95
    )


@pytest.mark.parametrize("scale", [1e-30, 1, 1e30])
def test_hnsw_has_high_recall_on_tight_clusters(scale):
    rng = np.random.default_rng(0)
    centres = 1000 + rng.normal(size=(15, 24))
    points = scale * (
        centres[rng.integers(0, 15, 1500)] + rng.normal(0, 0.01, (1500, 24))
    )
    adjacency = HnswGraph(points, degree=8).neighbours
    results = HnswGraph(points, 8, adjacency).search(points[:100], beam=64)
    exact = find_exact_neighbours(points, range(100))
    assert (
        np.mean([vec_id in results[query_id, :11] for query_id, vec_id in exact])
        >= 0.95
    )


def test_nearest_embeddings_query_has_high_recall_and_exact_distances(spark):
    data_dir = get_sample_dir("sf0.1")
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    points = np.array(table["embedding"].to_pylist())
    result_df = queries.nearest_embeddings(spark, data_dir)
    assert_recall(to_sorted_tuples(result_df), points, range(0, len(points), 100))
    assert not any(
        join in physical_plan(result_df) for join in ("Cartesian", "NestedLoop")
    )


def test_merges_results_across_shards_and_blocks_with_duplicate_vectors(spark):
    points = np.random.default_rng(1).normal(size=(1500, 16))
    points[::3] = points[0]
    vectors = create_small_df(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    index = build_index(vectors, shard_rows=400)
    assert to_sorted_tuples(index.select(explode("ids"))) == [
        (vec_id,) for vec_id in range(1500)
    ]
    assert index.count() == 4
    results = to_sorted_tuples(
        find_nearest_neighbours(index, vectors.filter("vec_id % 20 = 0"), block_rows=30)
    )
    assert_recall(results, points, range(0, 1500, 20))
    assert [row[2] for row in results[:10]] == list(range(3, 33, 3))


def test_skewed_id_is_spread_across_shards_and_returned_once(spark):
    points = np.random.default_rng(3).normal(size=(600, 8))
    ids = [*range(300), *[999] * 300]
    rows = [*zip(ids, points.tolist()), *[(7, points[7].tolist())] * 600]
    vectors = create_small_df(spark, rows, VECTOR_SCHEMA)
    index = build_index(vectors, shard_rows=150)
    shard_sizes = [size for (size,) in to_sorted_tuples(index.select(F.size("ids")))]
    assert len(shard_sizes) == 4 and sum(shard_sizes) == 600 and max(shard_sizes) < 200

    by_distance = np.linalg.norm(points - points[7], axis=1).argsort()[1:]
    expected = list(dict.fromkeys(ids[row] for row in by_distance))[:10]
    result_df = find_nearest_neighbours(index, vectors.filter("vec_id = 7"))
    assert to_sorted_tuples(result_df, "rank", "vec_id") == list(
        enumerate(expected, start=1)
    )


def test_measure_recall_matches_brute_force_recall(spark):
    points = np.random.default_rng(2).normal(size=(600, 32))
    vectors = create_small_df(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    sparse_index = build_index(vectors, degree=3)
    query_vectors = vectors.filter("vec_id % 20 = 0")
    results = to_sorted_tuples(
        find_nearest_neighbours(sparse_index, query_vectors, beam=11),
        "query_id",
        "vec_id",
    )
    recall = np.mean(
        [pair in results for pair in find_exact_neighbours(points, range(0, 600, 20))]
    )
    assert measure_recall(sparse_index, query_vectors, beam=11) == pytest.approx(recall)
    assert 0 < recall < 1


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0]),
        (2, [1, 2]),
        (1, [1, -2]),
        (1, [1, -2]),
        (3, [4, 4]),
        (4, [1, 2, 3]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [1, 0])]
    conflicting_cols = {
        name: lit("x") for name in ("dimensions", "shard", "block", "rank", "distance")
    }
    vectors = create_small_df(spark, rows, VECTOR_SCHEMA).withColumns(conflicting_cols)
    result_df = find_nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id NOT IN (2, 3)")
    )
    assert to_sorted_tuples(result_df) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 5.0),
        (1, 1, 0, 2.0),
        (1, 2, 2, 4.0),
        (1, 3, 3, 45**0.5),
    ]


def test_empty_index_returns_no_neighbours(spark):
    index = build_index(create_small_df(spark, [], VECTOR_SCHEMA))
    assert find_nearest_neighbours(
        index, create_small_df(spark, [(0, [1.0])], VECTOR_SCHEMA)
    ).isEmpty()

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstat.frames import create_local_df
from reelstat.llm import queries
from reelstat.llm.centroids import CentroidGraph, fit_balanced_centroids
from reelstat.llm.neighbours import (
    VectorIndex,
    _prune_duplicate_vectors,
    build_index,
    find_nearest_neighbours,
)
from tests.compare import assert_same_rows, records
from tests.llm.samples import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def validate_and_compute_recall(rows, vectors, query_ids):
    """Validate the ranks and distances of each query's neighbours and return recall@10."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        ground_truth = [
            n for n in np.argsort(distances, kind="stable") if n != query_id
        ][:10]
        neighbours = sorted(
            (r for r in rows if r.query_id == query_id),
            key=lambda r: (r.score, r.vec_id),
        )
        assert [row.rank for row in neighbours] == list(range(1, 11))
        assert [r.score for r in neighbours] == pytest.approx(
            [distances[r.vec_id] for r in neighbours], 1e-13
        )
        hits += len({row.vec_id for row in neighbours} & set(ground_truth))
    assert len(rows) == 10 * len(query_ids)
    return hits / len(rows)


def test_graph_search_finds_nearest_centroid_across_distant_clusters():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(4000, 8)) + 50 * rng.normal(size=(10, 8)).repeat(
        400, axis=0
    )
    graph = CentroidGraph(fit_balanced_centroids(points, 300))
    nearest = np.linalg.norm(points[::8, None] - graph.centroids, axis=2).argmin(axis=1)
    assert (graph.search(points[::8], beam=8)[0][:, 0] == nearest).mean() > 0.95
    probed_lists = graph.lists_to_read(points[:3], math.inf, at_least=1)
    assert [sorted(list_ids) for list_ids in probed_lists] == [list(range(300))] * 3


def test_recall_on_clustered_vectors_generalizes_beyond_calibration_queries(spark):
    rng = np.random.default_rng(1)
    centres = 3 * rng.normal(size=(30, 16))[rng.integers(30, size=3000)]
    vectors = rng.normal(centres).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors_df = create_local_df(
        spark, enumerate(vectors.tolist()), VECTOR_SCHEMA
    ).coalesce(3)
    index = build_index(vectors_df, sample_rows=1000)
    replica_stats_df = index.postings.agg(
        F.count("*"), F.min(F.size("lists")), F.max(F.size("lists"))
    )
    assert replica_stats_df.first() == (3000, 1, 4)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    rows = find_nearest_neighbours(
        index, queries_df, calibration_queries=60, block_rows=64
    ).collect()
    assert validate_and_compute_recall(rows, vectors, range(0, 3000, 10)) >= 0.9


def test_handles_invalid_vectors_ties_and_duplicates(spark):
    rows = [
        (0, [1, 0]),
        (1, [1, 2]),
        (2, [1, -2]),
        (2, [1, -2]),
        (2, [9, 9]),
        (3, [1, 0]),
    ]
    rows += [(4, None), (5, []), (6, [0, 0]), (7, [1, None]), (8, [1, math.nan])]
    rows += [(9, [math.inf, 1]), (10, [1, 0, 0]), (None, [1, 1])]
    vectors_df = with_conflicting_columns(
        create_local_df(spark, rows, VECTOR_SCHEMA).coalesce(2), "lists", "score"
    )
    result_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id > 3")
    )
    assert_same_rows(result_df, [(0, 1, 3, 0.0), (0, 2, 1, 2.0), (0, 3, 2, 2.0)])


def test_search_prunes_duplicate_vectors_to_lowest_ids(spark):
    rows = [(n, [1, 0]) for n in (*range(1500), *[1] * 1500)]
    rows += [(2000 + n, [1, n]) for n in range(1, 30)]
    vectors_df = create_local_df(spark, rows, VECTOR_SCHEMA).coalesce(3)
    index = build_index(vectors_df)
    assert _prune_duplicate_vectors(index.postings, k=2).count() == 3 + 29
    result_df = find_nearest_neighbours(
        index, vectors_df.filter("vec_id IN (0, 700, 2001)"), k=2
    )
    nearest = {0: (1, 2), 700: (0, 1), 2001: (0, 1)}
    expected = [(q, i + 1, n) for q, ids in nearest.items() for i, n in enumerate(ids)]
    assert_same_rows(result_df.drop("score"), expected)


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = create_local_df(spark, [], VECTOR_SCHEMA)
    single_row_df = create_local_df(spark, [(1, [1.0])], VECTOR_SCHEMA)
    expected_dtypes = [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
    ):
        result_df = find_nearest_neighbours(build_index(vectors_df), queries_df)
        assert (result_df.dtypes, result_df.collect()) == (expected_dtypes, [])


@pytest.mark.parametrize("count", [0, 200])
def test_index_save_and_load_preserves_centroids_and_postings(spark, tmp_path, count):
    vectors = np.random.default_rng(2).normal(size=(count, 4)).tolist()
    index = build_index(
        create_local_df(spark, enumerate(vectors), VECTOR_SCHEMA).coalesce(2)
    )
    index.save(index_dir := str(tmp_path / "index[1]"))
    loaded = VectorIndex.load(spark, index_dir)
    assert sorted(loaded.postings.collect()) == sorted(index.postings.collect())
    if count:
        assert np.array_equal(loaded.graph.centroids, index.graph.centroids)
    else:
        assert loaded.graph is None


def test_recall_on_embeddings_table(spark, small_data):
    embedding_rows = records(
        small_data, "SELECT embedding FROM embeddings ORDER BY vec_id"
    )
    vectors = np.array([row["embedding"] for row in embedding_rows])
    rows = queries.embedding_neighbours(spark, small_data).collect()
    assert (
        validate_and_compute_recall(rows, vectors, range(0, len(vectors), 100)) >= 0.9
    )

"""Approximate nearest neighbour search over balanced posting lists (after Chen et al., 2021).

Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are
replicated to several lists. A query probes the lists whose centroids are within a distance ratio
of its nearest one. The ratio is calibrated on a sample of the queries, as the smallest that reaches
the target recall against brute force. Large and hot lists are split into blocks to bound task size.

Inputs need ``vec_id`` and ``embedding``; other columns are ignored. A row is skipped if its id or
vector is null, or if the vector is all zeros, contains a null or non-finite value, or does not have
the most common dimension. Rows with the same id are deduplicated, keeping the smallest distance.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.frames import create_local_df
from reelstat.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    distance_ratios,
)
from reelstat.operators.joins import find_hot_key_hashes
from reelstat.operators.sampling import bounded_sample
from reelstat.scratch import staged
from reelstat.sources.paths import escape_glob
from reelstat.workers import distribute_library

SAMPLE_ROWS = 65_536
SAMPLE_ROWS_PER_LIST = 4
CALIBRATION_QUERIES = 200
MIN_PROBED_LISTS = 4
BLOCK_ROWS = 2048

_PAIR_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """A centroid graph (``None`` if empty) and a materialized table of each vector's ``lists``."""

    graph: CentroidGraph | None
    postings: DataFrame

    def save(self, path: str) -> None:
        """Write the index to ``path``. An existing index is not overwritten.

        The centroids are written last, so a partially written index cannot be loaded.
        """
        self.postings.write.parquet(f"{path}/postings")
        rows = enumerate(self.graph.centroids.tolist() if self.graph else [])
        centroids_df = create_local_df(
            self.postings.sparkSession, rows, "list int, centroid array<double>"
        )
        centroids_df.coalesce(1).write.parquet(f"{path}/centroids")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Load a saved index. Postings are read in place, and the centroid graph is rebuilt."""
        table = spark.read.parquet(f"{escape_glob(path)}/centroids").toArrow()
        graph = (
            CentroidGraph(_to_matrix(table.sort_by("list")["centroid"]))
            if len(table)
            else None
        )
        return cls(graph, spark.read.parquet(f"{escape_glob(path)}/postings"))


def build_index(
    vectors: DataFrame,
    replicas: int = 4,
    boundary_ratio: float = 1.1,
    sample_rows: int = SAMPLE_ROWS,
) -> VectorIndex:
    """Index all n vectors into about sqrt(n) posting lists.

    Only centroid fitting uses a sample, of at most ``sample_rows`` vectors selected by hash. Each
    vector is assigned to up to ``replicas`` lists, within ``boundary_ratio`` times the distance to
    its nearest centroid.
    """
    valid_df = _filter_valid_vectors(vectors)
    dim_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
    most_common_dim = dim_counts.orderBy(F.desc("count"), "length").first()
    if most_common_dim is None:
        return VectorIndex(
            None, valid_df.withColumn("lists", F.array().cast("array<int>"))
        )
    valid_df = valid_df.filter(F.size("embedding") == most_common_dim["length"])
    sample = _to_matrix(_sample_vectors(valid_df, sample_rows)["embedding"])
    num_lists = min(
        math.isqrt(most_common_dim["count"]), len(sample) // SAMPLE_ROWS_PER_LIST
    )
    graph = CentroidGraph(fit_balanced_centroids(sample, num_lists))
    postings = _assign_lists(
        valid_df, graph, lambda g, rows: g.home_lists(rows, replicas, boundary_ratio)
    )
    return VectorIndex(graph, staged(postings))


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = 0.97,
    calibration_queries: int = CALIBRATION_QUERIES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find each query's approximate ``k`` nearest neighbours, excluding its own id.

    Returns ``query_id``, ``rank`` (1-based, ties broken by smaller id), ``vec_id`` and ``score``,
    the exact Euclidean distance. A query probes enough lists to get ``k`` results, or all vectors
    if there are fewer. The result is empty if there are no vectors or no queries.
    """
    if index.graph is None:
        return _rank_top_k(create_local_df(queries.sparkSession, [], _PAIR_SCHEMA), k)
    index = replace(index, postings=_prune_duplicate_vectors(index.postings, k))
    queries = _filter_valid_vectors(queries).filter(
        F.size("embedding") == index.graph.centroids.shape[1]
    )
    probe_ratio = _calibrate_probe_ratio(
        index, _sample_vectors(queries, calibration_queries), k, target_recall
    )
    list_sizes = _compute_list_sizes(index.postings, index.graph)
    probes = staged(
        _assign_lists(
            queries,
            index.graph,
            partial(_select_probe_lists, probe_ratio, list_sizes > k),
        )
    )
    block_counts = np.ceil(
        np.c_[_compute_list_sizes(probes, index.graph), list_sizes] / block_rows
    ).astype(int)
    tiling = create_local_df(
        queries.sparkSession,
        [
            (list_id, *counts)
            for list_id, counts in enumerate(block_counts.tolist())
            if all(counts)
        ],
        "list int, query_blocks int, vector_blocks int",
    )
    tiles = _group_by_tile(probes, tiling, "query", "vector").cogroup(
        _group_by_tile(index.postings, tiling, "vector", "query")
    )
    candidates = tiles.applyInArrow(
        lambda a, b: _find_nearest_in_block(a, b, k).drop(["lists"]), _PAIR_SCHEMA
    )
    return _rank_top_k(
        candidates.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")), k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    df = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    return df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _prune_duplicate_vectors(postings: DataFrame, k: int) -> DataFrame:
    """Prune heavily duplicated vectors up front, so their ties are not resolved for every query.

    Ties are broken by smaller id and a query excludes one id, so only the first ``k + 1``
    duplicates can appear in a result.
    """
    vector_hash = F.xxhash64("embedding")
    if not (hot_hashes := find_hot_key_hashes(postings, vector_hash)):
        return postings
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    duplicates = (
        postings.filter(vector_hash.isin(hot_hashes))
        .distinct()
        .withColumn("place", row_number)
    )
    retained_df = staged(duplicates.filter(F.col("place") <= k + 1).drop("place"))
    return postings.filter(~vector_hash.isin(hot_hashes)).unionByName(retained_df)


def _sample_vectors(vectors: DataFrame, max_rows: int) -> pa.Table:
    """Sample at most ``max_rows`` vectors, one per id, independently of partitioning."""
    ids = bounded_sample(vectors.select("vec_id").distinct(), "vec_id", max_rows)
    sampled = vectors.join(F.broadcast(ids), "vec_id", "left_semi").groupBy("vec_id")
    return (
        sampled.agg(F.min("embedding").alias("embedding")).toArrow().sort_by("vec_id")
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(embeddings).to_numpy()
    return values.astype(float).reshape(len(embeddings), -1)


def _assign_lists(
    vectors: DataFrame, graph: CentroidGraph, select_lists: Callable
) -> DataFrame:
    distribute_library(vectors.sparkSession)
    broadcast_graph = vectors.sparkSession.sparkContext.broadcast(graph)

    @F.arrow_udf("array<int>")
    def lists_udf(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            select_lists(broadcast_graph.value, _to_matrix(embeddings))
        ).cast(pa.list_(pa.int32()))

    return vectors.withColumn("lists", lists_udf("embedding"))


def _select_probe_lists(
    probe_ratio: float,
    is_long_enough: np.ndarray,
    graph: CentroidGraph,
    queries: np.ndarray,
) -> list[np.ndarray]:
    """Select the lists within ``probe_ratio``, adding more until one can fill a query's top k."""
    probe_lists = graph.lists_to_read(queries, probe_ratio, MIN_PROBED_LISTS)
    min_lists = MIN_PROBED_LISTS
    while min_lists < len(graph.centroids):
        min_lists *= 2
        underfilled = [
            i for i, lists in enumerate(probe_lists) if not is_long_enough[lists].any()
        ]
        for i, expanded in zip(
            underfilled,
            graph.lists_to_read(queries[underfilled], probe_ratio, min_lists),
        ):
            probe_lists[i] = expanded
    return probe_lists


def _compute_list_sizes(vectors: DataFrame, graph: CentroidGraph) -> np.ndarray:
    counts = (
        vectors.select(F.explode("lists").alias("list"))
        .groupBy("list")
        .count()
        .toArrow()
    )
    return np.bincount(counts["list"], counts["count"], len(graph.centroids))


def _calibrate_probe_ratio(
    index: VectorIndex, sample: pa.Table, k: int, target_recall: float
) -> float:
    """Return the distance ratio at which the sampled queries reach ``target_recall``."""
    broadcast_sample = index.postings.sparkSession.sparkContext.broadcast(sample)

    def brute_force_search(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest_in_block(
                broadcast_sample.value, pa.table(batch), k
            ).to_batches()

    pairs = index.postings.mapInArrow(
        brute_force_search, f"{_PAIR_SCHEMA}, lists array<int>"
    )
    ground_truth = _rank_top_k(pairs, k).select("query_id", "lists").collect()
    ratios_by_query = {}
    for query in sample.to_pylist():
        distances = np.linalg.norm(index.graph.centroids - query["embedding"], axis=1)
        ratios_by_query[query["vec_id"]] = ratios = distance_ratios(distances)
        ratios[np.argsort(distances)[:MIN_PROBED_LISTS]] = 1
    ratios = [
        ratios_by_query[query_id][lists].min() for query_id, lists in ground_truth
    ]
    return float(np.quantile(ratios or [1], target_recall, method="higher")) * (
        1 + 1e-9
    )


def _group_by_tile(
    vectors: DataFrame, tiling: DataFrame, side: str, other_side: str
) -> GroupedData:
    """Group one side by list and block pair, replicating rows to every block of the other side."""
    block_id = F.pmod(F.hash("vec_id", "embedding"), F.col(f"{side}_blocks"))
    return (
        vectors.withColumn("list", F.explode("lists"))
        .join(F.broadcast(tiling), "list")
        .withColumn(f"{side}_block", block_id)
        .withColumn(
            f"{other_side}_block",
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)),
        )
        .select("list", "query_block", "vector_block", "vec_id", "embedding", "lists")
        .groupBy("list", "query_block", "vector_block")
    )


def _find_nearest_in_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the exact ``k`` nearest candidates of each query, with the candidates' ``lists``."""
    query_ids = queries["vec_id"].to_numpy()
    ids = candidates["vec_id"].to_numpy()
    result_query_ids, result_rows, scores = [], [], []
    if len(query_ids) and len(ids):
        query_matrix = _to_matrix(queries["embedding"])
        candidate_matrix = _to_matrix(candidates["embedding"])
        # Shortlist with a matrix product, leaving slack for rounding error and duplicate ids.
        squared_norms = (candidate_matrix**2).sum(axis=1)
        approx_scores = squared_norms - 2 * query_matrix @ candidate_matrix.T
        cutoff = min(k + len(ids) - len(np.unique(ids)), len(ids) - 1)
        tolerance = 1e-9 * (squared_norms.max() + (query_matrix**2).sum(axis=1))
        shortlists = (
            approx_scores
            <= (np.partition(approx_scores, cutoff, axis=1)[:, cutoff] + tolerance)[
                :, None
            ]
        )
        for query_id, query_vector, shortlist in zip(
            query_ids, query_matrix, shortlists
        ):
            rows = np.flatnonzero(shortlist & (ids != query_id))
            distances = np.sqrt(
                ((candidate_matrix[rows] - query_vector) ** 2).cumsum(axis=1)[:, -1]
            )
            nearest = np.lexsort((ids[rows], distances))[: max(cutoff, k)]
            result_query_ids += [query_id] * len(nearest)
            result_rows += rows[nearest].tolist()
            scores += distances[nearest].tolist()
    neighbours = candidates.select(["vec_id", "lists"]).take(
        pa.array(result_rows, pa.int64())
    )
    return pa.table(
        {
            "query_id": pa.array(result_query_ids, pa.int64()),
            "vec_id": neighbours["vec_id"],
            "score": pa.array(scores, pa.float64()),
            "lists": neighbours["lists"],
        }
    )


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = pairs.select(
        "query_id", rank.alias("rank"), *pairs.drop("query_id").columns
    )
    return ranked.filter(F.col("rank") <= k)

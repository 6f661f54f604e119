"""SimHash near-duplicate detection, using Golay-code fuzzy hashing to generate candidates.

Identical fingerprints are deduplicated first, so exact copies add no comparisons. Distinct
fingerprints are bucketed by blocking key, and Hamming distances are checked within each bucket.
Each task emits a spanning forest of the matches it finds instead of every matching pair.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.components import connected_components, union_sets
from reelstat.llm.documents import document_key, to_keyed_rows, extract_lowercase_words
from reelstat.llm.golay import MAX_DISTANCE, compute_blocking_keys
from reelstat.operators.joins import join_lookup, join_salted
from reelstat.scratch import staged
from reelstat.workers import get_run_offsets, distribute_library, rebatch_by_key

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 4
# Skewed buckets are split into blocks of about this many fingerprints and spread across tasks.
BLOCK_SIZE = 2048
SAMPLES_PER_BLOCK = 16
BATCH_ROWS = 200_000


def compute_simhash_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the 64-bit SimHash ``fingerprint`` of each document.

    A bit is set if it is set in the XXH64 hash of more than half of the word shingles, counting
    duplicates. A text with fewer than ``shingle_words`` words is a single shingle, and a null or
    blank text has fingerprint 0.
    """
    words, start = F.col("words"), F.col("start")
    last_start = F.greatest(F.size(words) - shingle_words, F.lit(0))
    starts = F.when(F.size(words) > 0, F.sequence(F.lit(0), last_start))
    shingle = F.concat_ws(" ", *(F.get(words, start + i) for i in range(shingle_words)))
    shingle_hashes = (
        docs.select(
            document_key().alias("key"),
            extract_lowercase_words("text", WORD_PATTERN).alias("words"),
        )
        .select("key.*", "words", F.explode_outer(starts).alias("start"))
        .withColumn("hash", F.when(start.isNotNull(), F.xxhash64(shingle)).otherwise(0))
    )

    # Each sum packs the counters for two bit positions, one in each 32-bit half of a long.
    votes = [
        F.expr(f"sum((hash >> {bit}) & {1 << 32 | 1}) AS votes_{bit}")
        for bit in range(32)
    ]
    majority_bits = [
        f"if(((votes_{bit % 32} >> {bit // 32 * 32}) & {2**32 - 1}) * 2 > shingles, 1L << {bit}, 0)"
        for bit in range(64)
    ]
    return (
        shingle_hashes.groupBy("doc_id", "text_hash")
        .agg(F.count("*").alias("shingles"), *votes)
        .select(
            "doc_id",
            "text_hash",
            F.expr(" | ".join(majority_bits)).alias("fingerprint"),
        )
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Run ``compute_simhash_fingerprints`` and cluster the result with ``group_fingerprints``.

    Rows with the same id and text count as one document and produce one row. Rows that share only
    an id, or have a null id, are separate documents. Other columns are ignored.
    """
    return group_fingerprints(
        compute_simhash_fingerprints(docs, shingle_words), max_distance, block_size
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all columns unchanged."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    keys_to_keep = groups.filter("is_first").select(
        F.struct("doc_id", "text_hash").alias("key")
    )
    return (
        to_keyed_rows(docs)
        .dropDuplicates(["key"])
        .join(keys_to_keep, "key", "left_semi")
        .select("row.*")
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group fingerprints into connected components, linking those within ``max_distance`` bits.

    Adds ``component_id``, the smallest id in the document's group, and ``is_first``, which flags
    the one document per group with that id. Null ids sort last, and ``text_hash`` breaks ties.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The fuzzy keys find distances of 0 to {MAX_DISTANCE} bits.")
    fingerprints = staged(fingerprints)
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash")
    distinct_df = staged(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges = _links(distinct_df.select("fingerprint"), max_distance, block_size)
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_root = distinct_df.join(roots, "fingerprint", "left")
    with_root = with_root.withColumn("root", F.coalesce("root", "fingerprint"))
    first_by_root = with_root.groupBy("root").agg(F.min("first").alias("first"))
    first_by_fingerprint = join_salted(
        with_root.drop("first"), first_by_root, ["root"]
    ).drop("root")
    return join_salted(fingerprints, first_by_fingerprint, ["fingerprint"]).select(
        *fingerprints.columns,
        F.col("first.doc_id").alias("component_id"),
        (F.col("first") == sort_key).alias("is_first"),
    )


def _links(distinct_df: DataFrame, max_distance: int, block_size: int) -> DataFrame:
    """Return edges with the same connected components as the full set of near-duplicate pairs.

    A bucket with several blocks is split into one tile per pair of blocks. The block count is
    estimated from a sample, which affects only how the work is partitioned, never the result.
    """
    distribute_library(distinct_df.sparkSession)
    sample_every = max(block_size // SAMPLES_PER_BLOCK, 1)
    skewed_keys = (
        _explode_blocking_keys(
            distinct_df.filter(F.pmod(F.xxhash64("fingerprint"), sample_every) == 0)
        )
        .groupBy("key")
        .agg(F.ceil(F.count("*") * sample_every / block_size).alias("blocks"))
        .filter(F.col("blocks") > 1)
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    block_id = F.pmod(F.hash("fingerprint"), num_blocks)
    tile = F.xxhash64("key", F.least(block_id, "other"), F.greatest(block_id, "other"))
    return (
        join_lookup(
            _explode_blocking_keys(distinct_df), staged(skewed_keys), ["key"], "left"
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .select(
            F.when(num_blocks > 1, tile).otherwise(F.col("key")).alias("tile"),
            "fingerprint",
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_find_spanning_links, max_distance), "node long, parent long"
        )
    )


def _explode_blocking_keys(distinct_df: DataFrame) -> DataFrame:
    def explode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, fingerprints = compute_blocking_keys(batch["fingerprint"].to_numpy())
            yield pa.record_batch({"key": keys, "fingerprint": fingerprints})

    return distinct_df.mapInArrow(explode_batches, "key long, fingerprint long")


def _find_spanning_links(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Self-join each tile by comparing rows at increasing lags, and yield a spanning forest."""
    for tiles in rebatch_by_key(batches, "tile", BATCH_ROWS):
        fingerprints = tiles["fingerprint"].to_numpy()
        offsets = get_run_offsets(tiles["tile"].to_numpy())
        tile_end = np.repeat(offsets[1:], np.diff(offsets))
        nodes, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        rows = np.arange(len(node_ids))
        lag = 1
        while len(rows := rows[rows + lag < tile_end[rows]]):
            diff_bits = (fingerprints[rows] ^ fingerprints[rows + lag]).view(np.uint64)
            matched_rows = rows[np.bitwise_count(diff_bits) <= max_distance]
            union_sets(roots, node_ids[matched_rows], node_ids[matched_rows + lag])
            lag += 1
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
        )

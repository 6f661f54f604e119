"""Deterministic fixed-size sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.operators.ranking import filter_top_n_candidates, top_n_per_group


def sample_per_group(df: DataFrame, group_col: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` of each group's distinct rows, and add ``draw_no`` and ``group_rows``.

    Rows with the highest hash of their values are selected, so partitioning has no effect. Each
    task keeps only its top hashes per group, so a large group costs no more to shuffle than a
    small one. ``df`` is read three times, so it should be materialized.
    """
    # xxhash64 skips nulls, so include a null flag for each column.
    row_hash = F.xxhash64(F.lit(seed), *df.columns, *map(F.isnull, df.columns))
    candidates = filter_top_n_candidates(df, [group_col], row_hash, size)
    sampled = top_n_per_group(
        candidates, [group_col], [row_hash.desc()], size, "draw_no"
    )
    group_sizes = df.groupBy(F.col(group_col).alias("_group")).agg(
        F.count("*").alias("group_rows")
    )
    return sampled.join(group_sizes, F.col(group_col).eqNullSafe(F.col("_group"))).drop(
        "_group"
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of ``key``, independently of partitioning.

    A pre-filter keeps about twice that many rows. Without it, every partition would send its own
    top ``max_rows`` to the single task that applies the final limit.
    """
    hash_bucket = F.pmod(F.xxhash64(key), max(df.count(), 1))
    return (
        df.filter(hash_bucket < 2 * max_rows + 100)
        .orderBy(hash_bucket, key)
        .limit(max_rows)
    )

"""Ranking and row numbering that avoid processing an entire group in a single task."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.operators.joins import join_lookup, estimate_row_bytes
from reelstat.scratch import checkpoint_eagerly, staged

# Rows scoring below a threshold cannot be in the top N. Pruning them never changes the result.
THRESHOLD_SAMPLE_FRACTION = 0.01
MAX_THRESHOLDS = 20_000
MAX_THRESHOLD_BYTES = 512


def ranking_order(score_col: str, *tie_breakers: str) -> list[Column]:
    """Return sort keys for ranking: score descending, tie-breakers ascending, all nulls last."""
    return [F.desc_nulls_last(score_col), *map(F.asc_nulls_last, tie_breakers)]


def top_n_rows(
    df: DataFrame, order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order``, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(n).select(row_number.alias(rank_col), "*")


def top_n_distinct_rows(
    df: DataFrame, score_col: str, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` distinct rows by ``score_col``, excluding null scores.

    A sample gives a threshold that at least ``n`` distinct rows meet, so only those candidates are
    shuffled for deduplication. If the sample has too few distinct scores, all scored rows are.
    """
    sampled = (
        df.select(score_col)
        .sample(fraction=THRESHOLD_SAMPLE_FRACTION, seed=0)
        .distinct()
    )
    top_scores = sampled.orderBy(F.desc_nulls_last(score_col)).limit(n)
    threshold = top_scores.agg(
        F.when(F.count(score_col) == n, F.min(score_col))
    ).scalar()
    candidates = df.filter(
        F.when(threshold.isNull(), F.isnotnull(score_col)).otherwise(
            F.col(score_col) >= threshold
        )
    )
    order = ranking_order(
        score_col, *(column for column in df.columns if column != score_col)
    )
    return top_n_rows(candidates.distinct(), order, n, rank_col)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark's window group limit keeps ``n`` rows per group in each partition before the shuffle. It
    only applies up to a threshold, so for larger ``n`` all rows are numbered and then filtered.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n >= threshold:
        return add_group_row_numbers(df, group_cols, order, rank_col).filter(
            F.col(rank_col) <= n
        )
    numbered = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return numbered.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("bigint")
    )


def filter_top_n_candidates(
    df: DataFrame, group_cols: Sequence[str], score: Column, n: int
) -> DataFrame:
    """Keep only the rows that could be in their group's top ``n`` by ``score``.

    This lets ``top_n_per_group`` skip sorting most of a large table without changing its result:
    the n-th highest score in a sample is a lower bound for the true top ``n``. The thresholds are
    capped in number and size so that they can be broadcast. A group with no threshold, for that or
    any other reason, keeps all its rows.
    """
    sample = df.sample(fraction=THRESHOLD_SAMPLE_FRACTION, seed=0).select(
        *group_cols, score.alias("_bar")
    )
    top_scores = top_n_per_group(
        sample, group_cols, [F.desc_nulls_last("_bar")], n, "_place"
    )
    thresholds = top_scores.filter(F.col("_place") == n).drop("_place")
    thresholds = thresholds.filter(
        estimate_row_bytes(thresholds) <= MAX_THRESHOLD_BYTES
    ).limit(MAX_THRESHOLDS)
    joined = join_lookup(
        df,
        thresholds,
        group_cols,
        "left",
        lookup_bytes=MAX_THRESHOLDS * MAX_THRESHOLD_BYTES,
    )
    return joined.filter(F.isnull("_bar") | (score >= F.col("_bar"))).drop("_bar")


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group by ``order``."""
    return top_n_per_group(df, group_cols, order, 1, "_place").drop("_place")


def add_group_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], rank_col: str
) -> DataFrame:
    """Number all rows from 1 within each group.

    A window would sort each group in one task. Instead, a large group is spread over many range
    partitions (slices), and each row's position is offset by the group's rows in earlier slices.
    """
    sorted_df = staged(_with_serial(_sort_by_range(df, [*group_cols, *order])))
    offsets = checkpoint_eagerly(
        compute_slice_offsets(sorted_df, group_cols, "_slice", "_serial")
    )
    with_offsets = join_lookup(sorted_df, offsets, [*group_cols, "_slice"])
    return with_offsets.select(
        *df.columns, (F.col("_serial") + F.col("_offset")).alias(rank_col)
    )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    amount: str,
    name: str,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` per group, sliced as in ``add_group_row_numbers``."""
    sorted_df = staged(_with_serial(_sort_by_range(df, [*group_cols, *order])))
    slice_totals = sorted_df.groupBy(*group_cols, "_slice").agg(
        F.sum(amount).alias("_sum")
    )
    preceding_sum = F.sum("_sum").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    ) - F.col("_sum")
    offsets = checkpoint_eagerly(
        slice_totals.select(*group_cols, "_slice", preceding_sum.alias("_offset"))
    )
    local_sum = F.sum(amount).over(
        Window.partitionBy(*group_cols, "_slice").orderBy("_serial")
    )
    # Repartition by ID, since the window's hash partitioning would put several slices in one task.
    summed = sorted_df.repartitionById(
        _get_shuffle_partitions(df), "_slice"
    ).withColumn("_sum", local_sum)
    with_offsets = join_lookup(summed, offsets, [*group_cols, "_slice"])
    return with_offsets.select(
        *df.columns, (F.col("_sum") + F.col("_offset")).alias(name)
    )


def add_global_row_numbers(
    df: DataFrame, order: Sequence[Column], rank_col: str
) -> DataFrame:
    """Sort the whole table and number it from 1. The result stays sorted across its partitions."""
    return zip_with_row_numbers(_sort_by_range(df, order), rank_col)


def zip_with_row_numbers(df: DataFrame, name: str) -> DataFrame:
    """Number the rows from 1 in their current order, collecting only one count per partition.

    The rows are checkpointed so that their numbers are stable across task retries.
    """
    checkpointed = checkpoint_eagerly(_with_serial(df))
    slice_stats = sorted(
        checkpointed.groupBy("_slice").agg(F.count("*"), F.min("_serial")).collect()
    )
    offsets = np.zeros(slice_stats[-1][0] + 1 if slice_stats else 1, np.int64)
    preceding_rows = 0
    for slice_id, row_count, min_serial in slice_stats:
        offsets[slice_id] = preceding_rows - min_serial + 1
        preceding_rows += row_count
    offset = F.lit(offsets)[F.col("_slice")]
    return checkpointed.select(*df.columns, (F.col("_serial") + offset).alias(name))


def sort_into_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort and materialize ``df``, adding a partition ID ``_slice`` and increasing ``_serial``."""
    return staged(_with_serial(_sort_by_range(df, order)))


def repartition_by_slice(sorted_df: DataFrame) -> DataFrame:
    """Repartition ``sort_into_slices`` output so per-slice windows and groups need no shuffle."""
    return sorted_df.repartitionById(_get_shuffle_partitions(sorted_df), "_slice")


def _sort_by_range(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort globally, with the input partition ID as the last key so duplicates can span slices.

    Range boundaries are resampled on every run, so materialize the result before counting it.
    """
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(_get_shuffle_partitions(df), *order, "_origin")
        .sortWithinPartitions(*order)
        .drop("_origin")
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    # Passed explicitly because AQE coalesces by compressed size, which is tiny for duplicate rows.
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_serial(df: DataFrame) -> DataFrame:
    """Add the partition ID as ``_slice`` and an ID that increments within it as ``_serial``."""
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return df.withColumns(id_columns)


def compute_slice_offsets(
    df: DataFrame, group_cols: Sequence[str], slice_col: str, serial_col: str
) -> DataFrame:
    """Compute the ``_offset`` per group and slice that maps ``serial_col`` to a group row number.

    ``serial_col`` must be consecutive within each slice of a group, but may start at any value.
    """
    slice_stats = df.groupBy(*group_cols, slice_col).agg(
        F.count("*").alias("_rows"), F.min(serial_col).alias("_first")
    )
    cumulative_rows = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy(slice_col)
    )
    offset = cumulative_rows - F.col("_rows") - F.col("_first") + 1
    return slice_stats.select(*group_cols, slice_col, offset.alias("_offset"))

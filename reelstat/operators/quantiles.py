"""Exact and approximate quantiles with bounded memory per task.

All operators ignore nulls and NaN and return a ``quantiles`` array column. Grouped operators also
return the grouping columns and the count ``n``, for every group with at least one value.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.operators.joins import join_lookup, estimate_row_bytes
from reelstat.scratch import checkpoint_eagerly

# The initial histogram does not need the value range: its log-scale bins are 0.4 percent wide, and
# fewer than 400,000 of them cover all doubles.
BINS_PER_LOG_UNIT = 256
SPLITS_PER_BIN = 4096
MAX_SORT_ROWS = 1_000_000
BLOCK_BITS = 16

# One task merges all partial sketches of a group, so their number must not grow with the table.
MAX_PARTIAL_SKETCHES = 8192


def approximate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Estimate quantiles in a single pass, to within ``rank_error * n`` of the target ranks."""
    sketch = F.percentile_approx("_value", list(probabilities), round(1 / rank_error))
    return (
        _select_weighted_values(df, group_cols, column)
        .coalesce(MAX_PARTIAL_SKETCHES)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n"), sketch.alias("quantiles"))
    )


def integer_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    weight: str | None = None,
) -> DataFrame:
    """Return one row with the ``exact_quantiles`` of a 32-bit column, as a lazy single-pass plan.

    Rows are counted per value. The counts first locate each quantile in one of 65,536 value
    blocks, and individual values are resolved only within those blocks. Even a high-cardinality
    column therefore sends at most 65,536 values per quantile to one task.
    """
    value = F.col("_value")
    row_count = F.col("_rows")
    target_blocks = F.col("_blocks")
    by_value = df.dropna(subset=column).groupBy(F.col(column).alias("_value"))
    value_counts = by_value.agg(F.sum(weight or F.lit(1)).alias("_rows"))
    block = F.shiftright(value, BLOCK_BITS)
    block_quantiles = value_counts.agg(
        F.percentile(block, list(probabilities), row_count)
    ).scalar()
    binned_value = F.when(F.array_contains(target_blocks, block), value).otherwise(
        F.shiftleft(block, BLOCK_BITS)
    )
    in_block_quantiles = F.percentile(binned_value, list(probabilities), row_count)

    def build_quantile_expr(i: int, p: float) -> Column:
        # If the quantile falls between two blocks, interpolate between their nearest values.
        lower = F.max(F.when(block < target_blocks[i], value)).cast("double")
        upper = F.min(F.when(block > target_blocks[i], value))
        interpolated = lower + (upper - lower) * ((F.sum(row_count) - 1) * float(p) % 1)
        return F.when(
            F.bool_or(block == target_blocks[i]), in_block_quantiles[i]
        ).otherwise(interpolated)

    quantiles = F.array(
        *(build_quantile_expr(i, p) for i, p in enumerate(probabilities))
    )
    return value_counts.withColumn("_blocks", block_quantiles).agg(
        quantiles.alias("quantiles")
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    probabilities: Sequence[float],
    weight: str | None = None,
    sortable_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Compute exact quantiles, interpolated at rank ``1 + (n - 1) * p``, without a full sort.

    Spark's ``percentile`` collects every distinct value of a group in one task. Instead, a
    histogram locates the few bins containing the target ranks, and only those are split further,
    until they have at most ``sortable_rows`` rows and can be resolved by value. Only counts are
    shuffled. ``df`` is scanned two or three times, so pass a stored table. ``weight`` names an
    optional column of frequency weights.
    """
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    log_bin = F.signum(value) * F.floor(F.log1p(F.abs(value)) * BINS_PER_LOG_UNIT)
    values_df = _select_weighted_values(df, group_cols, column, weight).withColumn(
        "_band", log_bin
    )
    positions = [(F.col("n") - 1) * float(p) for p in probabilities]
    has_target_rank = F.exists(
        F.array(*positions),
        lambda pos: _contains_rank(F.floor(pos)) | _contains_rank(F.ceil(pos)),
    )
    equal_width_bin = F.floor(F.try_divide(value - low, high - low) * SPLITS_PER_BIN)

    bins = _build_histogram(values_df, group_cols)
    max_bin_rows = math.inf
    while max_bin_rows > sortable_rows:
        bins = checkpoint_eagerly(bins.filter(has_target_rank))
        max_unresolved_rows = F.zeroifnull(F.max(F.when(low < high, F.col("_rows"))))
        max_bin_rows, bins_bytes = bins.agg(
            max_unresolved_rows, F.sum(estimate_row_bytes(bins))
        ).collect()[0]
        if max_bin_rows:
            binned_df = join_lookup(
                values_df, bins, [*group_cols, "_band"], lookup_bytes=bins_bytes
            )
            split_key = equal_width_bin if max_bin_rows > sortable_rows else value
            bins = _split_bins(
                binned_df.filter(value.between(low, high)), group_cols, split_key
            )
    quantiles = F.array(*map(_interpolate, positions))
    return bins.groupBy(*group_cols, "n").agg(quantiles.alias("quantiles"))


def _select_weighted_values(
    df: DataFrame, group_cols: Sequence[str], column: str, weight: str | None = None
) -> DataFrame:
    row_weight = F.col(weight) if weight else F.lit(1)
    values_df = df.select(
        *group_cols,
        F.col(column).cast("double").alias("_value"),
        row_weight.alias("_weight"),
    )
    return values_df.dropna(subset="_value")


def _bin_aggregates() -> list[Column]:
    return [
        F.sum("_weight").alias("_rows"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]


def _build_histogram(values_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build a log-scale histogram per group, where ``_below`` counts the values in lower bins."""
    group_window = Window.partitionBy(*group_cols)
    rows_below = F.sum("_rows").over(group_window.orderBy("_low")) - F.col("_rows")
    bins = values_df.groupBy(*group_cols, "_band").agg(*_bin_aggregates())
    return bins.withColumns(
        {"_below": rows_below, "n": F.sum("_rows").over(group_window)}
    )


def _split_bins(
    binned_df: DataFrame, group_cols: Sequence[str], split_key: Column
) -> DataFrame:
    """Aggregate values joined to their bins into one sub-bin per bin and ``split_key``."""
    by_sub_bin = binned_df.groupBy(
        *group_cols, "_band", "n", "_below", split_key.alias("_part")
    )
    running_total = F.sum("_rows").over(
        Window.partitionBy(*group_cols, "_below").orderBy("_low")
    )
    return (
        by_sub_bin.agg(*_bin_aggregates())
        .withColumn("_below", F.col("_below") + running_total - F.col("_rows"))
        .drop("_part")
    )


def _contains_rank(rank: Column) -> Column:
    return (rank >= F.col("_below")) & (rank < F.col("_below") + F.col("_rows"))


def _interpolate(position: Column) -> Column:
    lower = F.max(F.when(_contains_rank(F.floor(position)), F.col("_low")))
    upper = F.max(F.when(_contains_rank(F.ceil(position)), F.col("_low")))
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * (position % 1)
    )

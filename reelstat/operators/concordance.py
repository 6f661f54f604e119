"""Count concordant and discordant row pairs for two columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.operators.joins import join_lookup, estimate_size_bytes
from reelstat.operators.ranking import (
    add_global_row_numbers,
    running_totals,
    sort_into_slices,
    repartition_by_slice,
)
from reelstat.scratch import staged


def count_concordance_pairs(
    df: DataFrame, group_col: str, coarse_col: str, fine_col: str
) -> DataFrame:
    """Count each group's complete rows (``n``) and its ``concordant`` and ``discordant`` pairs.

    All other pairs are tied in at least one column. Pairs are never materialized. Rows are sorted
    by ``fine_col`` and then by ``coarse_col``, the lower-cardinality column. A pair is discordant
    if ``coarse_col`` decreases, and concordant if it increases and ``fine_col`` is not tied.

    The values of ``coarse_col`` are dense-ranked. Two distinct ranks share a binary prefix and then
    differ at one bit, so a running total per bit and prefix counts each pair once. Each slice of
    the sorted rows does this in its own task, and pairs across slices need only per-slice counts of
    each rank, so the rows exploded by bit are never shuffled.
    """
    cell_counts = staged(
        df.dropna(subset=[group_col, coarse_col, fine_col])
        .groupBy(group_col, coarse_col, fine_col)
        .count()
    )
    sorted_df = sort_into_slices(cell_counts, [group_col, fine_col, coarse_col])
    slice_totals = staged(
        sorted_df.groupBy(group_col, "_slice", coarse_col).agg(
            F.sum("count").alias("count")
        )
    )
    ranks = add_global_row_numbers(
        slice_totals.select(coarse_col).distinct(), [F.asc(coarse_col)], "place"
    )
    num_bits = max((ranks.count() - 1).bit_length(), 1)
    ranks_bytes = estimate_size_bytes(ranks)

    within_slices = _count_pairs_within_slices(
        join_lookup(sorted_df, ranks, [coarse_col], lookup_bytes=ranks_bytes),
        group_col,
        num_bits,
    )
    across_slices = _count_pairs_across_slices(
        join_lookup(slice_totals, ranks, [coarse_col], lookup_bytes=ranks_bytes),
        group_col,
        num_bits,
    )
    ties = _count_cross_cell_ties(cell_counts, group_col, fine_col)
    partial_counts = within_slices.unionByName(across_slices).unionByName(
        ties, allowMissingColumns=True
    )
    return partial_counts.groupBy(group_col).agg(
        F.sum("n").alias("n"),
        (F.sum("rising") - F.sum("tied")).alias("concordant"),
        F.sum("falling").alias("discordant"),
    )


def _count_pairs_within_slices(
    sorted_df: DataFrame, group_col: str, num_bits: int
) -> DataFrame:
    """Count the pairs whose two rows are in the same slice."""
    prefix_keys = ["bit", "fork", group_col, "_slice"]
    running_window = (
        Window.partitionBy(*prefix_keys)
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bit_counts = _explode_by_bit(repartition_by_slice(sorted_df), num_bits)
    return _count_pairs_per_prefix(
        bit_counts.withColumn("low_so_far", F.sum("low").over(running_window)),
        prefix_keys,
    ).drop("_slice")


def _count_pairs_across_slices(
    slice_totals: DataFrame, group_col: str, num_bits: int
) -> DataFrame:
    """Count the pairs whose two rows are in different slices."""
    prefix_keys = [group_col, "bit", "fork"]
    sums = (F.sum(column).alias(column) for column in ("low", "high"))
    bit_counts = (
        _explode_by_bit(slice_totals, num_bits)
        .groupBy(*prefix_keys, "_slice")
        .agg(*sums)
    )
    step_counts = bit_counts.withColumnRenamed("_slice", "step")
    return _count_pairs_per_prefix(
        running_totals(step_counts, prefix_keys, [F.asc("step")], "low", "low_so_far"),
        prefix_keys,
    )


def _explode_by_bit(ranked_df: DataFrame, num_bits: int) -> DataFrame:
    """Emit each row once per ``bit``, with its count in ``low`` (bit unset) or ``high`` (bit set).

    ``fork`` holds the prefix formed by the higher bits.
    """
    return ranked_df.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(num_bits - 1)))
    ).selectExpr(
        "*",
        "shiftright(place - 1, bit + 1) AS fork",
        "if(getbit(place - 1, bit) = 0, count, 0) AS low",
        "if(getbit(place - 1, bit) = 1, count, 0) AS high",
    )


def _count_pairs_per_prefix(
    bit_counts: DataFrame, prefix_keys: Sequence[str]
) -> DataFrame:
    """Count each prefix's ``rising`` (low row first) and ``falling`` (high row first) pairs."""
    return bit_counts.groupBy(*prefix_keys).agg(
        F.expr("sum(high * (low_so_far - low)) AS rising"),
        F.expr("sum(low) * sum(high) - sum(high * low_so_far) AS falling"),
    )


def _count_cross_cell_ties(
    cell_counts: DataFrame, group_col: str, fine_col: str
) -> DataFrame:
    """Count the rows (``n``) and the ``tied`` pairs from different cells per ``fine_col`` value."""
    return cell_counts.groupBy(group_col, fine_col).agg(
        F.sum("count").alias("n"),
        F.expr("(sum(count) * sum(count) - sum(count * count)) div 2 AS tied"),
    )

"""Sparse dummy encoding of categorical string columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.operators.joins import join_lookup, estimate_row_bytes
from reelstat.operators.ranking import add_global_row_numbers
from reelstat.scratch import checkpoint_eagerly


def dummy_encode_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Dummy-encode categorical columns, dropping rows with a null in any of them.

    ``column_mapping`` maps each input column to its output column. The first level of each input,
    in code point order, is the baseline and has no indicator. The remaining levels are indexed from
    1, consecutively across columns. Each output column holds the index of the row's active
    indicator (null for the baseline), and ``width`` holds the total number of indicators.

    Levels are never collected to the driver, so cardinality is not limited. Scans ``df`` twice.
    """
    result_df = df.dropna(subset=list(column_mapping))
    distinct_levels = result_df.select(
        F.posexplode(F.array(*column_mapping)).alias("variable", "level")
    ).distinct()
    levels = add_global_row_numbers(
        checkpoint_eagerly(distinct_levels),
        [F.asc("variable"), F.asc("level")],
        "place",
    )
    stats_rows = (
        levels.groupBy("variable")
        .agg(F.count("*"), F.sum(estimate_row_bytes(levels)))
        .collect()
    )
    level_stats = {
        col_index: (num_levels, size_bytes)
        for col_index, num_levels, size_bytes in stats_rows
    }

    num_indicators = 0
    for col_index, (input_col, output_col) in enumerate(column_mapping.items()):
        num_levels, size_bytes = level_stats.get(col_index, (1, 0))
        # Subtract one baseline per column up to and including this one: baselines have a row
        # number but no indicator index.
        indicator_index = (F.col("place") - col_index - 1).cast("int")
        indicators = levels.filter(
            (F.col("variable") == col_index) & (indicator_index > num_indicators)
        )
        lookup = indicators.select(
            F.col("level").alias(input_col), indicator_index.alias(output_col)
        )
        result_df = join_lookup(
            result_df, lookup, [input_col], "left", lookup_bytes=size_bytes
        )
        num_indicators += num_levels - 1
    return result_df.withColumn("width", F.lit(num_indicators))

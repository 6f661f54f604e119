"""Pivot and unpivot between long tables and matrices with predefined rows and columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dense_pivot(
    df: DataFrame,
    row_labels: DataFrame,
    position: Column,
    column_names: Sequence[str],
    agg_expr: Column,
) -> DataFrame:
    """Pivot ``df`` to one row per row of ``row_labels`` and one column per ``column_names`` entry.

    ``position`` is the 1-based index of the output column for each input row, and ``agg_expr``
    computes the cell values. Cells and entire rows with no data are kept as nulls.
    """
    keys = row_labels.columns
    cells = df.groupBy(*keys, position.alias("_position")).agg(agg_expr.alias("_cell"))
    matrix = cells.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col("_position") == index, F.col("_cell"))).alias(name)
            for index, name in enumerate(column_names, start=1)
        )
    )
    return row_labels.join(matrix, keys, "left")


def present_values(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot ``columns`` into ``name_col`` and ``value_col``, dropping null values."""
    return df.unpivot(list(keys), list(columns), name_col, value_col).dropna(
        subset=value_col
    )

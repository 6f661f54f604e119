"""Outlier detection with Tukey's fences, set 1.5 IQR below Q1 and above Q3."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.operators.quantiles import integer_quantiles

QUARTILES = (0.25, 0.75)
IQR_MULTIPLIER = 1.5
FENCE_COLUMNS = ("q1", "q3", "lower_fence", "upper_fence")


def with_fences(quartiles_df: DataFrame) -> DataFrame:
    """Replace the ``quantiles`` pair with ``q1``, ``q3``, ``lower_fence`` and ``upper_fence``."""
    q1 = F.col("quantiles")[0]
    q3 = F.col("quantiles")[1]
    margin = (q3 - q1) * IQR_MULTIPLIER
    fences = dict(zip(FENCE_COLUMNS, (q1, q3, q1 - margin, q3 + margin)))
    return quartiles_df.withColumns(fences).drop("quantiles")


def compute_integer_fences(
    df: DataFrame, column: str, weight: str | None = None
) -> DataFrame:
    """Return one row with the exact quartiles and fences of an integer column.

    ``weight`` names an optional column of frequency weights.
    """
    return with_fences(integer_quantiles(df, column, QUARTILES, weight))


def build_fence_predicate(df: DataFrame, column: str) -> Column:
    """Run ``compute_integer_fences`` eagerly and return a predicate for values within the fences."""
    fences = compute_integer_fences(df, column).collect()[0]
    return F.col(column).between(F.lit(fences.lower_fence), F.lit(fences.upper_fence))


def with_integer_fences(
    df: DataFrame, column: str, weight: str | None = None
) -> DataFrame:
    """Add the table-wide result of ``compute_integer_fences`` to every row, in one lazy plan.

    The plan reads ``df`` twice, and Spark reuses its shuffles only if both subplans are identical.
    The partition id filter keeps every row but blocks predicate pushdown, which would otherwise
    make the two subplans differ.
    """
    shared_df = df.filter(F.spark_partition_id() >= 0)
    fences = (
        compute_integer_fences(shared_df, column, weight)
        .select(F.struct(*FENCE_COLUMNS))
        .scalar()
    )
    return shared_df.withColumn("_fences", fences).select(*df.columns, "_fences.*")


def is_within_fences(column: str) -> Column:
    """Check whether the value lies between the row's fences, inclusive."""
    return F.col(column).between(F.col("lower_fence"), F.col("upper_fence"))


def drop_outliers(df: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """Drop outliers in an integer column by applying the IQR rule once."""
    return (
        with_integer_fences(df, column, weight)
        .filter(is_within_fences(column))
        .select(*df.columns)
    )


def find_outliers(
    fenced_df: DataFrame, column: str, low_label: str, high_label: str
) -> DataFrame:
    """Return the rows outside their fences, with a ``side`` label and the ``fence`` crossed."""
    is_low = F.col(column) < F.col("lower_fence")
    outlier_cols = {
        "side": F.when(is_low, low_label).otherwise(high_label),
        "fence": F.when(is_low, F.col("lower_fence")).otherwise(F.col("upper_fence")),
    }
    outliers_df = fenced_df.filter(~is_within_fences(column))
    return outliers_df.withColumns(outlier_cols).drop(*FENCE_COLUMNS)

"""Column profiling for any table: missing values, cardinality and range."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from reelstat.frames import create_local_df

_COUNT_COLUMNS = ["n_rows", "null_count", "empty_count", "distinct_count"]


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with exact counts, plus the min, max and mean of numeric columns.

    All statistics are derived from per-column value counts, so the table is scanned once and
    frequent values are aggregated before the shuffle.
    """
    text = F.col("text")
    number = F.col("number")
    row_count = F.col("count")
    is_not_null = text.isNotNull() | number.isNotNull()
    value_counts = (
        df.select(
            F.posexplode(F.array(*map(_cell, df.schema))).alias("position", "cell")
        )
        .select("position", "cell.*")
        .groupBy("position", "text", "number")
        .count()
    )
    stats_df = value_counts.groupBy("position").agg(
        F.sum(row_count).alias("n_rows"),
        F.sum(F.when(~is_not_null, row_count)).alias("null_count"),
        F.sum(F.when(text == "", row_count)).alias("empty_count"),
        F.count_if(is_not_null).alias("distinct_count"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
        (
            F.sum(number * row_count) / F.sum(F.when(number.isNotNull(), row_count))
        ).alias("mean_value"),
    )
    names_df = create_local_df(
        df.sparkSession, enumerate(df.columns), "position int, column_name string"
    )
    return (
        names_df.join(stats_df, "position", "left")
        .fillna(0, _COUNT_COLUMNS)
        .drop("position")
    )


def _cell(field: StructField) -> Column:
    """Encode a value as a string, a double, or both if a double could lose precision."""
    value, null = F.col(field.name), F.lit(None)
    fits_double = field.dataType.simpleString() in (
        "tinyint",
        "smallint",
        "int",
        "float",
        "double",
    )
    is_numeric = isinstance(field.dataType, NumericType)
    return F.struct(
        (null if fits_double else value).cast("string").alias("text"),
        (value if is_numeric else null).cast("double").alias("number"),
    )

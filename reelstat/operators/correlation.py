"""Pearson correlations with pairwise handling of missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.frames import create_local_df


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation of each column pair in a single pass.

    Returns one row per pair with ``position``, both column names, ``n`` and ``r``. Each pair uses
    the rows where both of its columns are present, regardless of nulls in other columns, whereas
    ``DataFrame.corr`` would treat a null as zero. ``r`` is null when either column is constant.
    """
    points = [
        F.struct(F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for a, b in pairs
    ]
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    r = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    clipped_r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    stats_df = (
        df.select(F.posexplode(F.array(*points)).alias("index", "point"))
        .select((F.col("index") + 1).alias("position"), "point.*")
        .dropna()
        .groupBy("position")
        .agg(
            F.count("*").alias("n"),
            F.when(has_variance & (F.abs(r) < float("inf")), clipped_r).alias("r"),
        )
    )
    names_df = create_local_df(
        df.sparkSession,
        [(position, a, b) for position, (a, b) in enumerate(pairs, start=1)],
        "position int, variable_a string, variable_b string",
    )
    return names_df.join(stats_df, "position", "left").fillna({"n": 0})

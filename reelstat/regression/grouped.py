"""Per-group linear regression with two predictors, for any number of groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.regression.formula import Formula
from reelstat.regression.reduction import COLLINEARITY_TOLERANCE


def fit_per_group(
    df: DataFrame, group_col: str, formula: Formula, min_rows: int
) -> DataFrame:
    """Return ``n``, ``intercept``, one ``slope_`` column per predictor and ``rmse`` for each group.

    Covariances are partially aggregated before the shuffle, and each group is solved with Cramer's
    rule in a projection, so neither skewed groups nor high-cardinality keys overload a single node.
    Groups with fewer than ``min_rows`` complete rows, or without a unique solution, are returned
    with null estimates.
    """
    if len(formula.predictors) != 2:
        raise ValueError("A model per group takes exactly two numeric predictors.")
    first_predictor, second_predictor, _ = formula.columns
    moments = (
        df.dropna(subset=formula.columns)
        .select(
            group_col,
            *(F.col(c).alias(name) for c, name in zip(formula.columns, "uvy")),
        )
        .groupBy(group_col)
        .agg(
            F.count("*").alias("n"),
            F.expr("min(u) < max(u) AND min(v) < max(v)").alias("varies"),
            *(F.avg(name).alias(f"mean_{name}") for name in "uvy"),
            *(
                F.covar_pop(*pair).alias(pair)
                for pair in ("uu", "uv", "uy", "vv", "vy", "yy")
            ),
        )
    )
    determinant = F.expr("uu * vv - uv * uv")
    is_full_rank = F.col("varies") & (
        determinant > F.expr("uu * vv") * COLLINEARITY_TOLERANCE
    )
    divisor = F.when(is_full_rank & (F.col("n") >= min_rows), determinant)
    slopes_df = moments.withColumns(
        {
            "a": F.expr("uy * vv - vy * uv") / divisor,
            "b": F.expr("vy * uu - uy * uv") / divisor,
        }
    )
    mse = F.expr("yy - a * uy - b * vy")
    is_perfect_fit = mse <= F.col("yy") * COLLINEARITY_TOLERANCE
    return slopes_df.select(
        group_col,
        "n",
        F.expr("mean_y - a * mean_u - b * mean_v").alias("intercept"),
        F.col("a").alias(f"slope_{first_predictor}"),
        F.col("b").alias(f"slope_{second_predictor}"),
        F.when(is_perfect_fit, 0.0).otherwise(F.sqrt(mse)).alias("rmse"),
    )

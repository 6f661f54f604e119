"""Regression diagnostics for the main rating model: residuals, multicollinearity and influence."""

from pyspark.sql import DataFrame, SparkSession

from reelstat.plans import diagnostics
from reelstat.plans.cleaning import (
    POINT_COLUMNS,
    clean_films,
    clean_points,
    stage_clean_films,
)
from reelstat.plans.rating_models import fit_main_model
from reelstat.queries.sql_parts import MAIN_MODEL_CTE
from reelstat.scratch import checkpoint_eagerly
from reelstat.sources.tables import read_films


def tolerance_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of cleaned films predicted within each tolerance from 0.1 to 2.0."""
    points_df = checkpoint_eagerly(clean_points(read_films(spark, data_dir)))
    return diagnostics.compute_accuracy_curve(
        points_df, fit_main_model(points_df).model
    )


TOLERANCE_ACCURACY_SQL = f"""
WITH {MAIN_MODEL_CTE}
SELECT tolerance, count(*) FILTER (abs(residual) <= tolerance) AS n, 100 * n / count(*) AS percent
FROM (SELECT unnest(range(1, 21)) / 10 AS tolerance, residual FROM fitted)
GROUP BY tolerance
"""


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max, quartiles and standard error of the main model's residuals."""
    points_df = checkpoint_eagerly(clean_points(read_films(spark, data_dir)))
    return diagnostics.residual_summary(points_df, fit_main_model(points_df))


RESIDUAL_SUMMARY_SQL = f"""
WITH {MAIN_MODEL_CTE}
SELECT count(*) AS n, min(residual) AS min_residual, quantile_cont(residual, 0.25) AS q1,
       quantile_cont(residual, 0.5) AS median, quantile_cont(residual, 0.75) AS q3,
       max(residual) AS max_residual, sqrt(sum(residual * residual) / (n - 3)) AS standard_error
FROM fitted
"""


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each numeric predictor."""
    return diagnostics.variance_inflation(clean_films(read_films(spark, data_dir)))


def influential_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 cleaned films with the most influence on the main model's coefficients."""
    films_df = read_films(spark, data_dir)
    return diagnostics.find_influential_films(
        stage_clean_films(films_df, "title", "year", *POINT_COLUMNS)
    )

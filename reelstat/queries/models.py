"""Queries that fit, evaluate and apply the rating models. The main model uses length and rank."""

from pyspark.sql import DataFrame, SparkSession

from reelstat.jobs.scoring import score_unrated, train_and_save
from reelstat.plans import flexible_model, model_choice, rating_models
from reelstat.plans.cleaning import (
    GROSS,
    POINT_COLUMNS,
    clean_films,
    clean_points,
    stage_clean_films,
)
from reelstat.plans.rating_models import (
    FULL_MODEL,
    GENRE_MODEL,
    PREDICTION,
    fit_main_model,
)
from reelstat.queries.sql_parts import (
    CLEAN_CTE,
    FILM_FIELDS,
    MAE,
    MAIN_MODEL_CTE,
    MAIN_PREDICTION,
    RMSE,
    WITHIN_HALF,
    WITHIN_ONE,
)
from reelstat.regression.encoding import dummy_encode_columns
from reelstat.regression.least_squares import fit
from reelstat.regression.model import LinearModel
from reelstat.schema import FILM_COLUMNS
from reelstat.scratch import checkpoint_eagerly, create_scratch_dir
from reelstat.sources.tables import read_films


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_films(read_films(spark, data_dir))


def _stage_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    films = read_films(spark, data_dir)
    return stage_clean_films(
        films, *POINT_COLUMNS, "studio", "main_genre", "year", GROSS
    )


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_points(read_films(spark, data_dir))


def _load_films_and_fit_model(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, LinearModel]:
    clean_df = stage_clean_films(
        read_films(spark, data_dir), *dict.fromkeys(columns + POINT_COLUMNS)
    )
    return clean_df, fit(clean_df, rating_models.MAIN_MODEL).model


def ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main model's coefficients with their significance tests."""
    return rating_models.build_coefficient_table(
        spark, fit_main_model(_points(spark, data_dir))
    )


def ols_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the main model's goodness of fit and overall significance."""
    return rating_models.summarize_fit(spark, fit_main_model(_points(spark, data_dir)))


def ols_genre_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress rating on length and main genre, testing each genre against the baseline genre."""
    fit_result = rating_models.fit_model(_clean(spark, data_dir), GENRE_MODEL)
    return rating_models.build_coefficient_table(spark, fit_result)


def ols_full_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress rating on studio, gross, year, length and genre, testing each coefficient."""
    fit_result = rating_models.fit_model(_clean(spark, data_dir), FULL_MODEL)
    return rating_models.build_coefficient_table(spark, fit_result)


def ols_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every cleaned film with the main model; the prediction is null if rank is missing."""
    clean_df, model = _load_films_and_fit_model(spark, data_dir, *FILM_COLUMNS)
    return model.predict(clean_df, PREDICTION)


OLS_PREDICT_SQL = f"""
WITH {MAIN_MODEL_CTE} SELECT {FILM_FIELDS}, {MAIN_PREDICTION} AS predicted_rating FROM clean
"""


def regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main model's in-sample errors and the percentage within 0.5 and 1 point."""
    points = checkpoint_eagerly(_points(spark, data_dir))
    return rating_models.compute_in_sample_errors(points, fit_main_model(points).model)


REGRESSION_ERRORS_SQL = f"""
WITH {MAIN_MODEL_CTE} SELECT count(*) AS n, {MAE}, {RMSE}, {WITHIN_HALF}, {WITHIN_ONE} FROM fitted
"""


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted ratings with counts and residuals for a diagnostic plot."""
    points = checkpoint_eagerly(_points(spark, data_dir))
    return rating_models.with_residuals(points, fit_main_model(points).model)


ACTUAL_VS_PREDICTED_SQL = f"""
WITH {MAIN_MODEL_CTE}
SELECT length, rank_in_year, imdb_rating, count(*) AS n, predicted_rating, residual
FROM fitted GROUP BY ALL
"""


def model_errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main model's bias and error metrics by studio, genre and age certificate."""
    clean_df, model = _load_films_and_fit_model(
        spark, data_dir, *rating_models.SEGMENTS
    )
    return rating_models.compute_errors_by_segment(clean_df, model)


MODEL_ERRORS_BY_SEGMENT_SQL = f"""
WITH {MAIN_MODEL_CTE}
SELECT segment, segment_value, count(*) AS n, avg(residual) AS mean_error, {MAE}, {RMSE},
       {WITHIN_ONE}
FROM (
    SELECT unnest(['studio', 'main_genre', 'rating']) AS segment,
           unnest([studio, main_genre, rating]) AS segment_value, residual
    FROM fitted
)
GROUP BY segment, segment_value
"""


def rating_surprises_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films with the five largest positive and negative residuals in each year."""
    clean_df, model = _load_films_and_fit_model(
        spark, data_dir, "year", "title", "studio"
    )
    return rating_models.find_yearly_extreme_residuals(clean_df, model)


RATING_SURPRISES_PER_YEAR_SQL = f"""
WITH {MAIN_MODEL_CTE}
SELECT year, if(residual > 0, 'above', 'below') AS direction,
       row_number() OVER (
           PARTITION BY year, residual > 0 ORDER BY abs(residual) DESC, title, studio
       ) AS rank_no,
       residual, title, studio
FROM fitted
QUALIFY rank_no <= 5
"""


def studio_rating_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the main model separately for each studio with at least ten cleaned films."""
    return rating_models.fit_studio_models(_clean(spark, data_dir))


def robust_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the main model with robust regression to limit the influence of outlier ratings."""
    return rating_models.fit_robust_main_model(_points(spark, data_dir))


def dummy_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dummy-encode studio and main genre, using the first level of each as the baseline."""
    clean_df = stage_clean_films(
        read_films(spark, data_dir), "title", "year", "studio", "main_genre"
    )
    return dummy_encode_columns(
        clean_df, {"studio": "studio_slot", "main_genre": "genre_slot"}
    )


DUMMY_ENCODE_SQL = f"""
WITH {CLEAN_CTE}, places AS (
    SELECT title, year, studio, main_genre, dense_rank() OVER (ORDER BY studio) - 1 AS s,
           dense_rank() OVER (ORDER BY main_genre) - 1 AS g
    FROM clean WHERE studio IS NOT NULL AND main_genre IS NOT NULL
)
SELECT title, year, studio, main_genre, nullif(s, 0)::INT AS studio_slot,
       (nullif(g, 0) + max(s) OVER ())::INT AS genre_slot,
       (max(s) OVER () + max(g) OVER ())::INT AS width
FROM places
"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the main, genre and full models on size, fit, errors and accuracy."""
    return model_choice.compare_models(_stage_model_inputs(spark, data_dir))


def model_holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three models on films before 2015 and compute holdout errors on the rest."""
    return model_choice.compute_holdout_errors(_stage_model_inputs(spark, data_dir))


def model_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation on the three models, with folds grouped by release year."""
    return model_choice.cross_validate(_stage_model_inputs(spark, data_dir))


def model_term_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a partial F-test per full-model variable, testing a categorical's levels jointly."""
    return model_choice.run_partial_f_tests(_clean(spark, data_dir))


def forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run forward selection, adding the best variable at each step until none improves the fit."""
    return model_choice.select_variables(_clean(spark, data_dir))


def score_unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the full model, then reload it to predict ratings for unrated films."""
    films = read_films(spark, data_dir)
    model_dir = create_scratch_dir(spark, "model")
    train_and_save(films, FULL_MODEL, model_dir)
    return score_unrated(films, model_dir)


def nonlinear_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout films with the main model and a model with nonlinear and interaction terms."""
    return flexible_model.predict_holdout(
        stage_clean_films(read_films(spark, data_dir))
    )

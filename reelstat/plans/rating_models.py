"""Linear regression models of film ratings, and their evaluation reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.frames import create_local_df
from reelstat.operators.ranking import filter_top_n_candidates, top_n_per_group
from reelstat.plans.cleaning import GROSS, gross
from reelstat.regression.evaluation import (
    FIT_SCHEMA,
    build_error_metrics,
    get_fit_statistics,
)
from reelstat.regression.formula import Category, Formula, Number
from reelstat.regression.grouped import fit_per_group
from reelstat.regression.least_squares import Fit, fit
from reelstat.regression.model import LinearModel
from reelstat.regression.robust import fit_huber

RATING = Number("imdb_rating", origin=7)
LENGTH = Number("length", origin=120)
RANK = Number("rank_in_year", origin=5)
YEAR = Number("year", origin=2000)
GROSS_BILLIONS = Number("gross_billions")
STUDIO = Category("studio")
GENRE = Category("main_genre")
CERTIFICATE = Category("rating")

MAIN_MODEL = Formula(RATING, (LENGTH, RANK))
GENRE_MODEL = Formula(RATING, (LENGTH, GENRE))
FULL_MODEL = Formula(RATING, (STUDIO, GROSS_BILLIONS, YEAR, LENGTH, GENRE))

PREDICTION = "predicted_rating"
SEGMENTS = ("studio", "main_genre", "rating")
MAIN_ESTIMATES_SCHEMA = (
    "n bigint, intercept double, slope_length double, slope_rank_in_year double"
)
COEFFICIENT_SCHEMA = "term string, n bigint, estimate double, std_error double, t_value double, p_value double"


def with_gross_billions(films_df: DataFrame) -> DataFrame:
    """Add gross in billions to raw or cleaned films. The scaling keeps its coefficient readable."""
    gross_usd = F.col(GROSS) if GROSS in films_df.columns else gross()
    return films_df.withColumn(GROSS_BILLIONS.column, gross_usd / 1e9)


def fit_model(clean_df: DataFrame, formula: Formula) -> Fit:
    """Fit ``formula`` on the cleaned films, skipping rows with a null in any of its variables."""
    return fit(with_gross_billions(clean_df), formula)


def fit_main_model(points_df: DataFrame) -> Fit:
    """Regress rating on length and rank, weighting each point by its count ``n``."""
    return fit(points_df, MAIN_MODEL, weight="n")


def build_coefficient_table(spark: SparkSession, fit_result: Fit) -> DataFrame:
    """Return one row per term, in formula order, with its estimate and t-test."""
    rows = [
        (c.name, fit_result.n, c.estimate, c.std_error, c.t_value, p_value)
        for c, p_value in zip(fit_result.coefficients, fit_result.p_values())
    ]
    if fit_result.absorbed is None:
        return create_local_df(spark, rows, COEFFICIENT_SCHEMA)
    category = fit_result.absorbed.category
    predictors = fit_result.formula.predictors
    levels_df = fit_result.absorbed.table(fit_result.residual_degrees).filter(
        "NOT is_baseline"
    )
    term_name = F.concat(F.lit(f"{category}="), "level")
    later_terms = [p.term for p in predictors[predictors.index(Category(category)) :]]
    insert_index = sum(
        coefficient.term not in later_terms for coefficient in fit_result.coefficients
    )
    return (
        create_local_df(spark, rows[:insert_index], COEFFICIENT_SCHEMA)
        .union(
            levels_df.select(
                term_name,
                F.lit(fit_result.n),
                "estimate",
                "std_error",
                "t_value",
                "p_value",
            )
        )
        .union(create_local_df(spark, rows[insert_index:], COEFFICIENT_SCHEMA))
    )


def summarize_fit(spark: SparkSession, fit_result: Fit) -> DataFrame:
    """Return a single row with the model's goodness of fit and overall significance."""
    return create_local_df(spark, [get_fit_statistics(fit_result)], FIT_SCHEMA).drop(
        "predictors"
    )


def with_residuals(films_df: DataFrame, model: LinearModel) -> DataFrame:
    """Add prediction and residual columns, dropping rows that the model cannot score."""
    scored_df = model.predict(films_df, PREDICTION).dropna(subset=PREDICTION)
    return scored_df.withColumn("residual", F.col("imdb_rating") - F.col(PREDICTION))


def compute_in_sample_errors(points_df: DataFrame, model: LinearModel) -> DataFrame:
    """Return a single row of error and accuracy metrics, weighting each point by its count."""
    return (
        with_residuals(points_df, model)
        .agg(*build_error_metrics("residual", "n"))
        .drop("mean_error")
    )


def compute_errors_by_segment(clean_df: DataFrame, model: LinearModel) -> DataFrame:
    """Compute the model's bias and error metrics per studio, main genre and age certificate."""
    return (
        with_residuals(clean_df, model)
        .unpivot("residual", list(SEGMENTS), "segment", "segment_value")
        .groupBy("segment", "segment_value")
        .agg(*build_error_metrics("residual"))
        .drop("within_half")
    )


def find_yearly_extreme_residuals(
    clean_df: DataFrame, model: LinearModel, top_n: int = 5
) -> DataFrame:
    """Return the films with the largest positive and negative residuals in each year."""
    direction = F.when(F.col("residual") > 0, "above").otherwise("below")
    residuals_df = with_residuals(clean_df, model).withColumn("direction", direction)
    sort_order = [
        F.abs("residual").desc(),
        F.asc_nulls_last("title"),
        F.asc_nulls_last("studio"),
    ]
    group_cols = ["year", "direction"]
    candidates_df = filter_top_n_candidates(
        residuals_df, group_cols, F.abs("residual"), top_n
    )
    ranked_df = top_n_per_group(candidates_df, group_cols, sort_order, top_n, "rank_no")
    return ranked_df.select(
        "year", "direction", "rank_no", "residual", "title", "studio"
    )


def fit_studio_models(clean_df: DataFrame, min_films: int = 10) -> DataFrame:
    """Fit the main model separately for each studio."""
    return fit_per_group(
        clean_df.filter(F.isnotnull("studio")), "studio", MAIN_MODEL, min_films
    )


def fit_robust_main_model(points_df: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Fit the main model with Huber loss, capping each residual's influence at ``threshold``."""
    n, estimates, mean_loss = fit_huber(points_df, MAIN_MODEL, threshold, weight="n")
    schema = f"{MAIN_ESTIMATES_SCHEMA}, mean_loss double"
    return create_local_df(points_df.sparkSession, [(n, *estimates, mean_loss)], schema)

"""Rating model selection: model comparison, out-of-sample validation and feature selection.

The comparisons scan the cleaned films twice, so pass in a materialized table.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.frames import create_local_df
from reelstat.plans.rating_models import (
    CERTIFICATE,
    FULL_MODEL,
    GENRE,
    GENRE_MODEL,
    GROSS_BILLIONS,
    LENGTH,
    MAIN_MODEL,
    RANK,
    RATING,
    STUDIO,
    YEAR,
    with_gross_billions,
)
from reelstat.regression.evaluation import compare_formulas, validate
from reelstat.regression.formula import Category, Formula
from reelstat.regression.selection import run_forward_selection, run_term_tests

MODELS = {"length_rank": MAIN_MODEL, "length_genre": GENRE_MODEL, "full": FULL_MODEL}

SECONDARY_GENRES = (Category("genre_2"), Category("genre_3"))
ALL_CANDIDATES = Formula(
    RATING,
    (LENGTH, YEAR, GROSS_BILLIONS, RANK, GENRE, *SECONDARY_GENRES, CERTIFICATE, STUDIO),
)


def compare_models(
    clean_df: DataFrame, models: Mapping[str, Formula] = MODELS
) -> DataFrame:
    """Compare the size, goodness of fit, in-sample errors and accuracy of each model."""
    return compare_formulas(with_gross_billions(clean_df), models)


def compute_holdout_errors(
    clean_df: DataFrame,
    first_test_year: int = 2015,
    models: Mapping[str, Formula] = MODELS,
) -> DataFrame:
    """Train each model on films before ``first_test_year`` and evaluate it on the rest."""
    dated_df = with_gross_billions(clean_df).dropna(subset="year")
    split_df = dated_df.withColumn(
        "fold", F.when(F.col("year") >= first_test_year, 0).otherwise(1)
    )
    return validate(split_df, models, "fold", test_folds=1).drop("fold")


def cross_validate(
    clean_df: DataFrame, num_folds: int = 5, models: Mapping[str, Formula] = MODELS
) -> DataFrame:
    """Compute each model's errors per fold. A release year is never split across folds."""
    dated_df = with_gross_billions(clean_df).dropna(subset="year")
    split_df = dated_df.withColumn("fold", F.pmod("year", F.lit(num_folds)))
    return validate(split_df, models, "fold", num_folds).drop("n_unseen", "within_one")


def run_partial_f_tests(
    clean_df: DataFrame, formula: Formula = FULL_MODEL
) -> DataFrame:
    """Run a partial F-test for each predictor, controlling for all the others."""
    results = run_term_tests(with_gross_billions(clean_df), formula)
    schema = "variable string, n bigint, df int, r2_without double, f_stat double, p_value double"
    return _normalize_gross_label(
        create_local_df(clean_df.sparkSession, results, schema)
    )


def select_variables(
    clean_df: DataFrame, candidates: Formula = ALL_CANDIDATES, min_gain: float = 0.001
) -> DataFrame:
    """Run forward selection and return the variable added at each step."""
    steps = run_forward_selection(with_gross_billions(clean_df), candidates, min_gain)
    schema = "step_no int, variable string, n bigint, adj_r2 double"
    return _normalize_gross_label(create_local_df(clean_df.sparkSession, steps, schema))


def _normalize_gross_label(report_df: DataFrame) -> DataFrame:
    return report_df.replace(GROSS_BILLIONS.column, "gross", subset="variable")

"""A ridge rating model with nonlinear and interaction terms that can score every film.

Gross and rank are log-transformed, length and year are piecewise linear, and genre interacts with
both length and year. Studio, genre and certificate effects are shrunk more the fewer films they
have. Inputs are restricted to a plausible range so that sentinel values cannot distort predictions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.plans.cleaning import GROSS
from reelstat.plans.rating_models import MAIN_MODEL, PREDICTION, RATING
from reelstat.regression.formula import Category, Formula, Number, Term
from reelstat.regression.least_squares import fit
from reelstat.regression.model import LinearModel
from reelstat.regression.ridge import fit_ridge

YEAR_FOLDS = 5
PLAUSIBLE_GROSS_RANGE = (1e4, 1e11)
TYPICAL_GROSS = 6e7

_CATEGORICAL_FEATURES = {
    "_studio": "studio",
    "_genre": "main_genre",
    "_certificate": "rating",
}
_GENRE_INTERACTIONS = (Term("_genre", "_length"), Term("_genre", "_year"))


def _standardize(column: str, center: float, scale: float) -> Column:
    """Center and scale ``column``, clipping to [-5, 5]. Nulls are imputed as the center."""
    z_score = F.zeroifnull((F.col(column).cast("double") - center) / scale)
    return F.greatest(F.lit(-5.0), F.least(F.lit(5.0), z_score))


def _build_numeric_features() -> dict[str, Column]:
    length = _standardize("length", 120, 20)
    year = _standardize("year", 2000, 15)
    has_gross = F.col(GROSS).between(*PLAUSIBLE_GROSS_RANGE)
    rank = F.col("rank_in_year")
    return {
        "_length": length,
        "_long": F.greatest(length, F.lit(0.0)),
        "_year": year,
        "_recent": F.greatest(year, F.lit(0.0)),
        "_rank": F.when(rank > 0, _standardize("rank_in_year", 5, 3)).otherwise(0.0),
        "_log_rank": F.when(rank > 0, F.log(rank / 5)).otherwise(0.0),
        "_log_gross": F.when(has_gross, F.log(F.col(GROSS) / TYPICAL_GROSS)).otherwise(
            0.0
        ),
    }


def _with_features(films: DataFrame) -> DataFrame:
    categoricals = {
        name: F.coalesce(column, F.lit(""))
        for name, column in _CATEGORICAL_FEATURES.items()
    }
    return films.withColumns(_build_numeric_features() | categoricals)


def train(clean_df: DataFrame, folds: Sequence[int] = range(YEAR_FOLDS)) -> LinearModel:
    """Train in one pass, choosing the ridge penalty by cross-validation over year-based folds."""
    features = _with_features(clean_df).withColumn(
        "fold", F.pmod(F.zeroifnull("year"), F.lit(YEAR_FOLDS))
    )
    formula = Formula(
        RATING,
        (
            *map(Category, _CATEGORICAL_FEATURES),
            *map(Number, _build_numeric_features()),
        ),
    )
    return fit_ridge(features, formula, _GENRE_INTERACTIONS, "fold", folds)


def predict(films: DataFrame, model: LinearModel) -> DataFrame:
    """Append a non-null prediction, rounded to six decimals for reproducibility across runs."""
    scored = model.predict(_with_features(films), PREDICTION, skip_unseen=True)
    return scored.select(
        *films.columns, (F.rint(F.col(PREDICTION) * 1e6) / 1e6).alias(PREDICTION)
    )


def predict_holdout(clean_df: DataFrame) -> DataFrame:
    """Score a holdout set of every fifth year with this model and the main linear model.

    Both are trained on the other years only. ``clean_df`` is read three times, so it should be
    materialized.
    """
    valid_df = clean_df.dropna(subset=["year", "rank_in_year"])
    is_holdout = F.col("year") % YEAR_FOLDS == 0
    train_df = valid_df.filter(~is_holdout)
    holdout_df = valid_df.filter(is_holdout)
    with_baseline = fit(train_df, MAIN_MODEL).model.predict(
        holdout_df, "baseline_rating"
    )
    return predict(with_baseline, train(train_df, range(1, YEAR_FOLDS))).drop(GROSS)

"""Train and save a rating model, then load it for batch scoring in a separate job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.plans.cleaning import clean_films
from reelstat.plans.rating_models import PREDICTION, fit_model, with_gross_billions
from reelstat.regression.formula import Formula
from reelstat.regression.least_squares import Fit
from reelstat.regression.model import LinearModel


def train_and_save(films: DataFrame, formula: Formula, model_dir: str) -> Fit:
    """Clean the films, fit ``formula`` and save the model and category levels to ``model_dir``."""
    fit = fit_model(clean_films(films), formula)
    fit.model.save(films.sparkSession, model_dir)
    return fit


def score_unrated(films: DataFrame, model_dir: str) -> DataFrame:
    """Score unrated films with the saved model. ``status`` explains any missing prediction."""
    model = LinearModel.load(films.sparkSession, model_dir)
    unrated_df = with_gross_billions(films.filter(F.isnull("imdb_rating")))
    return model.score(unrated_df, PREDICTION).select(
        "title", "year", "studio", "status", PREDICTION
    )

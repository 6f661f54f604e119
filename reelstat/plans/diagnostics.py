"""Regression diagnostics for the main rating model: accuracy, residuals, VIF and influence."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.frames import create_local_df
from reelstat.operators.quantiles import exact_quantiles
from reelstat.operators.ranking import ranking_order, top_n_rows
from reelstat.plans.rating_models import (
    GROSS_BILLIONS,
    LENGTH,
    MAIN_MODEL,
    RANK,
    YEAR,
    with_gross_billions,
    with_residuals,
)
from reelstat.regression.formula import Formula, Number
from reelstat.regression.least_squares import Fit, safe_divide, solve
from reelstat.regression.model import LinearModel
from reelstat.regression.moments import measure
from reelstat.regression.reduction import System, build_system

TOLERANCES = tuple(tenths / 10 for tenths in range(1, 21))
NUMERIC_PREDICTORS = (LENGTH, YEAR, GROSS_BILLIONS, RANK)
RESIDUAL_QUANTILES = {
    "min_residual": 0,
    "q1": 0.25,
    "median": 0.5,
    "q3": 0.75,
    "max_residual": 1,
}


def compute_accuracy_curve(
    points: DataFrame, model: LinearModel, tolerances: Sequence[float] = TOLERANCES
) -> DataFrame:
    """Compute the count and percentage of films predicted within each tolerance."""
    total_count = F.sum("n")

    def build_curve_point(tolerance: float) -> Column:
        hits = F.zeroifnull(F.sum(F.when(F.abs("residual") <= tolerance, F.col("n"))))
        percent = (hits * 100 / total_count).alias("percent")
        return F.struct(F.lit(tolerance).alias("tolerance"), hits.alias("n"), percent)

    curve = with_residuals(points, model).agg(
        F.array(*map(build_curve_point, tolerances)).alias("curve")
    )
    return curve.select(F.inline("curve")).dropna()


def residual_summary(points: DataFrame, fit: Fit) -> DataFrame:
    """Return one row with the residuals' min, max, exact quartiles and standard error."""
    residuals = with_residuals(points, fit.model)
    quantiles = exact_quantiles(
        residuals, [], "residual", list(RESIDUAL_QUANTILES.values()), weight="n"
    )
    variance = fit.residual_variance
    return quantiles.agg(
        F.lit(fit.n).cast("bigint").alias("n"),
        *(
            F.max(F.col("quantiles")[i]).alias(name)
            for i, name in enumerate(RESIDUAL_QUANTILES)
        ),
        F.lit(variance and math.sqrt(variance)).cast("double").alias("standard_error"),
    )


def variance_inflation(
    clean_df: DataFrame, predictors: Sequence[Number] = NUMERIC_PREDICTORS
) -> DataFrame:
    """Regress each predictor on the others and report its R-squared and variance inflation factor.

    This detects multicollinearity that pairwise correlations miss. ``vif`` is null for a predictor
    that is perfectly collinear with the others.
    """
    system = build_system(
        measure(with_gross_billions(clean_df), predictors), predictors
    )
    fits = [
        solve(system, Formula(p, tuple(o for o in predictors if o != p)))
        for p in predictors
    ]
    rows = [
        (
            fit.formula.target.column,
            fit.n,
            fit.r2,
            safe_divide(fit.total_squares, fit.residual_squares),
        )
        for fit in fits
    ]
    schema = "predictor string, n bigint, r2 double, vif double"
    return create_local_df(clean_df.sparkSession, rows, schema)


def find_influential_films(clean_df: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` films with the most influence on the main model, by Cook's distance.

    ``clean_df`` is read twice. The output has all its columns, followed by each film's statistics.
    """
    system = build_system(measure(clean_df, MAIN_MODEL.variables), MAIN_MODEL.variables)
    fit = solve(system, MAIN_MODEL)
    scale = F.lit(fit.residual_variance).cast("double") * (fit.predictors + 1)
    residual = F.col("residual")
    leverage = F.col("leverage")
    distance = F.try_divide(residual**2 * leverage, scale * (1 - leverage) ** 2)
    scored = (
        with_residuals(clean_df, fit.model)
        .select(
            *clean_df.columns,
            "residual",
            _compute_leverage(system, fit.formula).alias("leverage"),
        )
        .withColumn("cooks_distance", distance)
    )
    ranked = top_n_rows(
        scored, ranking_order("cooks_distance", *clean_df.columns), top_n, "rank_no"
    )
    return ranked.dropna(subset="cooks_distance")


def _compute_leverage(system: System, formula: Formula) -> Column:
    factor = system.overall[:, :-1]
    features = [F.lit(1.0), *(predictor.centered() for predictor in formula.predictors)]
    gram_inverse = np.linalg.pinv(factor.T @ factor, hermitian=True)
    return sum(
        features[i] * features[j] * float(weight)
        for (i, j), weight in np.ndenumerate(gram_inverse)
    )

"""Correlations of the numeric film variables with the rating and with each other."""

import math
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.frames import create_local_df
from reelstat.operators.correlation import correlations
from reelstat.plans.cleaning import GROSS
from reelstat.regression.reduction import COLLINEARITY_TOLERANCE
from reelstat.regression.significance import t_test_p_value

# Numeric predictors in report order, mapped to their chart labels.
PREDICTOR_LABELS = {
    "length": "Length",
    "year": "Year",
    GROSS: "Gross",
    "rank_in_year": "Rank in Year",
}

SCREENING_SCHEMA = (
    "predictor string, n bigint, r double, t_value double, p_value double, rank_no bigint,"
    " selected boolean"
)


def rating_correlations(clean_df: DataFrame) -> DataFrame:
    """Correlate each predictor with the rating, returning report ``position``, ``n`` and ``r``."""
    corr_df = correlations(
        clean_df, [(predictor, "imdb_rating") for predictor in PREDICTOR_LABELS]
    )
    return corr_df.select("position", F.col("variable_a").alias("predictor"), "n", "r")


def correlation_matrix(clean_df: DataFrame) -> DataFrame:
    """Compute pairwise ``n`` and ``r`` for the rating and the numeric predictors."""
    pairs = list(combinations(["imdb_rating", *PREDICTOR_LABELS], 2))
    return correlations(clean_df, pairs).drop("position")


def screen_predictors(clean_df: DataFrame, top_n: int = 2) -> DataFrame:
    """Rank the predictors by absolute correlation, t-test each, and select the ``top_n``."""
    corr_rows = rating_correlations(clean_df).collect()
    # Correlations that differ only by floating-point error are ties, and keep their report order.
    corr_rows.sort(
        key=lambda row: (row.r is None, -round(abs(row.r or 0.0), 12), row.position)
    )
    rows = []
    for rank_no, (_, predictor, n, r) in enumerate(corr_rows, start=1):
        is_testable = r is not None and n > 2 and 1 - r * r > COLLINEARITY_TOLERANCE
        t_value = r * math.sqrt((n - 2) / (1 - r * r)) if is_testable else None
        selected = rank_no <= top_n and r is not None
        rows.append(
            (
                predictor,
                n,
                r,
                t_value,
                t_test_p_value(t_value, n - 2),
                rank_no,
                selected,
            )
        )
    return create_local_df(clean_df.sparkSession, rows, SCREENING_SCHEMA)

"""Distribution statistics and outlier detection for rating, length and gross."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelstat.frames import create_local_df
from reelstat.operators.joins import join_lookup
from reelstat.operators.outliers import (
    FENCE_COLUMNS,
    QUARTILES,
    find_outliers,
    with_fences,
    is_within_fences,
)
from reelstat.operators.quantiles import approximate_quantiles, exact_quantiles
from reelstat.operators.trimming import trim_outliers_iteratively
from reelstat.plans.cleaning import GROSS, distinct_films, gross
from reelstat.scratch import checkpoint_eagerly, staged

MEASURES = ("imdb_rating", "length", "gross")
PERCENTILES = (1, 25, 50, 75, 99)

# Allows for floating-point error when a one-decimal rating falls exactly on a fence.
FENCE_TOLERANCE = 1e-6

PERCENTILE_RANK_ERROR = 0.0005
QUARTILE_RANK_ERROR = 0.002


def _select_measures(films: DataFrame) -> DataFrame:
    return films.select("imdb_rating", "length", gross().alias("gross"))


def _unpivot_measures(measures: DataFrame) -> DataFrame:
    values = F.array(*(F.col(name).cast("double") for name in MEASURES))
    return measures.select(F.posexplode(values).alias("measure_no", "value"))


def _include_all_measures(stats: DataFrame) -> DataFrame:
    names = create_local_df(
        stats.sparkSession, enumerate(MEASURES), "measure_no int, measure string"
    )
    return names.join(stats, "measure_no", "left").fillna({"n": 0}).drop("measure_no")


def _explode_percentiles(quantiles: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    percentile_cols = F.posexplode(F.lit(list(percentiles))).alias(
        "index", "percentile"
    )
    exploded = _include_all_measures(quantiles).select("*", percentile_cols)
    return exploded.select(
        "measure", "percentile", "n", F.get("quantiles", "index").alias("value")
    )


def compute_approx_percentiles(
    films: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of each measure over all rows in a single pass."""
    probabilities = [percentile / 100 for percentile in percentiles]
    values = _unpivot_measures(_select_measures(films))
    quantiles = approximate_quantiles(
        values, ["measure_no"], "value", probabilities, PERCENTILE_RANK_ERROR
    )
    return _explode_percentiles(quantiles, percentiles)


def compute_exact_percentiles(
    films: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact, interpolated percentiles of each measure over all rows."""
    probabilities = [percentile / 100 for percentile in percentiles]
    values = _unpivot_measures(staged(_select_measures(films)))
    return _explode_percentiles(
        exact_quantiles(values, ["measure_no"], "value", probabilities), percentiles
    )


def compute_iqr_fences(films: DataFrame) -> DataFrame:
    """Compute each measure's exact quartiles, IQR fences and outlier counts over all rows."""
    measures = staged(_select_measures(films))
    quartiles = exact_quantiles(
        _unpivot_measures(measures), ["measure_no"], "value", QUARTILES
    )
    fences = with_fences(_include_all_measures(quartiles)).selectExpr(
        "measure", "n", "q1", "q3", "q3 - q1 AS iqr", "lower_fence", "upper_fence"
    )

    def with_outlier_counts(row: Row) -> Column:
        value = F.col(row.measure)
        return F.struct(
            *(
                F.lit(row[name]).cast(data_type).alias(name)
                for name, data_type in fences.dtypes
            ),
            F.count_if(F.lit(row.lower_fence) - value > FENCE_TOLERANCE).alias(
                "n_below"
            ),
            F.count_if(value - F.lit(row.upper_fence) > FENCE_TOLERANCE).alias(
                "n_above"
            ),
        )

    report = F.array(*map(with_outlier_counts, fences.collect()))
    return measures.agg(report.alias("report")).select(F.inline("report"))


def compute_studio_gross_fences(films: DataFrame) -> DataFrame:
    """Compute each studio's gross fences from approximate quartiles, and count outliers exactly."""
    values = staged(films.select("studio", gross().alias("gross"))).dropna(
        subset="gross"
    )
    quartiles = approximate_quantiles(
        values, ["studio"], "gross", QUARTILES, QUARTILE_RANK_ERROR
    )
    # Quantile sketches depend on merge order, so checkpoint the fences before using them.
    fences = checkpoint_eagerly(with_fences(quartiles))
    return (
        join_lookup(values, fences, ["studio"])
        .groupBy("studio")
        .agg(
            *(F.max(column).alias(column) for column in ("n", *FENCE_COLUMNS)),
            F.count_if(~is_within_fences("gross")).alias("outliers"),
        )
    )


def find_yearly_gross_outliers(clean_df: DataFrame) -> DataFrame:
    """Return films whose gross is ``low`` or ``high`` by the exact fences of their release year.

    ``clean_df`` is read several times, so it should be materialized.
    """
    projected = clean_df.select("year", "title", "studio", F.col(GROSS).alias("gross"))
    valid_df = projected.dropna(subset=["year", "gross"])
    fences = checkpoint_eagerly(
        with_fences(exact_quantiles(valid_df, ["year"], "gross", QUARTILES))
    )
    return find_outliers(
        join_lookup(valid_df, fences.drop("n"), ["year"]), "gross", "low", "high"
    )


def summarize_outlier_trimming(films: DataFrame) -> DataFrame:
    """Report how many length and gross values each round of iterative IQR trimming would remove."""
    values = distinct_films(films).select("length", gross().alias("gross"))
    return trim_outliers_iteratively(values, values.columns)

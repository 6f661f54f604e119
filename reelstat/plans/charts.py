"""Source tables for dashboard charts. Scatter charts use aggregated points, not single films."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.frames import create_local_df
from reelstat.functions.money import billions_label
from reelstat.functions.periods import RELEASE_PERIODS, Periods
from reelstat.operators.ranking import ranking_order, top_n_rows
from reelstat.operators.reshape import dense_pivot, present_values
from reelstat.operators.sampling import sample_per_group
from reelstat.plans.cleaning import GROSS, POINT_COLUMNS
from reelstat.plans.correlations import PREDICTOR_LABELS
from reelstat.plans.rating_models import MAIN_MODEL, RATING
from reelstat.regression.formula import Formula
from reelstat.regression.least_squares import solve
from reelstat.regression.moments import measure
from reelstat.regression.reduction import build_system
from reelstat.schema import FILM_COLUMNS

# Genres shown in the trend chart, in legend order.
TREND_GENRES = ("Thriller", "Comedy", "Fantasy", "Sci-Fi", "Action")
TREND_PERIODS = replace(RELEASE_PERIODS, count=9)

# Vertical offset of a label from the end of a positive or negative bar.
LABEL_OFFSET_ABOVE = 0.02
LABEL_OFFSET_BELOW = -0.04


def build_correlation_bars(correlations: DataFrame) -> DataFrame:
    """Build one bar per predictor from ``rating_correlations``, with a label and its y position."""
    r = F.col("r")
    return correlations.replace(PREDICTOR_LABELS, subset="predictor").select(
        "position",
        "predictor",
        r,
        F.round(r, 3).alias("label"),
        (r + F.when(r >= 0, LABEL_OFFSET_ABOVE).otherwise(LABEL_OFFSET_BELOW)).alias(
            "label_y"
        ),
    )


def trend_lines(points: DataFrame) -> DataFrame:
    """Regress rating on length and on rank separately. Coefficients are null if not unique."""
    moments = measure(points, MAIN_MODEL.variables, weight="n").stored()
    rows = []
    for predictor in MAIN_MODEL.predictors:
        fit = solve(
            build_system(moments, (predictor, RATING)), Formula(RATING, (predictor,))
        )
        intercept, slope = fit.estimates if fit.is_unique else (None, None)
        rows.append((predictor.column, fit.n, slope, intercept))
    schema = "predictor string, n bigint, slope double, intercept double"
    return create_local_df(points.sparkSession, rows, schema)


def build_scatter_points(points: DataFrame) -> DataFrame:
    """Build points for rating vs. length and rating vs. rank, each with its fitted value."""
    predictors = [predictor.column for predictor in MAIN_MODEL.predictors]
    fitted = F.col("intercept") + F.col("slope") * F.col("x")
    return (
        present_values(points, ["imdb_rating", "n"], predictors, "predictor", "x")
        .groupBy("predictor", "x", F.col("imdb_rating").alias("y"))
        .agg(F.sum("n").alias("n"))
        .join(trend_lines(points).drop("n"), "predictor")
        .select("predictor", "x", "y", "n", fitted.alias("fitted"))
    )


def sample_films_by_genre(
    clean_df: DataFrame, size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` films per main genre. The result is deterministic for a given seed."""
    return sample_per_group(
        clean_df.select(*FILM_COLUMNS), "main_genre", size, seed
    ).select(
        "main_genre",
        F.col("draw_no").cast("int"),
        F.col("group_rows").alias("genre_rows"),
        "title",
        "year",
        *POINT_COLUMNS,
    )


def build_studio_gross_bars(clean_df: DataFrame, top_n: int = 8) -> DataFrame:
    """Return the top studios by total gross in billions, ignoring null studios and grosses."""
    totals = (
        clean_df.filter(F.isnotnull("studio"))
        .groupBy("studio")
        .agg((F.sum(GROSS) / 1e9).alias("gross_billions"))
        .dropna()
    )
    bars = top_n_rows(
        totals, ranking_order("gross_billions", "studio"), top_n, "rank_no"
    )
    return bars.withColumn("label", billions_label(F.col("gross_billions")))


def build_studio_gross_matrix(
    clean_df: DataFrame, studios: DataFrame, periods: Periods = RELEASE_PERIODS
) -> DataFrame:
    """Pivot gross in billions by listed studio and period, including studios without films."""
    return dense_pivot(
        clean_df.withColumnRenamed("studio", "studio_name"),
        studios.select("studio_name"),
        periods.position(F.col("year")),
        periods.column_names,
        F.sum(GROSS) / 1e9,
    )


def build_genre_trend_matrix(
    clean_df: DataFrame,
    genres: Sequence[str] = TREND_GENRES,
    periods: Periods = TREND_PERIODS,
) -> DataFrame:
    """Pivot the mean rating of each of ``genres`` by period. Cells without films are null."""
    return dense_pivot(
        clean_df.filter(F.col("main_genre").isin(*genres)),
        create_local_df(clean_df.sparkSession, zip(genres), "main_genre string"),
        periods.position(F.col("year")),
        periods.column_names,
        F.avg("imdb_rating"),
    )


def unpivot_genre_trends(
    matrix: DataFrame,
    genres: Sequence[str] = TREND_GENRES,
    periods: Periods = TREND_PERIODS,
) -> DataFrame:
    """Unpivot ``build_genre_trend_matrix`` output into line chart points.

    Null cells are dropped without shifting the positions of the remaining points.
    """
    cells = F.posexplode(F.array(*periods.column_names)).alias(
        "index", "avg_imdb_rating"
    )
    position = F.col("index") + 1
    series_no = F.array_position(F.lit(list(genres)), F.col("main_genre"))
    return (
        matrix.select("main_genre", cells)
        .dropna()
        .select(
            "main_genre",
            series_no.cast("int").alias("series_no"),
            position.alias("position"),
            periods.label(position).alias("year_bin"),
            "avg_imdb_rating",
        )
    )


def common_genre_trends(
    clean_df: DataFrame, top_n: int = 5, periods: Periods = RELEASE_PERIODS
) -> DataFrame:
    """Return the film count and mean rating per period for the ``top_n`` most common genres."""
    period_stats = (
        clean_df.filter(F.isnotnull("main_genre"))
        .groupBy("main_genre", periods.position(F.col("year")).alias("position"))
        .agg(F.count("*").alias("n"), F.avg("imdb_rating").alias("avg_imdb_rating"))
    )
    # The collected list is bounded: one entry per period, plus one for out-of-range years.
    genre_stats = period_stats.groupBy("main_genre").agg(
        F.sum("n").alias("films"),
        F.collect_list(F.struct("position", "n", "avg_imdb_rating")).alias("cells"),
    )
    return (
        top_n_rows(
            genre_stats, ranking_order("films", "main_genre"), top_n, "genre_rank"
        )
        .select("main_genre", "genre_rank", F.inline("cells"))
        .dropna(subset="position")
        .withColumn("year_bin", periods.label(F.col("position")))
        .select("main_genre", "year_bin", "genre_rank", "n", "avg_imdb_rating")
    )

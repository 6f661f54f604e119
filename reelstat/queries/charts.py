"""Correlation and chart data queries over the cleaned films."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from reelstat.plans import charts, correlations
from reelstat.plans.cleaning import clean_films, clean_points, stage_clean_films
from reelstat.queries.sql_parts import (
    CLEAN_CTE,
    PERIOD_LABEL,
    PERIOD_NO,
    RATING_CORRELATIONS_CTE,
)
from reelstat.scratch import checkpoint_eagerly
from reelstat.sources.tables import read_films, read_studios

_TREND_GENRES_CTE = """
trend_genres (main_genre, series_no) AS (
    VALUES ('Thriller', 1), ('Comedy', 2), ('Fantasy', 3), ('Sci-Fi', 4), ('Action', 5)
)"""
_PERIOD_FILTERS = [
    f"FILTER (year BETWEEN {start} AND {start + 4}) AS p{start}_{start + 4}"
    for start in range(1975, 2025, 5)
]
_TREND_LINES_CTE = """
points AS (
    SELECT unnest(['length', 'rank_in_year']) AS predictor, unnest([length, rank_in_year]) AS x,
           imdb_rating AS y
    FROM clean
), lines AS (
    SELECT predictor, count(x) AS n, nullif(regr_slope(y, x), 'NaN') AS slope,
           nullif(regr_intercept(y, x), 'NaN') AS intercept
    FROM points GROUP BY predictor
)"""


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_films(read_films(spark, data_dir))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each numeric predictor with the rating, excluding nulls pairwise."""
    return correlations.rating_correlations(_clean(spark, data_dir)).drop("position")


TARGET_CORRELATIONS_SQL = f"""
WITH {CLEAN_CTE}, {RATING_CORRELATIONS_CTE} SELECT predictor, n, r FROM rating_correlations
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between all numeric variables to detect collinearity."""
    return correlations.correlation_matrix(_clean(spark, data_dir))


CORRELATION_MATRIX_SQL = f"WITH {CLEAN_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS variable_a, '{b}' AS variable_b, regr_count({a}, {b})::BIGINT AS n,
           nullif(corr({a}, {b}), 'NaN') AS r
    FROM clean
    """
    for a, b in combinations(
        ["imdb_rating", "length", "year", "worldwide_gross_numeric", "rank_in_year"], 2
    )
)


def predictor_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric predictors by correlation strength, test significance and select the top two."""
    return correlations.screen_predictors(_clean(spark, data_dir))


def correlation_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data: each predictor's rating correlation, label and label position."""
    return charts.build_correlation_bars(
        correlations.rating_correlations(_clean(spark, data_dir))
    )


CORRELATION_CHART_DATA_SQL = f"""
WITH {CLEAN_CTE}, {RATING_CORRELATIONS_CTE}
SELECT position, ['Length', 'Year', 'Gross', 'Rank in Year'][position] AS predictor, r,
       round(r, 3) AS label, r + if(r >= 0, 0.02, -0.04) AS label_y
FROM rating_correlations
"""


def trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit separate simple linear regressions of rating on length and on box-office rank."""
    return charts.trend_lines(clean_points(read_films(spark, data_dir)))


TREND_LINES_SQL = f"WITH {CLEAN_CTE}, {_TREND_LINES_CTE} SELECT * FROM lines"


def scatter_trend_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data: point counts and fitted values for rating vs. length and rank."""
    return charts.build_scatter_points(
        checkpoint_eagerly(clean_points(read_films(spark, data_dir)))
    )


SCATTER_TREND_DATA_SQL = f"""
WITH {CLEAN_CTE}, {_TREND_LINES_CTE}
SELECT predictor, x, y, count(*) AS n, intercept + slope * x AS fitted
FROM points JOIN lines USING (predictor)
WHERE x IS NOT NULL
GROUP BY ALL
"""


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 200 cleaned films per genre for scatter plots."""
    return charts.sample_films_by_genre(stage_clean_films(read_films(spark, data_dir)))


def studio_gross_top8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data: the top eight studios by gross, in billions, with labels."""
    return charts.build_studio_gross_bars(_clean(spark, data_dir))


STUDIO_GROSS_TOP8_SQL = f"""
WITH {CLEAN_CTE}
SELECT row_number() OVER (ORDER BY gross_billions DESC, studio) AS rank_no, *,
       '$' || printf('%.1fB', gross_billions) AS label
FROM (SELECT studio, sum(worldwide_gross_numeric) / 1e9 AS gross_billions FROM clean GROUP BY ALL)
WHERE studio IS NOT NULL AND gross_billions IS NOT NULL
QUALIFY rank_no <= 8
"""


def studio_period_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot gross in billions by five-year period for every lookup studio, keeping null cells."""
    return charts.build_studio_gross_matrix(
        _clean(spark, data_dir), read_studios(spark, data_dir)
    )


STUDIO_PERIOD_MATRIX_SQL = f"""
WITH {CLEAN_CTE}
SELECT studio_name, {", ".join(f"sum(worldwide_gross_numeric / 1e9) {p}" for p in _PERIOD_FILTERS)}
FROM studio_lookup LEFT JOIN clean ON studio = studio_name
GROUP BY studio_name
"""


def genre_rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the mean rating of five predefined genres by five-year period from 1975 to 2019."""
    return charts.build_genre_trend_matrix(_clean(spark, data_dir))


GENRE_RATING_TRENDS_SQL = f"""
WITH {CLEAN_CTE}, {_TREND_GENRES_CTE}
SELECT main_genre, {", ".join(f"avg(imdb_rating) {p}" for p in _PERIOD_FILTERS[:9])}
FROM trend_genres LEFT JOIN clean USING (main_genre)
GROUP BY main_genre
"""


def unpivot_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the genre trend matrix into line chart points, dropping null cells."""
    return charts.unpivot_genre_trends(
        charts.build_genre_trend_matrix(_clean(spark, data_dir))
    )


UNPIVOT_PRESENT_SQL = f"""
WITH {CLEAN_CTE}, {_TREND_GENRES_CTE}
SELECT main_genre, series_no, {PERIOD_NO} AS position, {PERIOD_LABEL} AS year_bin,
       avg(imdb_rating) AS avg_imdb_rating
FROM trend_genres JOIN clean USING (main_genre)
WHERE year BETWEEN 1975 AND 2019
GROUP BY ALL
"""


def common_genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating trends for the top five main genres by film count."""
    return charts.common_genre_trends(_clean(spark, data_dir))


COMMON_GENRE_TRENDS_SQL = f"""
WITH {CLEAN_CTE}, common AS (
    SELECT main_genre, row_number() OVER (ORDER BY count(*) DESC, main_genre) AS genre_rank
    FROM clean WHERE main_genre IS NOT NULL GROUP BY main_genre QUALIFY genre_rank <= 5
)
SELECT main_genre, {PERIOD_LABEL} AS year_bin, genre_rank, count(*) AS n,
       avg(imdb_rating) AS avg_imdb_rating
FROM common JOIN clean USING (main_genre)
WHERE year BETWEEN 1975 AND 2024
GROUP BY ALL
"""

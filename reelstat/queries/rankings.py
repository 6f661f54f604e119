"""Rankings and sorted exports of the raw film listing."""

from pyspark.sql import DataFrame, SparkSession

from reelstat.jobs.exports import export_by_period, export_listing
from reelstat.plans import rankings
from reelstat.queries.sql_parts import EXACT_GROSS, PERIOD_LABEL, PERIOD_NO, RATING_SUM
from reelstat.scratch import create_scratch_dir
from reelstat.sources.tables import read_films


def top_studios_by_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five studios with the largest total gross, to the cent."""
    return rankings.top_studios_by_gross(read_films(spark, data_dir))


TOP_STUDIOS_BY_GROSS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_gross_usd DESC NULLS LAST, studio NULLS LAST) AS rank_no, *
FROM (SELECT studio, sum({EXACT_GROSS}) AS total_gross_usd FROM films GROUP BY studio)
QUALIFY rank_no <= 5
"""


def top_grossing_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-grossing films across all years, after deduplication."""
    return rankings.get_top_grossing_films(read_films(spark, data_dir))


TOP_GROSSING_MOVIES_SQL = f"""
SELECT row_number() OVER (ORDER BY gross_exact DESC, title, year, studio) AS rank_no, *
FROM (SELECT DISTINCT {EXACT_GROSS} AS gross_exact, title, year, studio FROM films)
WHERE gross_exact IS NOT NULL
QUALIFY rank_no <= 100
"""


def rank_all_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every film by rating within its release year."""
    return rankings.rank_films_per_year(read_films(spark, data_dir))


RANK_ALL_MOVIES_SQL = """
SELECT year,
       row_number() OVER (
           PARTITION BY year ORDER BY imdb_rating DESC NULLS LAST, title, studio
       ) AS rank_per_year,
       title, imdb_rating, studio
FROM films
"""


def top_movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-rated films per year, sorted by year descending."""
    return rankings.get_top_films_per_year(read_films(spark, data_dir))


TOP_MOVIES_PER_YEAR_SQL = f"{RANK_ALL_MOVIES_SQL} QUALIFY rank_per_year <= 5"


def top_studios_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five studios per year by sum of ratings, sorted by year descending."""
    return rankings.get_top_studios_per_year(read_films(spark, data_dir))


TOP_STUDIOS_PER_YEAR_SQL = f"""
SELECT year,
       row_number() OVER (
           PARTITION BY year ORDER BY {RATING_SUM} DESC NULLS LAST, studio
       ) AS rank_per_year,
       studio, {RATING_SUM}::DOUBLE AS total_imdb_rating
FROM films
GROUP BY year, studio
QUALIFY rank_per_year <= 5
"""


def top_genre_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top main genre per year by sum of ratings, sorted by year descending."""
    return rankings.get_top_genre_per_year(read_films(spark, data_dir))


TOP_GENRE_PER_YEAR_SQL = f"""
SELECT year, main_genre, {RATING_SUM}::DOUBLE AS total_imdb_rating
FROM films
GROUP BY year, main_genre
QUALIFY row_number() OVER (PARTITION BY year ORDER BY {RATING_SUM} DESC NULLS LAST, main_genre) = 1
"""


def top_listed_genres_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five genres per year by sum of ratings, including secondary genres."""
    return rankings.top_listed_genres_per_year(read_films(spark, data_dir))


TOP_LISTED_GENRES_PER_YEAR_SQL = f"""
SELECT year,
       row_number() OVER (
           PARTITION BY year ORDER BY {RATING_SUM} DESC NULLS LAST, genre
       ) AS rank_per_year,
       genre, count(*) AS film_rows, {RATING_SUM}::DOUBLE AS total_imdb_rating
FROM (SELECT *, unnest(list_distinct([main_genre, genre_2, genre_3])) AS genre FROM films)
WHERE genre NOT IN ('', 'None')
GROUP BY year, genre
QUALIFY rank_per_year <= 5
"""


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full listing, globally sorted by year descending, then by rank and gross."""
    return export_listing(
        read_films(spark, data_dir), create_scratch_dir(spark, "listing")
    )


def bin_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin films into labelled five-year periods and write them partitioned by period."""
    return export_by_period(
        read_films(spark, data_dir), create_scratch_dir(spark, "periods")
    )


BIN_LABELLED_SQL = (
    f"SELECT *, {PERIOD_NO} AS bin_no, {PERIOD_LABEL} AS year_bin FROM films"
)

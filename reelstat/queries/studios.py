"""Queries over the raw film listing and the studio lookup table."""

from pyspark.sql import DataFrame, SparkSession

from reelstat.jobs.ad_hoc import run_sql
from reelstat.plans import studios
from reelstat.queries.sql_parts import EXACT_GROSS, RATING_SUM
from reelstat.sources.tables import FILM_TABLE, STUDIO_TABLE, read_films, read_studios


def headquarters_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return film count, mean rating and earliest founding year per headquarters.

    Rows are sorted by film count descending.
    """
    return studios.headquarters_summary(
        read_films(spark, data_dir), read_studios(spark, data_dir)
    )


HEADQUARTERS_SUMMARY_SQL = f"""
SELECT studio_hq, total_films,
       sign(millionths) * ((abs(millionths) + 5000 * rated) // (10000 * nullif(rated, 0))) / 100
           AS avg_imdb_rating,
       oldest_studio_founded
FROM (
    SELECT headquarters AS studio_hq, count(title) AS total_films, count(imdb_rating) AS rated,
           ({RATING_SUM} * 1000000)::HUGEINT AS millionths,
           min(founded_year) AS oldest_studio_founded
    FROM films JOIN studio_lookup ON studio = studio_name
    GROUP BY headquarters
)
"""


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join films to their studio's headquarters, founding year and parent company."""
    return studios.join_studio_details(
        read_films(spark, data_dir), read_studios(spark, data_dir)
    )


LOOKUP_JOIN_SQL = """
SELECT films.*, headquarters, founded_year, parent_company
FROM films JOIN studio_lookup ON studio = studio_name
"""


def unlisted_studios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return studios missing from the lookup table, with film counts and likely matches."""
    return studios.unlisted_studios(
        read_films(spark, data_dir), read_studios(spark, data_dir)
    )


UNLISTED_STUDIOS_SQL = """
SELECT studio, count(*) AS film_rows,
       (SELECT min(studio_name) FROM studio_lookup
        WHERE lower(trim(studio_name, ' ')) = lower(trim(studio, ' '))) AS likely_studio
FROM films ANTI JOIN studio_lookup ON studio = studio_name
GROUP BY studio
"""


def parent_company_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return film count, total gross, mean rating and top-grossing studio per parent company."""
    films = read_films(spark, data_dir)
    return studios.summarize_parent_companies(films, read_studios(spark, data_dir))


PARENT_COMPANY_SUMMARY_SQL = f"""
SELECT parent_company, count(DISTINCT studio) AS studios, count(*) AS film_rows,
       sum({EXACT_GROSS}) AS total_gross_usd, avg(imdb_rating) AS avg_imdb_rating,
       first(studio ORDER BY studio_gross DESC NULLS LAST, studio) AS top_studio
FROM (SELECT *, sum({EXACT_GROSS}) OVER (PARTITION BY studio) AS studio_gross FROM films)
JOIN studio_lookup ON studio = studio_name
GROUP BY parent_company
"""


def studio_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return film count, rating sum, gross and share of annual gross per studio and year."""
    return studios.compute_studio_year_totals(read_films(spark, data_dir))


STUDIO_YEAR_TOTALS_SQL = f"""
SELECT *, total_gross_usd / nullif(sum(total_gross_usd) OVER (PARTITION BY year), 0) AS gross_share
FROM (
    SELECT year, studio, count(*) AS film_rows, sum(imdb_rating) AS total_imdb_rating,
           sum({EXACT_GROSS}) AS total_gross_usd
    FROM films GROUP BY year, studio
)
"""

# Top three parent companies per year by number of releases.
BUSIEST_OWNERS_SQL = """
WITH studio_years AS (
    SELECT year, studio, COUNT(*) AS releases FROM films GROUP BY year, studio
), owner_years AS (
    SELECT year, parent_company, CAST(SUM(releases) AS BIGINT) AS releases
    FROM studio_years JOIN studio_lookup ON studio = studio_name
    GROUP BY year, parent_company
), placed AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY year ORDER BY releases DESC, parent_company) AS place
    FROM owner_years
)
SELECT year, CAST(place AS BIGINT) AS rank_per_year, parent_company, releases
FROM placed
WHERE place <= 3
ORDER BY year DESC NULLS LAST, rank_per_year
"""


def sql_query(
    spark: SparkSession, data_dir: str, sql: str = BUSIEST_OWNERS_SQL
) -> DataFrame:
    """Run an ad hoc Spark SQL query against the ``films`` and ``studio_lookup`` tables."""
    tables = {
        FILM_TABLE: read_films(spark, data_dir),
        STUDIO_TABLE: read_studios(spark, data_dir),
    }
    return run_sql(spark, sql, tables)


SQL_QUERY_SQL = BUSIEST_OWNERS_SQL

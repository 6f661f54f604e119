"""Cleaning and data quality queries for the film listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from reelstat.jobs.validation import validate_films
from reelstat.operators.profile import profile_columns
from reelstat.plans import cleaning, quality
from reelstat.queries.sql_parts import (
    CLEAN_CTE,
    EXACT_GROSS,
    FILLED_FIELDS,
    NUMERIC_GROSS,
    STRIPPED_GROSS,
)
from reelstat.schema import FILM_SCHEMA
from reelstat.sources.databases import get_configured_database
from reelstat.sources.tables import read_films


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse gross, fill blanks, and drop incomplete rows, duplicates and length outliers."""
    return cleaning.clean_films(read_films(spark, data_dir))


CLEAN_MOVIES_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after each cleaning stage and the IQR fences applied to length."""
    return cleaning.count_rows_by_stage(read_films(spark, data_dir))


CLEANING_STAGE_COUNTS_SQL = f"""
WITH {CLEAN_CTE}
SELECT (SELECT count(*) FROM films) AS raw_rows,
       (SELECT count(imdb_rating + length) FROM films) AS complete_rows,
       (SELECT count(*) FROM distinct_films) AS distinct_rows,
       (SELECT count(*) FROM clean) AS clean_rows, *
FROM length_fences
"""


def length_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films that cleaning drops as length outliers, for review."""
    return cleaning.length_outliers(read_films(spark, data_dir))


LENGTH_OUTLIERS_SQL = f"""
WITH {CLEAN_CTE}
SELECT distinct_films.*, if(length < lower_fence, 'short', 'long') AS side,
       if(length < lower_fence, lower_fence, upper_fence) AS fence
FROM distinct_films JOIN length_fences ON length < lower_fence OR length > upper_fence
"""


def cleaning_impact_by_studio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each studio's row count, gross and mean rating before and after cleaning."""
    return quality.summarize_cleaning_impact(read_films(spark, data_dir))


CLEANING_IMPACT_BY_STUDIO_SQL = f"""
WITH {CLEAN_CTE}, stages AS (
    SELECT true AS is_raw, studio, imdb_rating, {EXACT_GROSS} AS gross FROM films
    UNION ALL SELECT false, studio, imdb_rating, {EXACT_GROSS} FROM clean
)
SELECT studio, count(*) FILTER (is_raw) AS raw_rows, count(*) FILTER (NOT is_raw) AS clean_rows,
       sum(gross) FILTER (is_raw) AS raw_gross_usd,
       sum(gross) FILTER (NOT is_raw) AS clean_gross_usd,
       avg(imdb_rating) FILTER (is_raw) AS raw_avg_rating,
       avg(imdb_rating) FILTER (NOT is_raw) AS clean_avg_rating
FROM stages GROUP BY studio
"""


def money_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each gross as a decimal and as a double. Unparseable values become null."""
    return quality.parse_gross_values(read_films(spark, data_dir))


MONEY_PARSE_SQL = f"""
SELECT title, year, worldwide_gross, {STRIPPED_GROSS} AS stripped, {EXACT_GROSS} AS gross_exact,
       {NUMERIC_GROSS} AS gross_numeric
FROM films
"""


def unreadable_gross_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each unparseable gross format and the number of rows it affects."""
    return quality.summarize_unparseable_gross(read_films(spark, data_dir))


UNREADABLE_GROSS_REPORT_SQL = f"""
SELECT regexp_replace(worldwide_gross, '[0-9]+', '9', 'g') AS shape,
       if(gross_numeric IS NULL, 'all', 'exact') AS lost_from, count(*) AS film_rows,
       min(worldwide_gross) AS example
FROM ({MONEY_PARSE_SQL})
WHERE worldwide_gross IS NOT NULL AND gross_exact IS NULL
GROUP BY ALL
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column: null, empty and distinct counts, plus min, max and mean if numeric."""
    return profile_columns(read_films(spark, data_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{column.name}' AS column_name, count(*) AS n_rows, count(*) - count(cell) AS null_count,
           count(*) FILTER (cell::VARCHAR = '') AS empty_count,
           count(DISTINCT cell) AS distinct_count,
           min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
    FROM (
        SELECT {column.name} AS cell,
               {"NULL" if column.dataType == StringType() else column.name}::DOUBLE AS number
        FROM films
    )
    """ for column in FILM_SCHEMA)


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate film rows, including those that match only after blanks are filled."""
    return quality.find_duplicate_films(read_films(spark, data_dir))


DUPLICATE_ROWS_REPORT_SQL = f"""
SELECT {FILLED_FIELDS}, sum(n)::BIGINT AS copies, count(*) AS raw_variants
FROM (SELECT *, count(*) AS n FROM films GROUP BY ALL)
GROUP BY ALL
HAVING sum(n) > 1
"""


def conflicting_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (title, year) keys with multiple rows after cleaning and summarize the differences."""
    return quality.find_conflicting_listings(
        cleaning.clean_films(read_films(spark, data_dir))
    )


CONFLICTING_MOVIES_SQL = f"""
WITH {CLEAN_CTE}
SELECT title, year, count(*) AS versions, count(DISTINCT studio) AS studios,
       min(imdb_rating) AS min_imdb_rating, max(imdb_rating) AS max_imdb_rating,
       min(length) AS min_length, max(length) AS max_length
FROM clean
WHERE title <> '' AND year IS NOT NULL
GROUP BY title, year
HAVING count(*) > 1
"""


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct titles per studio."""
    return quality.estimate_distinct_titles(read_films(spark, data_dir))


def film_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the films that pass validation and quarantine the rest with all their failed rules."""
    return validate_films(read_films(spark, data_dir), get_configured_database(spark))


FILM_VALIDATION_JOB_SQL = f"""
SELECT * EXCLUDE (failed), failed = '' AS accepted, nullif(failed, '') AS failed_rules
FROM (
    SELECT *, concat_ws(',',
        if(imdb_rating BETWEEN 1 AND 10, NULL, 'imdb_rating'),
        if(length > 0, NULL, 'length'),
        if(rank_in_year NOT BETWEEN 1 AND 10, 'rank_in_year', NULL),
        if(rating NOT IN ('', 'Not Rated', 'G', 'PG', 'PG-13', 'R'), 'rating', NULL),
        if(worldwide_gross <> '' AND {NUMERIC_GROSS} IS NULL, 'worldwide_gross', NULL)
    ) AS failed
    FROM films
)
"""


def rank_gross_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per year, how often the source ranks of a film pair contradict their gross."""
    columns = ("year", "rank_in_year", cleaning.GROSS)
    return quality.compute_rank_concordance(
        cleaning.clean_films(read_films(spark, data_dir), *columns)
    )


RANK_GROSS_AGREEMENT_SQL = f"""
WITH {CLEAN_CTE}, ranked AS (
    SELECT year, rank_in_year AS place, worldwide_gross_numeric AS gross FROM clean
    WHERE year IS NOT NULL AND place IS NOT NULL AND gross IS NOT NULL
)
SELECT year, sqrt(count(*))::BIGINT AS n,
       count(*) FILTER (a.place < b.place AND a.gross > b.gross) AS agreeing_pairs,
       count(*) FILTER (a.place < b.place AND a.gross < b.gross) AS contradicting_pairs,
       n * (n - 1) // 2 - agreeing_pairs - contradicting_pairs AS tied_pairs,
       contradicting_pairs / nullif(agreeing_pairs + contradicting_pairs, 0) AS contradiction_share
FROM ranked a JOIN ranked b USING (year)
GROUP BY year
"""

"""Clean the raw film listing into the dataset used by every statistic and model.

Steps, in order: fill blank genres and certificates, drop films missing a rating or length,
deduplicate, and drop length outliers using the IQR fences of the remaining rows. Blanks are filled
before deduplication so that a blank and its default value compare as equal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.functions.money import money_as_double
from reelstat.operators.duplicates import distinct_rows, fill_blanks
from reelstat.operators.outliers import (
    FENCE_COLUMNS,
    find_outliers,
    drop_outliers,
    build_fence_predicate,
    with_integer_fences,
    is_within_fences,
)
from reelstat.schema import FILM_COLUMNS
from reelstat.scratch import checkpoint_eagerly, staged

# Default values for blank fields.
BLANK_DEFAULTS = {"genre_2": "None", "genre_3": "None", "rating": "Not Rated"}

REQUIRED_COLUMNS = ("imdb_rating", "length")
GROSS = "worldwide_gross_numeric"
POINT_COLUMNS = ("length", "rank_in_year", "imdb_rating")


def gross() -> Column:
    """Parse the gross in dollars as a double, or null if the string is not numeric."""
    return money_as_double("worldwide_gross").alias(GROSS)


def filter_complete_films(films: DataFrame) -> DataFrame:
    """Fill blanks and keep films that have a rating and a length. Supports streaming input."""
    return fill_blanks(films.select(*FILM_COLUMNS), BLANK_DEFAULTS).dropna(
        subset=REQUIRED_COLUMNS
    )


def distinct_films(films: DataFrame) -> DataFrame:
    """Deduplicate complete films on all columns, comparing the gross as a raw string."""
    return distinct_rows(filter_complete_films(films), FILM_COLUMNS)


def clean_films(films: DataFrame, *columns: str) -> DataFrame:
    """Return the clean films with numeric gross, as a lazy plan with one scan and one big shuffle.

    The quartiles and the result each read the full shuffle output. If ``columns`` are given, it is
    read once, eagerly, and both use a materialized copy of those columns instead.
    """
    deduplicated = distinct_films(films)
    if not columns:
        return drop_outliers(deduplicated, "length").select("*", gross())
    projected = deduplicated.select("*", gross()).select(
        *dict.fromkeys(["length", *columns])
    )
    return drop_outliers(staged(projected), "length").select(*columns)


def stage_clean_films(films: DataFrame, *columns: Column | str) -> DataFrame:
    """Clean the films eagerly and materialize the result for multi-pass analyses.

    If ``columns`` are given, only those are materialized.
    """
    deduplicated = distinct_films(films).select("*", gross())
    staged_df = staged(
        deduplicated.select(F.col("length").alias("_length"), *(columns or ["*"]))
    )
    return staged_df.filter(build_fence_predicate(staged_df, "_length")).drop("_length")


def count_points(films: DataFrame) -> DataFrame:
    """Count the films, as ``n``, for each combination of length, rank and rating."""
    return films.groupBy(*POINT_COLUMNS).agg(F.count("*").alias("n"))


def clean_points(films: DataFrame) -> DataFrame:
    """Return ``count_points`` of the clean films, the only input the main rating model needs.

    Aggregating before removing outliers means that the deduplicated rows are read only once.
    """
    return drop_outliers(count_points(distinct_films(films)), "length", weight="n")


def length_outliers(films: DataFrame) -> DataFrame:
    """Return the films that cleaning drops as too ``short`` or ``long``, with the fence crossed."""
    films_with_fences = with_integer_fences(distinct_films(films), "length")
    return find_outliers(films_with_fences, "length", "short", "long")


def count_rows_by_stage(films: DataFrame) -> DataFrame:
    """Return one row with the row count after each cleaning stage and the fences applied."""
    duplicate_counts = distinct_rows(
        filter_complete_films(films), FILM_COLUMNS, count=F.count("*")
    )
    length_counts = duplicate_counts.groupBy("length").agg(
        F.sum("count").alias("copies"), F.count("*").alias("n")
    )
    stage_counts = with_integer_fences(
        checkpoint_eagerly(length_counts), "length", weight="n"
    ).agg(
        F.zeroifnull(F.sum("copies")).alias("complete_rows"),
        F.zeroifnull(F.sum("n")).alias("distinct_rows"),
        F.zeroifnull(F.sum(F.when(is_within_fences("length"), F.col("n")))).alias(
            "clean_rows"
        ),
        *(F.max(column).alias(column) for column in FENCE_COLUMNS),
    )
    return stage_counts.select(films.agg(F.count("*")).scalar().alias("raw_rows"), "*")

"""Rankings of films, studios and genres.

Rankings use the raw listing, including duplicates. A null year, studio or genre forms its own
group. Sums are exact and ties are broken by name, so the results are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.functions.fixed_point import exact_sum
from reelstat.functions.money import money_as_decimal, sum_money
from reelstat.operators.ranking import (
    ranking_order,
    filter_top_n_candidates,
    add_global_row_numbers,
    add_group_row_numbers,
    top_n_distinct_rows,
    top_n_per_group,
    top_n_rows,
)
from reelstat.plans.cleaning import BLANK_DEFAULTS
from reelstat.scratch import checkpoint_eagerly

DEFAULT_TOP_N = 5
YEARLY_RANK = "rank_per_year"
TOTAL_RATING = "total_imdb_rating"

FILM_RANKING_SCHEMA = (
    "year int, rank_per_year bigint, title string, imdb_rating double, studio string"
)

_FILM_RANKING_COLUMNS = ("title", "imdb_rating", "studio")


def yearly_ranking_order() -> list[Column]:
    """Return the output sort order for yearly rankings: newest year first, then by rank."""
    return [F.desc_nulls_last("year"), F.asc(YEARLY_RANK)]


def _film_order() -> list[Column]:
    return ranking_order("imdb_rating", "title", "studio")


def top_studios_by_gross(films_df: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """The studios with the largest total gross, to the cent."""
    totals_df = films_df.groupBy("studio").agg(
        sum_money("worldwide_gross").alias("total_gross_usd")
    )
    return _rank_studios_by_gross(totals_df, top_n)


def _rank_studios_by_gross(totals_df: DataFrame, top_n: int) -> DataFrame:
    return top_n_rows(
        totals_df, ranking_order("total_gross_usd", "studio"), top_n, "rank_no"
    )


def get_top_grossing_films(films_df: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the highest-grossing films, deduplicated regardless of how the gross is formatted."""
    amount = money_as_decimal("worldwide_gross").alias("gross_exact")
    listings_df = films_df.select(amount, "title", "year", "studio")
    return top_n_distinct_rows(listings_df, "gross_exact", top_n, "rank_no")


def get_top_films_per_year(
    films_df: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the highest-rated films per year. Unrated films rank last."""
    candidates_df = filter_top_n_candidates(
        films_df.select("year", *_FILM_RANKING_COLUMNS),
        ["year"],
        F.col("imdb_rating"),
        top_n,
    )
    ranked_df = top_n_per_group(
        candidates_df, ["year"], _film_order(), top_n, YEARLY_RANK
    )
    return ranked_df.select("year", YEARLY_RANK, *_FILM_RANKING_COLUMNS).orderBy(
        *yearly_ranking_order()
    )


def rank_films_per_year(films_df: DataFrame) -> DataFrame:
    """Rank every film within its year, using the same ordering as ``get_top_films_per_year``."""
    ranked_df = add_group_row_numbers(
        films_df.select("year", *_FILM_RANKING_COLUMNS),
        ["year"],
        _film_order(),
        YEARLY_RANK,
    )
    return ranked_df.select("year", YEARLY_RANK, *_FILM_RANKING_COLUMNS)


def sum_ratings(films_df: DataFrame, *keys: str) -> DataFrame:
    """Compute the exact sum of ratings by year and ``keys``. Supports streaming DataFrames."""
    return films_df.groupBy("year", *keys).agg(
        exact_sum("imdb_rating").alias(TOTAL_RATING)
    )


def _leaders(totals_df: DataFrame, name_col: str, top_n: int) -> DataFrame:
    ranked_df = top_n_per_group(
        totals_df, ["year"], ranking_order(TOTAL_RATING, name_col), top_n, YEARLY_RANK
    )
    return ranked_df.select("year", YEARLY_RANK, *totals_df.columns[1:]).orderBy(
        *yearly_ranking_order()
    )


def get_top_studios_per_year(
    films_df: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top studios per year by sum (not mean) of ratings."""
    return _leaders(sum_ratings(films_df, "studio"), "studio", top_n)


def get_top_genre_per_year(films_df: DataFrame) -> DataFrame:
    """Return the main genre with the highest sum of ratings in each year."""
    return _leaders(sum_ratings(films_df, "main_genre"), "main_genre", 1).drop(
        YEARLY_RANK
    )


def compute_aggregate_rankings(
    films_df: DataFrame, top_n: int = DEFAULT_TOP_N
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compute the top studios by gross, top studios per year and top genre per year in one scan."""
    amount = money_as_decimal("worldwide_gross").cast("decimal(28,2)")
    keys = ["year", "studio", "main_genre"]
    grouping_sets = [["studio"], ["year", "studio"], ["year", "main_genre"]]
    totals_df = checkpoint_eagerly(
        films_df.withColumn("amount", amount)
        .groupingSets(grouping_sets, *keys)
        .agg(
            F.array_compact(
                F.array(*(F.when(F.grouping(k) == 0, k) for k in keys))
            ).alias("by"),
            F.sum("amount").alias("total_gross_usd"),
            exact_sum("imdb_rating").alias(TOTAL_RATING),
        )
    )
    studio_df, studio_year_df, genre_year_df = (
        totals_df.filter(F.col("by") == F.lit(cols)) for cols in grouping_sets
    )
    return (
        _rank_studios_by_gross(studio_df.select("studio", "total_gross_usd"), top_n),
        _leaders(
            studio_year_df.select("year", "studio", TOTAL_RATING), "studio", top_n
        ),
        _leaders(
            genre_year_df.select("year", "main_genre", TOTAL_RATING), "main_genre", 1
        ),
    )


def top_listed_genres_per_year(
    films_df: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top genres per year by sum of ratings, counting a film once per listed genre."""
    exploded_genre = F.explode(
        F.array_distinct(F.array("main_genre", "genre_2", "genre_3"))
    )
    totals_df = (
        films_df.select("year", "imdb_rating", exploded_genre.alias("genre"))
        .filter(~F.col("genre").isin("", BLANK_DEFAULTS["genre_2"]))
        .groupBy("year", "genre")
        .agg(
            F.count("*").alias("film_rows"),
            exact_sum("imdb_rating").alias(TOTAL_RATING),
        )
    )
    return _leaders(totals_df, "genre", top_n)


def build_sorted_listing(films_df: DataFrame) -> DataFrame:
    """Assign each film a global ``position``: newest year first, then box-office rank and gross."""
    amount = money_as_decimal("worldwide_gross").alias("gross_exact")
    listing_df = films_df.select("year", "rank_in_year", amount, "title", "studio")
    sort_order = [
        F.desc_nulls_last("year"),
        F.asc_nulls_first("rank_in_year"),
        F.desc_nulls_last("gross_exact"),
    ]
    return add_global_row_numbers(listing_df, sort_order, "position").select(
        "position", *listing_df.columns
    )

"""Film aggregates by studio, headquarters and parent company.

Studio names are matched exactly, including case, whitespace and Unicode normalization form. The
summaries pre-aggregate films to one row per studio before joining the studio lookup table, so
large studios do not cause join skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.money import sum_money
from reelstat.operators.joins import join_lookup

STUDIO_RATINGS_SQL = """
SELECT studio,
       COUNT(title) AS titled_films,
       COUNT(imdb_rating) AS rated_films,
       SUM(TRY_CAST(imdb_rating AS DECIMAL(28, 6))) AS exact_sum,
       SUM(imdb_rating) AS floating_sum,
       MAX(ABS(imdb_rating)) AS largest
FROM {films}
GROUP BY studio
"""

# Truncate the mean to three decimals before rounding, as plain division would round it twice. If a
# rating or mean would overflow the decimal, fall back to the floating-point sum instead of failing.
HEADQUARTERS_SQL = """
SELECT s.headquarters AS studio_hq,
       SUM(r.titled_films) AS total_films,
       CASE WHEN MAX(r.largest) < 1e22 AND ABS(SUM(r.floating_sum)) < 1e15 * SUM(r.rated_films)
            THEN DOUBLE(ROUND((SUM(r.exact_sum) DIV (SUM(r.rated_films) * 0.001)) * 0.001, 2))
            ELSE ROUND(TRY_DIVIDE(SUM(r.floating_sum), SUM(r.rated_films)), 2)
       END AS avg_imdb_rating,
       MIN(s.founded_year) AS oldest_studio_founded
FROM {studio_ratings} AS r
JOIN {studios} AS s ON r.studio = s.studio_name
GROUP BY s.headquarters
ORDER BY total_films DESC, studio_hq
"""

HEADQUARTERS_SCHEMA = "studio_hq string, total_films bigint, avg_imdb_rating double, oldest_studio_founded int"


def studio_ratings(films_df: DataFrame) -> DataFrame:
    """Compute title and rating counts and the exact rating sum per studio. Supports streaming."""
    return films_df.sparkSession.sql(STUDIO_RATINGS_SQL, films=films_df)


def aggregate_ratings_by_headquarters(
    ratings_df: DataFrame, studios_df: DataFrame
) -> DataFrame:
    """Roll up ``studio_ratings`` by headquarters, sorted by film count descending."""
    return ratings_df.sparkSession.sql(
        HEADQUARTERS_SQL, studio_ratings=ratings_df, studios=studios_df
    )


def headquarters_summary(films_df: DataFrame, studios_df: DataFrame) -> DataFrame:
    """Return the titled film count, mean rating and earliest founding year per headquarters.

    Only studios with at least one film are included.
    """
    return aggregate_ratings_by_headquarters(studio_ratings(films_df), studios_df)


def join_studio_details(films_df: DataFrame, studios_df: DataFrame) -> DataFrame:
    """Enrich films with details from the studio lookup table, dropping unmatched films."""
    lookup_df = studios_df.withColumnRenamed("studio_name", "studio")
    return join_lookup(films_df.filter(F.isnotnull("studio")), lookup_df, ["studio"])


def unlisted_studios(films_df: DataFrame, studios_df: DataFrame) -> DataFrame:
    """Find studios missing from the lookup table, with their film counts and any likely match."""
    counts_df = films_df.groupBy("studio").agg(F.count("*").alias("film_rows"))
    normalized_names_df = studios_df.groupBy(
        F.lower(F.trim("studio_name")).alias("spelling")
    ).agg(F.min("studio_name").alias("likely_studio"))
    return (
        counts_df.join(studios_df, F.col("studio") == F.col("studio_name"), "left_anti")
        .join(
            normalized_names_df, F.lower(F.trim("studio")) == F.col("spelling"), "left"
        )
        .drop("spelling")
    )


def summarize_parent_companies(films_df: DataFrame, studios_df: DataFrame) -> DataFrame:
    """Return studio and film counts, gross, mean rating and top-grossing studio per parent."""
    totals_df = films_df.groupBy(F.col("studio").alias("studio_name")).agg(
        F.count("*").alias("films"),
        sum_money("worldwide_gross").alias("gross"),
        F.sum("imdb_rating").alias("rating_sum"),
        F.count("imdb_rating").alias("rated"),
    )
    sort_key = F.struct(F.isnull("gross"), F.negative("gross"), "studio_name")
    return (
        totals_df.join(studios_df, "studio_name")
        .groupBy("parent_company")
        .agg(
            F.count("*").alias("studios"),
            F.sum("films").alias("film_rows"),
            F.sum("gross").alias("total_gross_usd"),
            F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_imdb_rating"),
            F.min(sort_key)["studio_name"].alias("top_studio"),
        )
    )


def compute_studio_year_totals(films_df: DataFrame) -> DataFrame:
    """Compute the film count, rating sum, gross and share of annual gross per studio and year."""
    totals_df = films_df.groupBy("year", "studio").agg(
        F.count("*").alias("film_rows"),
        F.sum("imdb_rating").alias("total_imdb_rating"),
        sum_money("worldwide_gross").alias("total_gross_usd"),
    )
    studio_gross = F.col("total_gross_usd")
    year_window = Window.partitionBy("year")
    share = F.try_divide(
        studio_gross.cast("double"),
        F.sum(studio_gross).over(year_window).cast("double"),
    )
    return totals_df.withColumn("gross_share", share)

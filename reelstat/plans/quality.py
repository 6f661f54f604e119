"""Data quality reports on the film listing and the impact of cleaning it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.money import (
    money_as_decimal,
    money_as_double,
    strip_money_formatting,
    sum_money,
)
from reelstat.operators.concordance import count_concordance_pairs
from reelstat.operators.duplicates import find_duplicate_rows
from reelstat.plans.cleaning import BLANK_DEFAULTS, GROSS, clean_films
from reelstat.schema import FILM_COLUMNS

# 2**14 HyperLogLog registers give a standard error of 0.8% and use 8 KB per studio.
TITLE_SKETCH_BITS = 14

# Every scan task emits a sketch for a large studio, so spread the merge across this many tasks.
SKETCH_MERGE_PARTITIONS = 256


def parse_gross_values(films_df: DataFrame) -> DataFrame:
    """Return each film's gross as raw text, stripped text, an exact decimal and a double."""
    return films_df.select(
        "title",
        "year",
        "worldwide_gross",
        strip_money_formatting("worldwide_gross").alias("stripped"),
        money_as_decimal("worldwide_gross").alias("gross_exact"),
        money_as_double("worldwide_gross").alias("gross_numeric"),
    )


def summarize_unparseable_gross(films_df: DataFrame) -> DataFrame:
    """Count the unparseable gross values that totals silently exclude, grouped by pattern.

    ``shape`` is the raw value with each run of digits replaced by 9, so ``$12.5M`` and ``$7.25M``
    share a pattern. ``lost_from`` is ``all`` if the value is not numeric, and ``exact`` if only
    the decimal conversion returns null.
    """
    raw_gross = F.col("worldwide_gross")
    lost_from = F.when(money_as_double(raw_gross).isNull(), "all").otherwise("exact")
    return (
        films_df.filter(raw_gross.isNotNull() & money_as_decimal(raw_gross).isNull())
        .groupBy(
            F.regexp_replace(raw_gross, "[0-9]+", "9").alias("shape"),
            lost_from.alias("lost_from"),
        )
        .agg(F.count("*").alias("film_rows"), F.min(raw_gross).alias("example"))
    )


def find_duplicate_films(films_df: DataFrame) -> DataFrame:
    """Find duplicate rows after filling blanks, with ``copies`` and ``raw_variants`` counts."""
    return find_duplicate_rows(films_df.select(*FILM_COLUMNS), BLANK_DEFAULTS)


def find_conflicting_listings(clean_df: DataFrame) -> DataFrame:
    """Find (title, year) keys with multiple rows after cleaning and summarize the differences."""
    return (
        clean_df.filter((F.col("title") != "") & F.isnotnull("year"))
        .groupBy("title", "year")
        .agg(
            F.count("*").alias("versions"),
            F.count_distinct("studio").alias("studios"),
            F.min("imdb_rating").alias("min_imdb_rating"),
            F.max("imdb_rating").alias("max_imdb_rating"),
            F.min("length").alias("min_length"),
            F.max("length").alias("max_length"),
        )
        .filter(F.col("versions") > 1)
    )


def summarize_cleaning_impact(films_df: DataFrame) -> DataFrame:
    """Compare each studio's row count, gross and mean rating before and after cleaning."""

    def aggregate_by_studio(df: DataFrame, stage: str) -> DataFrame:
        return df.groupBy(F.col("studio").alias(f"{stage}_studio")).agg(
            F.count("*").alias(f"{stage}_rows"),
            sum_money("worldwide_gross").alias(f"{stage}_gross_usd"),
            F.avg("imdb_rating").alias(f"{stage}_avg_rating"),
        )

    join_condition = F.col("raw_studio").eqNullSafe(F.col("clean_studio"))
    joined_df = aggregate_by_studio(films_df, "raw").join(
        aggregate_by_studio(clean_films(films_df), "clean"), join_condition, "left"
    )
    return joined_df.select(
        F.col("raw_studio").alias("studio"),
        "raw_rows",
        F.zeroifnull("clean_rows").alias("clean_rows"),
        "raw_gross_usd",
        "clean_gross_usd",
        "raw_avg_rating",
        "clean_avg_rating",
    )


def estimate_distinct_titles(films_df: DataFrame) -> DataFrame:
    """Count titled rows and estimate distinct titles per studio, without shuffling the titles."""
    title = F.when(F.col("title") != "", F.col("title"))
    sketches_df = (
        films_df.withColumn("part", F.spark_partition_id() % SKETCH_MERGE_PARTITIONS)
        .groupBy("studio", "part")
        .agg(
            F.count(title).alias("n"),
            F.hll_sketch_agg(title, TITLE_SKETCH_BITS).alias("sketch"),
        )
    )
    return sketches_df.groupBy("studio").agg(
        F.sum("n").alias("titled_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_titles"),
    )


def compute_rank_concordance(clean_df: DataFrame) -> DataFrame:
    """Count the film pairs per year whose source ranks agree with or contradict their gross."""
    pair_counts_df = count_concordance_pairs(clean_df, "year", "rank_in_year", GROSS)
    n = F.col("n")
    untied_pairs = F.col("concordant") + F.col("discordant")
    return pair_counts_df.select(
        "year",
        n,
        # A lower rank number is better, so discordant pairs are the ones that agree with gross.
        F.col("discordant").alias("agreeing_pairs"),
        F.col("concordant").alias("contradicting_pairs"),
        ((n.cast("decimal(19,0)") * (n - 1) / 2).cast("bigint") - untied_pairs).alias(
            "tied_pairs"
        ),
        F.try_divide("concordant", untied_pairs).alias("contradiction_share"),
    )

"""Validate films against the documented value ranges before analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.functions.money import money_as_double
from reelstat.schema import FILM_COLUMNS
from reelstat.sources.databases import Database

ACCEPTED_TABLE = "accepted_films"
QUARANTINE_TABLE = "quarantined_films"
RULE_COUNT_TABLE = "broken_rule_counts"

CERTIFICATES = ("Not Rated", "G", "PG", "PG-13", "R")


def film_rules() -> dict[str, Column]:
    """Return a validation predicate per column. Only ``imdb_rating`` and ``length`` are required."""
    gross = F.col("worldwide_gross")
    return {
        "imdb_rating": F.isnotnull("imdb_rating") & F.col("imdb_rating").between(1, 10),
        "length": F.isnotnull("length") & (F.col("length") > 0),
        "rank_in_year": F.isnull("rank_in_year") | F.col("rank_in_year").between(1, 10),
        "rating": F.isnull("rating") | F.col("rating").isin("", *CERTIFICATES),
        "worldwide_gross": gross.isNull()
        | (gross == "")
        | money_as_double(gross).isNotNull(),
    }


def validate_films(films: DataFrame, database: Database) -> DataFrame:
    """Validate films and overwrite the accepted, quarantine and per-rule failure count tables.

    Returns all stored films with an ``accepted`` flag and a ``failed_rules`` column, which lists
    every rule the film violates and is null for valid films.
    """
    rules = film_rules()
    failed_rules = F.concat_ws(
        ",", *(F.when(~is_valid, name) for name, is_valid in rules.items())
    )
    checked_df = films.select(*FILM_COLUMNS, failed_rules.alias("failed_rules"))
    database.replace(
        ACCEPTED_TABLE, checked_df.filter("failed_rules = ''").drop("failed_rules")
    )
    database.replace(QUARANTINE_TABLE, checked_df.filter("failed_rules <> ''"))

    quarantined_df = database.read(QUARANTINE_TABLE)
    violations = F.split("failed_rules", ",")
    counts_df = quarantined_df.agg(
        *(F.count_if(F.array_contains(violations, name)).alias(name) for name in rules)
    )
    database.replace(
        RULE_COUNT_TABLE, counts_df.unpivot([], list(rules), "rule", "film_rows")
    )

    stored_df = database.read(ACCEPTED_TABLE).unionByName(
        quarantined_df, allowMissingColumns=True
    )
    return stored_df.select(
        *FILM_COLUMNS, F.isnull("failed_rules").alias("accepted"), "failed_rules"
    )

"""Load CSV files and build the four ranking reports."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.jobs.csv_load import bulk_load
from reelstat.plans import rankings
from reelstat.plans.rankings import TOTAL_RATING, YEARLY_RANK
from reelstat.sources.catalog import CatalogDatabase

REPORT_TABLE = "ranking_reports"


def run_ranking_report(csv_dir: str, database: CatalogDatabase) -> DataFrame:
    """Reload the typed film table from ``csv_dir``, then write and return the ranking reports.

    Every table is overwritten, so the job is idempotent regardless of where an earlier run stopped.
    """
    films = bulk_load(csv_dir, database)
    database.replace(REPORT_TABLE, ranking_reports(films))
    return database.read(REPORT_TABLE).orderBy(*_report_sort_order())


def ranking_reports(films: DataFrame) -> DataFrame:
    """Union the top studios by gross with each year's top films, studios and genre."""
    studio_gross_df, top_studios_df, top_genres_df = (
        rankings.compute_aggregate_rankings(films)
    )
    reports = [
        _entries("studio_gross", studio_gross_df, "studio", "total_gross_usd"),
        _entries(
            "film_rating",
            rankings.get_top_films_per_year(films),
            "studio",
            "imdb_rating",
        ),
        _entries("studio_rating", top_studios_df, "studio", TOTAL_RATING),
        _entries("genre_rating", top_genres_df, "main_genre", TOTAL_RATING),
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), reports
    )
    return combined_df.select("report", "year", "rank_no", "name", "title", "score")


def _entries(
    report_name: str, ranking_df: DataFrame, name_col: str, score_col: str
) -> DataFrame:
    renamed_df = ranking_df.withColumnsRenamed(
        {YEARLY_RANK: "rank_no", name_col: "name", score_col: "score"}
    )
    return renamed_df.withColumns(
        {"report": F.lit(report_name), "score": F.col("score").cast("double")}
    )


def _report_sort_order() -> list[Column]:
    return [F.asc("report"), F.desc_nulls_last("year"), F.asc("rank_no")]

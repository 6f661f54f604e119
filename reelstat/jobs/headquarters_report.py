"""Import film CSV files and a studio lookup table, then summarize films by headquarters."""

from pyspark.sql import DataFrame

from reelstat.jobs.csv_load import import_films
from reelstat.plans.studios import headquarters_summary
from reelstat.sources.databases import Database
from reelstat.sources.major_studios import create_major_studios_df
from reelstat.sources.tables import FILM_TABLE, STUDIO_TABLE


def import_tables(
    csv_dir: str, database: Database, studios: DataFrame | None = None
) -> None:
    """Overwrite the film and studio tables. ``studios`` defaults to the major studios."""
    import_films(csv_dir, database)
    database.replace(
        STUDIO_TABLE,
        create_major_studios_df(database.spark) if studios is None else studios,
    )


def run_headquarters_report(
    csv_dir: str, database: Database, studios: DataFrame | None = None
) -> DataFrame:
    """Run ``import_tables`` and summarize the stored tables with SQL."""
    import_tables(csv_dir, database, studios)
    return headquarters_summary(database.read(FILM_TABLE), database.read(STUDIO_TABLE))

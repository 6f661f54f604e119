"""Readers for the input tables. Each is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from reelstat.schema import CSV_LINE_SCHEMA, FEED_SCHEMA, FILM_SCHEMA, STUDIO_SCHEMA

FILM_TABLE = "films"
STUDIO_TABLE = "studio_lookup"
FEED_TABLE = "film_feed"
CSV_LINE_TABLE = "film_csv_lines"


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` in ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw film table. It has no primary key and may contain nulls and duplicate rows."""
    return spark.read.schema(FILM_SCHEMA).parquet(get_table_path(data_dir, FILM_TABLE))


def read_studios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the studio lookup table, one row per ``studio_name``."""
    return spark.read.schema(STUDIO_SCHEMA).parquet(
        get_table_path(data_dir, STUDIO_TABLE)
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of film inserts and updates, one row per message delivery."""
    return spark.read.schema(FEED_SCHEMA).parquet(get_table_path(data_dir, FEED_TABLE))


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of source CSV files, one row per line."""
    return spark.read.schema(CSV_LINE_SCHEMA).parquet(
        get_table_path(data_dir, CSV_LINE_TABLE)
    )

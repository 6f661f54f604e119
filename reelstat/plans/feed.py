"""Validation and deduplication rules for the film feed.

Each message is a full film record, keyed by exact title and year. The latest ``sent_at`` wins, and
ties go to the message ingested last (highest ``message_id``). Arrival time is not considered.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.operators.versions import get_latest_versions

FILM_KEY = ("title", "year")
FILM_VERSION = ("sent_at", "message_id")


def _rejection_reason() -> Column:
    return (
        F.when(F.isnull("title") | (F.col("title") == ""), "no_title")
        .when(F.isnull("year"), "no_year")
        .when(F.isnull("sent_at"), "no_sent_at")
    )


def filter_valid_messages(feed: DataFrame) -> DataFrame:
    """Return the messages that have a title, a year and a ``sent_at`` timestamp."""
    return feed.filter(_rejection_reason().isNull())


def filter_invalid_messages(feed: DataFrame) -> DataFrame:
    """Return the messages that fail validation, each with its rejection ``reason``."""
    return feed.withColumn("reason", _rejection_reason()).dropna(subset="reason")


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest valid message for each film."""
    return get_latest_versions(filter_valid_messages(feed), FILM_KEY, FILM_VERSION)

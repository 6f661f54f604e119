"""Schemas of the input tables."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FILM_SCHEMA = StructType(
    [
        StructField("main_genre", StringType()),
        StructField("genre_2", StringType()),
        StructField("genre_3", StringType()),
        StructField("imdb_rating", DoubleType()),
        StructField("length", IntegerType()),
        StructField("rank_in_year", IntegerType()),
        StructField("rating", StringType()),
        StructField("studio", StringType()),
        StructField("title", StringType()),
        StructField("worldwide_gross", StringType()),
        StructField("year", IntegerType()),
    ]
)
FILM_COLUMNS = tuple(FILM_SCHEMA.names)

# Maximum length, in characters, of each string column in the typed film table.
FILM_TEXT_LIMITS = {
    "main_genre": 100,
    "genre_2": 100,
    "genre_3": 100,
    "rating": 50,
    "studio": 255,
    "title": 255,
    "worldwide_gross": 100,
}

STUDIO_SCHEMA = StructType(
    [
        StructField("studio_name", StringType()),
        StructField("headquarters", StringType()),
        StructField("founded_year", IntegerType()),
        StructField("parent_company", StringType()),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("sent_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        *FILM_SCHEMA.fields,
    ]
)

CSV_LINE_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

"""Default studio reference data for users who do not supply their own."""

from pyspark.sql import DataFrame, SparkSession

from reelstat.frames import create_local_df
from reelstat.schema import STUDIO_SCHEMA

# The major Hollywood studios: name, headquarters, founding year and parent company.
MAJOR_STUDIOS = (
    (
        "Walt Disney Pictures",
        "Burbank, California, USA",
        1923,
        "The Walt Disney Company",
    ),
    ("Universal Pictures", "Universal City, California, USA", 1912, "Comcast"),
    ("Warner Bros", "Burbank, California, USA", 1923, "Warner Bros. Discovery"),
    (
        "20th Century Fox",
        "Los Angeles, California, USA",
        1935,
        "The Walt Disney Company",
    ),
    ("Paramount Pictures", "Los Angeles, California, USA", 1912, "Paramount Global"),
    (
        "Columbia Pictures",
        "Culver City, California, USA",
        1918,
        "Sony Pictures Entertainment",
    ),
    ("Pixar", "Emeryville, California, USA", 1986, "The Walt Disney Company"),
    ("Sony Pictures", "Culver City, California, USA", 1987, "Sony Group"),
)


def create_major_studios_df(spark: SparkSession) -> DataFrame:
    """Return the built-in studio list as a DataFrame with ``STUDIO_SCHEMA``."""
    return create_local_df(spark, MAJOR_STUDIOS, STUDIO_SCHEMA)

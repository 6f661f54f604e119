"""File stream sources and streaming deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from reelstat.operators.duplicates import distinct_rows
from reelstat.sources.csv_files import with_source_metadata
from reelstat.sources.paths import escape_glob

MAX_BYTES_PER_BATCH_KEY = "spark.reelstat.stream.maxBytesPerBatch"
DEFAULT_MAX_BYTES_PER_BATCH = 256 << 30


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Stream a single Parquet file, or all existing and future Parquet files in a directory."""
    # The file stream source accepts a directory or a glob, but not a plain file path.
    parent, separator, name = escape_glob(path.rstrip("/")).rpartition("/")
    name_glob = "{" + name.replace(",", "\\,") + "}"
    return (
        _create_stream_reader(spark)
        .schema(schema)
        .parquet(parent + separator + name_glob)
    )


def read_line_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the lines of all files under ``input_dir``. Files must be added atomically."""
    return with_source_metadata(
        _create_stream_reader(spark).text(input_dir, recursiveFileLookup=True)
    )


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader with a capped batch size, which bounds the work lost if a query stops."""
    max_bytes = spark.conf.get(
        MAX_BYTES_PER_BATCH_KEY, str(DEFAULT_MAX_BYTES_PER_BATCH)
    )
    # By default, Spark silently skips new files whose timestamp is more than a week old.
    return spark.readStream.options(maxBytesPerTrigger=max_bytes, maxFileAge="36500d")


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first occurs. Requires update output mode.

    ``dropDuplicates`` would send every duplicate of a row to the same task. An aggregation combines
    duplicates before the shuffle, but emits the row in every batch that contains it. A row is new
    if all its occurrences so far share one batch timestamp. State is never evicted, since a
    duplicate can arrive at any time.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        distinct_rows(timestamped_df, stream_df.columns, _is_new=is_new)
        .filter("_is_new")
        .drop("_is_new")
    )

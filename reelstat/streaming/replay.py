"""Replay historical data through a streaming job to backfill its tables or test restarts.

The data is delivered in successive batches. For each one, the job is restarted from its
checkpoint, as it would be by a scheduler.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.sources.line_archive import restore_files
from reelstat.streaming.arrivals import read_line_stream, read_parquet_stream
from reelstat.streaming.job import StreamJob


def split_feed_into_batches(
    feed_df: DataFrame, num_batches: int = 2
) -> list[DataFrame]:
    """Split the feed into equal-width ranges of ``received_at`` dates."""
    return _split_by_arrival(
        feed_df, F.unix_date(F.to_date("received_at")), num_batches
    )


def replay_feed(job: StreamJob, feed_df: DataFrame, num_batches: int = 2) -> DataFrame:
    """Replay the feed through a new ``job`` in arrival order and return its result."""
    landing_dir = f"{job.folder}/inbox"
    for batch_df in split_feed_into_batches(feed_df, num_batches):
        batch_df.write.parquet(landing_dir, mode="append")
        job.catch_up(read_parquet_stream(job.spark, landing_dir, feed_df.schema))
    return job.result()


def replay_files(
    job: StreamJob, archive_df: DataFrame, num_batches: int = 2
) -> DataFrame:
    """Replay archived CSV files through a new ``job`` in file ID order and return its result."""
    landing_dir = f"{job.folder}/inbox"
    for batch_df in _split_by_arrival(archive_df, F.col("file_id"), num_batches):
        restore_files(batch_df, landing_dir)
        job.catch_up(read_line_stream(job.spark, landing_dir))
    return job.result()


def _split_by_arrival(
    df: DataFrame, arrival_col: Column, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into equal-width ranges of the integer ``arrival_col``, with nulls first."""
    lower, upper = (
        bound or 0
        for bound in df.agg(F.min(arrival_col), F.max(arrival_col)).collect()[0]
    )
    boundaries = [
        lower + (upper - lower + 1) * i // num_batches for i in range(num_batches + 1)
    ]
    split_key = F.coalesce(arrival_col, F.lit(lower))
    return [
        df.filter(split_key.between(start, end - 1))
        for start, end in zip(boundaries, boundaries[1:])
    ]

"""Export results as Parquet datasets.

An export overwrites only a subdirectory with a fixed name, never the directory passed by the
caller, so any other contents are preserved.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.periods import RELEASE_PERIODS, Periods
from reelstat.plans.rankings import build_sorted_listing
from reelstat.sources.paths import escape_glob


def publish(
    df: DataFrame, output_dir: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the dataset ``name`` in ``output_dir`` with ``df``, then read it back."""
    path = f"{output_dir}/{name}"
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    written_df = df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
    return written_df.select(*df.columns)


def export_by_period(
    films: DataFrame, output_dir: str, periods: Periods = RELEASE_PERIODS
) -> DataFrame:
    """Write the films to ``films_by_period``, partitioned by period.

    Films outside all periods go to the default partition. Each task writes its own files, so there
    is no shuffle and a skewed period does not cause a straggler task.
    """
    binned_df = films.withColumn("bin_no", periods.position(F.col("year")))
    binned_df = binned_df.withColumn("year_bin", periods.label(F.col("bin_no")))
    return publish(binned_df, output_dir, "films_by_period", partition_by="year_bin")


def export_listing(films: DataFrame, output_dir: str) -> DataFrame:
    """Write the sorted listing to ``film_listing``. File name order matches the sort order."""
    return publish(build_sorted_listing(films), output_dir, "film_listing")

"""Reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelstat.sources.tables import get_table_path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: documents, labels, benchmark, pages, conversations or embeddings."""
    return spark.read.parquet(get_table_path(data_dir, table))

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from reelstat.llm.text_batches import (
    BATCH_BYTES_SETTING,
    to_binary_array,
    flatten_bytes,
    map_texts,
)


def test_sliced_array_bytes_round_trip():
    texts = pa.array(["skipped", "é", "", "last"])[1:]
    assert to_binary_array(*flatten_bytes(texts)).to_pylist() == [
        "é".encode(),
        b"",
        b"last",
    ]


def test_large_batch_is_processed_in_slices(spark, setting):
    setting(BATCH_BYTES_SETTING, "64m")
    large_texts_df = spark.range(6, numPartitions=1).select(
        F.expr(f"repeat(id, {1 << 20}) AS text")
    )
    slice_size_col = map_texts(
        spark, lambda batch: pa.array([len(batch)] * len(batch)), "long", F.col("text")
    )
    assert large_texts_df.select(slice_size_col).collect() == [(2,)] * 6


def test_nulls_and_invalid_utf8_are_sanitized(spark):
    texts_df = spark.sql(
        "SELECT string(raw) AS text FROM VALUES (NULL), (X'61FF62') AS t(raw)"
    )
    upper_col = map_texts(
        spark, lambda batch: pc.utf8_upper(batch), "string", F.col("text")
    )
    assert texts_df.select(upper_col).collect() == [("",), ("A\ufffdB",)]

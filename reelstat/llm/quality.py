"""Document quality classifier: boosted trees over full-text statistics.

The features use no word lists, so one model covers all languages with space-delimited words.
"""

import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.frames import create_local_df
from reelstat.llm.boosting import BoostingParams, TreeEnsemble, train_boosted_trees
from reelstat.llm.text_batches import map_texts
from reelstat.operators.sampling import bounded_sample
from reelstat.sources.paths import escape_glob

MAX_TRAINING_ROWS = 30_000
ACCEPT_FROM = 0.5

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "quotes_and_brackets": b"\"'()[]{}<>",
    "symbols": b"#$%&*+-/=@\\^_`|~",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
STATISTICS = (
    *BYTE_CLASSES,
    "words",
    "word_length",
    "longest_word",
    "distinct_words",
    "single_use_words",
    "commonest_word",
    "lines",
    "line_length",
    "distinct_lines",
    "finished_lines",
)
_MEMBERS = np.array(
    [np.isin(range(256), list(byte_class)) for byte_class in BYTE_CLASSES.values()],
    float,
)
_SAVED_MODEL = (
    "statistics array<string>, feature array<array<int>>, threshold array<array<double>>,"
    " leaf array<array<double>>, prior double"
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Train a classifier for ``labels.quality`` (0 or 1) on up to ``max_rows`` labelled documents.

    Labels are sampled by a hash of ``doc_id``, so the model does not depend on partitioning.
    Null ids and other label values are ignored, and conflicting labels resolve to 0.
    Only the statistics of the sampled documents are collected to the driver, not their texts.
    """
    valid_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    sampled_labels = bounded_sample(valid_labels, "doc_id", max_rows)
    statistics = map_texts(
        docs.sparkSession, _compute_statistics_array, "array<double>", F.col("text")
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", statistics.alias("statistics"))
        .distinct()
        .orderBy(F.xxhash64("doc_id", "statistics"), "doc_id")
        .limit(max_rows)
        .toArrow()
    )
    features = examples["statistics"].combine_chunks().flatten().to_numpy()
    return train_boosted_trees(
        features.reshape(-1, len(STATISTICS)), examples["label"].to_numpy(), params
    )


def save_quality_model(spark: SparkSession, model: TreeEnsemble, path: str) -> None:
    """Save a model to a new ``path``, so that later batches can be scored with the same model."""
    trees = (array.tolist() for array in (model.feature, model.threshold, model.leaf))
    create_local_df(
        spark, [(STATISTICS, *trees, model.prior)], _SAVED_MODEL
    ).write.parquet(path)


def load_quality_model(spark: SparkSession, path: str) -> TreeEnsemble:
    """Load a saved model. Raises ``ValueError`` if it was trained on different ``STATISTICS``."""
    saved = spark.read.parquet(escape_glob(path)).first()
    if tuple(saved.statistics) != STATISTICS:
        raise ValueError(f"The model in {path} reads other statistics; train it again.")
    return TreeEnsemble(
        *map(np.array, (saved.feature, saved.threshold, saved.leaf)), saved.prior
    )


def score_quality(docs: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add or replace ``score``, the predicted probability that a row's text is high quality.

    Every row is scored, using only its text. Null text is treated as empty, and a model trained
    without labels scores every row 0.5.
    """
    return docs.withColumn("score", _score_column(docs.sparkSession, model))


def drop_low_quality(
    docs: DataFrame, model: TreeEnsemble, min_score: float = ACCEPT_FROM
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, with all columns unchanged."""
    return docs.filter(_score_column(docs.sparkSession, model) >= min_score)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. Most are ratios; empty text yields all zeros."""
    rows = [
        _compute_row_statistics(text)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return np.array(rows, float).reshape(-1, len(STATISTICS))


def _score_column(spark: SparkSession, model: TreeEnsemble) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(compute_text_statistics(texts)))

    return map_texts(spark, score_batch, "double", F.col("text"))


def _compute_statistics_array(texts: pa.Array) -> pa.Array:
    return pa.array(list(compute_text_statistics(texts)), pa.list_(pa.float64()))


def _compute_row_statistics(text: bytes) -> list[float]:
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), text.splitlines()
    word_counts = Counter(words)
    frequencies = list(word_counts.values())
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    return [
        *(_MEMBERS @ byte_counts / max(len(text), 1)).tolist(),
        len(words),
        len(text) / n_words,
        max(map(len, word_counts), default=0),
        len(word_counts) / n_words,
        frequencies.count(1) / n_words,
        max(frequencies, default=0) / n_words,
        len(lines),
        len(text) / n_lines,
        len(set(lines)) / n_lines,
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / n_lines,
    ]

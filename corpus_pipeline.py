"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, pseudonymize and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
labels and benchmark tables. Every stage except the last preserves the columns of ``docs``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.decontamination import drop_contaminated
from reelstat.llm.pii import pseudonymize_pii
from reelstat.llm.quality import drop_low_quality
from reelstat.llm.queries import quality_model, get_surrogate_key, token_digests
from reelstat.llm.simhash import drop_near_duplicates
from reelstat.llm.tables import read_table
from reelstat.scratch import staged
from reelstat.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Null text is treated as empty. If there are no labels, all documents are kept.
    """
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID per SimHash cluster. Texts with no words form a cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose benchmark overlap reaches 5%. Texts with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII and recompute ``n_chars`` if present. Null text stays null."""
    pseudonymized_df = pseudonymize_pii(docs, get_surrogate_key(spark))
    if "n_chars" not in docs.columns:
        return pseudonymized_df
    return pseudonymized_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with digests of the IDs and of the decoded text.

    Null text produces no token IDs.
    """
    return token_digests(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", pseudonymize),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging each result in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)

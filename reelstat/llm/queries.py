"""Predefined corpus queries: each takes ``(spark, data_dir)`` and applies one operator to a table.

Long outputs are reported as SHA-256 digests, which make runs easy to compare. Call the operators
directly to get the texts, spans and ids. A constant named ``<QUERY>_SQL`` holds the equivalent
DuckDB SQL for the corresponding query.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.boosting import TreeEnsemble
from reelstat.llm.bpe import decode_ids, encode_texts
from reelstat.llm.decontamination import compute_benchmark_overlap
from reelstat.llm.neighbours import build_index, find_nearest_neighbours
from reelstat.llm.pii import pseudonymize_pii
from reelstat.llm.quality import ACCEPT_FROM, score_quality, train_quality_model
from reelstat.llm.simhash import find_near_duplicate_groups
from reelstat.llm.substring_dedup import remove_repeated_substrings
from reelstat.llm.tables import read_table
from reelstat.llm.url_filter import ALLOW, BLOCK, classify_urls, site_rule
from reelstat.llm.urls import written_parts
from reelstat.llm.vocabulary import load_vocabulary

SURROGATE_KEY_SETTING = "spark.reelstat.surrogates.secret"
QUERY_EVERY = 100
SITE_RULES = (
    site_rule(ALLOW, "com", "/"),
    site_rule(BLOCK, "example.com", "/en/"),
    site_rule(ALLOW, "www.example.com", "/en/"),
    site_rule(BLOCK, "net", "/es/"),
    site_rule(BLOCK, "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's raw URL using the longest matching rule in ``SITE_RULES``."""
    classified_df = classify_urls(
        read_table(spark, data_dir, "pages"), SITE_RULES, parts=written_parts
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = """
WITH rules(site, folder, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, site || folder AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, folder)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || folder) DESC) = 1
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    overlap = compute_benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false, doc_id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark) t(is_item, id, text)
), places AS (
    SELECT *, unnest(range(1, len(words) + 1)) AS start FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width, words[start:start + 12] AS passage
    FROM places WHERE is_item AND (start = 1 OR start + 12 <= len(words))
), passages AS (
    SELECT id, start, width, words[start:start + width - 1] AS passage
    FROM places JOIN (SELECT DISTINCT width FROM windows) ON start + width - 1 <= len(words)
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + width)) AS place
        FROM passages JOIN windows USING (width, passage))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report digests of its ids and of the decoded text."""
    return token_digests(read_table(spark, data_dir, "documents")).drop("ids")


def token_digests(docs: DataFrame) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and decoded text."""

    @F.arrow_udf("string")
    def hash_token_ids(ids: pa.Array) -> pa.Array:
        packed = (row.values.to_numpy().astype("<u4") for row in ids)
        return pa.array(
            [hashlib.sha256(row).hexdigest() for row in packed], pa.string()
        )

    vocabulary = load_vocabulary()
    return decode_ids(
        encode_texts(docs.select("doc_id", "text"), vocabulary), vocabulary
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        hash_token_ids("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return find_nearest_neighbours(build_index(embeddings), queries, k=10)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with ``quality_model`` and flag those held out from training."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= ACCEPT_FROM).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def quality_model(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    """Train the quality classifier on two thirds of the labels, holding out the rest to test it."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the count and types of PII replaced."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize_pii(docs, get_surrogate_key(spark), report="replaced").select(
        "doc_id",
        "text",
        F.size("replaced").cast("long").alias("n_replaced"),
        F.array_join(F.sort_array(F.array_distinct("replaced.kind")), ",").alias(
            "kinds"
        ),
    )


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key. The default is public; override for real data."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "reelstat")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document bytes removed as repeats of 100+ bytes, and a digest of the remainder."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

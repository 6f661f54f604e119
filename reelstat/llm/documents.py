"""Column expressions and joins for tables with a ``doc_id`` and a ``text``."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_lowercase_words(text: Column | str, pattern: str) -> Column:
    """Extract all matches of ``pattern`` from the ASCII-lowercased text. Null yields no words."""
    return F.regexp_extract_all(ascii_lower(null_to_empty(text)), F.lit(pattern), 0)


def document_key() -> Column:
    """Build a non-null key that distinguishes documents even when ids are null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in ``row`` to avoid name clashes."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))

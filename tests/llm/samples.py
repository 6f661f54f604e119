"""Synthetic texts and DataFrames for the tests."""

import random

from reelstat.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "One",
    "two WORDS",
    "Émile ÉMILE émile İstanbul ΣΊΣΥΦΟΣ straße",
    "no\u00a0break\u2003and\u0085other\x1cspaces",
    "日本語のテキスト、句読点。🙂🙂 👩‍👩‍👧 e\u0301",
    "it's they're I'LL we'd 'tis ''s x'll' 'v",
    "nul\x00byte and back\\slash",
    "a" * 300,
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words. Different seeds share no long passage."""
    rng = random.Random(seed)
    syllables = "ba do fi gu ke lo mu ne po ri su té vo ße".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (n % 11 == 10) for n, word in enumerate(words))


def documents(spark, texts):
    """Create a documents DataFrame with IDs starting at 0 and up to three partitions."""
    return create_local_df(spark, enumerate(texts), DOCUMENT_SCHEMA).coalesce(3)


def with_conflicting_columns(df, *names):
    """Add constant columns to ``df`` whose names collide with those an operator uses."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))

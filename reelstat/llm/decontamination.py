"""Detect benchmark passages in documents with a prefix-filtered set join, using only Spark SQL.

Each window of a benchmark item is a set of word shingles. A document can contain the window only
if it has all of them, so with shingles ordered by frequency, the prefix filter needs just the
rarest one. The first scan counts how often the benchmark's shingles occur in the corpus. The second
joins document shingles to the prefixes, prunes candidate pairs by length and position, and verifies
the rest word by word. No text is shuffled, and a common phrase is never used as a join key if the
window has a rarer one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.documents import (
    document_key,
    to_keyed_rows,
    extract_lowercase_words,
    null_to_empty,
)
from reelstat.operators.joins import join_lookup
from reelstat.scratch import staged

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
WINDOW_WORDS = 13
SHINGLE_WORDS = 5
CONTAMINATION_THRESHOLD_PERCENT = 5
# Maximum number of 64-bit rows in the shingle prefilter bitmap, regardless of benchmark size.
BITMAP_ROWS = 1 << 20


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: float = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Measure each document's overlap with ``benchmark`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    A document word is a hit if it falls within an occurrence of a window, ignoring ASCII case. For
    each row of ``docs``, returns ``doc_id``, ``n_words``, ``n_hit``, ``spans`` (maximal runs of
    hits, zero-based and end-exclusive), ``item_ids`` (sorted and distinct) and ``contaminated``,
    which is true if there are hits and they make up at least ``threshold_percent`` of the words.

    Null and empty texts have no words. Each row is evaluated on its own text, even if its id is
    null or duplicated. Items with a null id produce hits but are omitted from ``item_ids``. Other
    columns are ignored.
    """
    n_words = F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN)).cast("long")
    matches_df = _find_window_matches(docs, benchmark, window_words).drop("n_words")
    return (
        docs.select(document_key().alias("key"), n_words.alias("n_words"))
        .join(matches_df, "key", "left")
        .select(
            "key.doc_id",
            "n_words",
            F.zeroifnull("n_hit").alias("n_hit"),
            F.coalesce("spans", F.array()).alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
        .withColumn("contaminated", _is_contaminated(threshold_percent))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: float = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop rows that ``compute_benchmark_overlap`` flags as contaminated, keeping all columns."""
    contaminated_df = _find_window_matches(docs, benchmark, window_words).filter(
        _is_contaminated(threshold_percent)
    )
    clean_df = join_lookup(
        to_keyed_rows(docs), staged(contaminated_df.select("key")), ["key"], "left_anti"
    )
    return clean_df.select("row.*")


def _is_contaminated(threshold_percent: float) -> Column:
    return (F.col("n_hit") > 0) & (
        F.col("n_hit") * 100 >= F.col("n_words") * threshold_percent
    )


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return one row per document that contains at least one benchmark window."""
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    window_shingles_df = staged(_window_shingles(benchmark, window_words))
    widths = sorted(window_shingles_df.agg(F.collect_set("width")).first()[0]) or [
        SHINGLE_WORDS
    ]
    doc_shingles_df = _document_shingles(docs, widths)
    frequencies_df = (
        _prefilter_by_bitmap(doc_shingles_df, window_shingles_df)
        .groupBy("shingle")
        .count()
    )
    prefixes_df = staged(_select_rarest_shingles(window_shingles_df, frequencies_df))

    # Carry into the join only the words that a window containing the shingle could cover.
    context_start = F.greatest(F.col("position") - (window_words - 1), F.lit(0))
    probes_df = _prefilter_by_bitmap(doc_shingles_df, prefixes_df).select(
        "key",
        "shingle",
        "position",
        F.size("words").cast("long").alias("n_words"),
        F.slice("words", context_start + 1, 2 * window_words - 1).alias("nearby"),
    )
    start = F.col("position") - F.col("offset")
    length = F.size("window")
    in_bounds = (length <= F.col("n_words")) & start.between(
        0, F.col("n_words") - length
    )
    is_match = F.slice("nearby", start - context_start + 1, length) == F.col("window")
    hit_positions = F.array_distinct(
        F.flatten(F.collect_set(F.sequence(start, start + length - 1)))
    )
    return (
        join_lookup(probes_df, prefixes_df, ["shingle"])
        .filter(F.when(in_bounds, is_match))
        .groupBy("key", "n_words")
        .agg(
            F.sort_array(hit_positions).alias("hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .withColumns(
            {
                "n_hit": F.size("hit").cast("long"),
                "spans": _positions_to_ranges(F.col("hit")),
            }
        )
        .drop("hit")
    )


def _window_shingles(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return a row per ``item_id``, ``window`` and ``shingle``, with ``offset`` and ``width``."""

    def explode_starts(words_col: str, length: int) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.greatest(F.size(words_col) - length, F.lit(0)))
        )

    return (
        benchmark.select(
            "item_id", extract_lowercase_words("text", WORD_PATTERN).alias("words")
        )
        .filter(F.size("words") > 0)
        .withColumn("start", explode_starts("words", window_words))
        .select(
            "item_id",
            F.slice("words", F.col("start") + 1, window_words).alias("window"),
        )
        .withColumn("offset", explode_starts("window", SHINGLE_WORDS))
        .withColumn("width", F.least(F.size("window"), F.lit(SHINGLE_WORDS)))
        .withColumn("shingle", _hash_shingle("window", F.col("offset"), SHINGLE_WORDS))
    )


def _document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return a row per word and width. Widths below ``SHINGLE_WORDS`` match very short items."""
    shingles = F.array(
        *(_hash_shingle("words", F.col("position"), width) for width in widths)
    )
    return (
        docs.select(
            document_key().alias("key"),
            extract_lowercase_words("text", WORD_PATTERN).alias("words"),
        )
        .select("key", "words", F.posexplode_outer("words").alias("position", "word"))
        .select("key", "words", "position", F.explode(shingles).alias("shingle"))
    )


def _hash_shingle(words_col: str, start: Column, width: int) -> Column:
    """Hash up to ``width`` words. Out-of-range positions are null, which the hash skips."""
    return F.xxhash64(*(F.get(words_col, start + i) for i in range(width)))


def _prefilter_by_bitmap(shingles_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Keep rows whose shingle is in ``lookup_df``. The bounded bitmap allows false positives."""
    bitmap_row = F.pmod(F.shiftright("shingle", 6), BITMAP_ROWS)
    bit_mask = F.expr("1L << int(shingle & 63)")
    bitmap_df = lookup_df.groupBy(bitmap_row.alias("bitmap_row")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    is_set = (bitmap_row == F.col("bitmap_row")) & (
        F.col("bits").bitwiseAND(bit_mask) != 0
    )
    return shingles_df.join(F.broadcast(bitmap_df), is_set, "left_semi")


def _select_rarest_shingles(
    window_shingles_df: DataFrame, frequencies_df: DataFrame
) -> DataFrame:
    """Select each window's rarest shingle. If no document has it, drop the window as unmatchable."""
    sort_key = F.struct(F.zeroifnull("count").alias("count"), "shingle", "offset")
    return (
        window_shingles_df.join(frequencies_df, "shingle", "left")
        .groupBy("item_id", "window")
        .agg(F.min(sort_key).alias("rarest"))
        .filter(F.col("rarest.count") > 0)
        .select("item_id", "window", "rarest.shingle", "rarest.offset")
    )


def _positions_to_ranges(positions: Column) -> Column:
    """Collapse sorted, distinct positions into (``start``, ``end``) ranges."""

    def run_boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda pos, i: ~F.get(positions, i + step).eqNullSafe(pos + step)
        )

    return F.zip_with(
        run_boundaries(-1),
        run_boundaries(1),
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )

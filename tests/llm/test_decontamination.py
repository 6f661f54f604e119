import random
import re

from reelstat.frames import create_local_df
from reelstat.llm import queries
from reelstat.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from reelstat.operators.joins import BROADCAST_LIMIT_SETTING
from tests.compare import assert_matches_sql, assert_same_rows, get_final_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    documents,
    generate_prose,
    with_conflicting_columns,
)

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(doc_id, text, items, size):
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = split_words(item)
        ngrams = {
            tuple(item[i : i + size]) for i in range(max(len(item) - size, 0) + 1)
        }
        width = min(size, len(item))
        for start in range(len(words) - width + 1 if item else 0):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_item_ids.add(item_id)
    contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(words)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(matched_item_ids - {None}),
        contaminated,
    )


def assert_matches_brute_force(spark, rows, items, size=13):
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENT_SCHEMA), "words", "key", "n_hit"
    )
    benchmark_df = with_conflicting_columns(
        create_local_df(spark, items, BENCHMARK_ITEM_SCHEMA), "window", "doc_id"
    )
    overlap_df = compute_benchmark_overlap(docs_df, benchmark_df, size).drop("spans")
    assert_same_rows(
        overlap_df, [brute_force_overlap(*row, items, size) for row in rows]
    )


def test_overlap_matches_brute_force_on_edge_cases(spark):
    long_item = generate_prose(1, 40)
    items = [
        (1, long_item),
        (1, long_item),
        (None, generate_prose(2, 13)),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (
            20,
            f"{generate_prose(3, 30_000)} {long_item.replace(' ', ', ')} {generate_prose(4, 30_000)}",
        ),
        (21, " ".join(long_item.split()[:12])),
        (22, " ".join(reversed(long_item.split()))),
        (23, long_item),
        (23, long_item),
        (23, generate_prose(5, 40)),
        (None, generate_prose(2, 13)),
        (None, "TWO_words"),
    ]
    assert_matches_brute_force(spark, rows, items)


def test_frequent_shingles_with_broadcast_disabled(spark, setting):
    setting(BROADCAST_LIMIT_SETTING, "0")
    rng = random.Random(0)

    def generate_text(max_words):
        return " ".join(rng.choices("abc", k=rng.randint(0, max_words)))

    rows = [(n, generate_text(80)) for n in range(60)]
    items = [(n, generate_text(12)) for n in range(12)]
    assert_matches_brute_force(spark, rows, items, size=7)


def test_flags_contamination_at_five_percent_overlap_and_reports_spans(spark):
    item = generate_prose(1, 13)
    texts = [
        f"{'x ' * 247}{item}",
        f"{'x ' * 248}{item}",
        f"{item} x {item} {item}",
        None,
    ]
    docs_df = documents(spark, texts)
    benchmark_df = create_local_df(spark, [(7, item)], BENCHMARK_ITEM_SCHEMA)
    overlap_df = (
        compute_benchmark_overlap(docs_df, benchmark_df)
        .orderBy("doc_id")
        .select("spans", "contaminated")
    )
    assert overlap_df.collect() == [
        ([(247, 260)], True),
        ([(248, 261)], False),
        ([(0, 13), (14, 40)], True),
        ([], False),
    ]
    clean_df = drop_contaminated(
        with_conflicting_columns(docs_df, "key", "row"), benchmark_df
    )
    assert_same_rows(
        clean_df, [(1, texts[1], "mine", "mine"), (3, None, "mine", "mine")]
    )


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "a b c")])
    assert_matches_brute_force(spark, [(1, "a b c")], [])


def test_corpus_contamination_matches_sql_without_python_udfs(spark, small_data):
    report_df = queries.benchmark_contamination(spark, small_data)
    assert_matches_sql(report_df, queries.BENCHMARK_CONTAMINATION_SQL, small_data)
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", get_final_plan(report_df))

import random

from pyspark.sql import functions as F

from reelstat.frames import create_local_df
from reelstat.llm.segment_tree import SegmentTree
from reelstat.llm.token_counts import apply_edits, attach_edits, count_tokens
from reelstat.scratch import staged
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    documents,
    generate_prose,
    with_conflicting_columns,
)

EDIT_SCHEMA = "doc_id long, start long, length long, insert string"
TEXT_FRAGMENTS = [*"'stl1. \né語", "  ", "'ll", "the", "ing"]


def count(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


def edited(text, edits):
    parts, cursor = [], 0
    for start, length, insert in sorted(set(edits)):
        parts += [text[cursor : max(start, cursor)], insert]
        cursor = max(cursor, start + length)
    return "".join(parts) + text[cursor:]


def test_segment_tree_locates_leaves_and_updates_sums():
    tree = SegmentTree.over([(3, 1), (0, 0), (4, 2), (2, 2), (5, 3)])
    actual = [tree.locate(position) for position in (-1, 2, 3, 8, 99)]
    assert actual == [(0, 0, 3), (0, 0, 3), (2, 3, 7), (3, 7, 9), (4, 9, 14)]
    tree.update(1, (6, 4))
    rebuilt = SegmentTree.over(tree.leaves())
    assert (tree.chars, tree.tokens) == (rebuilt.chars, rebuilt.tokens)
    assert (tree.chars[0], tree.tokens[0]) == (20, 12)


def test_token_counts_stay_exact_across_staged_edit_batches(
    spark, vocabulary, tokenizer
):
    rng = random.Random(0)

    def random_text(max_fragments):
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))

    def random_edit(text):
        lengths = rng.choice([0, 1, 2, 30]), rng.choice([0, 1, 2, 40])
        return rng.randint(0, len(text)), lengths[0], random_text(lengths[1])

    texts = [random_text(60) for _ in range(600)]
    counts_df = count_tokens(documents(spark, texts), vocabulary, leaf_chars=4)
    for _ in range(3):
        edits = [
            [random_edit(text) for _ in range(rng.randint(0, 5))] for text in texts
        ]
        rows = [
            (doc_id, *edit)
            for doc_id, doc_edits in enumerate(edits)
            for edit in doc_edits
        ]
        with_edits_df = attach_edits(
            counts_df, create_local_df(spark, rows, EDIT_SCHEMA)
        )
        counts_df = staged(apply_edits(with_edits_df, vocabulary, leaf_chars=4))
        texts = list(map(edited, texts, edits))
        expected = [
            (doc_id, text, count(tokenizer, text)) for doc_id, text in enumerate(texts)
        ]
        assert_same_rows(counts_df.select("doc_id", "text", "n_tokens"), expected)


def test_edit_to_long_text_reencodes_only_a_small_span(spark, vocabulary, tokenizer):
    text = generate_prose(1, 60_000)
    counts_df = count_tokens(documents(spark, [text, text]), vocabulary)
    edits_df = create_local_df(spark, [(0, 200_000, 9, "new words")], EDIT_SCHEMA)
    changed, unchanged = sorted(
        apply_edits(attach_edits(counts_df, edits_df), vocabulary).collect()
    )
    assert changed.n_tokens == count(
        tokenizer, edited(text, [(200_000, 9, "new words")])
    )
    assert 0 < changed.reencoded_chars < 400
    assert (unchanged.n_tokens, unchanged.reencoded_chars) == (
        count(tokenizer, text),
        0,
    )


def test_handles_edge_case_texts_and_empty_input(spark, vocabulary, tokenizer):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "n_tokens", "token_tree"
    )
    actual_df = count_tokens(docs_df, vocabulary).select("text", "n_tokens")
    assert_same_rows(
        actual_df, [(text, count(tokenizer, text)) for text in EDGE_CASE_TEXTS]
    )
    empty_df = count_tokens(documents(spark, []), vocabulary)
    assert apply_edits(
        attach_edits(empty_df, create_local_df(spark, [], EDIT_SCHEMA)), vocabulary
    ).isEmpty()


def test_handles_edge_case_edits_ids_and_missing_trees(spark, vocabulary, tokenizer):
    rows = [
        (1, "abc def"),
        (1, "abc def"),
        (2, None),
        (3, "gone"),
        (None, "stays"),
        (4, "no tree"),
    ]
    edits = [(1, None, None, "!"), (1, -5, 6, None), (1, 99, -1, "?"), (1, 99, -1, "?")]
    edits += [
        (2, 0, 0, "b"),
        (2, 0, 0, "a"),
        (3, 0, 99, ""),
        (None, 0, 1, ""),
        (9, 0, 1, ""),
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENT_SCHEMA).coalesce(2), "edits", "row"
    )
    tree_col = F.when(F.col("text") != "no tree", F.col("token_tree"))
    counts_df = count_tokens(docs_df, vocabulary).withColumn("token_tree", tree_col)
    actual_df = apply_edits(
        attach_edits(counts_df, create_local_df(spark, edits, EDIT_SCHEMA)), vocabulary
    )
    expected_texts = ["bc def!?", "bc def!?", "ab", "", "stays", "no tree"]
    expected = [(text, count(tokenizer, text), "mine") for text in expected_texts]
    assert_same_rows(actual_df.select("text", "n_tokens", "row"), expected)

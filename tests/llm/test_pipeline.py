import pytest

import corpus_pipeline
from reelstat.frames import create_local_df
from tests.llm.samples import generate_prose, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = generate_prose(500, 30)


def generate_corrupted_text(seed):
    """Generate deliberately corrupted prose as a low-quality test sample."""
    return generate_prose(seed, 60).upper().replace(" ", "!! ")


def write_input_tables(spark, data_dir, docs, labels, benchmark_items):
    tables = {
        "documents": with_conflicting_columns(
            create_local_df(spark, docs, DOCUMENT_SCHEMA), "key", "ids"
        ),
        "labels": create_local_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_local_df(
            spark, benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture
def folder(spark, tmp_path):
    long_text = generate_prose(100, 20_000)
    texts = [
        (n, generate_corrupted_text(n) if n < 10 else generate_prose(n, 60))
        for n in range(40)
    ]
    texts += [
        (40, generate_corrupted_text(40)),
        (41, long_text),
        (42, long_text + " more"),
        (41, long_text),
        (43, None),
        (44, ""),
    ]
    # The email address is synthetic test data.
    texts += [
        (45, f"{generate_prose(45, 60)} {BENCHMARK_TEXT}"),
        (46, f"{generate_prose(46, 60)} jo@example.org"),
    ]
    docs = [(n, text, None, None, text and len(text) or None) for n, text in texts]
    docs.append((None, generate_prose(47, 60), "en", "web", None))
    labels = [(n, int(n >= 10)) for n in range(40)] + [(43, 1), (44, 1)]
    return write_input_tables(
        spark, tmp_path, docs, labels, [(1, BENCHMARK_TEXT), (2, None)]
    )


def test_each_stage_produces_expected_output(spark, folder, tokenizer):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        stage_outputs.append(docs_df.collect())

    ids_by_stage = [
        sorted((row.doc_id for row in rows), key=str) for rows in stage_outputs
    ]
    high_quality_ids = list(range(10, 40))
    blank_ids = [n for n in (43, 44) if n in ids_by_stage[0]]
    assert (
        ids_by_stage[0] == [*high_quality_ids, 41, 41, 42, *blank_ids, 45, 46, None]
        and len(blank_ids) != 1
    )
    assert ids_by_stage[1] == [*high_quality_ids, 41, *blank_ids[:1], 45, 46, None]
    assert (
        ids_by_stage[2]
        == ids_by_stage[3]
        == ids_by_stage[4]
        == [*high_quality_ids, 41, *blank_ids[:1], 46, None]
    )

    decontaminated, pseudonymized, encoded = (
        {row.doc_id: row for row in rows} for rows in stage_outputs[2:]
    )
    assert [
        n for n in pseudonymized if pseudonymized[n].text != decontaminated[n].text
    ] == [46]
    assert "jo@example.org" not in pseudonymized[46].text and pseudonymized[
        46
    ].n_chars == len(pseudonymized[46].text)
    assert all(
        encoded[n].ids == tokenizer.encode(pseudonymized[n].text or "").ids
        for n in pseudonymized
    )


def test_empty_input_tables_produce_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], [], [])
    )
    assert result_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "ids",
    ]
    assert result_df.collect() == []

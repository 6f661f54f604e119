import zlib

import numpy as np
import pyarrow as pa
import pytest

from reelstat.frames import create_local_df
from reelstat.llm import quality, queries
from reelstat.llm.boosting import BoostingParams, train_boosted_trees
from reelstat.llm.quality import (
    STATISTICS,
    drop_low_quality,
    load_quality_model,
    save_quality_model,
    score_quality,
    compute_text_statistics,
    train_quality_model,
)
from reelstat.llm.tables import read_table
from tests.compare import assert_same_rows, records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(seed):
    """Generate deliberately corrupted prose as a low-quality test sample."""
    return generate_prose(seed, 80).upper().replace(" ", "$$$ ")


def test_computes_statistics_for_short_text():
    actual = dict(
        zip(
            STATISTICS,
            compute_text_statistics(pa.array(["Go go go.\nGo go go.\n#1 éé"]))[0],
        )
    )
    expected = {
        "words": 8,
        "distinct_words": 5 / 8,
        "single_use_words": 2 / 8,
        "lines": 3,
    }
    expected |= {"upper_case": 2 / 27, "beyond_ascii": 4 / 27, "finished_lines": 2 / 3}
    assert {name: actual[name] for name in expected} == expected
    assert not compute_text_statistics(pa.array([""])).any()


def test_boosted_trees_learn_xor_and_predictions_match_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)).astype(int)
    model = train_boosted_trees(
        features[:2000], labels[:2000], BoostingParams(trees=30, depth=3)
    )
    assert ((model.probability(features[2000:]) >= 0.5) == labels[2000:]).mean() > 0.97

    def traverse(row, tree, node=0):
        if node >= 7:
            return model.leaf[tree, node - 7]
        go_right = row[model.feature[tree, node]] > model.threshold[tree, node]
        return traverse(row, tree, 2 * node + 1 + int(go_right))

    margins = np.array(
        [sum(traverse(row, tree) for tree in range(30)) for row in features[:50]]
    )
    assert np.allclose(
        model.probability(features[:50]), 1 / (1 + np.exp(-model.prior - margins))
    )


def test_drops_low_quality_documents_and_scores_edge_case_texts(spark):
    docs_df = documents(
        spark,
        [
            generate_corrupted_text(n) if n % 3 == 0 else generate_prose(n, 80)
            for n in range(90)
        ],
    )
    labels = [(n, int(n % 3 > 0)) for n in range(90)] * 2 + [
        (None, 0),
        (1, None),
        (2, 7),
        (999, 1),
    ]
    model = train_quality_model(
        docs_df, create_local_df(spark, labels, LABEL_SCHEMA), max_rows=60
    )
    retrained_model = train_quality_model(
        docs_df.repartition(2), create_local_df(spark, labels[::-1], LABEL_SCHEMA), 60
    )
    assert np.array_equal(model.leaf, retrained_model.leaf)

    long_text = generate_prose(100, 100_000)
    unseen_df = with_conflicting_columns(
        documents(spark, [long_text, generate_corrupted_text(101), long_text]), "score"
    )
    assert_same_rows(
        drop_low_quality(unseen_df, model),
        [(0, long_text, "mine"), (2, long_text, "mine")],
    )
    edge_case_df = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "score")
    scores = {
        row.text: row.score for row in score_quality(edge_case_df, model).collect()
    }
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_model_trained_without_labels_keeps_all_documents(spark):
    model = train_quality_model(
        documents(spark, []), create_local_df(spark, [], LABEL_SCHEMA)
    )
    assert score_quality(documents(spark, ["x"]), model).first().score == 0.5
    assert drop_low_quality(documents(spark, ["x", None]), model).count() == 2
    assert score_quality(documents(spark, []), model).collect() == []


def test_held_out_accuracy_meets_threshold(spark, medium_data):
    rows = queries.quality_scores(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    labels = {
        row["doc_id"]: row["quality"] for row in records(medium_data, "FROM labels")
    }
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert len(is_correct) > 100 and np.mean(is_correct) >= 0.93


def test_held_out_labels_do_not_leak_into_training(spark, small_data, monkeypatch):
    def read_with_flipped_labels(spark, data_dir, name):
        df = read_table(spark, data_dir, name)
        quality_expr = (
            "if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
        )
        return df.selectExpr("doc_id", quality_expr) if name == "labels" else df

    model = queries.quality_model(spark, small_data)
    monkeypatch.setattr(queries, "read_table", read_with_flipped_labels)
    assert np.array_equal(queries.quality_model(spark, small_data).leaf, model.leaf)


def test_model_save_and_load_preserves_scores_and_rejects_feature_mismatch(
    spark, tmp_path, monkeypatch
):
    features = np.random.default_rng(0).normal(size=(300, len(STATISTICS)))
    model = train_boosted_trees(
        features, (features[:, 3] > 0).astype(int), BoostingParams(trees=5)
    )
    model_dir = str(tmp_path / "model[1]")
    save_quality_model(spark, model, model_dir)
    scores = load_quality_model(spark, model_dir).probability(features)
    assert scores.tolist() == model.probability(features).tolist()

    monkeypatch.setattr(quality, "STATISTICS", STATISTICS[::-1])
    with pytest.raises(ValueError, match="other statistics"):
        load_quality_model(spark, model_dir)

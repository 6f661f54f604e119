"""Tests for ranking, joining and reshaping skewed data, where one key has a third of the rows."""

import random
from collections import Counter
from itertools import combinations, groupby, product
from unittest.mock import Mock
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelstat.frames import create_local_df
from reelstat.jobs.exports import export_listing
from reelstat.operators.concordance import count_concordance_pairs
from reelstat.operators.correlation import correlations
from reelstat.operators.duplicates import find_duplicate_rows
from reelstat.operators.joins import BROADCAST_LIMIT_SETTING, join_lookup
from reelstat.operators.profile import profile_columns
from reelstat.operators.ranking import (
    filter_top_n_candidates,
    add_group_row_numbers,
    running_totals,
    top_n_distinct_rows,
    top_n_per_group,
)
from reelstat.operators.sampling import bounded_sample
from reelstat.operators.versions import build_version_history
from reelstat.queries.rankings import sort_rows
from reelstat.queries.sql_parts import EXACT_GROSS
from reelstat.sources.tables import read_films
from tests.compare import assert_same_rows, get_final_plan, records, collect_rows

NUM_ROWS = 24_000


@pytest.fixture
def skewed(spark, setting):
    """Disable AQE partition coalescing and return data where a third of the rows are identical."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 <> 1 THEN string(id % 400) END AS key",
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 11 <> 0 THEN id % 97 END AS score",
    )


def get_max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_row_numbers_match_window_function_and_split_hot_key(skewed):
    order = [F.desc_nulls_last("score")]
    numbered_df = add_group_row_numbers(skewed, ["key"], order, "place")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(*order))
    assert_same_rows(numbered_df, collect_rows(skewed.withColumn("place", row_number)))
    assert get_max_partition_size(numbered_df) < NUM_ROWS / 4


def test_running_totals_accumulate_across_partitions(skewed):
    df = skewed.fillna({"score": 0})
    order = [F.asc("score")]
    window = (
        Window.partitionBy("key")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    expected = collect_rows(df.withColumn("total", F.sum("score").over(window)))
    assert_same_rows(running_totals(df, ["key"], order, "score", "total"), expected)


def test_version_history_is_correct_under_skew_and_splits_hot_key(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    rows = [
        (n % 500 if n % 3 else -1, n, rng.choice([None, "", "a"]), -n)
        for n in range(6000)
    ]
    df = create_local_df(spark, rows, "key int, at int, state string, note int")
    expected = []
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        runs = [list(run) for _, run in groupby(group, key=lambda row: row[2])]
        ends = [*(run[0][1] for run in runs[1:]), None]
        for version, ((first, *repeats), end) in enumerate(zip(runs, ends), start=1):
            expected += [
                (*first, version, end),
                *((*row, None, None) for row in repeats),
            ]
    history_df = build_version_history(df, ["key"], ["at"], ignored=["note"])
    assert_same_rows(history_df, expected)
    assert max(history_df.rdd.glom().map(len).collect()) < len(rows) / 4


def test_top_n_is_unchanged_above_window_group_limit_threshold(skewed, setting):
    order = [F.asc_nulls_last("score")]
    expected = collect_rows(top_n_per_group(skewed, ["key"], order, 30, "place"))
    setting("spark.sql.optimizer.windowGroupLimitThreshold", "10")
    assert_same_rows(top_n_per_group(skewed, ["key"], order, 30, "place"), expected)


def test_candidate_filter_prunes_rows_and_preserves_top_n(skewed):
    df = skewed.withColumn("key", F.when(F.col("key") != "hot", F.length("key")))
    order = [F.desc_nulls_last("score")]
    candidates_df = filter_top_n_candidates(df, ["key"], F.col("score"), 3)
    expected = collect_rows(top_n_per_group(df, ["key"], order, 3, "place"))
    assert_same_rows(
        top_n_per_group(candidates_df, ["key"], order, 3, "place"), expected
    )
    assert candidates_df.filter("key = 3").count() < df.filter("key = 3").count() / 10


@pytest.mark.parametrize("places", [10, 300])
def test_top_n_distinct_rows_deduplicates_before_limit(skewed, places):
    scores_df = skewed.withColumn("score", -F.abs(F.col("score") - 7))
    order = [F.desc_nulls_last("score"), F.asc_nulls_last("key")]
    expected = collect_rows(scores_df.distinct().orderBy(*order).limit(places))
    result_df = top_n_distinct_rows(scores_df, "score", places, "place")
    assert collect_rows(result_df) == [
        (rank, *row) for rank, row in enumerate(expected, start=1)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_lookup_join_is_the_same_with_and_without_broadcast(
    spark, skewed, setting, how, limit
):
    setting(BROADCAST_LIMIT_SETTING, limit)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    labels = {"hot": "popular", None: "nameless", "5": "rare", "absent": "unused"}
    lookup_df = create_local_df(spark, labels.items(), "key string, label string")
    joined_df = join_lookup(skewed, lookup_df, ["key"], how)
    rows = collect_rows(skewed)
    expected = {
        "inner": [(*row, labels[row[0]]) for row in rows if row[0] in labels],
        "left": [(*row, labels.get(row[0])) for row in rows],
        "left_semi": [row for row in rows if row[0] in labels],
        "left_anti": [row for row in rows if row[0] not in labels],
    }
    assert Counter(collect_rows(joined_df)) == Counter(expected[how])
    assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == (limit != "0")


def test_shuffle_lookup_join_spreads_hot_key_across_partitions(skewed, setting):
    setting(BROADCAST_LIMIT_SETTING, "0")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = join_lookup(
        skewed, skewed.groupBy("key").agg(F.max("score").alias("best")), ["key"]
    )
    assert get_max_partition_size(joined_df) < NUM_ROWS / 4


def listing_order(row):
    year = row["year"]
    rank = row["rank_in_year"]
    gross = row["gross_exact"]
    return (
        year is None,
        -(year or 0),
        rank is not None,
        rank or 0,
        gross is None,
        -(gross or 0),
    )


def test_listing_has_every_film_once_in_order(spark, data_dir):
    actual = sorted(sort_rows(spark, data_dir).collect(), key=lambda row: row.position)
    films = records(
        data_dir, f"SELECT year, rank_in_year, {EXACT_GROSS}, title, studio FROM films"
    )
    assert [row.position for row in actual] == list(range(1, len(films) + 1))
    assert actual == sorted(actual, key=listing_order)
    assert Counter(row[1:] for row in actual) == Counter(
        tuple(film.values()) for film in films
    )


def test_listing_file_names_follow_row_order(spark, awkward_data, setting, tmp_path):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    films = read_films(spark, awkward_data)
    export_listing(films, str(tmp_path))
    files = sorted(Path(tmp_path, "film_listing").glob("*.parquet"))
    positions = [
        p for file in files for p in pq.read_table(file)["position"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == list(range(1, films.count() + 1))


def test_correlations_use_pairwise_deletion_and_are_null_for_constants(spark):
    rows = [
        (1.0, 2.0, 0.1, None),
        (2.0, None, 0.1, 5.0),
        (3.0, 6.0, 0.1, float("nan")),
    ] * 7
    df = create_local_df(
        spark, rows, "y double, double double, flat double, single double"
    )
    result_df = correlations(df, [(name, "y") for name in df.columns[1:]])
    expected = [("double", 14, 1.0), ("flat", 21, None), ("single", 7, None)]
    assert_same_rows(result_df.select("variable_a", "n", "r"), expected)


def test_counts_duplicate_variants_beyond_64_bit_mask(spark):
    rows = list(product([None, "", "x"], repeat=4))
    df = create_local_df(spark, rows * 2, "a string, b string, c string, d string")
    assert collect_rows(find_duplicate_rows(df, dict.fromkeys("abcd", "x"))) == [
        (*"xxxx", 162, 81)
    ]


def test_profile_distinguishes_integers_beyond_double_precision(spark):
    df = create_local_df(spark, [(2**60,), (2**60 + 1,), (None,)], "id bigint")
    assert collect_rows(profile_columns(df))[0][:5] == ("id", 3, 1, 0, 2)


def test_bounded_sample_is_partition_independent_and_keeps_all_rows_of_small_input(
    spark,
):
    first, second = (
        collect_rows(bounded_sample(spark.range(0, 5000, 1, n), "id", 40))
        for n in (1, 7)
    )
    assert first == second and len(set(first)) == 40
    assert bounded_sample(spark.range(30), "id", 40).count() == 30
    assert bounded_sample(spark.range(0), "id", 40).isEmpty()


def test_concordance_counts_match_brute_force(spark):
    rng = random.Random(0)
    points = [(rng.randrange(37) ** 3, rng.randrange(50)) for _ in range(300)]
    signs = [(x1 - x2) * (y1 - y2) for (x1, y1), (x2, y2) in combinations(points, 2)]
    df = create_local_df(
        spark, [(0, *point) for point in points], "part int, x int, y int"
    )
    expected = (
        0,
        300,
        sum(sign > 0 for sign in signs),
        sum(sign < 0 for sign in signs),
    )
    assert collect_rows(count_concordance_pairs(df, "part", "x", "y")) == [expected]


@pytest.mark.parametrize(("slices", "broadcast_bytes"), [("1", "1000000"), ("23", "0")])
def test_concordance_handles_nulls_duplicates_and_ties(
    spark, setting, slices, broadcast_bytes
):
    setting("spark.sql.shuffle.partitions", slices)
    setting(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    rng = random.Random(1)
    y_values = [-0.0, 0.0, 0.0, 0.0, -1.5, 2.5, 1e17]
    groups = {
        0: [(rng.randrange(-20, 20), rng.choice(y_values)) for _ in range(400)],
        1: [(3, 1.0)],
        2: [(3, 1.0), (3, 2.0)] * 2,
        3: [(x, 7.0) for x in range(30)],
    }
    incomplete_rows = [
        (None, 1, 1.0),
        (0, None, 1.0),
        (0, 1, None),
        (0, 1, float("nan")),
        (4, None, None),
    ]
    rows = [(group, *point) for group, points in groups.items() for point in points]
    expected = []
    for group, points in groups.items():
        signs = [
            (x1 - x2) * (y1 - y2) for (x1, y1), (x2, y2) in combinations(points, 2)
        ]
        expected.append(
            (group, len(points), sum(s > 0 for s in signs), sum(s < 0 for s in signs))
        )
    df = create_local_df(spark, rows + incomplete_rows, "part int, x int, y double")
    assert_same_rows(count_concordance_pairs(df, "part", "x", "y"), expected)


def test_concordance_is_empty_without_complete_rows(spark):
    df = create_local_df(spark, [(0, 1, None)], "part int, x int, y double")
    assert collect_rows(count_concordance_pairs(df, "part", "x", "y")) == []


def test_concordance_does_not_shuffle_rows_exploded_per_bit(spark, monkeypatch):
    running_totals_spy = Mock(wraps=running_totals)
    monkeypatch.setattr(
        "reelstat.operators.concordance.running_totals", running_totals_spy
    )
    df = spark.range(5000).selectExpr("0 AS part", "id % 16 AS x", "id AS y")
    plan = get_final_plan(count_concordance_pairs(df, "part", "x", "y"))
    # A binary tree over 16 distinct values has 15 internal nodes.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert running_totals_spy.call_args.args[0].count() <= 15 * num_partitions
    assert "Exchange" not in plan[plan.index("Window") : plan.index("Generate")]

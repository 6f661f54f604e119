"""Tests for physical plan properties that determine query performance at scale."""

import pytest
from pyspark.sql import functions as F

from reelstat.plans.cleaning import GROSS, clean_films
from reelstat.queries import charts, cleaning, rankings, studios
from reelstat.sources.tables import read_films
from tests.compare import assert_same_rows, get_final_plan, collect_rows


def find_film_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "studio_name" not in line
    ]


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_movies,
        cleaning.length_outliers,
        cleaning.conflicting_movies,
        charts.genre_rating_trends,
        charts.studio_period_matrix,
        charts.correlation_matrix,
        charts.studio_gross_top8,
    ],
)
def test_queries_on_cleaned_data_scan_films_once(spark, small_data, monkeypatch, query):
    plan = get_final_plan(query(spark, small_data))
    assert "ReusedExchange" in plan
    assert not any(slow_op in plan for slow_op in ("NestedLoop", "Cartesian", "Python"))

    films = read_films(spark, small_data)
    rows_read = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda title: rows_read.add(1) or title, "string", useArrow=False
    )
    instrumented_df = films.withColumn("title", counting_udf("title"))
    monkeypatch.setattr(f"{query.__module__}.read_films", lambda *_: instrumented_df)
    query(spark, small_data).collect()
    # Incomplete rows are filtered at the scan, before the UDF on title is evaluated.
    assert rows_read.value == films.dropna(subset=["imdb_rating", "length"]).count()


def test_rank_agreement_shuffles_full_rows_once(spark, small_data, written_plans):
    cleaning.rank_gross_agreement(spark, small_data)
    nodes = [line for plan in written_plans for line in plan.splitlines()]
    assert sum("Exchange" in node and "_text" in node for node in nodes) == 1


@pytest.mark.parametrize("columns", [("year", GROSS), ("title", "length")])
def test_cleaning_with_column_pruning_returns_same_rows(spark, awkward_data, columns):
    films = read_films(spark, awkward_data)
    assert_same_rows(
        clean_films(films, *columns), collect_rows(clean_films(films).select(*columns))
    )


def test_top_films_limits_rows_before_shuffle_and_prunes_columns(spark, small_data):
    plan = get_final_plan(rankings.top_movies_per_year(spark, small_data))
    assert "row_number(), 5, Partial" in plan
    assert all(
        "genre" not in scan and "gross" not in scan for scan in find_film_scans(plan)
    )


def test_films_are_aggregated_by_studio_before_join(spark, small_data):
    plan = get_final_plan(studios.headquarters_summary(spark, small_data))
    assert "HashAggregate(keys=[studio#" in plan[plan.index("Join") :]


def test_duplicate_rows_report_uses_single_shuffle(spark, small_data):
    assert (
        get_final_plan(cleaning.duplicate_rows_report(spark, small_data)).count(
            "Exchange"
        )
        == 1
    )


@pytest.mark.parametrize("query", [studios.lookup_join, cleaning.money_parse])
def test_row_level_queries_do_not_shuffle(spark, small_data, query):
    assert "Shuffle" not in get_final_plan(query(spark, small_data))


@pytest.mark.parametrize(
    "query",
    [
        rankings.top_movies_per_year,
        rankings.top_studios_per_year,
        rankings.top_genre_per_year,
    ],
)
def test_yearly_rankings_are_sorted_by_year_descending(spark, awkward_data, query):
    rows = [row.asDict() for row in query(spark, awkward_data).collect()]
    keys = [
        (row["year"] is None, -(row["year"] or 0), row.get("rank_per_year", 1))
        for row in rows
    ]
    assert keys == sorted(keys)

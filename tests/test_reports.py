"""Tests for reports, using small synthetic datasets and hand-calculated expected values."""

import pytest

from reelstat.frames import create_local_df
from reelstat.plans import charts, cleaning, rankings, studios
from reelstat.schema import STUDIO_SCHEMA
from tests.compare import assert_same_rows, collect_rows
from tests.samples import STUDIOS, Film, make_films_df


@pytest.fixture
def studio_list(spark):
    return create_local_df(spark, STUDIOS, STUDIO_SCHEMA)


@pytest.mark.parametrize(
    ("ratings", "mean"),
    [
        ([1.005], 1.01),
        ([-7.1, -7.15], -7.13),
        ([7.005, 7.005, 7.004999], 7.0),
        ([1e300, 0.0], 5e299),
        ([1e15, 7.0, -1e15], 2.33),
        ([1e300, -1e300, 7.0], 2.33),
        ([None], None),
    ],
)
def test_headquarters_mean_is_exact_before_rounding(spark, studio_list, ratings, mean):
    films = make_films_df(spark, [Film(imdb_rating=rating) for rating in ratings])
    summary_df = studios.headquarters_summary(films, studio_list)
    assert collect_rows(summary_df) == [("Northport", len(ratings), mean, 1920)]


def test_ties_on_decimal_sums_are_broken_by_studio_name(spark):
    ratings = [("Birch", 0.1), ("Birch", 0.2), (None, 0.3), ("Alder", 0.3), ("", None)]
    films = make_films_df(
        spark, [Film(studio=studio, imdb_rating=r) for studio, r in ratings]
    )
    ranked = rankings.get_top_studios_per_year(films).collect()
    assert [row.studio for row in ranked] == ["Alder", "Birch", None, ""]


def test_iqr_bounds_are_inclusive_and_computed_after_deduplication(spark):
    lengths = [69, 70, 100, 105, 110, 115, 120, 150, 151]
    duplicates = [Film(length=151, genre_2=blank) for blank in ["", None] * 10]
    films = make_films_df(
        spark, [*(Film(length=n) for n in [*lengths, None]), *duplicates]
    )
    assert collect_rows(cleaning.count_rows_by_stage(films)) == [
        (30, 29, 9, 7, 100, 120, 70, 150)
    ]
    for clean in (
        cleaning.clean_films,
        cleaning.stage_clean_films,
        cleaning.clean_points,
    ):
        assert_same_rows(clean(films).select("length"), zip(lengths[1:-1]))


def test_gross_share_is_null_when_year_total_is_zero(spark):
    films = [
        Film(studio="Alder", worldwide_gross="$5"),
        Film(studio="", worldwide_gross="-$5"),
    ]
    shares_df = studios.compute_studio_year_totals(make_films_df(spark, films)).select(
        "gross_share"
    )
    assert collect_rows(shares_df) == [(None,), (None,)]


def test_studio_with_negative_gross_ranks_above_null_gross(spark, studio_list):
    films = [
        Film(studio="Alder", worldwide_gross=""),
        Film(studio="Birch", worldwide_gross="-1"),
    ]
    summary_df = studios.summarize_parent_companies(
        make_films_df(spark, films), studio_list
    )
    assert collect_rows(summary_df) == [("Holt", 2, 2, -1, 7.0, "Birch")]


def test_constant_predictor_has_scatter_points_but_no_trend_line(spark):
    films = make_films_df(spark, [Film(length=100, imdb_rating=6.0), Film(length=120)])
    assert_same_rows(
        charts.build_scatter_points(cleaning.count_points(films)),
        [
            ("length", 100, 6.0, 1, 6.0),
            ("length", 120, 7.0, 1, 7.0),
            ("rank_in_year", 1, 6.0, 1, None),
            ("rank_in_year", 1, 7.0, 1, None),
        ],
    )


def test_empty_period_does_not_shift_later_points(spark):
    films = make_films_df(
        spark, [Film("Comedy", year=year) for year in (1975, 1989, 2020)]
    )
    points_df = charts.unpivot_genre_trends(charts.build_genre_trend_matrix(films))
    expected = [("Comedy", 2, 1, "1975-1979", 7.0), ("Comedy", 2, 3, "1985-1989", 7.0)]
    assert_same_rows(points_df, expected)

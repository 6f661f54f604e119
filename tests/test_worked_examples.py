"""End-to-end query tests on small synthetic datasets with hand-calculated expected values."""

import math

import pytest

from reelstat.queries import all_queries
from tests.compare import assert_same_rows
from tests.samples import STUDIOS, Film, write_data_folder

QUERIES = all_queries()

# The fitted rating is 2 + 0.05 * length - 0.5 * rank, with residuals +0.25, -0.25, -0.25, +0.25.
CORNER_CASE_FILMS = [
    Film(title="A", length=100, rank_in_year=1, imdb_rating=6.75, worldwide_gross="$3"),
    Film(
        title="B",
        length=100,
        rank_in_year=3,
        imdb_rating=5.25,
        worldwide_gross="$1",
        studio="",
    ),
    Film(
        title="C",
        length=120,
        rank_in_year=1,
        imdb_rating=7.25,
        worldwide_gross="",
        studio=None,
    ),
    Film(
        title="D",
        length=120,
        rank_in_year=3,
        imdb_rating=6.75,
        worldwide_gross="",
        rating="",
    ),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, films: QUERIES[query_name](
        spark, write_data_folder(tmp_path, films, STUDIOS)
    )


def with_unique_titles(films):
    """Assign each film a unique title so that none is treated as a duplicate."""
    return [film._replace(title=str(index)) for index, film in enumerate(films)]


def test_unlisted_studios(run):
    films = [
        Film(studio=name) for name in ("Alder", " cédre", " cédre", "Zed", "", None)
    ]
    expected = [
        (" cédre", 2, "CÉDRE"),
        ("Zed", 1, None),
        ("", 1, None),
        (None, 1, None),
    ]
    assert_same_rows(run("unlisted_studios", films), expected)


def test_conflicting_movies(run):
    films = [
        Film(),
        Film(),
        Film(studio=None, length=100),
        Film(studio="", imdb_rating=5.0),
    ]
    films += [Film(year=2001), Film(title="", length=100), Film(title="")]
    expected = [("Untitled", 2000, 3, 2, 5.0, 7.0, 100, 110)]
    assert_same_rows(run("conflicting_movies", films), expected)


def test_cleaning_impact_by_studio(run):
    films = [Film(), Film(), Film(imdb_rating=4.0), Film(studio="Birch", length=None)]
    expected = [
        ("Alder", 3, 2, 3000, 2000, 6.0, 5.5),
        ("Birch", 1, 0, 1000, None, 7.0, None),
    ]
    assert_same_rows(run("cleaning_impact_by_studio", films), expected)


def test_unreadable_gross_report(run):
    films = [
        Film(worldwide_gross=text)
        for text in ("$7.25M", "$12.5M", "1e3", "$5", "", None)
    ]
    expected = [
        ("$9.9M", "all", 2, "$12.5M"),
        ("9e9", "exact", 1, "1e3"),
        ("", "all", 1, ""),
    ]
    assert_same_rows(run("unreadable_gross_report", films), expected)


def test_top_listed_genres_per_year(run):
    films = [
        Film("War", "War", "Opera"),
        Film("Noir", "", "War", 2.5),
        Film(" ", imdb_rating=None),
    ]
    expected = [
        (1, "War", 2, 9.5),
        (2, "Opera", 1, 7.0),
        (3, "Noir", 1, 2.5),
        (4, " ", 1, None),
    ]
    assert_same_rows(
        run("top_listed_genres_per_year", films), [(2000, *row) for row in expected]
    )


def test_common_genre_trends(run):
    films = [
        Film("Z", year=1900),
        Film("Z", year=1979),
        Film("Z", imdb_rating=6.0, year=1975),
    ]
    films += [Film("", year=None), *map(Film, "ABCD")]
    tied_rows = [
        (genre, "2000-2004", rank, 1, 7.0) for rank, genre in enumerate("ABC", start=3)
    ]
    assert_same_rows(
        run("common_genre_trends", films), [("Z", "1975-1979", 1, 2, 6.5), *tied_rows]
    )


def test_studio_gross_top8(run):
    studio_grosses = [
        ("Z", "$1,000,000,000"),
        ("Z", "2.6e8"),
        (None, "9e9"),
        ("Y", "N/A"),
    ]
    studio_grosses += [(name, "1e8") for name in "ABCDEFGH"]
    films = [
        Film(studio=studio, worldwide_gross=gross) for studio, gross in studio_grosses
    ]
    tied_rows = [
        (rank, name, 0.1, "$0.1B") for rank, name in enumerate("ABCDEFG", start=2)
    ]
    assert_same_rows(
        run("studio_gross_top8", films), [(1, "Z", 1.26, "$1.3B"), *tied_rows]
    )


def test_studio_period_matrix(run):
    films = [
        Film(year=year, worldwide_gross="5e8")
        for year in (1974, 1975, 1979, 2024, None)
    ]
    films += [Film(studio="Birch", worldwide_gross=""), Film(studio="Zed")]
    null_rows = [(name, *[None] * 10) for name, *_ in STUDIOS[1:]]
    assert_same_rows(
        run("studio_period_matrix", films),
        [("Alder", 1.0, *[None] * 8, 0.5), *null_rows],
    )


def test_correlation_chart_data(run):
    expected = [
        (1, "Length", 2 / 3, 0.667, 2 / 3 + 0.02),
        (2, "Year", None, None, None),
        (3, "Gross", 1.0, 1.0, 1.02),
        (4, "Rank in Year", -2 / 3, -0.667, -2 / 3 - 0.04),
    ]
    assert_same_rows(run("correlation_chart_data", CORNER_CASE_FILMS), expected)


def test_model_errors_by_segment(run):
    expected = [
        ("studio", "Alder", 2, 0.25),
        ("studio", "", 1, -0.25),
        ("studio", None, 1, -0.25),
    ]
    expected += [("rating", "PG", 3, -0.25 / 3), ("rating", "Not Rated", 1, 0.25)]
    expected += [("main_genre", "Drama", 4, 0.0)]
    result_df = run("model_errors_by_segment", CORNER_CASE_FILMS)
    assert_same_rows(result_df, [(*row, 0.25, 0.25, 100.0) for row in expected])


def test_rating_surprises_per_year(run):
    # At the feature means the model predicts 6.5; the residuals sum to 0, so the fit is unchanged.
    residuals = [sign * magnitude for sign in (1, -1) for magnitude in range(1, 7)]
    films = [
        Film(title=str(r), rank_in_year=2, imdb_rating=6.5 + r, year=None)
        for r in residuals
    ]
    result_df = (
        run("rating_surprises_per_year", CORNER_CASE_FILMS + films)
        .filter("year IS NULL")
        .drop("studio")
    )
    expected = [
        (None, direction, rank, float(sign * (7 - rank)), str(sign * (7 - rank)))
        for direction, sign in (("above", 1), ("below", -1))
        for rank in range(1, 6)
    ]
    assert_same_rows(result_df, expected)


def test_gross_outliers_per_year(run):
    # In 2000 the quartiles are 20 and 30, so the IQR outlier bounds are 5 and 45.
    films = [
        Film(worldwide_gross=str(gross)) for gross in (4, 5, 20, 21, 22, 23, 30, 45, 46)
    ]
    films += [
        Film(worldwide_gross="1000", year=2001),
        Film(worldwide_gross="1000", year=None),
    ]
    expected = [
        (2000, "0", "Alder", 4.0, "low", 5.0),
        (2000, "8", "Alder", 46.0, "high", 45.0),
    ]
    assert_same_rows(
        run("gross_outliers_per_year", with_unique_titles(films)), expected
    )


def test_iqr_fences(run):
    films = [
        Film(length=length, worldwide_gross=None) for length in (1, 2, 3, 10, None)
    ]
    expected = [
        ("imdb_rating", 5, 7.0, 7.0, 0.0, 7.0, 7.0, 0, 0),
        ("length", 4, 1.75, 4.75, 3.0, -2.75, 9.25, 0, 1),
        ("gross", 0, *[None] * 5, 0, 0),
    ]
    assert_same_rows(run("iqr_fences", films), expected)


def test_length_outliers(run):
    lengths = (69, 70, 100, 105, 110, 115, 120, 150, 151, 151)
    result_df = run(
        "length_outliers", [Film(length=length, genre_2="") for length in lengths]
    )
    assert_same_rows(
        result_df,
        [(*Film(length=69), "short", 70.0), (*Film(length=151), "long", 150.0)],
    )


def test_actual_vs_predicted(run):
    films = [*with_unique_titles(CORNER_CASE_FILMS * 2), Film(rank_in_year=None)]
    expected = [(100, 1, 6.75, 2, 6.5, 0.25), (100, 3, 5.25, 2, 5.5, -0.25)]
    expected += [(120, 1, 7.25, 2, 7.5, -0.25), (120, 3, 6.75, 2, 6.5, 0.25)]
    assert_same_rows(run("actual_vs_predicted", films), expected)


def test_tolerance_accuracy(run):
    films = [*CORNER_CASE_FILMS, Film(rank_in_year=2, imdb_rating=6.5)]
    expected = [
        (0.1, 1, 20.0),
        (0.2, 1, 20.0),
        *((n / 10, 5, 100.0) for n in range(3, 21)),
    ]
    assert_same_rows(run("tolerance_accuracy", films), expected)


def test_residual_summary(run):
    films = with_unique_titles(
        [*CORNER_CASE_FILMS, *[Film(rank_in_year=2, imdb_rating=6.5)] * 2]
    )
    expected = (6, -0.25, -0.1875, 0.0, 0.1875, 0.25, math.sqrt(0.25 / 3))
    assert_same_rows(run("residual_summary", films), [expected])


def test_rank_gross_agreement(run):
    rank_gross_pairs = [
        (-(2**31), "9"),
        (1, "5"),
        (1, "2"),
        (2, "5"),
        (2**31 - 1, "3"),
        (None, "1"),
        (4, ""),
    ]
    films = [
        Film(rank_in_year=rank, worldwide_gross=gross)
        for rank, gross in rank_gross_pairs
    ]
    result_df = run("rank_gross_agreement", [*films, Film(year=2001)])
    assert_same_rows(result_df, [(2000, 5, 6, 2, 2, 0.25), (2001, 1, 0, 0, 0, None)])

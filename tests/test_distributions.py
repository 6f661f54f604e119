"""Test quantiles, sketches and samples against NumPy results computed on the full column."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from reelstat.frames import create_local_df
from reelstat.operators.quantiles import exact_quantiles, integer_quantiles
from reelstat.operators.trimming import trim_outliers_iteratively
from reelstat.plans.charts import sample_films_by_genre
from reelstat.plans.cleaning import stage_clean_films
from reelstat.queries import charts, cleaning, distributions
from reelstat.queries.sql_parts import CLEAN_CTE, NUMERIC_GROSS
from reelstat.sources.tables import read_films
from tests.brute_force import load_clean_records
from tests.compare import assert_same_rows, records, collect_rows

DISPLAY_COLUMNS = ("title", "year", "length", "rank_in_year", "imdb_rating")


@pytest.fixture
def films(data_dir):
    return records(data_dir, f"SELECT *, {NUMERIC_GROSS} AS gross FROM films")


def present(rows, column):
    return np.array(
        [row[column] for row in rows if row[column] is not None], dtype=float
    )


def group_by_column(rows, column):
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def assert_rank_is_close(values, estimate, probability, relative_error):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - relative_error) * len(
        values
    ) - 1


def run_quantile_rounds(measure, values):
    rounds = []
    while len(values) and (not rounds or rounds[-1][-1]):
        q1, q3 = np.quantile(values, [0.25, 0.75]).tolist()
        inliers = values[
            (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
        ]
        rounds.append(
            (measure, len(rounds) + 1, len(values), q1, q3, len(values) - len(inliers))
        )
        values = inliers
    return rounds


@pytest.mark.parametrize("sortable_rows", [3, 1_000_000])
def test_exact_quantiles_on_edge_case_distributions(spark, sortable_rows):
    rng = np.random.default_rng(0)
    groups = {
        "spread": rng.lognormal(17, 2, 999),
        "both signs": np.append(rng.normal(0, 1e-3, 500), [0.0, -0.0]),
        "crowded": np.append(1e9 + rng.random(800) * 1e-3, [1e9 + 1e5, 1e300, -1e300]),
        "mostly equal": np.append(np.full(700, 5.0), 5 + rng.normal(0, 1e-9, 300)),
        "subnormal": np.arange(9) * 5e-324,
        "pair": np.array([1.0, 10.0]),
        None: np.array([42.0]),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in values.tolist()
    ]
    rows += [("pair", None), ("pair", float("nan")), ("no values", None)]
    df = create_local_df(spark, rows, "name string, x double")
    probabilities = [0, 0.01, 0.25, 0.5, 0.9, 1]
    actual = exact_quantiles(
        df, ["name"], "x", probabilities, sortable_rows=sortable_rows
    ).collect()
    assert {row.name: row.n for row in actual} == {
        name: len(v) for name, v in groups.items()
    }
    for row in actual:
        expected = np.quantile(groups[row.name], probabilities)
        assert row.quantiles == pytest.approx(expected, rel=1e-15, abs=1e-323)


INTEGER_STRATEGY = (
    st.integers(-3, 3) | st.integers(65_533, 65_539) | st.integers(-(2**31), 2**31 - 1)
)


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(INTEGER_STRATEGY, st.integers(1, 3)), min_size=1, max_size=12)
)
@example([(5, 1), (4 * 65_536 + 9, 1)])
@example([(-(2**31), 1), (2**31 - 1, 1)])
def test_integer_quantiles_within_and_across_blocks(spark, value_counts):
    df = create_local_df(spark, [*value_counts, (None, 7)], "x int, copies bigint")
    probabilities = [0.0, 0.25, 0.6, 0.75, 1.0]
    actual = integer_quantiles(df, "x", probabilities, "copies").first().quantiles
    values = [float(value) for value, count in value_counts for _ in range(count)]
    assert actual == pytest.approx(np.quantile(values, probabilities), rel=0, abs=1e-4)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir, films):
    actual = distributions.approx_quantiles(spark, data_dir).collect()
    assert len(actual) == 15
    for row in actual:
        values = present(films, row.measure)
        assert row.n == len(values)
        assert_rank_is_close(values, row.value, row.percentile / 100, 0.001)


def test_outlier_counts_are_exact_for_approx_iqr_fences(spark, data_dir, films):
    gross_by_studio = {
        studio: present(rows, "gross")
        for studio, rows in group_by_column(films, "studio").items()
    }
    actual = distributions.approx_gross_fences(spark, data_dir).collect()
    assert {row.studio: row.n for row in actual} == {
        s: len(v) for s, v in gross_by_studio.items() if len(v)
    }
    for row in actual:
        values = gross_by_studio[row.studio]
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert_rank_is_close(values, row.q1, 0.25, 0.005)
        assert_rank_is_close(values, row.q3, 0.75, 0.005)
        assert (row.lower_fence, row.upper_fence) == (
            row.q1 - iqr_margin,
            row.q3 + iqr_margin,
        )
        assert (
            row.outliers
            == ((values < row.lower_fence) | (values > row.upper_fence)).sum()
        )


def test_approx_distinct_titles_are_within_five_percent(spark, data_dir, films):
    actual = cleaning.approx_distinct_titles(spark, data_dir).collect()
    films_by_studio = group_by_column(films, "studio")
    assert Counter(row.studio for row in actual) == Counter(list(films_by_studio))
    for row in actual:
        titles = [
            film["title"] for film in films_by_studio[row.studio] if film["title"]
        ]
        tolerance = max(0.05 * len(set(titles)), 2) if titles else 0
        assert row.titled_rows == len(titles)
        assert abs(row.distinct_titles - len(set(titles))) <= tolerance


def test_iterative_outlier_trimming_matches_numpy(spark, data_dir):
    rows = records(
        data_dir,
        f"WITH {CLEAN_CTE} SELECT *, {NUMERIC_GROSS} AS gross FROM distinct_films",
    )
    expected = [
        row
        for name in ("length", "gross")
        for row in run_quantile_rounds(name, present(rows, name))
    ]
    assert_same_rows(distributions.iterated_outlier_trim(spark, data_dir), expected)


def test_outlier_trimming_iterates_until_convergence(spark):
    heavy_tailed = np.append(1.3 ** np.arange(150), -(1.7 ** np.arange(50)))
    near_constant = np.append(np.full(197, 3.0), [2.0, 3.5, 9.0])
    rows = zip(heavy_tailed.tolist(), near_constant.tolist(), [None] * 200)
    df = create_local_df(spark, rows, "tails double, flat double, absent double")
    expected = run_quantile_rounds("tails", heavy_tailed) + run_quantile_rounds(
        "flat", near_constant
    )
    assert len(expected) > 7
    assert_same_rows(trim_outliers_iteratively(df, df.columns), expected)


def test_stratified_sample_is_representative_of_each_genre(spark, medium_data):
    films_by_genre = group_by_column(load_clean_records(medium_data), "main_genre")
    samples_by_genre = group_by_column(
        charts.scatter_sample(spark, medium_data).collect(), "main_genre"
    )
    assert samples_by_genre.keys() == films_by_genre.keys()
    for genre, films in films_by_genre.items():
        sample = samples_by_genre[genre]
        assert sorted(row.draw_no for row in sample) == list(
            range(1, min(len(films), 200) + 1)
        )
        assert {row.genre_rows for row in sample} == {len(films)}
        multisets = [
            Counter(tuple(row[c] for c in DISPLAY_COLUMNS) for row in rows)
            for rows in (sample, films)
        ]
        assert multisets[0] <= multisets[1]
        for column in ("imdb_rating", "length"):
            population = present(films, column)
            assert (
                abs(present(sample, column).mean() - population.mean())
                <= 0.35 * population.std() + 1e-9
            )


def test_sample_depends_on_seed_not_row_order(spark, awkward_data):
    films_df = stage_clean_films(read_films(spark, awkward_data))
    baseline = collect_rows(sample_films_by_genre(films_df, size=5))
    assert_same_rows(sample_films_by_genre(films_df.repartition(7), size=5), baseline)
    assert set(collect_rows(sample_films_by_genre(films_df, size=5, seed=1))) != set(
        baseline
    )

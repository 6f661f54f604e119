"""Tests for degenerate and ill-conditioned fits, model persistence and p-values."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelstat.frames import create_local_df
from reelstat.plans.rating_models import (
    FULL_MODEL,
    GENRE,
    GENRE_MODEL,
    LENGTH,
    MAIN_MODEL,
    RATING,
    STUDIO,
    build_coefficient_table,
    with_gross_billions,
)
from reelstat.regression import moments
from reelstat.regression.evaluation import validate
from reelstat.regression.formula import Formula, Number, Term
from reelstat.regression.grouped import fit_per_group
from reelstat.regression.least_squares import fit
from reelstat.regression.model import LinearModel
from reelstat.regression.ridge import fit_ridge
from reelstat.regression.robust import fit_huber
from reelstat.regression.selection import run_forward_selection, run_term_tests
from reelstat.regression.significance import MIN_P_VALUE, f_test_p_value, t_test_p_value
from tests.brute_force import DenseLeastSquares, f_survival_function
from tests.compare import assert_same_rows, collect_rows
from tests.samples import Film, make_films_df, generate_random_films


@pytest.fixture(scope="module")
def films(spark):
    df = with_gross_billions(make_films_df(spark, generate_random_films(150, seed=7)))
    return df.where("length BETWEEN 80 AND 160 AND gross_billions < 100")


def assert_matches_dense_fit(spark, df, formula):
    dense = DenseLeastSquares(
        [row.asDict() for row in df.collect()], formula.columns[:-1]
    )
    assert_same_rows(
        build_coefficient_table(spark, fit(df, formula)), dense.coefficient_rows(), 1e-6
    )
    return dense


@pytest.mark.parametrize(
    ("column", "value", "formula"),
    [
        ("length", "97", MAIN_MODEL),
        ("rank_in_year", "3 * length - 7", MAIN_MODEL),
        ("main_genre", "studio", FULL_MODEL),
        ("year", "2017 + length(studio)", FULL_MODEL),
        ("gross_billions", "0.1D", FULL_MODEL),
        ("length", "100 + length(main_genre)", GENRE_MODEL),
        ("length", "if(main_genre = 'Drama', 90, 100)", GENRE_MODEL),
        ("main_genre", "concat(studio, length % 3)", FULL_MODEL),
    ],
)
def test_drops_terms_collinear_with_earlier_terms(spark, films, column, value, formula):
    dense = assert_matches_dense_fit(
        spark, films.withColumn(column, F.expr(value)), formula
    )
    assert not dense.is_unique


def test_sentinel_gross_in_single_film_studio_does_not_affect_slope(spark, films):
    sentinel_df = make_films_df(
        spark, [Film(studio="Lone", worldwide_gross="$99,999,999,999,999,999")]
    )
    slopes = [
        next(
            c.estimate
            for c in fit(df, FULL_MODEL).coefficients
            if c.name == "gross_billions"
        )
        for df in (films, films.union(with_gross_billions(sentinel_df)))
    ]
    assert slopes[1] == pytest.approx(slopes[0], rel=1e-6)


def test_perfect_fit_has_no_significance_tests(films):
    df = films.withColumn(
        "imdb_rating", F.expr("1.1D + 0.03D * length - 0.7D * rank_in_year")
    )
    fitted = fit(df, MAIN_MODEL)
    assert fitted.estimates == pytest.approx([1.1, 0.03, -0.7])
    assert (fitted.r2, fitted.f_test(), fitted.p_values()) == (
        1.0,
        (None, None),
        [None] * 3,
    )


def test_constant_target_has_no_r2(films):
    fitted = fit(films.withColumn("imdb_rating", F.lit(6.1)), FULL_MODEL)
    assert fitted.estimates[0] == pytest.approx(6.1)
    assert (fitted.r2, fitted.adj_r2, fitted.f_test()) == (None, None, (None, None))


def test_single_row_fits_intercept_only(spark):
    fitted = fit(make_films_df(spark, [Film(imdb_rating=6.5)]), MAIN_MODEL)
    assert collect_rows(build_coefficient_table(spark, fitted)) == [
        ("(Intercept)", 1, 6.5, None, None, None),
        ("length", 1, None, None, None, None),
        ("rank_in_year", 1, None, None, None, None),
    ]


def test_frequency_weights_match_repeated_rows(films):
    weighted_df = films.withColumn("copies", F.col("length") % 3 + 1)
    repeated_df = weighted_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    weighted_fit = fit(weighted_df, GENRE_MODEL, "copies")
    repeated_fit = fit(repeated_df, GENRE_MODEL)
    assert weighted_fit.n == repeated_fit.n
    assert weighted_fit.estimates == pytest.approx(repeated_fit.estimates)


@pytest.mark.parametrize("predictors", [(STUDIO, LENGTH), (LENGTH, GENRE, STUDIO)])
def test_fits_high_cardinality_predictor_in_any_position(
    spark, collected_rows, predictors
):
    df = spark.range(90_000).selectExpr(
        "CAST(id % 30000 AS STRING) AS studio",
        "CAST(id % 7 AS STRING) AS main_genre",
        "CAST(90 + id * id % 61 AS INT) AS length",
        "id % 30000 % 7 + 0.02D * length AS imdb_rating",
    )
    fitted = fit(df, Formula(RATING, predictors))
    assert fitted.predictors == 30_000 + 6 * (GENRE in predictors)
    assert fitted.estimates[1] == pytest.approx(0.02)
    assert (
        fitted.model.predict(df, "p").where("abs(p - imdb_rating) < 1e-9").count()
        == 90_000
    )
    assert max(collected_rows) < 20


def test_fit_is_consistent_across_tasks_and_blocks(spark, films, setting, monkeypatch):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(moments, "NUMBERS_AT_ONCE", 1)
    many_studios_df = films.withColumn("studio", F.expr("string(length % 30)"))
    assert_matches_dense_fit(spark, many_studios_df, FULL_MODEL)


def test_checks_linear_system_size_before_collecting_levels(films, monkeypatch):
    monkeypatch.setattr(moments, "_result_limit", lambda df: 100)
    monkeypatch.setattr(
        F, "collect_set", lambda column: pytest.fail("Levels were collected.")
    )
    with pytest.raises(MemoryError, match="maxResultSize"):
        fit(films, FULL_MODEL)


def test_redundant_predictor_adds_no_degrees_of_freedom_and_is_not_selected(films):
    df = films.withColumn("studio", F.concat(F.lit("House of "), "main_genre"))
    df = df.withColumn("imdb_rating", F.col("imdb_rating") + F.length("main_genre"))
    formula = Formula(RATING, (GENRE, STUDIO))
    assert [(test.df, test.f_stat) for test in run_term_tests(df, formula)] == [
        (0, None)
    ] * 2
    assert [step.variable for step in run_forward_selection(df, formula, 0.001)] == [
        "main_genre"
    ]


def test_validation_metrics_are_null_for_rank_deficient_fit(films):
    folds_df = films.withColumns(
        {"fold": F.col("length") % 2, "rank_in_year": F.lit(4)}
    )
    rows = validate(folds_df, {"main": MAIN_MODEL}, "fold", 2).collect()
    assert [(row.n_test > 0, row.mae, row.rmse) for row in rows] == [
        (True, None, None)
    ] * 2


def test_empty_training_set_reports_unseen_levels_only_for_categorical_models(spark):
    films = make_films_df(spark, [Film()]).withColumn("fold", F.lit(0))
    result_df = validate(films, {"main": MAIN_MODEL, "genre": GENRE_MODEL}, "fold", 1)
    expected = [("main", 0, 1, 0, None), ("genre", 0, 0, 1, None)]
    assert_same_rows(
        result_df.select("model", "n_train", "n_test", "n_unseen", "mae"), expected
    )


def test_ridge_penalty_and_weights_match_dense_solution(films):
    df = films.dropna(subset=["studio", "main_genre", "imdb_rating"]).withColumns(
        {"x": (F.col("length") - 120) / 20, "fold": F.col("length") % 2}
    )
    formula = Formula(RATING, (STUDIO, Number("x")))
    penalties = (0.01, 20.0, 1e6)
    model = fit_ridge(df, formula, [Term("main_genre", "x")], "fold", [0, 1], penalties)
    pdf = model.predict(df, "predicted").toPandas()

    level_features = [
        pd.get_dummies(pdf.studio),
        pd.get_dummies(pdf.main_genre).mul(pdf.x, axis=0),
    ]
    design = np.column_stack([np.ones(len(pdf)), pdf.x, *level_features])
    y = pdf.imdb_rating - 7

    def fit_predict(train, penalty):
        shrinkage = np.diag([1e-3] * 2 + [penalty] * (design.shape[1] - 2))
        x = design[train]
        return design @ np.linalg.solve(x.T @ x + shrinkage, x.T @ y[train])

    def compute_cv_error(penalty):
        folds = [pdf.fold == 0, pdf.fold == 1]
        return sum(
            np.square(y - fit_predict(~test, penalty))[test].sum() for test in folds
        )

    expected = 7 + fit_predict(pdf.fold >= 0, min(penalties, key=compute_cv_error))
    assert pdf.predicted.to_numpy() == pytest.approx(expected)


def test_rank_deficient_groups_are_returned_with_null_estimates(spark):
    films = [
        Film(studio=studio, length=90 + i, rank_in_year=rank, imdb_rating=5 + i % 4 / 2)
        for i in range(12)
        for studio, rank in [("constant", 3), ("collinear", 2 * i)]
    ]
    result_df = fit_per_group(make_films_df(spark, films), "studio", MAIN_MODEL, 10)
    assert_same_rows(
        result_df, [(studio, 12, *[None] * 4) for studio in ("constant", "collinear")]
    )


def test_huber_fit_is_robust_to_extreme_ratings(spark):
    films = [
        Film(length=90 + i, rank_in_year=i % 7, imdb_rating=4 + i / 50)
        for i in range(200)
    ]
    films += [
        Film(length=150, rank_in_year=3, imdb_rating=rating) for rating in (1e3, 1e6)
    ]
    fitted = fit_huber(make_films_df(spark, films), MAIN_MODEL, threshold=1.0)
    assert fitted.estimates == pytest.approx([2.2, 0.02, 0.0], abs=0.04)


def test_huber_fit_is_independent_of_outlier_magnitude(spark, films):
    def fit_with_outlier(rating):
        outlier_df = with_gross_billions(
            make_films_df(spark, [Film(imdb_rating=rating)])
        )
        return fit_huber(
            films.union(outlier_df).coalesce(2), MAIN_MODEL, threshold=1.0
        ).estimates

    baseline = fit_with_outlier(100.0)
    for rating in (1e17, 1e25):
        assert fit_with_outlier(rating) == pytest.approx(baseline, abs=1e-8)


def test_huber_fit_converges_when_minimum_is_not_unique(spark):
    films = make_films_df(spark, [Film(imdb_rating=0.0), Film(imdb_rating=4.0)])
    assert fit_huber(films, MAIN_MODEL, threshold=1.0).mean_loss == pytest.approx(1.5)


def test_load_returns_latest_saved_model_unchanged(spark, films, tmp_path):
    for formula in (FULL_MODEL, GENRE_MODEL):
        model = fit(films, formula).model
        model.save(spark, str(tmp_path))
        loaded = LinearModel.load(spark, str(tmp_path))
        assert loaded.weights == model.weights
        assert replace(loaded.wide, table=None) == replace(model.wide, table=None)
        assert_same_rows(loaded.wide.table, collect_rows(model.wide.table), tolerance=0)


def test_load_from_empty_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LinearModel.load(spark, str(tmp_path))


def test_missing_input_takes_precedence_over_unseen_level(spark, films):
    rows = [
        (100.0, "Drama"),
        (100.0, "Opera"),
        (None, "Opera"),
        (math.nan, "Drama"),
        (100.0, None),
    ]
    input_df = create_local_df(spark, rows, "length double, main_genre string")
    scored = fit(films, GENRE_MODEL).model.score(input_df, "predicted").collect()
    assert [row.status for row in scored] == [
        "scored",
        "unseen_level",
        *["missing_input"] * 3,
    ]
    assert [row.predicted is None for row in scored] == [False, True, True, True, True]


@pytest.mark.parametrize("upper", [1, 2, 7, 300, 5000])
@pytest.mark.parametrize("lower", [1, 4, 50, 200_000])
@pytest.mark.parametrize("f_stat", [0.001, 0.9, 1.0, 1.05, 3.0, 30.0])
def test_f_test_p_value_matches_numerical_integration(f_stat, upper, lower):
    expected = f_survival_function(f_stat, upper, lower)
    assert f_test_p_value(f_stat, upper, lower) == pytest.approx(
        expected, rel=1e-7, abs=0
    )


@pytest.mark.parametrize("t_value", [0.1, -1.7, 1.8, 6.0])
def test_t_test_p_value_converges_to_normal_for_large_samples(t_value):
    normal_p_value = math.erfc(abs(t_value) / math.sqrt(2))
    assert t_test_p_value(t_value, 10**12) == pytest.approx(
        normal_p_value, rel=1e-4, abs=0
    )


def test_p_value_edge_cases():
    assert t_test_p_value(0.0, 5) == 1.0
    assert t_test_p_value(1e200, 5) == t_test_p_value(50.0, 1000) == MIN_P_VALUE
    assert (
        t_test_p_value(None, 5)
        is t_test_p_value(1.0, 0)
        is f_test_p_value(2.0, 0, 5)
        is None
    )

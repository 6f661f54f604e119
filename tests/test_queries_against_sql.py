"""Tests that each query matches its DuckDB reference SQL, where one is defined."""

import sys

import pytest

from reelstat.queries import all_queries
from tests.compare import assert_matches_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}

# Expected row counts for queries that return a fixed set of rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_quantiles": 15,
    "cleaning_stage_counts": 1,
    "column_profile": 11,
    "correlation_chart_data": 4,
    "correlation_matrix": 10,
    "genre_rating_trends": 5,
    "iqr_fences": 3,
    "model_comparison": 3,
    "model_cross_validation": 15,
    "model_holdout_errors": 3,
    "model_term_tests": 5,
    "ols_coefficients": 3,
    "ols_fit_summary": 1,
    "ols_full_model": 4,
    "ols_genre_model": 2,
    "predictor_screening": 4,
    "quantiles": 15,
    "regression_errors": 1,
    "residual_summary": 1,
    "robust_rating_model": 1,
    "stream_ols_refit": 1,
    "target_correlations": 4,
    "trend_lines": 2,
    "variance_inflation": 4,
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL_STATEMENTS[name], data_dir)

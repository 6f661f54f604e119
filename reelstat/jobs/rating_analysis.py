"""End-to-end analysis: import CSV files, fit the rating model and write two dashboards' tables.

The following Parquet datasets are written under the output directory::

    headquarters_summary/
    scored_films/          cleaned films with their predicted rating
    metrics/               row counts, correlations, coefficients and error metrics
    model_dashboard/       correlations, length_scatter, rank_scatter, actual_vs_predicted
    market_dashboard/      studio_gross, genre_trends
    dashboard_status/      the error message for each dashboard, or null on success
"""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.frames import create_local_df
from reelstat.jobs.exports import publish
from reelstat.jobs.headquarters_report import run_headquarters_report
from reelstat.plans import charts, rating_models
from reelstat.plans.cleaning import GROSS, count_points, stage_clean_films
from reelstat.plans.correlations import rating_correlations
from reelstat.regression.least_squares import Fit
from reelstat.scratch import checkpoint_eagerly
from reelstat.sources.databases import Database
from reelstat.sources.tables import FILM_TABLE

log = logging.getLogger(__name__)

CHARTS = {
    "model_dashboard": (
        "correlations",
        "length_scatter",
        "rank_scatter",
        "actual_vs_predicted",
    ),
    "market_dashboard": ("studio_gross", "genre_trends"),
}


@dataclass(frozen=True)
class AnalysisArtifacts:
    """Intermediate results shared by the outputs, each computed once and materialized."""

    clean: DataFrame
    points: DataFrame
    correlations: DataFrame
    fit: Fit


@dataclass(frozen=True)
class AnalysisResult:
    """The persisted ``metric``/``value`` rows and the error message of each failed dashboard."""

    metrics: DataFrame
    failed_dashboards: dict[str, str]


def run_rating_analysis(
    csv_dir: str, database: Database, output_dir: str, studios: DataFrame | None = None
) -> AnalysisResult:
    """Run the analysis, overwriting the database tables and all outputs of any earlier run.

    A failed dashboard is reported and left empty; the other is still written.
    """
    summary_df = run_headquarters_report(csv_dir, database, studios)
    films = database.read(FILM_TABLE)
    artifacts = _analyze(films)
    tables = {
        "headquarters_summary": summary_df,
        "scored_films": artifacts.fit.model.predict(
            artifacts.clean, rating_models.PREDICTION
        ),
        "metrics": _build_metrics(films, artifacts),
    }
    dashboard_builders = {
        "model_dashboard": model_dashboard,
        "market_dashboard": market_dashboard,
    }

    # Write concurrently: most outputs are small, so sequential writes would leave the cluster idle.
    inherit_context = inheritable_thread_target(database.spark)
    with ThreadPoolExecutor() as pool:
        table_futures = {
            name: pool.submit(inherit_context(publish), df, output_dir, name)
            for name, df in tables.items()
        }
        dashboard_futures = {
            name: pool.submit(
                inherit_context(_try_write_dashboard),
                build_fn,
                artifacts,
                output_dir,
                name,
            )
            for name, build_fn in dashboard_builders.items()
        }
    written_tables = {name: future.result() for name, future in table_futures.items()}
    errors = {name: future.result() for name, future in dashboard_futures.items()}

    status_df = create_local_df(
        database.spark, errors.items(), "dashboard string, error string"
    )
    publish(status_df, output_dir, "dashboard_status")
    return AnalysisResult(
        written_tables["metrics"],
        {name: error for name, error in errors.items() if error},
    )


def model_dashboard(artifacts: AnalysisArtifacts) -> list[DataFrame]:
    """Build the correlation, predictor scatter and residual tables, in ``CHARTS`` order."""
    scatter_df = checkpoint_eagerly(charts.build_scatter_points(artifacts.points))
    return [
        charts.build_correlation_bars(artifacts.correlations),
        scatter_df.filter(F.col("predictor") == "length"),
        scatter_df.filter(F.col("predictor") == "rank_in_year"),
        rating_models.with_residuals(artifacts.points, artifacts.fit.model),
    ]


def market_dashboard(artifacts: AnalysisArtifacts) -> list[DataFrame]:
    """Build the studio gross and genre trend tables, in ``CHARTS`` order."""
    return [
        charts.build_studio_gross_bars(artifacts.clean),
        charts.unpivot_genre_trends(charts.build_genre_trend_matrix(artifacts.clean)),
    ]


def _analyze(films: DataFrame) -> AnalysisArtifacts:
    clean_df = stage_clean_films(films)
    points_df = checkpoint_eagerly(count_points(clean_df))
    correlations_df = checkpoint_eagerly(rating_correlations(clean_df))
    return AnalysisArtifacts(
        clean_df, points_df, correlations_df, rating_models.fit_main_model(points_df)
    )


def _build_metrics(films: DataFrame, artifacts: AnalysisArtifacts) -> DataFrame:
    fit = artifacts.fit
    schema = f"{rating_models.MAIN_ESTIMATES_SCHEMA}, r2 double"
    single_row_dfs = [
        films.agg(F.count("*").alias("imported_rows")),
        artifacts.points.agg(F.zeroifnull(F.sum("n")).alias("clean_rows")),
        create_local_df(
            films.sparkSession, [(fit.n, *fit.estimates, fit.r2)], schema
        ).drop("n"),
        rating_models.compute_in_sample_errors(artifacts.points, fit.model).drop("n"),
    ]
    correlations_df = artifacts.correlations.replace(
        GROSS, "gross", "predictor"
    ).select(
        F.concat(F.lit("r_"), "predictor").alias("metric"), F.col("r").alias("value")
    )
    unpivoted_dfs = (
        df.unpivot([], df.columns, "metric", "value") for df in single_row_dfs
    )
    return reduce(DataFrame.unionByName, unpivoted_dfs, correlations_df)


def _try_write_dashboard(
    build_fn: Callable[[AnalysisArtifacts], list[DataFrame]],
    artifacts: AnalysisArtifacts,
    output_dir: str,
    name: str,
) -> str | None:
    try:
        for chart, df in zip(CHARTS[name], build_fn(artifacts), strict=True):
            publish(df, f"{output_dir}/{name}", chart)
    except Exception as error:
        log.exception("%s could not be written to %s.", name, output_dir)
        _write_empty_dashboard(artifacts.clean.sparkSession, output_dir, name)
        return f"{type(error).__name__}: {error}"
    return None


def _write_empty_dashboard(spark: SparkSession, output_dir: str, name: str) -> None:
    """Overwrite each chart with an empty table so that no stale or partial dashboard is shown."""
    for chart in CHARTS[name]:
        try:
            publish(
                create_local_df(spark, [], "unavailable string"),
                f"{output_dir}/{name}",
                chart,
            )
        except Exception:
            log.exception("The chart %s of %s may be out of date.", chart, name)

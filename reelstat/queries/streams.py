"""Queries that run each streaming job until it has processed its entire input table.

The film listing is streamed directly from its source path. The feed and the CSV files are replayed
in batches, with a restart from the checkpoint between batches.
"""

from pyspark.sql import DataFrame, SparkSession

from reelstat.jobs.scoring import train_and_save
from reelstat.plans.rating_models import GENRE_MODEL, MAIN_MODEL
from reelstat.queries import loading, rankings, sql_parts, studios
from reelstat.queries.sql_parts import CLEAN_CTE, LATEST_MESSAGES_CTE
from reelstat.regression.formula import Formula
from reelstat.schema import FILM_SCHEMA
from reelstat.scratch import create_scratch_dir
from reelstat.sources.databases import create_scratch_database
from reelstat.sources.tables import (
    FILM_TABLE,
    read_csv_lines,
    read_feed,
    read_films,
    read_studios,
    get_table_path,
)
from reelstat.streaming.arrivals import read_parquet_stream
from reelstat.streaming.ingest import FilmCleaningJob, CsvIngestJob, FeedUpsertJob
from reelstat.streaming.job import StreamJob
from reelstat.streaming.models import (
    DailyModelErrorsJob,
    ModelRefitJob,
    RatingPredictionJob,
)
from reelstat.streaming.replay import replay_feed, replay_files
from reelstat.streaming.reports import (
    HeadquartersSummaryJob,
    TopFilmsJob,
    YearlyLeadersJob,
)
from reelstat.streaming.studio_gross import StudioGrossJob


def _run_on_film_stream(job: StreamJob, data_dir: str) -> DataFrame:
    job.catch_up(
        read_parquet_stream(
            job.spark, get_table_path(data_dir, FILM_TABLE), FILM_SCHEMA
        )
    )
    return job.result()


def _fit_and_save_model(spark: SparkSession, data_dir: str, formula: Formula) -> str:
    model_dir = create_scratch_dir(spark, "model")
    train_and_save(read_films(spark, data_dir), formula, model_dir)
    return model_dir


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files into the typed film table as they arrive, loading each line exactly once."""
    job = CsvIngestJob(
        create_scratch_database(spark), create_scratch_dir(spark, "stream")
    )
    return replay_files(job, read_csv_lines(spark, data_dir))


STREAM_CSV_INGEST_SQL = loading.CSV_BULK_LOAD_SQL


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each film's latest version from the feed, handling late and replayed messages."""
    return replay_feed(
        FeedUpsertJob(spark, create_scratch_dir(spark, "stream")),
        read_feed(spark, data_dir),
    )


STREAM_FEED_UPSERT_SQL = f"WITH {LATEST_MESSAGES_CTE} SELECT {sql_parts.FILM_FIELDS}, message_id FROM winners"


def stream_studio_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain total gross per studio from the feed, replacing a film's gross when revised."""
    return replay_feed(
        StudioGrossJob(spark, create_scratch_dir(spark, "stream")),
        read_feed(spark, data_dir),
    )


STREAM_STUDIO_GROSS_SQL = f"""
WITH {LATEST_MESSAGES_CTE}
SELECT studio, count(*) AS film_count, sum({sql_parts.EXACT_GROSS}) AS total_gross_usd
FROM winners GROUP BY studio
"""


def stream_clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the feed, using the stored films' IQR fences for length outliers."""
    job = FilmCleaningJob(
        spark, create_scratch_dir(spark, "stream"), read_films(spark, data_dir)
    )
    return replay_feed(job, read_feed(spark, data_dir))


STREAM_CLEAN_MOVIES_SQL = f"""
WITH {CLEAN_CTE}
SELECT DISTINCT {sql_parts.FILLED_FIELDS}, {sql_parts.NUMERIC_GROSS} AS worldwide_gross_numeric
FROM film_feed JOIN length_fences ON length BETWEEN lower_fence AND upper_fence
WHERE imdb_rating IS NOT NULL
"""


def stream_top_movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the five highest-rated films per year as film rows arrive."""
    return _run_on_film_stream(
        TopFilmsJob(spark, create_scratch_dir(spark, "stream")), data_dir
    )


STREAM_TOP_MOVIES_PER_YEAR_SQL = rankings.TOP_MOVIES_PER_YEAR_SQL


def stream_yearly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top five studios and the top genre per year as film rows arrive."""
    return _run_on_film_stream(
        YearlyLeadersJob(spark, create_scratch_dir(spark, "stream")), data_dir
    )


STREAM_YEARLY_LEADERS_SQL = f"""
SELECT 'studio' AS board, year, rank_per_year, studio AS name, total_imdb_rating
FROM ({rankings.TOP_STUDIOS_PER_YEAR_SQL})
UNION ALL SELECT 'main_genre', year, 1, main_genre, total_imdb_rating
FROM ({rankings.TOP_GENRE_PER_YEAR_SQL})
"""


def stream_headquarters_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the headquarters summary by joining the film stream to the studio lookup table."""
    job = HeadquartersSummaryJob(
        spark, create_scratch_dir(spark, "stream"), read_studios(spark, data_dir)
    )
    return _run_on_film_stream(job, data_dir)


STREAM_HEADQUARTERS_SUMMARY_SQL = studios.HEADQUARTERS_SUMMARY_SQL


def stream_rating_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feed message exactly once with the saved genre model."""
    model_dir = _fit_and_save_model(spark, data_dir, GENRE_MODEL)
    job = RatingPredictionJob(spark, create_scratch_dir(spark, "stream"), model_dir)
    return replay_feed(job, read_feed(spark, data_dir))


STREAM_RATING_SCORES_SQL = f"""
WITH {CLEAN_CTE}, genres AS (
    SELECT main_genre, avg(length) AS x, avg(imdb_rating) AS y,
           sum(regr_sxy(imdb_rating, length)) OVER ()
               / sum(regr_sxx(imdb_rating, length)) OVER () AS slope
    FROM clean WHERE main_genre IS NOT NULL GROUP BY main_genre
)
SELECT DISTINCT message_id, title, year,
       CASE WHEN length IS NULL OR main_genre IS NULL THEN 'missing_input'
            WHEN y IS NULL THEN 'unseen_level' ELSE 'scored' END AS status,
       y + slope * (length - x) AS predicted_rating
FROM film_feed LEFT JOIN genres USING (main_genre)
"""


def stream_daily_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the main model's errors on the feed by event date, including late messages."""
    model_dir = _fit_and_save_model(spark, data_dir, MAIN_MODEL)
    job = DailyModelErrorsJob(spark, create_scratch_dir(spark, "stream"), model_dir)
    return replay_feed(job, read_feed(spark, data_dir))


STREAM_DAILY_MODEL_ERRORS_SQL = f"""
WITH {sql_parts.MAIN_MODEL_CTE}
SELECT sent_at::DATE AS sent_day, count(*) AS n,
       count(*) FILTER (received_at::DATE > sent_at::DATE) AS late_messages,
       {sql_parts.MAE}, {sql_parts.WITHIN_HALF}, {sql_parts.WITHIN_ONE}
FROM (SELECT DISTINCT *, imdb_rating - ({sql_parts.MAIN_PREDICTION}) AS residual FROM film_feed)
WHERE sent_at IS NOT NULL AND residual IS NOT NULL
GROUP BY sent_day
"""


def stream_ols_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refit the main model on all film rows seen so far, without rescanning them."""
    return _run_on_film_stream(
        ModelRefitJob(spark, create_scratch_dir(spark, "stream")), data_dir
    )


STREAM_OLS_REFIT_SQL = f"""
WITH {sql_parts.MAIN_MODEL_CTE}
SELECT n, intercept, slope_length, slope_rank_in_year, r2 FROM main_model
"""

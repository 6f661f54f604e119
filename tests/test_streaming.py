"""Streaming jobs match their batch results across incremental input, crashes and restarts."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from reelstat.jobs.scoring import train_and_save
from reelstat.plans.rating_models import GENRE_MODEL, MAIN_MODEL
from reelstat.queries import streams
from reelstat.regression.formula import INTERCEPT
from reelstat.regression.model import LinearModel
from reelstat.schema import FEED_SCHEMA, FILM_SCHEMA
from reelstat.sources.merge_table import MergeTable
from reelstat.sources.tables import read_films, read_studios
from reelstat.streaming.arrivals import (
    MAX_BYTES_PER_BATCH_KEY,
    read_line_stream,
    read_parquet_stream,
)
from reelstat.streaming.ingest import FilmCleaningJob, CsvIngestJob, FeedUpsertJob
from reelstat.streaming.job import ROCKSDB_STATE_STORE_CONF
from reelstat.streaming.models import (
    DailyModelErrorsJob,
    ModelRefitJob,
    RatingPredictionJob,
)
from reelstat.streaming.reports import (
    HeadquartersSummaryJob,
    TopFilmsJob,
    YearlyLeadersJob,
)
from reelstat.streaming.studio_gross import StudioGrossJob
from tests import samples
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.samples import (
    CSV_HEADER,
    Film,
    csv_line,
    make_films_df,
    make_message,
    write_csv,
    write_table,
)


def crash_before_commit(job, stream_df):
    """Fail the job after it writes a micro-batch but before Spark commits it to the checkpoint."""
    original_update = job.update

    def update_and_crash(batch_df, batch_id):
        original_update(batch_df, batch_id)
        raise InterruptedError("power cut")

    job.update = update_and_crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up(stream_df)


def run_with_crash_recovery(spark, base_dir, job_factory, rows, schema):
    """Stream randomly ordered rows in three batches, crashing and replaying the second."""
    rows = random.Random(0).sample(rows, len(rows))
    for batch_index in range(3):
        write_table(
            base_dir / "inbox" / f"{batch_index}.parquet", rows[batch_index::3], schema
        )
        stream_df = read_parquet_stream(spark, str(base_dir / "inbox"), schema)
        if batch_index == 1:
            crash_before_commit(job_factory(), stream_df)
        else:
            job_factory().catch_up(stream_df)
    return job_factory().result()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            TopFilmsJob, streams.STREAM_TOP_MOVIES_PER_YEAR_SQL, id="top films"
        ),
        pytest.param(YearlyLeadersJob, streams.STREAM_YEARLY_LEADERS_SQL, id="leaders"),
        pytest.param(
            HeadquartersSummaryJob,
            streams.STREAM_HEADQUARTERS_SUMMARY_SQL,
            id="summary",
        ),
        pytest.param(ModelRefitJob, streams.STREAM_OLS_REFIT_SQL, id="refit"),
    ],
)
def test_film_streams(spark, awkward_data, tmp_path, job, sql):
    extra_args = (
        [read_studios(spark, awkward_data)] if job is HeadquartersSummaryJob else []
    )
    films = samples.make_edge_case_films()
    result_df = run_with_crash_recovery(
        spark,
        tmp_path,
        lambda: job(spark, str(tmp_path), *extra_args),
        films,
        FILM_SCHEMA,
    )
    assert_matches_sql(result_df, sql, awkward_data)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(FeedUpsertJob, streams.STREAM_FEED_UPSERT_SQL, id="upsert"),
        pytest.param(StudioGrossJob, streams.STREAM_STUDIO_GROSS_SQL, id="gross"),
        pytest.param(FilmCleaningJob, streams.STREAM_CLEAN_MOVIES_SQL, id="clean"),
        pytest.param(
            RatingPredictionJob, streams.STREAM_RATING_SCORES_SQL, id="scores"
        ),
        pytest.param(
            DailyModelErrorsJob, streams.STREAM_DAILY_MODEL_ERRORS_SQL, id="errors"
        ),
    ],
)
def test_feed_streams(spark, awkward_data, tmp_path, job, sql):
    films_df = read_films(spark, awkward_data)
    extra_args = [films_df] if job is FilmCleaningJob else []
    if formula := {
        RatingPredictionJob: GENRE_MODEL,
        DailyModelErrorsJob: MAIN_MODEL,
    }.get(job):
        extra_args = [str(tmp_path / "model")]
        train_and_save(films_df, formula, *extra_args)
    feed = samples.make_edge_case_feed()
    result_df = run_with_crash_recovery(
        spark,
        tmp_path,
        lambda: job(spark, str(tmp_path), *extra_args),
        feed,
        FEED_SCHEMA,
    )
    assert_matches_sql(result_df, sql, awkward_data)


def test_csv_files_are_ingested_exactly_once_after_crash(spark, database, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    lines = (CSV_HEADER, csv_line(Film()), "made-up bad line")
    write_csv(input_dir / "first.csv", *lines)
    crash_before_commit(
        CsvIngestJob(database, job_dir), read_line_stream(spark, str(input_dir))
    )
    write_csv(input_dir / "years_old.csv", *lines)
    os.utime(input_dir / "years_old.csv", (1e9, 1e9))
    job = CsvIngestJob(database, job_dir)
    job.catch_up(read_line_stream(spark, str(input_dir)))
    assert_same_rows(job.result(), [Film(), Film()])
    assert (
        collect_rows(job.tables.rejects().select("line_no", "reason"))
        == [(3, "field_count")] * 2
    )


def test_two_csv_streams_write_to_same_table_without_data_loss(
    spark, database, tmp_path
):
    for name in "ab":
        write_csv(
            tmp_path / name / "inbox" / "new.csv",
            CSV_HEADER,
            csv_line(Film(title=name)),
            "bad",
        )
        job = CsvIngestJob(database, str(tmp_path / name))
        job.catch_up(read_line_stream(spark, str(tmp_path / name / "inbox")))
    assert_same_rows(job.result(), [Film(title="a"), Film(title="b")])
    assert job.tables.rejects().count() == 2


def test_restarted_job_keeps_original_model_after_retraining(spark, tmp_path):
    for run_number in (1, 2):
        LinearModel({INTERCEPT: {None: float(run_number)}}).save(
            spark, str(tmp_path / "model")
        )
        write_table(
            tmp_path / "in" / f"{run_number}.parquet",
            [make_message(run_number, 1, Film())],
            FEED_SCHEMA,
        )
        job = RatingPredictionJob(spark, str(tmp_path), str(tmp_path / "model"))
        job.catch_up(read_parquet_stream(spark, str(tmp_path / "in"), FEED_SCHEMA))
    assert_same_rows(
        job.result().select("message_id", "predicted_rating"), [(1, 1.0), (2, 1.0)]
    )


def test_refit_state_store_has_no_string_columns(spark, tmp_path):
    films = [
        Film(),
        Film(),
        Film(title=None),
        Film(title=""),
        Film(studio="", title=None),
    ]
    write_table(tmp_path / "inbox" / "films.parquet", films, FILM_SCHEMA)
    job = ModelRefitJob(spark, str(tmp_path))
    job.catch_up(read_parquet_stream(spark, str(tmp_path / "inbox"), FILM_SCHEMA))
    state_df = spark.read.format("statestore").load(str(tmp_path / "checkpoint"))
    assert job.result().first().n == 4
    assert "string" not in state_df.schema.simpleString()


def test_gross_updates_apply_exactly_once_after_crash_between_table_writes(
    spark, tmp_path, monkeypatch
):
    def process_messages(*messages):
        for message in messages:
            write_table(
                tmp_path / "inbox" / f"{message[0]}.parquet", [message], FEED_SCHEMA
            )
        job = StudioGrossJob(spark, str(tmp_path))
        job.catch_up(read_parquet_stream(spark, str(tmp_path / "inbox"), FEED_SCHEMA))
        return collect_rows(job.result())

    assert process_messages(make_message(1, 1, Film())) == [("Alder", 1, 1000)]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MergeTable, "merge", lambda table, updates_df: 1 / 0)
        process_messages(make_message(2, 2, Film(studio="Birch", worldwide_gross="$5")))
    assert process_messages(
        make_message(3, 3, Film(studio=None, worldwide_gross="N/A"))
    ) == [(None, 1, None)]


def test_length_outlier_bounds_persist_when_history_changes(spark, tmp_path):
    for run_number, historical_length in enumerate([100, 300]):
        messages = [
            make_message(run_number + length, 1, Film(length=length, year=run_number))
            for length in (100, 300)
        ]
        write_table(
            tmp_path / "in,box" / f"{run_number}.parquet", messages, FEED_SCHEMA
        )
        job = FilmCleaningJob(
            spark, str(tmp_path), make_films_df(spark, [Film(length=historical_length)])
        )
        job.catch_up(read_parquet_stream(spark, str(tmp_path / "in,box"), FEED_SCHEMA))
    assert_same_rows(job.result().select("year", "length"), [(0, 100), (1, 100)])
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_STORE_CONF)


def test_running_job_processes_new_files(spark, setting, tmp_path):
    setting(MAX_BYTES_PER_BATCH_KEY, "1")
    (tmp_path / "inbox").mkdir()
    job = TopFilmsJob(spark, str(tmp_path))
    query = job.start(
        read_parquet_stream(spark, str(tmp_path / "inbox"), FILM_SCHEMA), "0 seconds"
    )
    try:
        for rating in (6.0, 8.0):
            write_table(tmp_path / "upload", [Film(imdb_rating=rating)], FILM_SCHEMA)
            (tmp_path / "upload").rename(tmp_path / "inbox" / f"{rating}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert [row.imdb_rating for row in job.result().collect()] == [8.0, 6.0]

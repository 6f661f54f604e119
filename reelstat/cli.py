"""Load, clean, rank and model film box-office data with Apache Spark."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelstat.frames import create_local_df
from reelstat.jobs.ad_hoc import query_database
from reelstat.jobs.csv_load import bulk_load, import_table
from reelstat.jobs.exports import export_by_period, export_listing, publish
from reelstat.jobs.feed_merge import FilmStore
from reelstat.jobs.film_history import FilmHistory
from reelstat.jobs.headquarters_report import run_headquarters_report
from reelstat.jobs.incremental_load import IncrementalLoader
from reelstat.jobs.ranking_report import run_ranking_report
from reelstat.jobs.rating_analysis import run_rating_analysis
from reelstat.jobs.scoring import score_unrated, train_and_save
from reelstat.jobs.validation import RULE_COUNT_TABLE, validate_films
from reelstat.plans.model_choice import MODELS
from reelstat.plans.rating_models import build_coefficient_table
from reelstat.queries import all_queries
from reelstat.queries.studios import sql_query
from reelstat.schema import FEED_SCHEMA, FILM_COLUMNS, FILM_SCHEMA, STUDIO_SCHEMA
from reelstat.session import build_session
from reelstat.sources.csv_files import number_lines, read_lines
from reelstat.sources.csv_inference import infer_columns
from reelstat.sources.csv_records import ENCODINGS, PLAIN_CSV, CsvFormat
from reelstat.sources.databases import (
    CATALOG_SETTING,
    get_catalog_database,
    get_configured_database,
)
from reelstat.sources.major_studios import create_major_studios_df
from reelstat.streaming.arrivals import read_line_stream, read_parquet_stream
from reelstat.streaming.ingest import FilmCleaningJob, CsvIngestJob, FeedUpsertJob
from reelstat.streaming.job import StreamJob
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

DEFAULT_DATABASE = "reelstat"
FILM_STREAMS = ("top-films", "yearly-leaders", "headquarters", "refit")
FEED_STREAMS = ("upsert", "studio-gross", "clean", "scores", "daily-errors")

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and show its result, optionally writing it to Parquet."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query in sorted(all_queries().items()):
            print(f"{name:<30}{query.__doc__}")
        return 0

    logging.basicConfig(level=logging.WARNING)
    spark = build_session(dict(args.conf))
    if not spark.conf.get(CATALOG_SETTING, None):
        spark.conf.set(CATALOG_SETTING, DEFAULT_DATABASE)
    result = args.command(spark, args)
    if args.output:
        result = publish(result, args.output, getattr(args, "query", "result"))
    result.show(args.rows, truncate=args.width)
    return 0


def _run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query against a data directory."""
    return all_queries()[args.query](spark, args.data_dir)


def _run_sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run SQL against the films and studio_lookup tables in a data directory."""
    return sql_query(spark, args.data_dir, args.sql)


def _run_database_sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL query against the tables that earlier jobs wrote to the configured database."""
    return query_database(get_configured_database(spark), args.sql)


def _bulk_load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Recreate the typed film table in the configured database from CSV files in any dialect."""
    csv_format = CsvFormat(
        args.separator, args.first_row, args.encoding, args.multiline
    )
    return bulk_load(args.csv_folder, get_configured_database(spark), csv_format)


def _validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Split a Parquet film table into valid and quarantined rows, and count rule violations."""
    database = get_configured_database(spark)
    validate_films(_films(spark, args.films), database)
    return database.read(RULE_COUNT_TABLE)


def _inspect_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Infer the column names and types of each CSV file."""
    lines_df = number_lines(read_lines(spark, args.csv_folder))
    return infer_columns(lines_df, "source_file", args.columns).orderBy(
        "source_file", "position"
    )


def _import_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Overwrite a table from CSV files, inferring the schema."""
    return import_table(args.csv_folder, get_configured_database(spark), args.table)


def _incremental_load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the CSV files that earlier runs have not loaded."""
    loader = IncrementalLoader(get_catalog_database(spark))
    loader.run(args.csv_folder)
    return loader.account()


def _ranking_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reload the typed film table from CSV files and rank studios, films and genres."""
    return run_ranking_report(args.csv_folder, get_catalog_database(spark))


def _headquarters_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Import CSV files and summarize the films by studio headquarters."""
    database = get_configured_database(spark)
    studios_df = _list_studios(spark, args)
    return run_headquarters_report(args.csv_folder, database, studios_df)


def _rating_analysis(spark: SparkSession, args: Arguments) -> DataFrame:
    """Import and clean CSV files, fit the rating model and write the dashboard tables."""
    database = get_configured_database(spark)
    studios_df = _list_studios(spark, args)
    result = run_rating_analysis(
        args.csv_folder, database, args.output_folder, studios_df
    )
    if result.failed_dashboards:
        raise SystemExit(
            f"Everything was written except: {', '.join(result.failed_dashboards)}"
        )
    return result.metrics


def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit a rating model on a Parquet film table and save it."""
    fit = train_and_save(
        _films(spark, args.films), MODELS[args.model], args.model_folder
    )
    return build_coefficient_table(spark, fit)


def _score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Predict ratings for the unrated films in a Parquet table using a saved model."""
    return score_unrated(_films(spark, args.films), args.model_folder)


def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export a Parquet film table as a sorted listing, or partitioned by release period."""
    export_fn = export_by_period if args.by_period else export_listing
    return export_fn(_films(spark, args.films), args.output_folder)


def _merge_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a Parquet table of feed messages into a film store."""
    store = FilmStore(spark, args.store_folder)
    if args.films:
        store.create(_films(spark, args.films))
    store.merge(spark.read.schema(FEED_SCHEMA).parquet(args.feed))
    if args.compact:
        store.compact()
    return store.films()


def _list_superseded(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the film store directories that are no longer read and can be deleted."""
    paths = FilmStore(spark, args.store_folder).superseded()
    return create_local_df(spark, zip(paths), "folder string")


def _history(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply a Parquet table of feed messages to the film version history."""
    history = FilmHistory(spark, args.history_folder)
    history.apply(spark.read.schema(FEED_SCHEMA).parquet(args.feed))
    return history.as_of(args.as_of) if args.as_of else history.versions()


def _run_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming job on the files arriving in an input directory."""
    job = _build_stream_job(spark, args)
    if args.job == "csv":
        stream_df = read_line_stream(spark, args.inbox)
    else:
        schema = FILM_SCHEMA if args.job in FILM_STREAMS else FEED_SCHEMA
        stream_df = read_parquet_stream(spark, args.inbox, schema)
    job.start(stream_df, args.every).awaitTermination()
    return job.result()


def _build_stream_job(spark: SparkSession, args: Arguments) -> StreamJob:
    def require_option(option: str) -> str:
        if not getattr(args, option):
            raise SystemExit(f"The job {args.job} needs --{option.replace('_', '-')}.")
        return getattr(args, option)

    common_args = (spark, args.job_folder)
    job_factories = {
        "csv": lambda: CsvIngestJob(get_catalog_database(spark), args.job_folder),
        "top-films": lambda: TopFilmsJob(*common_args),
        "yearly-leaders": lambda: YearlyLeadersJob(*common_args),
        "headquarters": lambda: HeadquartersSummaryJob(
            *common_args, _list_studios(spark, args)
        ),
        "refit": lambda: ModelRefitJob(*common_args),
        "upsert": lambda: FeedUpsertJob(*common_args),
        "studio-gross": lambda: StudioGrossJob(*common_args),
        "clean": lambda: FilmCleaningJob(
            *common_args, _films(spark, require_option("films"))
        ),
        "scores": lambda: RatingPredictionJob(
            *common_args, require_option("model_folder")
        ),
        "daily-errors": lambda: DailyModelErrorsJob(
            *common_args, require_option("model_folder")
        ),
    }
    return job_factories[args.job]()


def _films(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FILM_SCHEMA).parquet(path)


def _list_studios(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.studios:
        return spark.read.schema(STUDIO_SCHEMA).parquet(args.studios)
    return create_major_studios_df(spark)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelstat", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )

    def add_command(
        name: str, handler: Command, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
        )
        subparser.add_argument(
            "--output", metavar="FOLDER", help="also store the result below here"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many result rows to show"
        )
        subparser.add_argument(
            "--width", type=int, default=40, help="characters shown per value; 0: all"
        )
        return subparser

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("query", choices=sorted(all_queries()), metavar="query")
    query_parser.add_argument("data_dir")
    add_command("sql", _run_sql, "sql", "data_dir")
    add_command("stored-sql", _run_database_sql, "sql")
    bulk_parser = add_command("bulk-load", _bulk_load, "csv_folder")
    bulk_parser.add_argument("--separator", default=PLAIN_CSV.separator)
    bulk_parser.add_argument(
        "--first-row", type=int, default=PLAIN_CSV.first_row, help="from 1"
    )
    bulk_parser.add_argument(
        "--encoding", choices=ENCODINGS, default=PLAIN_CSV.encoding
    )
    bulk_parser.add_argument(
        "--multiline", action="store_true", help="quoted fields may span lines"
    )
    add_command("validate", _validate, "films")
    inspect_parser = add_command("inspect-csv", _inspect_csv, "csv_folder")
    inspect_parser.add_argument(
        "--columns", type=int, default=len(FILM_COLUMNS), help="fields per line"
    )
    add_command("import-csv", _import_csv, "csv_folder", "table")
    add_command("load", _incremental_load, "csv_folder")
    add_command("ranking-report", _ranking_report, "csv_folder")
    report_parser = add_command(
        "headquarters-report", _headquarters_report, "csv_folder"
    )
    analysis_parser = add_command(
        "rating-analysis", _rating_analysis, "csv_folder", "output_folder"
    )
    train_parser = add_command("train", _train, "films", "model_folder")
    train_parser.add_argument("--model", choices=list(MODELS), default="length_rank")
    add_command("score", _score, "films", "model_folder")
    export_parser = add_command("export", _export, "films", "output_folder")
    export_parser.add_argument("--by-period", action="store_true")
    merge_parser = add_command("merge-feed", _merge_feed, "feed", "store_folder")
    merge_parser.add_argument(
        "--films", help="Parquet table that a new store starts from"
    )
    merge_parser.add_argument(
        "--compact", action="store_true", help="fold all merges into the table"
    )
    add_command("superseded", _list_superseded, "store_folder").set_defaults(width=0)
    history_parser = add_command("history", _history, "feed", "history_folder")
    history_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="show the films at this time"
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=["csv", *FILM_STREAMS, *FEED_STREAMS])
    stream_parser.add_argument("inbox")
    stream_parser.add_argument("job_folder")
    stream_parser.add_argument(
        "--every", help="such as '1 minute'; by default, stop when caught up"
    )
    stream_parser.add_argument(
        "--films", help="Parquet table to take the length fences from"
    )
    stream_parser.add_argument(
        "--model-folder", help="where the train command saved a model"
    )
    for subparser in (report_parser, analysis_parser, stream_parser):
        subparser.add_argument(
            "--studios", help="Parquet studio list; by default the major studios"
        )
    return parser

"""CLI tests, run in the shared test SparkSession."""

import pytest

from reelstat.cli import main
from reelstat.sources.databases import CATALOG_SETTING
from tests.samples import CSV_HEADER, Film, csv_line, write_csv


@pytest.fixture
def run(database, setting, capsys):
    setting(CATALOG_SETTING, database.name)

    def run_command(*args):
        assert main(list(map(str, args))) == 0
        return capsys.readouterr().out

    return run_command


def test_list_prints_query_descriptions(run):
    assert "The five studios with the largest total gross" in run("list")


def test_query_writes_output_under_query_name(spark, run, awkward_data, tmp_path):
    assert "Alder" in run(
        "query", "top_studios_by_gross", awkward_data, "--output", tmp_path
    )
    assert spark.read.parquet(str(tmp_path / "top_studios_by_gross")).count() == 5


def test_sql_can_query_films_and_studio_lookup(run, awkward_data):
    sql = (
        "SELECT studio_name FROM studio_lookup ANTI JOIN films ON studio = studio_name"
    )
    assert "Idle" in run("sql", sql, awkward_data)


def test_csv_commands(run, database, tmp_path):
    write_csv(tmp_path / "films.csv", CSV_HEADER, csv_line(Film(studio="Pixar")))
    assert "Main_Genre" in run("inspect-csv", tmp_path)
    assert "Main_Genre" in run("import-csv", tmp_path, "as_delivered")
    assert "Emeryville" in run("headquarters-report", tmp_path)
    assert "loaded_rows" in run("load", tmp_path)
    assert database.read("delivered_films").count() == 1


def test_bulk_load_with_custom_csv_format_is_queryable(run, tmp_path):
    write_csv(tmp_path / "films.csv", "Drama;;;7.5;99;1;PG;Pixar;Semi, colon;$1;2001")
    run("bulk-load", tmp_path, "--separator", ";", "--first-row", 1)
    assert "Semi, colon" in run(
        "stored-sql", "SELECT title FROM films WHERE year = 2001"
    )


def test_validate_and_history_commands(run, awkward_data, tmp_path):
    assert "rank_in_year" in run("validate", f"{awkward_data}/films.parquet")
    feed_path = f"{awkward_data}/film_feed.parquet"
    assert "2026-09-01 23:30" in run(
        "history", feed_path, tmp_path, "--as-of", "2026-09-02"
    )


def test_export_and_merge_feed_persist_results(run, awkward_data, tmp_path):
    films_path = f"{awkward_data}/films.parquet"
    feed_path = f"{awkward_data}/film_feed.parquet"
    run("export", films_path, tmp_path, "--by-period")
    run("merge-feed", feed_path, tmp_path / "store", "--films", films_path, "--compact")
    assert (tmp_path / "films_by_period" / "year_bin=2000-2004").is_dir()
    assert len(list((tmp_path / "store" / "films" / "base").iterdir())) == 2
    assert f"{tmp_path}/store/films/base/batch-0000000000" in run(
        "superseded", tmp_path / "store"
    )


def test_trained_model_scores_batch_and_stream(run, awkward_data, tmp_path):
    model_path = tmp_path / "model"
    assert "(Intercept)" in run(
        "train", f"{awkward_data}/films.parquet", model_path, "--model", "full"
    )
    assert "scored" in run("score", f"{awkward_data}/films.parquet", model_path)
    stream_args = (
        "stream",
        "scores",
        f"{awkward_data}/film_feed.parquet",
        tmp_path / "job",
    )
    with pytest.raises(SystemExit, match="--model-folder"):
        run(*stream_args)
    assert "scored" in run(*stream_args, "--model-folder", model_path)

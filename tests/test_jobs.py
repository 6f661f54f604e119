"""Tests for batch job outputs, failure recovery and idempotency."""

import pytest
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import functions as F
from reelstat.jobs import rating_analysis
from reelstat.jobs.ad_hoc import query_database
from reelstat.jobs.exports import export_by_period
from reelstat.jobs.feed_merge import FilmStore, StudioRanking
from reelstat.jobs.film_history import FilmHistory
from reelstat.jobs.headquarters_report import import_tables
from reelstat.jobs.incremental_load import IncrementalLoader
from reelstat.jobs.validation import RULE_COUNT_TABLE, validate_films
from reelstat.sources.catalog import CatalogDatabase
from tests.compare import assert_same_rows, collect_rows, count_shuffles
from tests.samples import (
    CSV_HEADER,
    Film,
    make_edge_case_csv_lines,
    csv_line,
    make_feed_df,
    make_films_df,
    make_message,
    write_csv,
)

# Synthetic films covering an exact duplicate, a duplicate that only appears after filling nulls,
# missing values, an invalid gross and an outlier.
SAMPLE_CSV = """\
Action,Adventure,Drama,7.4,134,1,PG-13,Walt Disney Pictures,Alpha,"$700,059,566",2018
Action,Adventure,Drama,7.4,134,1,PG-13,Walt Disney Pictures,Alpha,"$700,059,566",2018
Sci-Fi,Action,,8.5,149,2,PG-13,Warner Bros,"Beta, Part II","$678,815,482.50 ",2018
Comedy,,,7.4,118,3,PG,Pixar,"The ""Gamma"" Job","$608,581,744",2018
Comedy,None,None,7.4,118,3,PG,Pixar,"The ""Gamma"" Job","$608,581,744",2018
Thriller,Drama,,6.2,129,4,,Universal Pictures,Đêm Trắng,N/A,2018
Fantasy,,,,120,5,PG,Sony Pictures,Epsilon,"$100,000,000",2018
Action,,,6.8,,1,R,Paramount Pictures,Zeta,"$90,000,000",1980
Thriller,,,8.0,124,1,PG,20th Century Fox,Eta,"$470,653,000",1975
Thriller,,,6.0,110,2,R,Columbia Pictures,NA,"$50,000,000",1979
Drama,,,8.1,240,2,R,Warner Bros,Iota,"$80,000,000",1980
Fantasy,,,5.5,100,3,G,Backlot Films,Kappa,"$20,000,000",1980
Comedy,,,6.5,105,6,PG,NA,Lambda,"$30,000,000",1974
Action,,,7.0,140,1,PG-13,Pixar,Mu,"$1,200,000,000",2022
Sci-Fi,,,6.9,115,2,PG,Pixar,Nu,,2025
Sci-Fi,,,6.9,115,2,PG,Pixar,"Unclosed,,2025"""


@pytest.fixture
def csv_folder(tmp_path):
    write_csv(tmp_path / "csv" / "films.csv", CSV_HEADER, SAMPLE_CSV)
    return str(tmp_path / "csv")


def simulate_catalog_restart(database):
    """Drop the table definitions but keep their files, as when an in-memory catalog restarts."""
    for table in database.spark.catalog.listTables(database.name):
        if not table.isTemporary:
            database.spark.sql(f"DROP TABLE {database.name}.{table.name}")
    return CatalogDatabase(database.spark, database.name)


def test_ad_hoc_queries_work_after_restart_and_are_read_only(database, csv_folder):
    import_tables(csv_folder, database)
    restarted_db = simulate_catalog_restart(database)
    sql = "SELECT COUNT(*) FROM Films JOIN studio_lookup ON studio = studio_name WHERE year = :year"
    assert collect_rows(query_database(restarted_db, sql, {"year": 1980})) == [(2,)]
    for statement in (
        f"DROP TABLE {restarted_db.name}.films",
        "INSERT INTO films TABLE films",
    ):
        with pytest.raises(ParseException):
            query_database(restarted_db, statement)


def test_validation_counts_violations_per_rule_and_overwrites_outputs(spark, database):
    validate_films(make_films_df(spark, [Film(rank_in_year=0)]), database)
    valid = Film(imdb_rating=10.0, rank_in_year=None, rating="", worldwide_gross="1e3")
    invalid = [
        Film(imdb_rating=None, rating="pg", worldwide_gross=" "),
        Film(imdb_rating=0.9),
    ]
    result_df = validate_films(make_films_df(spark, [valid, valid, *invalid]), database)
    violations = ["imdb_rating,rating,worldwide_gross", "imdb_rating"]
    rejected_rows = [(*film, False, rules) for film, rules in zip(invalid, violations)]
    assert_same_rows(result_df, [(*valid, True, None)] * 2 + rejected_rows)
    counts = {
        "imdb_rating": 2,
        "length": 0,
        "rank_in_year": 0,
        "rating": 1,
        "worldwide_gross": 1,
    }
    assert dict(database.read(RULE_COUNT_TABLE).collect()) == counts


def test_late_arriving_message_splits_validity_interval(spark, tmp_path):
    def sent_at(day):
        return make_message(0, day, Film())[1]

    history = FilmHistory(spark, str(tmp_path))
    early = [
        make_message(1, 1, Film()),
        make_message(2, 5, Film()),
        make_message(9, None, Film()),
    ]
    late = [make_message(3, 3, Film(studio=None)), make_message(4, 3, Film(studio=""))]
    for batch in (early, late, early):
        history.apply(make_feed_df(spark, batch).coalesce(1))
    result_df = history.versions().select(
        "message_id", "version_no", "valid_from", "valid_to"
    )
    expected = [(1, 1, 1, 3), (3, 2, 3, 3), (4, 3, 3, 5), (2, 4, 5, None)]
    assert_same_rows(
        result_df,
        [(*ids, sent_at(start), sent_at(end)) for *ids, start, end in expected],
    )
    assert [row.message_id for row in history.as_of(sent_at(3)).collect()] == [4]
    assert history.set_aside().count() == 1


def test_history_apply_limits_shuffles_and_is_idempotent(
    spark, written_plans, tmp_path
):
    messages = [
        make_message(n, n % 7, Film(title=f"Film {n // 2}", length=n))
        for n in range(600)
    ]
    history = FilmHistory(spark, str(tmp_path))
    history.apply(make_feed_df(spark, messages))
    assert 0 < count_shuffles(written_plans) <= 4
    history.apply(make_feed_df(spark, messages))
    assert spark.read.parquet(f"{tmp_path}/history/changes/*").count() == len(messages)
    assert history.versions().count() == len(messages)


def test_analysis_isolates_dashboard_failures(
    spark, database, csv_folder, tmp_path, monkeypatch
):
    def get_outputs():
        return {
            str(marker.parent.relative_to(output))
            for marker in output.rglob("_SUCCESS")
        }

    def read_errors():
        return dict(spark.read.parquet(str(output / "dashboard_status")).collect())

    output = tmp_path / "output"
    with monkeypatch.context() as patch:
        patch.setattr(rating_analysis, "model_dashboard", lambda analysis: 1 / 0)
        result = rating_analysis.run_rating_analysis(csv_folder, database, str(output))
    assert list(result.failed_dashboards) == ["model_dashboard"]
    assert "ZeroDivisionError" in read_errors()["model_dashboard"]
    assert {
        "market_dashboard/studio_gross",
        "market_dashboard/genre_trends",
    } <= get_outputs()

    result = rating_analysis.run_rating_analysis(csv_folder, database, str(output))
    assert not result.failed_dashboards and not any(read_errors().values())
    assert len([name for name in get_outputs() if "dashboard/" in name]) == 6
    scored_df = spark.read.parquet(str(output / "scored_films"))
    assert scored_df.dropna(subset="predicted_rating").count() == 10
    assert spark.read.parquet(str(output / "headquarters_summary")).count() == 5
    expected = {
        **{
            "imported_rows": 15,
            "clean_rows": 10,
            "r_length": 0.722155,
            "r_year": 0.351211,
        },
        **{"r_gross": 0.605056, "r_rank_in_year": -0.441106, "intercept": 2.260120},
        **{"slope_length": 0.039420, "slope_rank_in_year": -0.058050, "r2": 0.528820},
        **{"mae": 0.545299, "rmse": 0.601710, "within_half": 50, "within_one": 100},
    }
    assert dict(result.metrics.collect()) == pytest.approx(expected, abs=1e-6)

    monkeypatch.setattr(rating_analysis, "market_dashboard", lambda analysis: 1 / 0)
    rating_analysis.run_rating_analysis(csv_folder, database, str(output))
    charts = {
        name: spark.read.parquet(str(output / name))
        for name in get_outputs()
        if "/" in name
    }
    empty_charts = {name for name, chart in charts.items() if chart.isEmpty()}
    assert empty_charts == {
        "market_dashboard/studio_gross",
        "market_dashboard/genre_trends",
    }


def test_failure_before_ledger_write_creates_no_duplicates(
    database, tmp_path, monkeypatch
):
    for name in ("b.csv", "c [draft] 100%.csv", "d.csv"):
        write_csv(
            tmp_path / name, CSV_HEADER, csv_line(Film()), csv_line(Film()), "bad"
        )
    original_append, calls = database.append, []

    def fail_after_first_append(table, df):
        if calls:
            raise InterruptedError
        calls.append(original_append(table, df))

    monkeypatch.setattr(database, "append", fail_after_first_append)
    with pytest.raises(InterruptedError):
        IncrementalLoader(database).run(str(tmp_path), files_per_batch=1)

    # This file reuses the interrupted batch's ID but has no rows to overwrite its data with.
    write_csv(tmp_path / "a.csv", CSV_HEADER)
    resumed_loader = IncrementalLoader(simulate_catalog_restart(database))
    assert resumed_loader.run(str(tmp_path), files_per_batch=1) == 3
    assert resumed_loader.run(str(tmp_path)) == 0
    row_counts_df = resumed_loader.account().orderBy("source_file").drop("source_file")
    assert collect_rows(row_counts_df) == [(0, 0, 0), *[(3, 2, 1)] * 3]
    assert resumed_loader.tables.films().count() == 6


def test_export_by_period_overwrites_only_its_own_directories(spark, tmp_path, setting):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    (tmp_path / "notes.txt").write_text("keep")
    export_by_period(make_films_df(spark, [Film(year=1980)]), str(tmp_path))
    export_by_period(
        make_films_df(spark, [Film(year=1979), Film(year=None)]), str(tmp_path)
    )
    partitions = sorted(
        path.name for path in (tmp_path / "films_by_period").glob("year_bin=*")
    )
    assert partitions == ["year_bin=1975-1979", "year_bin=__HIVE_DEFAULT_PARTITION__"]
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_merge_result_is_independent_of_batch_order_and_compaction(
    spark, tmp_path, order
):
    unchanged = [Film(title="Other"), Film(title="Other"), Film(title=None)]
    batches = [
        [make_message(1, 5, Film(studio=None)), make_message(4, None, Film())],
        [
            make_message(2, 3, Film(studio="Stale")),
            make_message(3, 3, Film(title="New")),
        ],
    ]
    store = FilmStore(spark, str(tmp_path))
    for index in [*order, order[0]]:
        store.create(make_films_df(spark, [Film(), Film(length=90), *unchanged]))
        store.compact()
        store.merge(make_feed_df(spark, batches[index]))
    upserted = [(*Film(studio=None), 1), (*Film(title="New"), 3)]
    assert_same_rows(store.films(), upserted + [(*film, None) for film in unchanged])
    assert collect_rows(store.set_aside().select("message_id", "reason")) == [
        (4, "no_sent_at")
    ]


def test_failed_merge_leaves_table_readable(spark, tmp_path):
    store = FilmStore(spark, str(tmp_path))
    store.create(make_films_df(spark, [Film()]))
    feed_df = make_feed_df(spark, [make_message(1, 1, Film(length=99))]).repartition(2)
    with pytest.raises(PySparkException, match="disk full"):
        store.merge(
            feed_df.withColumn("studio", F.raise_error("disk full").cast("string"))
        )
    assert collect_rows(store.films()) == [(*Film(), None)]
    FilmStore(spark, str(tmp_path)).merge(feed_df)
    assert collect_rows(store.films()) == [(*Film(length=99), 1)]


def test_republishing_ranking_preserves_previous_ranks(spark, tmp_path):
    ranking = StudioRanking(spark, str(tmp_path))
    films = [
        Film(studio=None, year=None),
        Film(studio="Birch", imdb_rating=9.0, year=None),
    ]
    for version in (1, 2, 2):
        ranking.publish(make_films_df(spark, films[:version]), version)
    assert collect_rows(ranking.read()) == [
        (None, 1, "Birch", 9.0, None),
        (None, 2, None, 7.0, 1),
    ]

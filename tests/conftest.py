import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from reelstat.session import build_session
from reelstat.sources.databases import create_scratch_database
from tests import samples
from tests.compare import get_final_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of a test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def collected_rows(spark, monkeypatch):
    """Record how many rows each ``collect`` or ``toArrow`` call returns to the driver."""
    row_counts, df_class = [], type(spark.range(0))

    def record_row_count(method):
        def wrapper(*args):
            result = method(*args)
            row_counts.append(len(result))
            return result

        return wrapper

    for name in ("collect", "toArrow"):
        monkeypatch.setattr(df_class, name, record_row_count(getattr(df_class, name)))
    return row_counts


@pytest.fixture
def written_plans(monkeypatch):
    """Record the physical plan of every DataFrame the test writes as Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **options):
        plans.append(get_final_plan(writer._df))
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


@pytest.fixture
def database(spark):
    return create_scratch_database(spark)


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return samples.write_data_folder(
        tmp_path_factory.mktemp("awkward"),
        films=samples.make_edge_case_films(),
        studios=samples.STUDIOS,
        feed=samples.make_edge_case_feed(),
        csv_lines=samples.make_edge_case_csv_lines(),
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return samples.write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)

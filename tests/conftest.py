import pytest

from tests.odd_snapshot import generate_edge_case_tables, write_snapshot
from tests.support import NON_DEFAULT_SPARK_CONF, large_table_plans, settings
from tradekeel.session import build_session
from tradekeel.sources.landing import Landing
from tradekeel.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # The tests run many short jobs, which favor the C1 JIT compiler and small memory pages.
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with large_table_plans(spark):
        yield


@pytest.fixture
def foreign_session(spark):
    with settings(spark, NON_DEFAULT_SPARK_CONF):
        yield


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path / "landing"))

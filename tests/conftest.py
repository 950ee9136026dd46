import os

import pyarrow.parquet as pq
import pytest

from lowrank.session import session_builder
from lowrank.sources.tables import SCHEMAS
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    """Provide a local SparkSession tuned for many short jobs, with two attempts per task to mimic cluster retries."""
    session = (
        session_builder("lowrank-tests")
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark config options for one test and restore them afterwards."""
    original_values = {}

    def set_option(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_option
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        table = pq.read_table(f"{awkward_dir}/{name}.parquet")
        pq.write_table(
            table if name in ("class_codes", "sites") else table.slice(0, 0),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session", params=["sf0.01", "awkward"])
def data_dir(request):
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)

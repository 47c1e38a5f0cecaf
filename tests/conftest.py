import os

import pytest
from pyspark.sql import DataFrameWriter

from cvelake.session import build_session
from cvelake.sources.loads import VersionedDirectory
from cvelake.sources.warehouse import Warehouse
from tests.odd_tables import write_edge_case_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the snapshots sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_snapshot(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def medium_snapshot(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory):
    return write_edge_case_snapshot(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["ordinary", "odd"])
def session_and_snapshot(request, spark):
    """Provide regular data in the default session, then edge-case data with auto-broadcast off and a non-UTC time zone."""
    if request.param == "ordinary":
        return spark, request.getfixturevalue("medium_snapshot")
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session, request.getfixturevalue("odd_snapshot")


@pytest.fixture(scope="session")
def snapshot(session_and_snapshot):
    return session_and_snapshot[1]


@pytest.fixture(scope="session")
def run(session_and_snapshot):
    """Return a function that runs a query against `snapshot`."""
    return lambda query, *args: query(*session_and_snapshot, *args)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create a warehouse with empty layers."""
    return Warehouse(spark, str(tmp_path / "warehouse")).create()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(settings):
    """Disable automatic broadcast joins, so that joins shuffle and hot keys are salted."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def written_from(monkeypatch):
    """Record the input files of every write, and return a function that counts the writes reading a given table."""
    input_files_per_write = []

    def make_spy(write):
        def record_and_write(writer, *args, **kwargs):
            input_files_per_write.append(writer._df.inputFiles())
            write(writer, *args, **kwargs)

        return record_and_write

    for name in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, name, make_spy(getattr(DataFrameWriter, name))
        )
    return lambda spec: sum(
        any(f"/{spec.layer}/{spec.name}/" in path for path in paths)
        for paths in input_files_per_write
    )


@pytest.fixture
def stop_before(monkeypatch):
    """Return a function that makes the next publish to a given table fail, simulating a job crash."""
    original_publish = VersionedDirectory.publish
    tables_to_fail = set()

    def publish_or_fail(directory, load):
        table_name = directory.path.rsplit("/", 1)[-1]
        if table_name in tables_to_fail:
            tables_to_fail.remove(table_name)
            raise InterruptedError(f"stopped before {table_name}")
        original_publish(directory, load)

    monkeypatch.setattr(VersionedDirectory, "publish", publish_or_fail)
    return lambda spec: tables_to_fail.add(spec.name)

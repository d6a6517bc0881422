"""Shared fixtures. TEST_DATA_DIR must point to the directory with sf0.001, sf0.01 and sf0.1."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests import odd_rows
from unspent.session import build_session
from unspent.sources.raw import Tables
from unspent.sources.warehouse import Table, Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Tests run many small plans once each, so the JVM's optimizing JIT only adds overhead.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.driver.memory": "4g",
            # Use a zone with daylight saving time; results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def medium_source():
    """Return the path to raw tables large enough for accuracy measurements."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory):
    """Return the path to a copy of the smallest raw tables with all edge-case rows added."""
    data_dir = tmp_path_factory.mktemp("odd")
    odd_rows.copy_with_edge_cases(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), data_dir
    )
    return str(data_dir)


@pytest.fixture
def odd_tables(spark, odd_source):
    return Tables.read(spark, odd_source)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stopped_before(monkeypatch):
    """Inject a failure just before a table's `nth` publish and expect the enclosed job to raise."""

    @contextmanager
    def inject_failure(table_name, nth=1):
        original_publish, attempts = Table.publish, []

        def failing_publish(table, version):
            if table.path.endswith(f"/{table_name}"):
                attempts.append(version)
                if len(attempts) == nth:
                    raise RuntimeError("stopped by the test")
            original_publish(table, version)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Table, "publish", failing_publish)
            yield

    return inject_failure


@pytest.fixture
def unreadable(warehouse):
    """Temporarily zero out the files for the given partition values so that reading them fails."""

    @contextmanager
    def corrupt_partitions(*values):
        root = Path(warehouse.root)
        backup = {
            f: f.read_bytes()
            for value in values
            for f in root.rglob(f"*={value}/*.parquet")
        }
        assert backup
        for file, content in backup.items():
            file.write_bytes(bytes(len(content)))
        yield
        for file, content in backup.items():
            file.write_bytes(content)

    return corrupt_partitions


@pytest.fixture
def configure(spark):
    """Override the Spark session configuration for one test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)

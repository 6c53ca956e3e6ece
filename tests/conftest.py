"""Shared fixtures for the Spark session and input directories."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tapledger.sinks.parquet import ParquetStore
from tapledger.sources.parquet import ParquetTables
from tests.building import write_tables
from tests.messy import generate_messy_tables

# Reduce the per-job overhead of the many tiny test jobs without affecting query plans.
LOW_OVERHEAD_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.shuffle.checksum.enabled": "false",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "10",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession with non-UTC session and JVM time zones, which must not affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-Duser.timezone=Asia/Tokyo -XX:+UseParallelGC",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config(map=LOW_OVERHEAD_CONF)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables at scale factor 0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample folder sf0.01", False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Return a directory of small tables with ties, nulls, duplicates and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory in which every input table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder_of(tmp_path_factory):
    """Return a factory that writes rows as input tables and returns their directory."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def tables_of(spark, folder_of):
    """Return a factory that builds ``ParquetTables`` from rows."""
    return lambda **rows: ParquetTables(spark, folder_of(**rows))


@pytest.fixture
def store(spark, tmp_path) -> ParquetStore:
    """Return an empty output store."""
    return ParquetStore(spark, str(tmp_path / "output"))


@pytest.fixture(params=["sample_dir", "messy_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the sample and messy datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that simulates a job crash by failing a method on matching calls."""

    @contextmanager
    def inject_failure(target, method_name: str, when=lambda *_: True):
        original = getattr(target, method_name)

        def fail_or_run(*args, **kwargs):
            if when(*args):
                raise OSError("stopped for the test")
            return original(*args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(target, method_name, fail_or_run)
            yield

    return inject_failure

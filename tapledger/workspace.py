"""Materialize intermediate tables in the cluster's shared directory.

A result that is read more than once, or that ends a step of an iterative algorithm, is written as
Parquet under ``spark.checkpoint.dir``. It then survives executor loss, and the planner knows its
actual size when deciding whether to broadcast it.
"""

import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from tapledger import files
from tapledger.errors import ConfigurationError
from tapledger.functions.expressions import named_exprs

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
# For tables as large as the feeds. Unlike Snappy, zstd also compresses random ids and digits.
HIGH_COMPRESSION_CODEC = "zstd"

Metrics = dict[str, Any]

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors; it may be unset only on a single machine."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            f"set {SHARED_DIR_CONF_KEY} to a folder shared by the cluster"
        )
    temp_dir = f"file://{tempfile.mkdtemp(prefix='tapledger-')}"
    _delete_on_exit(spark, temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def _delete_on_exit(spark: SparkSession, temp_dir: str) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)


@functools.cache
def _get_application_dir(spark: SparkSession, shared: str) -> str:
    app_dir = f"{shared.rstrip('/')}/tapledger-{uuid.uuid4().hex}"
    files.make_directory(spark, app_dir)
    _delete_on_exit(spark, app_dir)
    return app_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, deleted when its scope or the application ends."""
    parent = _scratch_scope.get() or _get_application_dir(spark, get_shared_dir(spark))
    return f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"


def write_with_metrics(
    rows: DataFrame, write: Callable[[DataFrame], None], /, **metrics: str
) -> Metrics:
    """Call ``write`` on the rows and return the SQL aggregates observed in the same pass."""
    if not metrics:
        write(rows)
        return {}
    observation = Observation()
    write(rows.observe(observation, *named_exprs(**metrics)))
    return observation.get


def write_scratch(rows: DataFrame, path: str, codec: str | None = None) -> None:
    """Write temporary Parquet without dictionary encoding, whose savings aren't worth the time."""
    rows.write.option("parquet.enable.dictionary", False).parquet(
        path, compression=codec
    )


def materialize_with_metrics(
    rows: DataFrame, codec: str | None = None, /, **metrics: str
) -> tuple[DataFrame, Metrics]:
    """Materialize the rows as Parquet and return the table with the requested SQL aggregates.

    ``codec`` overrides the session's Parquet compression for this table.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    observed_metrics = write_with_metrics(
        rows, lambda df: write_scratch(df, path, codec), **metrics
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path), observed_metrics


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet and read them back, truncating their lineage."""
    return materialize_with_metrics(rows)[0]


@contextmanager
def temporary_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a unique directory path under ``parent`` or the shared directory; delete it on exit."""
    temp_dir = (
        f"{parent}/_staging-{uuid.uuid4().hex}"
        if parent
        else new_scratch_path(spark, "temporary")
    )
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that this thread wrote inside the context."""
    with temporary_folder(spark) as scratch_dir:
        token = _scratch_scope.set(scratch_dir)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


@contextmanager
def default_settings(spark: SparkSession, wanted: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the given configs, skipping any that the session has already set."""
    unset_keys = [key for key in wanted if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, wanted[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_in_parallel(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run one independent Spark action per item concurrently and return results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]

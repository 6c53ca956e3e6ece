"""Merge-on-read Parquet tables: inserts, updates and deletes without rewriting existing files.

Each commit is a numbered directory holding the added rows and the removed keys::

    <table>/version=7/change=added/...
    <table>/version=7/change=removed/...
    <table>/version=7/_committed

A version becomes visible only once its commit marker exists, so commits are atomic, and write cost
is proportional to the size of the change. A table supports one writer at a time and is compacted
periodically to bound the number of directories that a read opens.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tapledger import files
from tapledger.functions.expressions import named_exprs
from tapledger.operators.combine import null_safe_join, union_all
from tapledger.operators.dedup import deduplicate_by_key
from tapledger.schemas import LONG, empty_table
from tapledger.sinks.parquet import make_table_writer
from tapledger.workspace import Metrics, write_with_metrics

ADDED = "added"
REMOVED = "removed"
SNAPSHOT = "snapshot"
VERSIONS_PER_COMPACTION = 32
ROW_ID = "row_id"

_COMMITTED = "_committed"
_COMPACTED = "_compacted"


def to_change_set(
    rows: DataFrame, added: str = "true", removed: str = "false"
) -> DataFrame:
    """Tag rows as added or removed by SQL predicate; matching both replaces the key's stored row."""
    change_types_sql = (
        f"array(IF({added}, '{ADDED}', NULL), IF({removed}, '{REMOVED}', NULL))"
    )
    return rows.selectExpr("*", f"explode({change_types_sql}) AS change").filter(
        "change IS NOT NULL"
    )


def _write_noop(rows: DataFrame) -> None:
    rows.write.save(format="noop", mode="append")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since Spark supports bucketing only via the catalog."""
    table_name = f"tapledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table with one row per key. Files are sorted by ``cluster_by`` for data skipping.

    ``row_id`` is a SQL expression for a non-null string that is unique among current rows. If set,
    files are bucketed by it, and :meth:`matching` looks up rows without shuffling the table.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    cluster_by: Sequence[str] = ()
    row_id: str | None = None

    def versions(self, marker: str = _COMMITTED) -> list[int]:
        """Return the versions with the given marker (committed by default) in ascending order."""
        return sorted(self._listing()[marker])

    def next_version(self) -> int:
        """Return the version number that follows the last committed one."""
        return max(self.versions(), default=-1) + 1

    def mark(self, version: int, marker: str) -> None:
        """Create a marker file for a version. The marker name must start with an underscore."""
        files.touch(self.spark, f"{self._folder(version)}/{marker}")

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by a predicate on key columns."""
        return self.read_with_versions(where).drop("version")

    def read_with_versions(self, where: Column | None = None) -> DataFrame:
        """Like :meth:`read`, but include the ``version`` that added or compacted each row."""
        partitions = self._current_parts()
        rows = self._scan(
            [partition for partition in partitions if partition[1] != REMOVED], where
        )
        if removed := [
            partition for partition in partitions if partition[1] == REMOVED
        ]:
            key_condition = " AND ".join(
                f"kept.{key} <=> gone.{key}" for key in self.keys
            )
            is_superseded = F.expr(f"{key_condition} AND kept.version < gone.version")
            tombstones_df = self._scan(removed, where).alias("gone")
            rows = rows.alias("kept").join(tombstones_df, is_superseded, "left_anti")
        return rows

    @contextmanager
    def matching(
        self, rows: DataFrame, where: Column | None = None
    ) -> Iterator[DataFrame]:
        """Yield the current rows that match ``rows`` on row ID, or on key if the table has no row ID.

        The result is valid only inside the ``with`` block. Only the requested IDs are shuffled, each
        to its bucket. For an unbucketed table, pass a predicate that all of ``rows`` satisfy as
        ``where`` to prune the scan.
        """
        partitions = self._current_parts() if self.row_id else []
        if not partitions:
            yield null_safe_join(
                self.read(where), rows.select(*self.keys), self.keys, "left_semi"
            )
            return
        with _temp_table_name(rows.sparkSession) as table_name:
            history_df = self._by_bucket(rows.sparkSession, table_name, partitions)
            lookup_ids_df = (
                rows.selectExpr(f"{self.row_id} AS {ROW_ID}")
                .distinct()
                .hint("shuffle_hash")
            )
            newest_first = ["version DESC", f"change = '{REMOVED}'"]
            latest_df = deduplicate_by_key(
                history_df.join(lookup_ids_df, ROW_ID, "left_semi"),
                [ROW_ID],
                newest_first,
            )
            yield latest_df.filter(f"change != '{REMOVED}'").select(*self.schema.names)

    def touched(self, versions: Sequence[int]) -> DataFrame:
        """Return the keys added or removed by the given versions, including duplicates."""
        listing = self._listing()
        partitions = [
            (v, change)
            for v in versions
            for change in (ADDED, REMOVED)
            if v in listing[change]
        ]
        return self._scan(partitions).selectExpr(*self.keys)

    def commit(
        self, version: int, changes_df: DataFrame, **metric_exprs: str
    ) -> Metrics:
        """Commit the output of :func:`to_change_set` as a version and return its aggregate metrics.

        Committing the latest version again writes nothing. The rows are still computed, because a
        stream that replays a batch has to execute it to rebuild its state.
        """
        latest_version = self.next_version() - 1
        if version < latest_version:
            raise ValueError(f"{self.path} is already past version {version}")
        if version == latest_version:
            return write_with_metrics(changes_df, _write_noop, **metric_exprs)
        if version and version % VERSIONS_PER_COMPACTION == 0:
            self.compact()
        bucketed_df = self._in_buckets(changes_df)
        version_dir = self._folder(version)
        metrics = write_with_metrics(
            bucketed_df,
            lambda rows: self._write(rows, version_dir, "change"),
            **metric_exprs,
        )
        self.mark(version, _COMMITTED)
        return metrics

    def upsert(
        self,
        version: int,
        rows: DataFrame,
        where: Column | None = None,
        **merge_exprs: str,
    ) -> None:
        """Upsert rows, merging them with :meth:`matching` stored rows by a SQL aggregate per column."""
        with self.matching(rows, where) as existing_df:
            merged_df = (
                union_all([existing_df.withColumn("is_stored", F.lit(True)), rows])
                .groupBy(*self.keys)
                .agg(*named_exprs(**merge_exprs, was_stored="bool_or(is_stored)"))
            )
            self.commit(version, to_change_set(merged_df, removed="was_stored"))

    def compact(self) -> list[str]:
        """Write the current rows as a snapshot from which later reads start.

        Returns the obsolete version directories, which the table's owner can then expire.
        """
        versions = self.versions()
        if versions and versions[-1] not in self.versions(_COMPACTED):
            self._write(
                self._in_buckets(self.read()), self._part(versions[-1], SNAPSHOT)
            )
            self.mark(versions[-1], _COMPACTED)
        return [self._folder(version) for version in versions[:-1]]

    def _folder(self, version: int | str) -> str:
        return f"{self.path}/version={version}"

    def _part(self, version: int, change: str) -> str:
        return f"{self._folder(version)}/change={change}"

    def _listing(self) -> dict[str, set[int]]:
        """Map each marker and change type to the versions that have it, using one file listing."""
        versions_by_entry = defaultdict(set)
        for path in files.matching(self.spark, f"{self._folder('*')}/*"):
            version_dir, entry = path.split("/")[-2:]
            versions_by_entry[entry.removeprefix("change=")].add(
                int(version_dir.removeprefix("version="))
            )
        return versions_by_entry

    def _current_parts(self) -> list[tuple[int, str]]:
        """Return the (version, change) partitions of the latest snapshot and all later commits."""
        listing = self._listing()
        snapshot_version = max(listing[_COMPACTED], default=-1)
        later_versions = sorted(
            version for version in listing[_COMMITTED] if version > snapshot_version
        )
        partitions = [
            (v, change)
            for v in later_versions
            for change in (ADDED, REMOVED)
            if v in listing[change]
        ]
        return (
            [(snapshot_version, SNAPSHOT), *partitions]
            if snapshot_version >= 0
            else partitions
        )

    def _scan(
        self, partitions: list[tuple[int, str]], where: Column | None = None
    ) -> DataFrame:
        schema = StructType([*self.schema, StructField("version", LONG)])
        if not partitions:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        rows = reader.parquet(*[self._part(*partition) for partition in partitions])
        return (rows if where is None else rows.filter(where)).drop("change")

    def _buckets(self) -> int:
        """Return the bucket count, which is fixed by the first session that writes the table."""
        if markers := files.matching(self.spark, f"{self.path}/_buckets-*"):
            return int(markers[0].rpartition("-")[2])
        default_parallelism = self.spark.sparkContext.defaultParallelism
        num_buckets = int(
            self.spark.conf.get("spark.sql.shuffle.partitions", None)
            or default_parallelism
        )
        files.touch(self.spark, f"{self.path}/_buckets-{num_buckets}")
        return num_buckets

    def _by_bucket(
        self, spark: SparkSession, table_name: str, partitions: list[tuple[int, str]]
    ) -> DataFrame:
        """Register the partitions as a bucketed catalog table and return it as a DataFrame."""

        def location_clause(path: str) -> str:
            escaped_path = (
                files.qualify_path(spark, path)
                .replace("\\", "\\\\")
                .replace("'", "\\'")
            )
            return f"LOCATION '{escaped_path}'"

        spark.sql(f"""
            CREATE TABLE {table_name}
            ({self.schema.toDDL()}, {ROW_ID} STRING, version BIGINT, change STRING)
            USING parquet PARTITIONED BY (version, change)
            CLUSTERED BY ({ROW_ID}) INTO {self._buckets()} BUCKETS {location_clause(self.path)}
        """)
        partition_specs = [
            f"PARTITION (version = {version}, change = '{change}')"
            for version, change in partitions
        ]
        spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")
        return spark.table(table_name)

    def _in_buckets(self, rows: DataFrame) -> DataFrame:
        """Repartition by row ID so that each task writes one bucket, if the table is bucketed."""
        if not self.row_id:
            return rows
        return rows.withColumn(ROW_ID, F.expr(self.row_id)).repartition(
            self._buckets(), ROW_ID
        )

    def _write(self, rows: DataFrame, output_dir: str, *partition_columns: str) -> None:
        columns = [*partition_columns, *self.schema.names]
        sort_columns = [*partition_columns, *self.cluster_by]
        if not self.row_id:
            output_df = rows.select(*columns)
            writer = make_table_writer(
                output_df.sortWithinPartitions(*sort_columns)
                if sort_columns
                else output_df
            )
            writer.save(
                output_dir, mode="overwrite", partitionBy=list(partition_columns)
            )
            return
        writer = make_table_writer(rows.select(*columns, ROW_ID)).bucketBy(
            self._buckets(), ROW_ID
        )
        writer = writer.sortBy(*self.cluster_by) if self.cluster_by else writer
        with _temp_table_name(rows.sparkSession) as table_name:
            writer.saveAsTable(
                table_name,
                mode="overwrite",
                partitionBy=list(partition_columns),
                path=output_dir,
            )

"""Shared streaming infrastructure: read the tap feeds as streams and deduplicate transactions.

Duplicates can arrive arbitrarily late and late taps must still be counted, so there is no
watermark. The only streaming state is one small RocksDB entry per transaction id. Each job writes
to versioned tables using the batch id as the version, which makes replaying a batch after a restart
idempotent.
"""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapledger import files
from tapledger.errors import ConfigurationError
from tapledger.functions.expressions import named_exprs
from tapledger.operators.combine import union_all
from tapledger.plans.cleaning import Feed, prepare_taps
from tapledger.plans.taps import to_common_schema
from tapledger.sinks.versioned import VersionedTable
from tapledger.sources.parquet import Tables
from tapledger.sources.replay import deliver_files
from tapledger.workspace import (
    default_settings,
    is_local,
    scratch_scope,
    temporary_folder,
)

REPLAY_DELIVERIES = 3

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_stream_start_lock = threading.Lock()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for unset configs while a starting query copies the session config."""
    defaults = dict(_STATE_STORE_CONF)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _stream_start_lock, default_settings(spark, defaults):
        yield


def read_feed_stream(spark: SparkSession, input_dir: str, feed: Feed) -> DataFrame:
    """Read the Parquet files arriving under ``<input_dir>/<table>`` as a stream of raw taps."""
    feed_dir = f"{input_dir}/{feed.table}"
    files.make_directory(spark, feed_dir)
    return (
        spark.readStream.schema(feed.schema)
        .option("recursiveFileLookup", True)
        .parquet(feed_dir)
    )


def _with_dedup_markers(df: DataFrame) -> DataFrame:
    """Append a marker row (``is_ticket``) with the lowest line number of each new id in the batch.

    ``dropDuplicates`` would keep an arbitrary duplicate and shuffle all duplicates of an id to one
    task. An aggregation picks the correct row and combines duplicates before the shuffle.
    ``current_timestamp`` is fixed per batch, even on replay, so an id is new when its first and last
    batch timestamps are equal.
    """
    markers_df = (
        df.withColumn("batch_time", F.current_timestamp())
        .groupBy("uuid", "source")
        .agg(
            *named_exprs(
                line_no="min(line_no)", is_ticket="min(batch_time) = max(batch_time)"
            )
        )
    )
    return union_all([df, markers_df.filter("is_ticket").drop("uuid")])


def _filter_first_occurrences(batch_df: DataFrame) -> DataFrame:
    """Keep only the rows that have a matching deduplication marker in the batch."""
    has_marker = (
        "lag(is_ticket) OVER (PARTITION BY line_no, source ORDER BY is_ticket DESC)"
    )
    return (
        batch_df.selectExpr("*", f"{has_marker} AS is_admitted")
        .filter("is_admitted")
        .drop("is_ticket", "is_admitted")
    )


@dataclass(frozen=True)
class TapStream:
    """A streaming job that calls ``apply`` with each deduplicated batch and the version to commit.

    ``shape`` projects a feed's prepared rows to the schema that ``apply`` expects. It may drop
    columns but not rows, and must keep ``source``, ``line_no`` and ``uuid``. The checkpoint is stored
    in the ``result`` table's directory, because neither is usable without the other.
    """

    feeds: Sequence[Feed]
    shape: Callable[[DataFrame, Feed], DataFrame]
    apply: Callable[[DataFrame, int], None]
    result: VersionedTable

    def start(
        self, input_dir: str, trigger: Mapping[str, object] | None = None
    ) -> StreamingQuery:
        """Start or resume the job. Without a trigger, process the available data and then stop."""
        return self.launcher(input_dir, trigger)()

    def launcher(
        self, input_dir: str, trigger: Mapping[str, object] | None = None
    ) -> Callable[[], StreamingQuery]:
        """Return a reusable callable that starts or resumes the job, like :meth:`start`."""
        spark = self.result.spark
        checkpoint_dir = f"{self.result.path}/_checkpoint"
        if self.result.versions() and not files.exists(spark, checkpoint_dir):
            raise ConfigurationError(
                f"{self.result.path} was not written by this stream"
            )
        taps_df = union_all(
            self.shape(prepare_taps(read_feed_stream(spark, input_dir, f), f), f)
            for f in self.feeds
        )
        writer = (
            _with_dedup_markers(taps_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True}))
        )
        return _stream_defaults(spark)(writer.start)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.result.spark):
            self.apply(_filter_first_occurrences(batch_df), batch_id)


def make_tap_projection(*columns: str) -> Callable[[DataFrame, Feed], DataFrame]:
    """Return a ``shape`` that selects the keys, customer flag and given common-schema columns."""
    selected_columns = ["source", "line_no", "uuid", "is_pelanggan", *columns]
    return lambda prepared_df, feed: to_common_schema(prepared_df, feed).selectExpr(
        *selected_columns
    )


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay_feeds(
    tables: Tables, *jobs: TapStream, deliveries: int = REPLAY_DELIVERIES
) -> None:
    """Replay archived feeds in line order, restarting the jobs for each delivery of files."""
    spark = jobs[0].result.spark
    archived_feeds = {
        feed.table: tables[feed.table] for job in jobs for feed in job.feeds
    }
    with temporary_folder(spark) as input_dir:
        launchers = [job.launcher(input_dir) for job in jobs]
        for _ in deliver_files(spark, archived_feeds, input_dir, deliveries):
            _await_all([launch() for launch in launchers])

"""Streaming jobs that incrementally update the cleaned tap tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.catalog import query
from tapledger.plans.cleaning import FEEDS, Feed
from tapledger.plans.merges import read_stored_taps, get_tap_table
from tapledger.sinks.parquet import ParquetStore
from tapledger.sinks.versioned import to_change_set
from tapledger.sources.parquet import ParquetTables
from tapledger.streaming.arrivals import TapStream, replay_feeds


def _with_source_column(prepared: DataFrame, feed: Feed) -> DataFrame:
    return prepared.withColumn("source", F.lit(feed.source))


def build_cleaning_job(store: ParquetStore, feed: Feed) -> TapStream:
    """Build the job that appends each transaction's first occurrence to the feed's cleaned table."""
    table = get_tap_table(store, feed)

    def append_batch(batch_df: DataFrame, version: int) -> None:
        table.commit(version, to_change_set(batch_df))

    return TapStream([feed], _with_source_column, append_batch, table)


@query
def stream_clean_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean both tap feeds as their files arrive, emitting each transaction exactly once."""
    store = ParquetStore.at(spark, None)
    replay_feeds(
        ParquetTables(spark, data_dir),
        *[build_cleaning_job(store, feed) for feed in FEEDS]
    )
    return read_stored_taps(store)

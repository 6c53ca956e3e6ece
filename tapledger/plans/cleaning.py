"""Clean the two tap feeds: deduplicate transactions, flag customer taps and parse timestamps."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapledger.catalog import query
from tapledger.functions.body_numbers import normalize_body_number
from tapledger.functions.expressions import named_exprs
from tapledger.functions.times import parse_tap_time
from tapledger.operators.dedup import deduplicate_by_key
from tapledger.schemas import (
    CLEAN_BUS_TAPS,
    CLEAN_SHELTER_TAPS,
    SOURCE_SCHEMAS,
    conform_to_schema,
)
from tapledger.sinks.parquet import ParquetStore
from tapledger.sources.parquet import ParquetTables

log = logging.getLogger(__name__)

# A customer tap has a status that uppercases to "S": S, s or U+017F (long s), without trimming.
IS_CUSTOMER = "coalesce(status_var IN ('S', 's', 'ſ'), false)"
TIME_COLUMNS = ("waktu_transaksi", "insert_on_dtm")


@dataclass(frozen=True)
class Feed:
    """A tap feed, with the names of its site and gate columns."""

    source: str
    clean_schema: StructType
    site: str
    gate: str | None = None

    @property
    def table(self) -> str:
        return f"{self.source}_taps"

    @property
    def clean_table(self) -> str:
        return f"clean_{self.table}"

    @property
    def schema(self) -> StructType:
        return SOURCE_SCHEMAS[self.table]


BUS_FEED = Feed("bus", CLEAN_BUS_TAPS, site="no_body_var_std")
SHELTER_FEED = Feed(
    "shelter", CLEAN_SHELTER_TAPS, site="shelter_name_var", gate="terminal_name_var"
)
FEEDS = (BUS_FEED, SHELTER_FEED)


def with_customer_flag(taps: DataFrame) -> DataFrame:
    """Add the non-null customer flag ``is_pelanggan``."""
    return taps.withColumn("is_pelanggan", F.expr(IS_CUSTOMER))


def with_parsed_times(taps: DataFrame, patterns: Sequence[str] = ()) -> DataFrame:
    """Parse the tap and insert times as wall-clock timestamps; invalid values become null."""
    return taps.withColumns(
        {name: parse_tap_time(name, patterns) for name in TIME_COLUMNS}
    )


def with_standard_body(bus_taps: DataFrame) -> DataFrame:
    """Add ``no_body_var_std``, the normalized body number."""
    return bus_taps.withColumn("no_body_var_std", normalize_body_number("no_body_var"))


def prepare_taps(
    raw_df: DataFrame, feed: Feed, time_patterns: Sequence[str] = ()
) -> DataFrame:
    """Apply the row-level cleaning steps shared by batch and streaming jobs."""
    df = with_customer_flag(with_parsed_times(raw_df, time_patterns))
    return with_standard_body(df) if feed is BUS_FEED else df


def clean_feed(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Clean a feed and deduplicate by ``uuid``, keeping the lowest ``line_no``.

    Non-customer taps are retained, and null ids are treated as a single key. Rows are parsed before
    the shuffle to reduce their size.
    """
    conformed = conform_to_schema(raw_df, feed.schema, feed.table)
    return deduplicate_by_key(prepare_taps(conformed, feed), ["uuid"], ["line_no"])


def write_cleaned_feed(
    store: ParquetStore,
    raw_df: DataFrame,
    feed: Feed,
    time_patterns: Sequence[str] = (),
) -> int:
    """Clean a feed as in :func:`clean_feed`, overwrite its table and return the row count.

    ``time_patterns`` lists additional accepted timestamp formats. The number of unparseable
    timestamps is logged, since the affected taps will be missing from every report.
    """
    not_null_flags = {f"sent_{name}": F.isnotnull(name) for name in TIME_COLUMNS}
    conformed = conform_to_schema(raw_df, feed.schema, feed.table).withColumns(
        not_null_flags
    )
    deduplicated = deduplicate_by_key(
        prepare_taps(conformed, feed, time_patterns), ["uuid"], ["line_no"]
    )
    parse_failures = Observation()
    metric_exprs = {
        name: f"count_if(sent_{name} AND {name} IS NULL)" for name in TIME_COLUMNS
    }
    observed = deduplicated.observe(parse_failures, *named_exprs(**metric_exprs))
    rows_written = store.replace(feed.clean_table, observed.drop(*not_null_flags))
    for name, count in parse_failures.get.items():
        level = logging.WARNING if count else logging.INFO
        log.log(
            level, "%s: %d of %d %s unreadable", feed.table, count, rows_written, name
        )
    return rows_written


def _write_and_read_cleaned_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: Feed
):
    raw_df = ParquetTables(spark, data_dir)[feed.table]
    store = ParquetStore.at(spark, output_dir)
    rows_written = write_cleaned_feed(store, raw_df, feed)
    log.info(
        "%s: %d rows, %d duplicates removed",
        feed.clean_table,
        rows_written,
        raw_df.count() - rows_written,
    )
    return store.read(feed.clean_table, feed.clean_schema)


@query
def clean_shelter_taps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated shelter taps with a customer flag and parsed timestamps."""
    return _write_and_read_cleaned_feed(spark, data_dir, output_dir, SHELTER_FEED)


@query
def clean_bus_taps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the bus taps, cleaned like the shelter taps and with a normalized body number."""
    return _write_and_read_cleaned_feed(spark, data_dir, output_dir, BUS_FEED)

"""Bus and shelter taps in a common schema, used by every report and analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tapledger.catalog import query
from tapledger.operators.combine import union_all
from tapledger.operators.dedup import deduplicate_by_key
from tapledger.operators.timeline import Timeline, find_hot_keys
from tapledger.plans.cleaning import FEEDS, Feed, prepare_taps
from tapledger.sources.parquet import ParquetTables, Tables

TOTAL_AMOUNT_EXPR = "coalesce(sum(fare_int), 0)"

# Orders each card's taps by time. On ties, bus taps sort before shelter taps.
CARD_TIMELINE = Timeline(
    keys=["card_number_var"], order=["tap_time", "source", "line_no"]
)


def to_common_schema(df: DataFrame, feed: Feed) -> DataFrame:
    """Project a feed's prepared or cleaned rows to the common schema.

    ``site`` is the shelter name or normalized bus body number. ``tanggal`` is the event date,
    regardless of when the tap arrived. ``source`` and ``line_no`` uniquely identify a row.
    """
    return df.selectExpr(
        f"'{feed.source}' AS source",
        "line_no",
        "uuid",
        "waktu_transaksi AS tap_time",
        "CAST(waktu_transaksi AS DATE) AS tanggal",
        f"{feed.site} AS site",
        f"CAST({feed.gate or 'NULL'} AS STRING) AS terminal_name_var",
        "card_number_var",
        "card_type_var",
        "balance_before_int",
        "fare_int",
        "balance_after_int",
        "gate_in_boo",
        "p_latitude_flo AS latitude",
        "p_longitude_flo AS longitude",
        "status_var",
        "free_service_boo",
        "insert_on_dtm",
        "is_pelanggan",
    )


def select_raw_columns(
    tables: Tables, *expressions: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Select ``source`` and the given SQL expressions from each raw feed and union the results."""
    return union_all(
        tables[feed.table].selectExpr(f"'{feed.source}' AS source", *expressions)
        for feed in feeds
    )


def get_raw_taps(tables: Tables, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return all raw rows of the feeds in the common schema, including duplicates."""
    return union_all(
        to_common_schema(prepare_taps(tables[feed.table], feed), feed) for feed in feeds
    )


def get_transactions(tables: Tables, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Keep the first row per ID and feed, regardless of status; an ID in both feeds counts twice."""
    return deduplicate_by_key(
        get_raw_taps(tables, feeds), ["uuid", "source"], ["line_no"]
    )


def filter_customer_taps(taps: DataFrame) -> DataFrame:
    """Keep paid and free customer taps, excluding declined, failed and voided transactions."""
    return taps.filter("is_pelanggan")


def get_customer_taps(tables: Tables, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Deduplicate, then filter to customer taps; an ID whose first row was declined is dropped."""
    return filter_customer_taps(get_transactions(tables, feeds))


def find_hot_cards(tables: Tables, feeds: Sequence[Feed] = FEEDS) -> list[str]:
    """Find cards with too many taps for one task, scanning only the raw card number column."""
    return find_hot_keys(
        select_raw_columns(tables, "card_number_var", feeds=feeds), "card_number_var"
    )


@query
def customer_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bus and shelter customer taps as a single table."""
    return get_customer_taps(ParquetTables(spark, data_dir)).selectExpr(
        "source",
        "line_no",
        "uuid",
        "tap_time",
        "tanggal",
        "site",
        "card_number_var",
        "card_type_var",
        "fare_int",
        "gate_in_boo",
    )

"""Incrementally merge deliveries into stored tables.

Conflicts are resolved by ``line_no`` alone, so the result does not depend on how rows are batched
into deliveries or on their order. Merges are idempotent and can be retried after an interruption.
"""

import datetime as dt
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger import files
from tapledger.catalog import query
from tapledger.functions.expressions import named_exprs
from tapledger.functions.times import distinct_days_sql, date_in_days
from tapledger.operators.combine import union_all
from tapledger.operators.dedup import deduplicate_by_key
from tapledger.plans.cleaning import FEEDS, Feed, prepare_taps
from tapledger.plans.routing import parse_assignments
from tapledger.plans.taps import to_common_schema
from tapledger.schemas import (
    BUS_ASSIGNMENTS,
    DATE,
    LONG,
    STRING,
    conform_to_schema,
    make_schema,
)
from tapledger.sinks.parquet import ParquetStore
from tapledger.sinks.versioned import ADDED, REMOVED, VersionedTable, to_change_set
from tapledger.sources.parquet import ParquetTables
from tapledger.sources.replay import split_by_arrival, split_by_line
from tapledger.workspace import run_in_parallel, materialize_with_metrics

log = logging.getLogger(__name__)

DELIVERY_CUTOFFS = (dt.datetime(2026, 3, 30), dt.datetime(2026, 4, 6))

CURRENT_ASSIGNMENTS_SCHEMA = make_schema(
    tanggal=DATE,
    no_body_var_std=STRING,
    rute_realisasi=STRING,
    line_no=LONG,
    first_line_no=LONG,
)

# Non-null surrogate key for the id, so that the deduplication and the join share one shuffle.
_TAP_ID_EXPR = "coalesce(uuid || '.', '')"


class MergeStats(NamedTuple):
    """Row counts from merging one delivery."""

    inserted: int
    replaced: int
    ignored: int


def get_tap_table(store: ParquetStore, feed: Feed) -> VersionedTable:
    """Return a feed's cleaned tap table, with the tap time in the key so deletes carry a date."""
    path = store.section("versioned").path(feed.clean_table)
    time_col = "waktu_transaksi"
    return VersionedTable(
        store.spark,
        path,
        feed.clean_schema,
        ["line_no", time_col],
        [time_col],
        _TAP_ID_EXPR,
    )


def sync_with_full_refresh(store: ParquetStore, feed: Feed) -> None:
    """Reset the table to the daily job's cleaned taps if that job has run since the last merge.

    A run is identified by the names of its output files.
    """
    part_files = files.matching(store.spark, f"{store.path(feed.clean_table)}/part-*")
    if not part_files:
        return
    table = get_tap_table(store, feed)
    marker = f"_from-{min(part_files).rpartition('/')[2]}"
    if not table.versions(marker):
        refreshed = to_change_set(store.read(feed.clean_table, feed.clean_schema))
        version = table.next_version()
        table.commit(
            version, refreshed.union(to_change_set(table.read(), "false", "true"))
        )
        table.mark(version, marker)


def merge_delivery(
    store: ParquetStore,
    feed: Feed,
    delivery: DataFrame,
    time_patterns: Sequence[str] = (),
) -> MergeStats:
    """Upsert a delivery: insert new ids, and replace stored rows if the new ``line_no`` is lower.

    Only the id and key columns of the stored table are read, and it is not shuffled or rewritten.
    """
    table = get_tap_table(store, feed)
    raw_df = conform_to_schema(delivery, feed.schema, feed.table)
    input_count = raw_df.count()
    tap_id_expr = f"{_TAP_ID_EXPR} AS tap_id"
    prepared = prepare_taps(raw_df, feed, time_patterns)
    incoming = deduplicate_by_key(
        prepared.selectExpr("*", tap_id_expr), ["tap_id"], ["line_no"]
    )
    with table.matching(prepared) as matches:
        stored = matches.selectExpr(
            tap_id_expr, *[f"{key} AS stored_{key}" for key in table.keys]
        )
        upserts = incoming.join(stored, "tap_id", "left").filter(
            "stored_line_no IS NULL OR line_no < stored_line_no"
        )
        changes = to_change_set(
            upserts, removed="stored_line_no IS NOT NULL"
        ).withColumns(
            {
                key: F.expr(f"IF(change = '{REMOVED}', stored_{key}, {key})")
                for key in table.keys
            }
        )
        metric_exprs = {
            change: f"count_if(change = '{change}')" for change in (ADDED, REMOVED)
        }
        metrics = table.commit(table.next_version(), changes, **metric_exprs)
    stats = MergeStats(
        metrics[ADDED] - metrics[REMOVED],
        metrics[REMOVED],
        input_count - metrics[ADDED],
    )
    log.info("%s: %d inserted, %d replaced, %d ignored", feed.clean_table, *stats)
    return stats


def read_stored_taps(store: ParquetStore) -> DataFrame:
    """Read the main columns of both stored tap tables in the common schema."""
    taps = union_all(
        to_common_schema(get_tap_table(store, feed).read(), feed) for feed in FEEDS
    )
    return taps.selectExpr(
        "source",
        "line_no",
        "uuid",
        "tap_time",
        "site",
        "card_number_var",
        "fare_int",
        "is_pelanggan",
    )


def get_assignment_table(store: ParquetStore) -> VersionedTable:
    """Return the table holding the current route per bus and day."""
    path = store.path("current_assignments")
    keys = ["no_body_var_std", "tanggal"]
    return VersionedTable(
        store.spark, path, CURRENT_ASSIGNMENTS_SCHEMA, keys, ["tanggal"]
    )


def get_quarantine_table(store: ParquetStore) -> VersionedTable:
    """Return the quarantine table for assignments that are missing a date or body number."""
    path = store.path("assignments_set_aside")
    return VersionedTable(store.spark, path, BUS_ASSIGNMENTS, ["line_no"])


def upsert_assignments(store: ParquetStore, delivery: DataFrame) -> None:
    """Upsert dispatch records, keeping the route with the highest ``line_no`` per bus and day."""
    is_incomplete = "tanggal IS NULL OR site IS NULL"
    metric_exprs = {
        "days": distinct_days_sql("tanggal"),
        "incomplete": f"count_if({is_incomplete})",
    }
    assignments, metrics = materialize_with_metrics(
        parse_assignments(delivery), **metric_exprs
    )
    if metrics["incomplete"]:
        quarantine = get_quarantine_table(store)
        quarantine.commit(
            quarantine.next_version(),
            to_change_set(assignments.filter(is_incomplete), removed="true"),
        )
    valid_df = assignments.filter(f"NOT ({is_incomplete})").select(
        "tanggal",
        "rute_realisasi",
        "line_no",
        *named_exprs(no_body_var_std="site", first_line_no="line_no"),
    )
    table = get_assignment_table(store)
    table.upsert(
        table.next_version(),
        valid_df,
        where=date_in_days("tanggal", metrics["days"]),
        rute_realisasi="max_by(rute_realisasi, line_no)",
        line_no="max(line_no)",
        first_line_no="min(first_line_no)",
    )


@query
def merge_tap_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[dt.datetime] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Merge the taps into the cleaned tables incrementally, in deliveries split by insert time."""
    tables = ParquetTables(spark, data_dir)
    store = ParquetStore.at(spark, output_dir)

    def merge_feed(feed: Feed) -> None:
        for delivery in split_by_arrival(tables[feed.table], cutoffs):
            merge_delivery(store, feed, delivery)

    run_in_parallel(spark, merge_feed, FEEDS)
    return read_stored_taps(store)


@query
def upsert_bus_assignments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Upsert the current route per bus and day; later dispatch records override earlier ones."""
    store = ParquetStore.at(spark, output_dir)
    for delivery in split_by_line(
        ParquetTables(spark, data_dir)["bus_assignments"], deliveries
    ):
        upsert_assignments(store, delivery)
    return get_assignment_table(store).read()

"""Restate stored reports by day partition after late-arriving taps or a matching rule change."""

import datetime as dt
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger import files
from tapledger.catalog import query
from tapledger.functions.times import (
    distinct_days_sql,
    timestamp_in_days,
    date_in_days,
    to_date,
)
from tapledger.operators.combine import null_safe_join, union_all
from tapledger.plans.cleaning import FEEDS, Feed
from tapledger.plans.merges import sync_with_full_refresh, merge_delivery, get_tap_table
from tapledger.plans.reports import (
    REPORTS,
    ROUTE_REPORT,
    STACKED_KEYS,
    Report,
    aggregate_by_route,
    aggregate_by_site,
    build_stacked_reports,
    read_stored_reports,
)
from tapledger.plans.routing import RouteLookup
from tapledger.plans.taps import (
    to_common_schema,
    get_customer_taps,
    filter_customer_taps,
)
from tapledger.sinks.parquet import ParquetStore
from tapledger.sources.parquet import ParquetTables
from tapledger.sources.replay import split_by_arrival
from tapledger.workspace import run_in_parallel, materialize, materialize_with_metrics

log = logging.getLogger(__name__)

REPORT_CUTOFF = dt.datetime(2026, 4, 6, 7)
CHANGE_LOG_TABLE = "report_route_changes"

_REPORTED_MARKER = "_reported"


def by_day(store: ParquetStore) -> ParquetStore:
    """Return the store for day-partitioned reports, where each day can be overwritten separately."""
    return store.section("by_day")


def update_reports(
    store: ParquetStore,
    delivery: Mapping[str, DataFrame],
    lookup: RouteLookup,
    time_patterns: Sequence[str] = (),
) -> list[dt.date]:
    """Merge raw taps, keyed by table name, then rebuild and return the affected report days.

    A day is affected when it gains a tap, or when one of its taps is superseded by a row with the
    same ID and a lower line number. A merge is marked as reported only after the reports are
    written, so the next call recovers from an interrupted run. Merging resumes from the daily
    job's last run against the same store, if any.
    """
    spark = store.spark

    def merge_feed(feed: Feed) -> None:
        sync_with_full_refresh(store, feed)
        if feed.table in delivery:
            merge_delivery(store, feed, delivery[feed.table], time_patterns)

    run_in_parallel(spark, merge_feed, FEEDS)

    tables = [get_tap_table(store, feed) for feed in FEEDS]
    pending_versions = [
        sorted(set(t.versions()) - set(t.versions(_REPORTED_MARKER))) for t in tables
    ]
    changed_df = union_all(
        table.touched(versions) for table, versions in zip(tables, pending_versions)
    )
    (days,) = changed_df.selectExpr(distinct_days_sql("waktu_transaksi")).head()

    day_filter = timestamp_in_days("waktu_transaksi", days)
    taps = union_all(
        to_common_schema(table.read(day_filter), feed)
        for table, feed in zip(tables, FEEDS)
    )
    stacked_df = materialize(build_stacked_reports(filter_customer_taps(taps), lookup))

    def overwrite_partitions(report: Report) -> None:
        by_day(store).replace_days(report.table, report.from_stacked(stacked_df), days)

    run_in_parallel(spark, overwrite_partitions, REPORTS)

    for table, versions in zip(tables, pending_versions):
        for version in versions:
            table.mark(version, _REPORTED_MARKER)
    log.info("reports rebuilt for %d days", len(days))
    return sorted(map(to_date, days))


def _prefix_measures(report_df: DataFrame, prefix: str) -> DataFrame:
    renames = {"jumlah_pelanggan": f"{prefix}_taps", "total_amount": f"{prefix}_amount"}
    return report_df.withColumnsRenamed(renames)


def diff_route_reports(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two versions of the route report."""
    change_kind_expr = """CASE WHEN old_taps IS NULL THEN 'insert'
                   WHEN new_taps IS NULL THEN 'delete' ELSE 'update' END"""
    return (
        _prefix_measures(old_df, "old")
        .join(_prefix_measures(new_df, "new"), ROUTE_REPORT.keys, "full")
        .filter("NOT (old_taps <=> new_taps AND old_amount <=> new_amount)")
        .selectExpr(
            *ROUTE_REPORT.keys,
            f"{change_kind_expr} AS change_kind",
            "old_taps",
            "old_amount",
            "new_taps",
            "new_amount",
        )
    )


def restate_route_report(store: ParquetStore, corrected_df: DataFrame) -> DataFrame:
    """Update the stored route report to match ``corrected_df`` and return the changes.

    Changes are appended to the change log first, then merged into the affected day partitions.
    Changes that are already logged are skipped, so rerunning a backfill does not duplicate them.
    """
    stored_df = by_day(store).read(ROUTE_REPORT.table, ROUTE_REPORT.schema)
    changes_df, metrics = materialize_with_metrics(
        diff_route_reports(stored_df, corrected_df), days=distinct_days_sql("tanggal")
    )
    files.make_directory(store.spark, store.path(CHANGE_LOG_TABLE))
    store.append(
        CHANGE_LOG_TABLE,
        changes_df.subtract(store.read(CHANGE_LOG_TABLE, changes_df.schema)),
    )

    unchanged_df = stored_df.filter(date_in_days("tanggal", metrics["days"])).join(
        changes_df, ROUTE_REPORT.keys, "left_anti"
    )
    upserts_df = changes_df.filter(F.col("change_kind") != "delete").selectExpr(
        *ROUTE_REPORT.keys, "new_taps AS jumlah_pelanggan", "new_amount AS total_amount"
    )
    merged_df = materialize(unchanged_df.unionByName(upserts_df))
    by_day(store).replace_days(ROUTE_REPORT.table, merged_df, metrics["days"])
    return changes_df


@query
def incremental_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: dt.datetime = REPORT_CUTOFF,
) -> DataFrame:
    """Write the reports as of a cutoff, merge later taps, and return each row before and after."""
    tables = ParquetTables(spark, data_dir)
    store = ParquetStore.at(spark, output_dir)
    lookup = RouteLookup.build(tables)
    initial_batch, late_batch = {}, {}
    for feed in FEEDS:
        initial_batch[feed.table], late_batch[feed.table] = split_by_arrival(
            tables[feed.table], [cutoff]
        )

    update_reports(store, initial_batch, lookup)
    previous_df = materialize(
        _prefix_measures(read_stored_reports(by_day(store)), "previous")
    )
    update_reports(store, late_batch, lookup)
    return null_safe_join(read_stored_reports(by_day(store)), previous_df, STACKED_KEYS)


@query
def backfill_route_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the stored route report using normalized body numbers and return the changes."""
    tables = ParquetTables(spark, data_dir)
    store = ParquetStore.at(spark, output_dir)
    raw_lookup = RouteLookup.build(tables)
    normalized_lookup = RouteLookup.build(tables, standardize=True)
    site_totals = materialize(aggregate_by_site(get_customer_taps(tables)))
    by_day(store).replace_days(
        ROUTE_REPORT.table, aggregate_by_route(site_totals, raw_lookup)
    )
    return restate_route_report(
        store, aggregate_by_route(site_totals, normalized_lookup)
    )

"""Tests for incremental loads: delivery order, idempotency, recovery and unaffected partitions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tapledger.cli import main
from tapledger.errors import InputError
from tapledger.functions.times import timestamp_in_days
from tapledger.plans.cleaning import BUS_FEED
from tapledger.plans.merges import (
    get_assignment_table,
    merge_delivery,
    get_quarantine_table,
    get_tap_table,
    upsert_assignments,
)
from tapledger.plans.reports import (
    FARE_REPORT,
    ROUTE_REPORT,
    build_reports_from_sources,
    read_stored_reports,
)
from tapledger.plans.restatement import (
    CHANGE_LOG_TABLE,
    by_day,
    restate_route_report,
    update_reports,
)
from tapledger.plans.routing import RouteLookup
from tapledger.schemas import LONG, STRING, make_schema
from tapledger.sinks.parquet import ParquetStore
from tapledger.sinks.versioned import (
    VERSIONS_PER_COMPACTION,
    VersionedTable,
    to_change_set,
)
from tapledger.sources.parquet import ParquetTables
from tapledger.sources.replay import split_by_arrival
from tests.building import read_all_files, tap
from tests.comparing import assert_matches_reference, get_final_plan, collect_sorted

MONDAY, TUESDAY, WEDNESDAY = (dt.date(2026, 3, day) for day in (2, 3, 4))
COUNTS_SCHEMA = make_schema(key=STRING, n=LONG)


@pytest.fixture(params=[None, "coalesce(key, '')"], ids=["plain", "bucketed"])
def counts(spark, store, request) -> VersionedTable:
    return VersionedTable(
        spark, store.path("it's counted"), COUNTS_SCHEMA, ["key"], row_id=request.param
    )


def add(table: VersionedTable, version: int, *rows: tuple) -> None:
    table.upsert(version, table.spark.createDataFrame(rows, COUNTS_SCHEMA), n="sum(n)")


def test_inserts_updates_and_deletes_survive_compaction(spark, counts):
    assert counts.read().collect() == []
    add(counts, 0, ("a", 1), ("b", 2), (None, 3))
    add(counts, 1, ("a", 10), (None, 30))
    deletes = to_change_set(
        spark.createDataFrame([("b", None)], COUNTS_SCHEMA), "false", "true"
    )
    counts.commit(2, deletes)
    assert collect_sorted(counts.read()) == [(None, 33), ("a", 11)]
    obsolete_dirs = counts.compact()
    add(counts, 3, ("a", 100), ("b", 5))
    assert collect_sorted(counts.read()) == [(None, 33), ("a", 111), ("b", 5)]
    assert len(obsolete_dirs) == 2
    assert not any(
        directory in file
        for directory in obsolete_dirs
        for file in counts.read().inputFiles()
    )


def test_day_filter_is_pushed_down_to_versioned_table_files(tables_of, store, capsys):
    rows = [
        tap(line_no, f"2026-03-{30 - line_no:02d} 08:00:00") for line_no in range(30)
    ]
    merge_delivery(store, BUS_FEED, tables_of(bus_taps=rows)["bus_taps"])
    table = get_tap_table(store, BUS_FEED)
    times_by_file_df = (
        table.read().groupBy(F.input_file_name()).agg(F.collect_list("waktu_transaksi"))
    )
    assert all(times == sorted(times) for _, times in times_by_file_df.collect())
    table.read(timestamp_in_days("waktu_transaksi", [0])).explain("formatted")
    assert "LessThan(waktu_transaksi,1970-01-02T00:00)" in capsys.readouterr().out


def test_direct_commit_triggers_auto_compaction(spark, counts):
    add(counts, 0, ("a", 1))
    add(counts, 1, ("a", 1))
    counts.commit(
        VERSIONS_PER_COMPACTION,
        to_change_set(spark.createDataFrame([("b", 1)], COUNTS_SCHEMA)),
    )
    assert collect_sorted(counts.read()) == [("a", 2), ("b", 1)]
    partitions = {
        "/".join(file.split("/")[-3:-1]) for file in counts.read().inputFiles()
    }
    latest_partition = f"version={VERSIONS_PER_COMPACTION}/change=added"
    assert partitions == {"version=1/change=snapshot", latest_partition}


def test_matching_existing_rows_shuffles_only_the_delivery(tables_of, store):
    merge_delivery(store, BUS_FEED, tables_of(bus_taps=map(tap, range(50)))["bus_taps"])
    delivery_df = tables_of(bus_taps=[tap(7), tap(70)])["bus_taps"]
    with get_tap_table(store, BUS_FEED).matching(delivery_df) as matched_df:
        assert collect_sorted(matched_df.select("line_no")) == [(7,)]
        history_plan, delivery_plan = get_final_plan(
            matched_df.select("line_no")
        ).split("Bucketed: true")
    assert "Exchange" not in history_plan and "Broadcast" not in delivery_plan
    assert "fare_int" not in history_plan


def test_version_commits_are_atomic_and_idempotent(counts, stop_at):
    add(counts, 0, ("a", 1))
    with stop_at(VersionedTable, "mark"):
        add(counts, 1, ("a", 1), ("half", 1))
    assert collect_sorted(counts.read()) == [("a", 1)]
    add(counts, 1, ("b", 1))
    add(counts, 1, ("b", 1))
    assert collect_sorted(counts.read()) == [("a", 1), ("b", 1)]
    with pytest.raises(ValueError, match="past version 0"):
        add(counts, 0, ("a", 1))


def test_split_by_arrival_splits_exactly_at_cutoffs(tables_of):
    times = [
        "03-02T06:59:59.999999",
        "03-02 07:00:00",
        "03-03 23:59:59",
        "03-04 00:00:00",
        "02-30",
    ]
    rows = [tap(line_no, f"2026-{time}") for line_no, time in enumerate(times)] + [
        tap(5, None)
    ]
    cutoffs = [dt.datetime(2026, 3, 2, 7), dt.datetime(2026, 3, 4)]
    deliveries = split_by_arrival(tables_of(bus_taps=rows)["bus_taps"], cutoffs)
    line_numbers = [
        [row.line_no for row in delivery_df.collect()] for delivery_df in deliveries
    ]
    assert line_numbers == [[0], [1, 2], [3, 4, 5]]


def test_merge_returns_row_counts_by_outcome(tables_of, store):
    first_batch = tables_of(
        bus_taps=[tap(10), tap(20), tap(30, uuid=None), tap(31, uuid=None)]
    )
    second_batch = tables_of(
        bus_taps=[
            tap(5, "no clock", uuid="id10"),
            tap(25, uuid="id20"),
            tap(6, uuid=None),
            tap(7, uuid=""),
        ]
    )
    assert merge_delivery(store, BUS_FEED, first_batch["bus_taps"]) == (3, 0, 1)
    assert merge_delivery(store, BUS_FEED, second_batch["bus_taps"]) == (1, 2, 1)
    assert merge_delivery(store, BUS_FEED, second_batch["bus_taps"]) == (0, 0, 4)
    assert collect_sorted(get_tap_table(store, BUS_FEED).read().select("line_no")) == [
        (5,),
        (6,),
        (7,),
        (20,),
    ]


def test_assignment_upsert_is_order_independent_and_idempotent(spark, messy_dir, store):
    raw_df = ParquetTables(spark, messy_dir)["bus_assignments"]
    for batch in (2, 0, 2, 1):
        upsert_assignments(store, raw_df.filter(f"line_no % 3 = {batch}"))
    assert_matches_reference(
        get_assignment_table(store).read(), "upsert_bus_assignments", messy_dir
    )
    null_key_df = raw_df.filter("tanggal_realisasi IS NULL OR bus_body_no IS NULL")
    assert collect_sorted(get_quarantine_table(store).read()) == collect_sorted(
        null_key_df
    )


def test_delivery_with_invalid_date_raises_and_writes_nothing(tables_of, store):
    delivery = tables_of(
        bus_assignments=[(1, "3/2/2026", "QHF57", "N1"), (2, "31/3/2026", None, "N1")]
    )
    with pytest.raises(InputError, match="31/3/2026"):
        upsert_assignments(store, delivery["bus_assignments"])
    assert read_all_files(store.root) == {}


INITIAL_TAPS = [tap(10, f"{MONDAY} 08:00:00"), tap(20, f"{TUESDAY} 08:00:00")]
SUPERSEDING_TAPS = [
    tap(15, f"{WEDNESDAY} 08:00:00", uuid="id20"),
    tap(30, f"{MONDAY} 09:00:00", uuid="id10"),
]


def update(store: ParquetStore, tables) -> list[dt.date]:
    return update_reports(
        store, {"bus_taps": tables["bus_taps"]}, RouteLookup.build(tables)
    )


def test_update_clears_emptied_partition_and_skips_unaffected_ones(tables_of, store):
    assert update(store, tables_of(bus_taps=INITIAL_TAPS)) == [MONDAY, TUESDAY]
    monday_partition = f"{by_day(store).path(FARE_REPORT.table)}/tanggal={MONDAY}"
    files_before = read_all_files(monday_partition)
    assert update(store, tables_of(bus_taps=SUPERSEDING_TAPS)) == [TUESDAY, WEDNESDAY]
    assert update(store, tables_of(bus_taps=SUPERSEDING_TAPS)) == []
    assert read_all_files(monday_partition) == files_before != {}
    expected_df = build_reports_from_sources(
        tables_of(bus_taps=INITIAL_TAPS + SUPERSEDING_TAPS)
    )
    assert collect_sorted(read_stored_reports(by_day(store))) == collect_sorted(
        expected_df
    )


def test_update_recovers_from_failure_after_merge(folder_of, tables_of, store, stop_at):
    update(store, tables_of(bus_taps=INITIAL_TAPS))
    with stop_at(
        ParquetStore, "replace_days", lambda _, table, *args: table == FARE_REPORT.table
    ):
        update(store, tables_of(bus_taps=SUPERSEDING_TAPS))
    assert main(["update", folder_of(bus_taps=SUPERSEDING_TAPS), store.root]) == 0
    expected_df = build_reports_from_sources(
        tables_of(bus_taps=INITIAL_TAPS + SUPERSEDING_TAPS)
    )
    assert collect_sorted(read_stored_reports(by_day(store))) == collect_sorted(
        expected_df
    )


def test_backfill_applies_changes_writes_change_log_and_is_idempotent(
    spark, store, stop_at
):
    def make_report(*rows: tuple):
        report_rows = [
            (day, code, code, True, taps, taps * 10) for day, code, taps in rows
        ]
        return spark.createDataFrame(report_rows, ROUTE_REPORT.schema)

    old_df = make_report(
        (MONDAY, "1", 1), (TUESDAY, "1", 1), (TUESDAY, "2", 3), (WEDNESDAY, "1", 1)
    )
    new_df = make_report(
        (MONDAY, "1", 1), (TUESDAY, "1", 1), (TUESDAY, "2", 2), (TUESDAY, "N1", 0)
    )
    by_day(store).replace_days(ROUTE_REPORT.table, old_df)
    with stop_at(ParquetStore, "replace_days"):
        restate_route_report(store, new_df)
    changes = collect_sorted(restate_route_report(store, new_df))
    assert [change[4:] for change in changes] == [
        ("update", 3, 30, 2, 20),
        ("insert", None, None, 0, 0),
        ("delete", 1, 10, None, None),
    ]
    assert collect_sorted(
        by_day(store).read(ROUTE_REPORT.table, ROUTE_REPORT.schema)
    ) == collect_sorted(new_df)
    assert restate_route_report(store, new_df).isEmpty()
    assert collect_sorted(spark.read.parquet(store.path(CHANGE_LOG_TABLE))) == changes

"""Tests for analytics queries on small synthetic datasets with hand-computed expected results."""

import datetime as dt

import pytest

from tapledger.analytics.cards import stored_value
from tapledger.analytics.fare_caps import CapPolicy, simulate_fare_caps
from tapledger.analytics.fleet import route_productivity
from tapledger.analytics.trips import chain_trip_exits
from tapledger.errors import ConfigurationError
from tapledger.functions.times import parse_by_pattern
from tapledger.plans.time_formats import recover_tap_times
from tapledger.quality.lookups import report_route_repaired
from tests.building import tap
from tests.comparing import collect_sorted


def march_date(day: int) -> dt.date:
    return dt.date(2026, 3, day)


def at(day: int, hour: int = 8) -> str:
    return f"{march_date(day)} {hour:02d}:00:00"


def test_stored_value_forward_fills_idle_days_and_null_card_types(spark, folder_of):
    taps = [
        tap(1, at(2), balance_after_int=900),
        tap(2, at(2), balance_after_int=50, card_number_var="2", card_type_var="Red"),
        tap(3, at(4), balance_after_int=700, card_type_var=None),
        tap(4, at(4, 9), balance_after_int=2**31 - 1),
        tap(5, at(4), balance_after_int=5, card_number_var="3", card_type_var=None),
    ]
    assert collect_sorted(stored_value(spark, folder_of(bus_taps=taps))) == [
        (march_date(2), "Blue", 1, 900, 900),
        (march_date(2), "Red", 1, 50, 50),
        (march_date(3), "Blue", 1, 900, 0),
        (march_date(3), "Red", 1, 50, 0),
        (march_date(4), "Blue", 1, 700, -200),
        (march_date(4), "Red", 1, 50, 0),
        (march_date(4), "UNKNOWN", 1, 5, 5),
    ]


def test_route_productivity_uses_corrected_assignment_and_counts_all_boardings(
    spark, folder_of
):
    input_dir = folder_of(
        bus_taps=[tap(1), tap(2), tap(3, no_body_var="XY9"), tap(4, no_body_var=None)],
        bus_assignments=[
            (1, "3/2/2026", "QHF57", "N1"),
            (2, "3/2/2026", "qhf 57", "N2"),
            (3, "3/2/2026", "Z1", "N2"),
        ],
        routes=[("N1", ""), ("N2", "")],
    )
    assert collect_sorted(route_productivity(spark, input_dir)) == [
        (march_date(2), "N2", 2, 1, 2, 200, 1.0),
        (march_date(2), "UNKNOWN", 1, 0, 2, 200, 2.0),
    ]


def test_repaired_route_report_includes_match_basis(spark, folder_of):
    input_dir = folder_of(
        bus_taps=[tap(1, at(2)), tap(2, at(3)), tap(3, at(20))],
        shelter_taps=[
            tap(1, shelter_name_var="Harbour Gate"),
            tap(2, shelter_name_var="Harbor Gate"),
        ],
        bus_assignments=[(1, "3/2/2026", "QHF57", "N1")],
        shelter_corridors=[("Harbour Gate", 1, "")],
        routes=[("N1", "Night"), ("1", "Alpha")],
    )
    report = report_route_repaired(spark, input_dir)
    assert collect_sorted(
        report.select("tanggal", "route_code", "basis", "jumlah_pelanggan")
    ) == [
        (march_date(2), "1", "corrected_name", 1),
        (march_date(2), "1", "listed", 1),
        (march_date(2), "N1", "listed", 1),
        (march_date(3), "N1", "earlier_assignment", 1),
        (march_date(20), "UNKNOWN", "nothing", 1),
    ]


def test_chained_destination_is_next_origin_or_first_origin_of_day(spark, folder_of):
    entries = [(2, 7, "Home"), (2, 12, "Work"), (2, 18, "Shop"), (3, 7, "Home")]
    taps = [
        tap(n, at(*when), shelter_name_var=name)
        for n, (*when, name) in enumerate(entries)
    ]
    chained = chain_trip_exits(spark, folder_of(shelter_taps=taps))
    assert collect_sorted(chained.select("line_no", "chained_destination")) == [
        (0, "Work"),
        (1, "Shop"),
        (2, "Home"),
        (3, None),
    ]


def test_trip_chaining_accuracy_exceeds_90_percent_on_complete_sample_trips(
    spark, sample_dir
):
    chained = chain_trip_exits(spark, sample_dir)
    assert (
        chained.selectExpr("avg(int(destination = chained_destination))").head()[0]
        > 0.9
    )


def test_fare_caps_apply_daily_then_weekly_and_exempt_cardless_taps(spark, folder_of):
    fares = [(2, 70), (2, 70), (3, 30), (8, 90), (9, 20), (9, -5)]
    taps = [tap(n, at(day), fare_int=fare) for n, (day, fare) in enumerate(fares)]
    input_dir = folder_of(
        bus_taps=taps, shelter_taps=[tap(1, fare_int=500, card_number_var=None)]
    )
    policies = [CapPolicy(100, 200), CapPolicy(100, 999)]
    assert collect_sorted(simulate_fare_caps(spark, input_dir, policies)) == [
        (100, 200, march_date(2), 1, 1, 760, 700),
        (100, 200, march_date(9), 1, 0, 20, 20),
        (100, 999, march_date(2), 1, 1, 760, 720),
        (100, 999, march_date(9), 1, 0, 20, 20),
    ]


def test_timestamps_are_parsed_with_first_fully_matching_format(
    spark, folder_of, store
):
    valid_times = {
        "8/3/2026 2:30": dt.datetime(2026, 3, 8, 2, 30),
        "03/09/2026 23:59:59": dt.datetime(2026, 3, 9, 23, 59, 59),
        at(2): dt.datetime(2026, 3, 2, 8),
    }
    invalid_times = ["30/2/2026 8:00", "1/3/2026 24:00", "1/3/0000 8:00"]
    invalid_times += [" 1/3/2026 8:00", "1/3/2026 8:00\n"]
    taps = [
        tap(n, text, insert_on_dtm=None)
        for n, text in enumerate([*valid_times, *invalid_times])
    ]
    summary = recover_tap_times(spark, folder_of(bus_taps=taps), store.root)
    assert collect_sorted(summary.select("time_format", "tanggal", "row_count")) == [
        ("M/d/yyyy H:mm:ss", march_date(9), 1),
        ("d/M/yyyy H:mm", march_date(8), 1),
        ("iso", march_date(2), 1),
        ("missing", None, 8),
        ("unreadable", None, 5),
    ]
    stored_rows = (
        spark.read.parquet(store.path("clean_bus_taps")).orderBy("line_no").collect()
    )
    assert [row.waktu_transaksi for row in stored_rows] == [
        *valid_times.values(),
        *[None] * 5,
    ]


def test_parse_by_pattern_accepts_quoted_literals_and_rejects_unsupported_patterns(
    spark,
):
    df = spark.sql("SELECT '02.03.2026T08h' AS t")
    parsed = df.select(parse_by_pattern("t", "dd.MM.yyyy'T'HH'h'"))
    assert parsed.head()[0] == dt.datetime(2026, 3, 2, 8)
    for pattern in ("d MMM yyyy", "H:mm", "d/d/M/yyyy"):
        with pytest.raises(ConfigurationError):
            parse_by_pattern("t", pattern)

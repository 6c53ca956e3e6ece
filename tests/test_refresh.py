"""End-to-end tests for the daily CSV job, using synthetic rows and hand-computed reports."""

import csv
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tapledger.cli import main
from tapledger.errors import InputError
from tapledger.plans.cleaning import BUS_FEED, clean_feed, clean_bus_taps
from tapledger.schemas import SOURCE_SCHEMAS, drop_fields
from tapledger.sinks.parquet import ParquetStore
from tests.building import tap
from tests.comparing import collect_sorted

DAY_TWO = "2026-03-03 00:00:00"

ROWS = {
    "routes": [
        ("1", "Alpha"),
        ("5", "Echo"),
        ("B21", "Bravo"),
        ("C12", 'Charlie, "C"'),
    ],
    "shelter_corridors": [
        ("North", 1, "Alpha"),
        ("South", 5, "Stale"),
        ("Twin", 1, ""),
        ("Twin", 5, ""),
        ("Orphan", 99, ""),
    ],
    "bus_assignments": [
        ("3/2/2026", "QHF4590", "B21"),
        ("3/2/2026", "ZRX-053", "C12"),
        ("3/3/2026", "ZRX-053", "Z99"),
    ],
    "bus_taps": [
        tap(1, no_body_var="QHF4590", fare_int=3500),
        tap(2, "2026-03-02 07:00:00", uuid="id1", fare_int=35000),
        tap(
            3,
            no_body_var="zrx53_A",
            card_type_var="Red",
            fare_int="2000.0",
            status_var="s",
        ),
        tap(4, status_var="F"),
        tap(5, uuid="id4"),
        tap(
            6,
            DAY_TWO,
            no_body_var="ZRX53",
            card_type_var="Red",
            fare_int=20000,
            gate_in_boo=False,
        ),
        tap(7, "no clock"),
        tap(8, uuid=None, no_body_var="NaN", fare_int=2000),
        tap(9, uuid="NULL", fare_int=20000),
    ],
    "shelter_taps": [
        tap(1, "2026-03-02 23:59:59", fare_int=3500),
        tap(
            2,
            shelter_name_var="Twin",
            card_type_var="Teal",
            fare_int=2000,
            gate_in_boo=False,
        ),
        tap(3, shelter_name_var="Orphan", card_type_var=None, fare_int=0),
        tap(4, DAY_TWO, shelter_name_var="South", card_type_var="Green", fare_int=None),
        tap(5, gate_in_boo=None),
        tap(6, status_var=None),
        tap(7, status_var=" S"),
    ],
}

EXPECTED_REPORT_FILES = {
    "report_card_type.csv": """\
tanggal,card_type_var,gate_in_boo,jumlah_pelanggan,total_amount
2026-03-02,Blue,True,2,9000
2026-03-02,Red,True,1,2000
2026-03-02,Teal,False,1,2000
2026-03-03,Green,True,1,0
2026-03-03,Red,False,1,20000
""",
    "report_fare.csv": """\
tanggal,tarif,gate_in_boo,jumlah_pelanggan,total_amount
2026-03-02,0,True,1,0
2026-03-02,2000,False,1,2000
2026-03-02,2000,True,1,4000
2026-03-02,3500,True,2,7000
2026-03-03,20000,False,1,20000
""",
    "report_route.csv": '''\
tanggal,route_code,route_name,gate_in_boo,jumlah_pelanggan,total_amount
2026-03-02,1,Alpha,False,1,2000
2026-03-02,1,Alpha,True,1,3500
2026-03-02,5,Echo,False,1,2000
2026-03-02,C12,"Charlie, ""C""",True,1,2000
2026-03-02,UNKNOWN,UNKNOWN,True,2,5500
2026-03-03,5,Echo,True,1,0
2026-03-03,UNKNOWN,UNKNOWN,False,1,20000
''',
}

EXPECTED_AUDIT_ROWS = [
    ("shelter_taps", 7, 0, 7),
    ("bus_taps", 9, 3, 6),
    ("bus_assignments", 3, None, None),
    ("shelter_corridors", 5, None, None),
    ("routes", 4, None, None),
    ("report_card_type", None, None, 5),
    ("report_fare", None, None, 5),
    ("report_route", None, None, 7),
]


@pytest.fixture
def sources(tmp_path) -> Path:
    source_dir = tmp_path / "sources"
    source_dir.mkdir()
    for name, rows in ROWS.items():
        columns = drop_fields(SOURCE_SCHEMAS[name], "line_no").names
        records = [
            [row.get(c) for c in columns] if isinstance(row, dict) else row
            for row in rows
        ]
        with open(source_dir / f"{name}.csv", "w", newline="") as file:
            csv.writer(file).writerows([columns, *records])
    return source_dir


def read_report_files(store: ParquetStore) -> dict[str, str]:
    report_paths = [
        path for path in Path(store.path("csv")).iterdir() if path.suffix != ".crc"
    ]
    return {path.name: path.read_text() for path in report_paths}


def replace_in_file(path: Path, old: str, new: str) -> None:
    path.write_text(path.read_text().replace(old, new))


def test_cli_refresh_accepts_custom_source_file_names(spark, sources, store, capsys):
    (sources / "routes.csv").rename(sources / "lines 2026.csv")
    assert main(["refresh", str(sources), store.root]) == 1
    assert "source routes" in capsys.readouterr().err
    assert (
        main(["refresh", str(sources), store.root, "--file", "routes=lines 2026.csv"])
        == 0
    )
    assert read_report_files(store) == EXPECTED_REPORT_FILES


def test_clean_feed_drops_extra_columns_and_raises_on_missing_column(tables_of):
    raw_df = tables_of(bus_taps=[tap(1)])["bus_taps"]
    reordered_df = raw_df.selectExpr("1 AS extra", *raw_df.columns[::-1])
    assert clean_feed(reordered_df, BUS_FEED).columns == BUS_FEED.clean_schema.names
    with pytest.raises(InputError, match="bus_taps lacks .* status_var"):
        clean_feed(raw_df.drop("status_var"), BUS_FEED)


def test_clean_bus_taps_overwrites_table_and_logs_duplicate_count(
    spark, folder_of, store, caplog
):
    caplog.set_level("INFO", "tapledger")
    clean_bus_taps(spark, folder_of(bus_taps=[tap(7)]), store.root)
    stored_df = clean_bus_taps(
        spark, folder_of(bus_taps=[tap(2, uuid="id1"), tap(1)]), store.root
    )
    assert collect_sorted(stored_df.select("line_no")) == [(1,)]
    assert "1 duplicates removed" in caplog.text


@pytest.fixture
def jvm_in_berlin(spark):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("Europe/Berlin"))
    yield
    timezone_cls.setDefault(original_timezone)

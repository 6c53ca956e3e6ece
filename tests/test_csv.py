"""Tests for CSV reads, writes and quarantining of invalid lines. Corrupt lines are synthetic."""

from itertools import accumulate
from random import Random

import pytest

from tapledger.errors import InputError
from tapledger.plans.ingest import load_assignment_files, load_tap_files
from tapledger.plans.steps import scan_csv
from tapledger.schemas import DOUBLE, INT, LONG, STRING, make_schema
from tapledger.sinks.csv import write_csv_parts
from tapledger.sources.csv import read_csv
from tapledger.sources.lines import FILE_SCHEMAS
from tapledger.sources.parquet import ParquetTables
from tests.comparing import assert_same_rows, collect_sorted

NUMBERED_SCHEMA = make_schema(line_no=LONG, n=INT)


def session_with_split_size(spark, split_bytes: int):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session


def test_round_trip_preserves_arbitrary_text_and_line_order(spark, tmp_path):
    rng = Random(0)
    texts = [
        "".join(rng.choices('a ,"\\#\t\n\ré\ufeff', k=rng.randint(1, 6)))
        for _ in range(3000)
    ]
    rows = [
        (n * 3, text, rng.uniform(-1, 1) ** 9) for n, text in enumerate([None, *texts])
    ]
    schema = make_schema(line_no=LONG, text=STRING, number=DOUBLE)
    write_csv_parts(
        spark.createDataFrame(rng.sample(rows, len(rows)), schema), str(tmp_path)
    )
    df = read_csv(spark, str(tmp_path), schema).orderBy("line_no").drop("line_no")
    assert df.collect() == [row[1:] for row in rows]


def test_round_trip_preserves_bus_taps(spark, sample_dir):
    expected_df = ParquetTables(spark, sample_dir)["bus_taps"].drop("line_no")
    assert_same_rows(scan_csv(spark, sample_dir).collect(), expected_df.collect())


def test_columns_resolve_by_name_and_null_markers_match_exactly(spark, tmp_path):
    path = tmp_path / "taps.csv"
    path.write_text(
        '\ufefffare,note,card\n40.0,x,007\nN/A,x,"NULL"\n,x, NA\n1,x,none\n', "utf-8"
    )
    df = read_csv(spark, str(path), make_schema(card=STRING, fare=INT))
    assert df.collect() == [("007", 40), (None, None), (" NA", None), ("none", 1)]


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "routes.csv").write_text("code,name\n1,Alpha\n2,NaN\n")
    assert read_csv(spark, str(tmp_path)).collect() == [(1, "Alpha"), (2, None)]


def test_line_order_is_preserved_across_files_and_splits(spark, tmp_path):
    offset = 0
    for part in range(12):
        num_rows = 50 + part * 7 % 12 * 200
        lines = ["n", *map(str, range(offset, offset + num_rows))]
        (tmp_path / f"day é+%{part}.csv").write_text("\n".join(lines))
        offset += num_rows
    df = read_csv(session_with_split_size(spark, 3000), str(tmp_path), NUMBERED_SCHEMA)
    assert len(df.inputFiles()) > 12
    assert sorted(df.collect()) == [(n + 1, n) for n in range(offset)]


def test_single_file_with_multiline_records_is_read_in_parallel(spark, tmp_path):
    rng = Random(1)
    csv_fields = {
        "plain": "plain",
        '5" disk': '5" disk',
        'two\r\n"lines"': '"two\r\n""lines"""',
        "\n7,looks whole\n\n": '"\n7,looks whole\n\n"',
        "long\n" * 200: '"' + "long\n" * 200 + '"',
    }
    texts = rng.choices(list(csv_fields), [20, 3, 3, 3, 0.3], k=600)
    records = [f"{n},{csv_fields[text]}" for n, text in enumerate(texts)]
    (tmp_path / "one.csv").write_bytes(
        "\r\n".join(["", "n,text", *records, "", ""]).encode()
    )
    schema = make_schema(line_no=LONG, n=INT, text=STRING)
    df = read_csv(session_with_split_size(spark, 700), str(tmp_path), schema)
    assert len(df.inputFiles()) > 10
    start_lines = accumulate((text.count("\n") + 1 for text in texts), initial=1)
    assert sorted(df.collect()) == list(zip(start_lines, range(600), texts))


def test_unclosed_quote_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n\n1\n"2\n3\n')
    with pytest.raises(InputError, match="quote opened in line 2"):
        read_csv(spark, str(tmp_path), NUMBERED_SCHEMA)


def test_part_files_with_different_column_order_raise(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,m\n1,2\n")
    (tmp_path / "b.csv").write_text("m,n\n2,1\n")
    with pytest.raises(InputError, match="different headers"):
        read_csv(spark, str(tmp_path), NUMBERED_SCHEMA)


def source_lines(tables_of, feed: str, **files: list[str]):
    lines = [(name, text) for name, texts in files.items() for text in texts]
    numbered_lines = [(n, feed, *line) for n, line in enumerate(lines)]
    return tables_of(source_lines=numbered_lines)["source_lines"]


def test_rejected_tap_lines_are_quarantined_with_reason(spark, tables_of, store):
    header = ",".join(FILE_SCHEMAS["bus_taps"].names)
    malformed = ['"open', "," * 16, ",,,,,,,many"]
    lines_df = source_lines(
        tables_of, "bus_taps", a=[header, "short", "", *malformed], b=["uuid", "lost"]
    )
    assert collect_sorted(
        load_tap_files(lines_df, store).select("line_no", "uuid")
    ) == [(1, "short")]
    quarantine_df = spark.read.parquet(store.path("tap_lines/outcome=quarantined"))
    assert collect_sorted(
        quarantine_df.select("line_no", "file_name", "reason", "line_text")
    ) == [
        (3, "a", "broken_quoting", malformed[0]),
        (4, "a", "surplus_fields", malformed[1]),
        (5, "a", "unreadable fare_int", malformed[2]),
        (7, "b", "missing_columns", "lost"),
    ]


def test_rejected_assignment_files_are_listed_with_first_error(spark, tables_of, store):
    header = "tanggal_realisasi,bus_body_no,rute_realisasi"
    valid_line = "3/2/2026,QHF57,N1"
    files = {
        "a": [header, valid_line],
        "b": [header, valid_line, "2/30/2026", '"'],
        "c": ["bus_body_no"],
    }
    loaded_df = load_assignment_files(
        source_lines(tables_of, "bus_assignments", **files), store
    )
    assert collect_sorted(loaded_df.select("line_no", "file_name")) == [(1, "a")]
    assert collect_sorted(
        spark.read.parquet(store.path("rejected_assignment_files"))
    ) == [
        ("b", 4, "unreadable tanggal_realisasi"),
        ("c", 6, "missing rute_realisasi,tanggal_realisasi"),
    ]

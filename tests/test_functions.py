"""Tests for column expressions on hand-picked and random values. Corrupt inputs are synthetic."""

import csv
import datetime as dt
import io
import math
import sys
from random import Random

import pytest
from pyspark.sql import functions as F

from tapledger.functions.body_numbers import normalize_body_number
from tapledger.functions.csv_values import format_record, split_record, try_strict_cast
from tapledger.functions.geo import EARTH_RADIUS_M, haversine_metres, is_valid_position
from tapledger.functions.text import normalize_name
from tapledger.functions.times import (
    timestamp_in_days,
    near_days,
    parse_tap_time,
    seconds_between,
    to_date,
    try_service_date,
)
from tapledger.plans.cleaning import IS_CUSTOMER
from tapledger.schemas import DOUBLE, BOOLEAN, INT
from tests.messy import INVALID_TIMESTAMPS

STANDARD_FORMS = {
    "VQD486": "VQD-486",
    "QHF4590": "QHF-4590",
    "ZRX53_A": "ZRX-053",
    "HDR4315-": "HDR-4315",
    "QHF1916A": "QHF-1916",
    "VQD5024-B": "VQD-5024",
    " qhf 7 ": "QHF-007",
    "QHF-053": "QHF-053",
    "QHF0007": "QHF-0007",
    "A-B_12": "AB-012",
    "QHF12-3": "QHF-123",
    "QHF12 3": "QHF-012",
    "QHF12\u00a03": "QHF-012",
    "AB CD 5": "CD-005",
    "12AB34": "AB-034",
    "ß9": "SS-009",
    "12-34": "12-34",
    "\tabc_\u3000": "ABC_",
    "é\u0663": "É\u0663",
    "  ": "",
    None: None,
}


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression over a ``text`` column of given strings."""

    def evaluate_expression(expression, texts) -> list:
        df = spark.createDataFrame([(text,) for text in texts], "text string")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_body_number_normalization_is_correct_and_idempotent(evaluate):
    expected = list(STANDARD_FORMS.values())
    assert evaluate(normalize_body_number("text"), STANDARD_FORMS) == expected
    assert evaluate(normalize_body_number("text"), expected) == expected


def test_body_number_is_extracted_from_end_of_long_string(evaluate):
    long_text = "x" * 300_000 + " " * 300_000 + "qhf 5"
    assert evaluate(normalize_body_number("text"), [long_text]) == ["QHF-005"]


def test_customer_flag_matches_every_letter_that_uppercases_to_s(evaluate):
    letters = [c for c in map(chr, range(sys.maxunicode + 1)) if c.upper() == "S"]
    is_customer = F.expr(IS_CUSTOMER.replace("status_var", "text"))
    assert evaluate(is_customer, letters) == [True] * len(letters)
    assert evaluate(is_customer, [None, " S", "S ", "SS", "ß", ""]) == [False] * 6


def test_tap_times_preserve_wall_clock_time_in_dst_gap(evaluate):
    texts = [
        "2026-03-08 02:30:00",
        "2024-02-29T23:59:59.5",
        "0001-01-01 00:00:00.000001",
    ]
    assert evaluate(parse_tap_time("text"), texts) == [
        dt.datetime(2026, 3, 8, 2, 30),
        dt.datetime(2024, 2, 29, 23, 59, 59, 500_000),
        dt.datetime(1, 1, 1, microsecond=1),
    ]


def test_invalid_tap_times_parse_to_null(evaluate):
    assert set(evaluate(parse_tap_time("text"), INVALID_TIMESTAMPS)) == {None}


def test_service_dates_are_parsed_strictly_as_month_first(evaluate):
    valid = ["7/1/2025", "07/01/2025"]
    assert evaluate(try_service_date("text"), valid) == [dt.date(2025, 7, 1)] * 2
    invalid = [
        "2/29/2025",
        "13/1/2025",
        "7/1/25",
        "2025-07-01",
        " 7/1/2025",
        "7/1/2025\n",
        "",
        None,
    ]
    assert set(evaluate(try_service_date("text"), invalid)) == {None}


def test_durations_round_down_and_ignore_daylight_saving(evaluate):
    seconds = seconds_between(
        "TIMESTAMP_NTZ '2026-03-08 01:00:00'", "to_timestamp_ntz(text)"
    )
    texts = ["2026-03-08 04:00:00.9", "2026-03-08 00:59:59.9", None]
    assert evaluate(seconds, texts) == [3 * 3600, -1, None]


def test_day_filters_handle_more_gaps_than_range_limit(evaluate):
    all_days = range(-100, 100)
    days = set(Random(0).sample(all_days, 60))
    texts = [f"{to_date(day)} 23:30:00" for day in all_days]
    time_expr = "to_timestamp_ntz(text)"
    assert evaluate(timestamp_in_days(time_expr, days), texts) == [
        day in days for day in all_days
    ]
    is_near = dict(
        zip(
            all_days, evaluate(near_days(time_expr, time_expr, days, minutes=30), texts)
        )
    )
    assert all(is_near[day] for day in all_days if {day, day + 1} & days)
    assert not all(is_near.values())


def test_normalize_name_lowercases_collapses_whitespace_and_keeps_accents(evaluate):
    assert evaluate(normalize_name("text"), ["\u00a0MARCHÉ\t  Nord "]) == [
        "marché nord"
    ]


def _random_records() -> tuple[list[list[str]], list[str]]:
    rng = Random(0)
    rows = [
        ["".join(rng.choices('a ,"\\é\n\r', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(300)
    ]
    records = []
    for row in rows:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        records.append(buffer.getvalue().removesuffix("\r\n"))
    return rows, records


def test_format_and_split_record_match_csv_module(spark, evaluate):
    rows, records = _random_records()
    df = spark.createDataFrame(rows, "a string, b string, c string")
    assert [row[0] for row in df.select(format_record(df.schema)).collect()] == records
    assert evaluate(split_record("text"), records) == rows


def test_split_record_returns_null_for_malformed_quoting(evaluate):
    assert (
        evaluate(split_record("text"), ['"a', 'a"b', '"a"b', ' "a"', 'a,"""'])
        == [None] * 5
    )


def test_split_record_handles_very_long_quoted_record(evaluate):
    (fields,) = evaluate(
        split_record("text"), ['"' + 'a""' * 100_000 + '"' + ",b" * 50_000]
    )
    assert fields == ['a"' * 100_000] + ["b"] * 50_000


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (
            INT,
            {
                "4000.0": 4000,
                "+07": 7,
                "-2147483648": -(2**31),
                "2147483648": None,
                "1.5": None,
            },
        ),
        (BOOLEAN, {"TRUE": True, "false": False, "yes": None, " true": None}),
        (DOUBLE, {"-4.5": -4.5, "+3": 3.0, "1e2": None, ".5": None, "Infinity": None}),
    ],
)
def test_strict_cast_parses_valid_values_and_nulls_invalid_ones(evaluate, kind, values):
    assert evaluate(try_strict_cast("text", kind), values) == list(values.values())


def test_haversine_handles_antimeridian_and_antipodes(spark):
    pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 20.0, -10.0, -160.0),
        (None, 0.0, 0.0, 0.0),
    ]
    df = spark.createDataFrame(pairs, "a double, b double, c double, d double")
    metres = [row[0] for row in df.select(haversine_metres(*"abcd")).collect()]
    half_circumference = math.pi * EARTH_RADIUS_M
    assert metres == [
        pytest.approx(half_circumference / 180),
        pytest.approx(half_circumference),
        None,
    ]


def test_is_valid_position_filters_out_invalid_coordinates(spark):
    valid = [(90.0, -180.0), (0.0, 1.0)]
    invalid = [(0.0, -0.0), (91.0, 1.0), (math.nan, 1.0), (1.0, math.inf), (None, 1.0)]
    df = spark.createDataFrame(valid + invalid, "latitude double, longitude double")
    assert df.filter(is_valid_position()).collect() == valid

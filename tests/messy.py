"""Generate small random input tables with a high density of edge cases.

All data is synthetic, including the card numbers and the corrupted text. Values are sampled from
short lists so that ties and duplicates are common, and the intervals between taps fall exactly on
and just either side of every time threshold that the jobs use.
"""

import datetime as dt
from random import Random

from tapledger.sources.lines import FILE_SCHEMAS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

SHELTERS = {
    "Central": (-4.62, 111.37),
    "Central Twin": (-4.62, 111.37),
    'Old "Mill", East': (-4.623, 111.372),
    "Marché": (-4.66, 111.3),
    "Two\nLines": (-4.7, 111.4),
    "Date Line": (10.0, 179.9995),
    "Pole": (89.9995, 20.0),
    "X": (0.0, 0.002),
    "\U0001f68c Depot": (-0.0005, -0.0005),
    "\uff21 Wide": (-4.5, 111.5),
}
UNLISTED_SHELTERS = [
    None,
    "",
    " ",
    "central",
    " CENTRAL\u00a0",
    "Centrl",
    "Marche",
    "Poles!",
    "Y",
    "Elsewhere",
]
EDGE_CASE_COORDINATES = [
    (None, 111.0),
    (0.0, 0.0),
    (-0.0, 0.0),
    (float("nan"), 1.0),
    (111.37, -4.62),
    (90.0, 180.0),
    (10.0, -179.9995),
    (89.9995, -160.0),
    (4.62, 111.37),
    (1.0, float("inf")),
]
BODY_NUMBERS = [
    "QHF-057",
    "QHF57",
    " qhf 57 ",
    "QHF57_B",
    "qhf\u00a057",
    "QHF\u201357",
    "ZRX-1234",
    "\tzrx1234",
    "A-B_12",
    "bus VQD 5",
    "VQD-005",
    "LONGPREFIX-123456",
    "straße 4",
    "12-34",
    "  ",
    "x" * 60,
    None,
]
CARD_NUMBERS = [
    "0001",
    "001",
    "0001 ",
    "",
    "0002",
    "0003",
    "0004",
    "0005",
    "9" * 51,
    None,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "no clock",
    "2026-02-30 10:00:00",
    "2026-03-08 24:00:00",
    "2026-03-08 10:00:60",
    "08/03/2026 10:00",
    "2026-03-08",
    "2026-3-8 10:00:00",
    " 2026-03-08 10:00:00",
    "2026-03-08 10:00:00\n",
    "2026-03-08 10:00:00Z",
    "2026-03-08 10:00:00.1234567",
    "2026-03-08 10:00:00.",
    "0000-01-01 00:00:00",
    "\u0662026-03-08 10:00:00",
]
EXTREME_TIMESTAMPS = [
    "1500-03-01 10:00:00",
    "1582-10-10 10:00:00",
    "1969-12-31 23:59:59.5",
    "2000-01-01 00:00:00",
    "2999-12-31T23:59:59.999999",
]

# The first start time is just before a daylight saving gap in the test session's time zone.
START_TIMES = [
    dt.datetime(2026, 3, 8, 1, 30),
    dt.datetime(2026, 3, 9, 6),
    dt.datetime(2026, 3, 15, 22),
    dt.datetime(2026, 3, 29, 23),
    dt.datetime(2026, 3, 31, 21),
    dt.datetime(2026, 4, 5, 22),
    dt.datetime(2026, 4, 7, 9),
]
TAP_INTERVALS = [
    dt.timedelta(seconds=seconds, microseconds=offset)
    for seconds in (0, 60, 300, 45 * 60, 3600, 2 * 3600, 3 * 3600)
    for offset in (0, 0, 0, 1, -1)
]
INSERT_DELAYS = [
    dt.timedelta(seconds=seconds) for seconds in (-0.5, 0, 7, 90, 8 * 3600, 14 * 86400)
]

# Maps each source CSV column type to (valid values, malformed values).
CSV_FIELD_SAMPLES = {
    "int": (
        ["0", "-40", "+7", "4000.0", "0007", str(INT_MIN), '"12"', "NaN"],
        ["1.5", "4000.00", " 1", str(INT_MAX + 1), "1e3", "9" * 30],
    ),
    "boolean": (["True", "FALSE", "tRuE", '"false"', ""], ["yes", "1", "true "]),
    "double": (["-4.62", "+111", "0.0", "N/A"], [".5", "5.", "1e2", "Infinity", "4d"]),
    "date": (
        ["3/2/2026", "03/02/2026", "2/29/2024", "NULL"],
        ["2/30/2026", "13/1/2026", "2026-03-02", "3/2/26", "3/2/2026 ", "1/1/0000"],
    ),
    "string": (
        [
            "a",
            " padded ",
            '"x,y"',
            '"say ""hi"""',
            '""',
            '"NA"',
            "#N/A N/A",
            "na",
            "é\\",
        ],
        ['"open', 'mid"dle', '"closed"late', "one,more"],
    ),
}


def _sample_with_outliers(rng: Random, default, *outliers, share: float = 0.1):
    return rng.choice(outliers) if rng.random() < share else default


def _random_time_string(rng: Random, time: dt.datetime) -> str | None:
    return _sample_with_outliers(
        rng, time.isoformat(rng.choice("  T")), *INVALID_TIMESTAMPS, *EXTREME_TIMESTAMPS
    )


def _random_tap(
    rng: Random, card: str | None, time: dt.datetime, is_tap_in: bool
) -> dict:
    shelter = _sample_with_outliers(rng, "Central", *SHELTERS, share=0.7)
    lat, lon = SHELTERS[shelter]
    jittered = (lat - rng.randrange(4) / 1000, lon - rng.randrange(4) / 1000)
    position = _sample_with_outliers(
        rng, rng.choice([(lat, lon), jittered]), *EDGE_CASE_COORDINATES
    )
    return {
        "uuid": _sample_with_outliers(
            rng, f"id{rng.randrange(3000)}", None, "", "ID1", "id1 ", "u" * 101
        ),
        "waktu_transaksi": _random_time_string(rng, time),
        "shelter_name_var": _sample_with_outliers(rng, shelter, *UNLISTED_SHELTERS),
        "terminal_name_var": rng.choice(["Gate A", "Gate A", "Gate B", "gate a", None]),
        "armada_id_var": _sample_with_outliers(
            rng, f"U{rng.randrange(4000)}", "QHF-057", None, share=0.01
        ),
        "no_body_var": rng.choice(BODY_NUMBERS),
        "card_number_var": card,
        "card_type_var": _sample_with_outliers(
            rng, "Blue", "blue ", "", 'a,"b"', "r\rn", "10", None, share=0.4
        ),
        "balance_before_int": rng.choice([500, 500, 400, INT_MAX, INT_MIN, None]),
        "fare_int": rng.choice([100, 100, 100, 0, 20, -100, INT_MAX, None]),
        "balance_after_int": rng.choice([400, 400, 500, INT_MAX, INT_MIN, None]),
        "transcode_txt": _sample_with_outliers(
            rng, "EN1", "é" * 50, "\U0001f68c" * 51, '\\",\r\n', "NULL"
        ),
        "gate_in_boo": _sample_with_outliers(
            rng, is_tap_in, not is_tap_in, None, share=0.25
        ),
        "p_latitude_flo": position[0],
        "p_longitude_flo": position[1],
        "status_var": _sample_with_outliers(
            rng, "S", "s", "\u017f", " S", "F", "PENDING_CHECK", None, share=0.2
        ),
        "free_service_boo": rng.choice([True, False, None]),
        "insert_on_dtm": _random_time_string(rng, time + rng.choice(INSERT_DELAYS)),
    }


def _assign_line_numbers(rng: Random, rows: list[dict]) -> list[dict]:
    line_numbers = rng.sample(
        [*range(len(rows)), *range(2**40, 2**40 + len(rows))], len(rows)
    )
    return [{**row, "line_no": line_no} for row, line_no in zip(rows, line_numbers)]


def _taps(rng: Random) -> dict[str, list[dict]]:
    feeds = {"bus_taps": [], "shelter_taps": []}
    for _ in range(90):
        card = _sample_with_outliers(rng, "staff", *CARD_NUMBERS, share=0.85)
        time, feed = rng.choice(START_TIMES), rng.choice(list(feeds))
        for step in range(12):
            time, feed = time + rng.choice(TAP_INTERVALS), _sample_with_outliers(
                rng, feed, *feeds, share=0.3
            )
            feeds[feed].append(_random_tap(rng, card, time, step % 2 == 0))
    for rows in feeds.values():
        rows += rng.sample(rows, 20)
        rows += [{**row, "uuid": "stuck"} for row in rng.sample(rows, len(rows) // 2)]
    return {feed: _assign_line_numbers(rng, rows) for feed, rows in feeds.items()}


def _random_assignment(rng: Random) -> dict:
    day = rng.choice(START_TIMES) + dt.timedelta(
        days=rng.choice([-8, -7, -1, 0, 0, 0, 1])
    )
    return {
        "tanggal_realisasi": _sample_with_outliers(
            rng, f"{day.month}/{day.day}/2026", f"{day:%m/%d/%Y}", None
        ),
        "bus_body_no": rng.choice(BODY_NUMBERS),
        "rute_realisasi": rng.choice(
            ["N1", "N1", "N1", "R2", "n1", "GONE", "UNKNOWN", "2", None]
        ),
    }


def _random_file_lines(rng: Random, feed: str) -> list[str]:
    columns = [
        (field.name, field.dataType.simpleString()) for field in FILE_SCHEMAS[feed]
    ]
    columns += rng.choice(
        [[], [("note", "string")], [columns[0]], [("fare_int", "int")]]
    )
    rng.shuffle(columns)
    header = ",".join(rng.choice([name, f'"{name}"']) for name, _ in columns)
    lines = [
        _sample_with_outliers(
            rng, rng.choice(["", "\ufeff"]) + header, "", header[2:], f'"{header}'
        )
    ]
    error_rate = rng.choice([0, 0.05])
    for _ in range(rng.choice([0, 8, 20])):
        fields = [
            rng.choice(CSV_FIELD_SAMPLES[dtype][rng.random() < error_rate])
            for _, dtype in columns
        ]
        line = _sample_with_outliers(
            rng, ",".join(fields), "", ",".join(fields[:2]), ","
        )
        lines.append(
            _sample_with_outliers(rng, line, header, line + ",", share=error_rate)
        )
    return lines


def _random_source_lines(rng: Random) -> list[tuple]:
    lines = [
        (
            line_index * 1000 + file_index * 10 + feed_index,
            feed,
            f"part{file_index}.csv",
            text,
        )
        for feed_index, feed in enumerate(FILE_SCHEMAS)
        for file_index in range(25)
        for line_index, text in enumerate(_random_file_lines(rng, feed))
    ]
    rng.shuffle(lines)
    return [*lines, (2**40, "other_feed", "part0.csv", "a,b")]


def generate_messy_tables(seed: int) -> dict[str, list]:
    """Generate rows for all six input tables. The output is deterministic for a given seed."""
    rng = Random(seed)
    shelter_names = [*SHELTERS, *SHELTERS, "Never Used", None]
    return {
        **_taps(rng),
        "bus_assignments": _assign_line_numbers(
            rng, [_random_assignment(rng) for _ in range(150)]
        ),
        "shelter_corridors": [
            (name, rng.choice([1, 2, 10, 99, None]), "old") for name in shelter_names
        ],
        "routes": [
            ("1", "One"),
            ("1", "One"),
            ("2", 'Two, "fast"'),
            ("2", " Two\nagain "),
            ("10", None),
            ("N1", "Nord é"),
            ("R2", ""),
            ("UNKNOWN", "Listed as unknown"),
            (None, "No code"),
            (None, None),
        ],
        "source_lines": _random_source_lines(rng),
    }

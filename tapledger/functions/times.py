"""Column functions for wall-clock timestamps and service dates.

Tap times have no time zone, so they are ``timestamp_ntz`` throughout. Durations are computed by
direct subtraction: ``timestampdiff``, ``date_trunc`` and ``unix_timestamp`` would convert through
the session time zone and shift values around daylight saving transitions.
"""

import datetime as dt
import heapq
import itertools
import re
from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapledger.errors import ConfigurationError
from tapledger.functions.expressions import as_column

# Accepted formats for tap times and assignment dates (month first). Year 0 is rejected.
TAP_TIME_REGEX = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"
)
SERVICE_DATE_REGEX = r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"

# Regex for each datetime pattern field. Single-letter M, d and H match one or two digits.
PATTERN_FIELDS = {
    "yyyy": r"(?!0000)(?<year>\d{4})",
    "M": r"(?<month>\d\d?)",
    "MM": r"(?<month>\d\d)",
    "d": r"(?<day>\d\d?)",
    "dd": r"(?<day>\d\d)",
    "H": r"(?<hour>2[0-3]|[01]?\d)",
    "HH": r"(?<hour>2[0-3]|[01]\d)",
    "mm": r"(?<minute>[0-5]\d)",
    "ss": r"(?<second>[0-5]\d)",
    **{"S" * digits: rf"(?<fraction>\d{{{digits}}})" for digits in range(1, 7)},
}

MAX_RANGES = 16


def parse_tap_time(text: Column | str, patterns: Sequence[str] = ()) -> Column:
    """Parse a string as ``timestamp_ntz``, returning null for unknown formats or invalid dates.

    The ISO format is tried first, then each of ``patterns`` in order (see :func:`parse_by_pattern`).
    """
    text = as_column(text)
    iso_timestamp = F.when(
        F.rlike(text, F.lit(TAP_TIME_REGEX)), text.try_cast("timestamp_ntz")
    )
    return F.coalesce(
        iso_timestamp, *[parse_by_pattern(text, pattern) for pattern in patterns]
    )


def parse_by_pattern(text: Column | str, pattern: str) -> Column:
    """The wall-clock time that the whole text names in a pattern like ``d/M/yyyy H:mm``, or null.

    The fields are those of ``PATTERN_FIELDS``, of which the time's may be left out. Other letters
    stand in single quotes. Spark's own parser would pass through the session's zone.
    """
    regex_parts = []
    for token in re.finditer(r"'([^']*)'|([A-Za-z])\2*|.", pattern, re.DOTALL):
        if token[2] and token[0] not in PATTERN_FIELDS:
            raise ConfigurationError(
                f"unknown field {token[0]} in the time pattern {pattern!r}"
            )
        literal = token[0] if token[1] is None else token[1]
        regex_parts.append(PATTERN_FIELDS[token[0]] if token[2] else re.escape(literal))
    regex = rf"\A{''.join(regex_parts)}\z"
    fields = re.findall(r"\(\?<(\w+)>", regex)
    if len(set(fields)) < len(fields) or not {"year", "month", "day"} <= set(fields):
        raise ConfigurationError(
            f"the time pattern {pattern!r} needs a date, and no field twice"
        )
    group_refs = defaultdict(lambda: "0", {field: f"${{{field}}}" for field in fields})
    iso_template = (
        "{year}-{month}-{day} {hour}:{minute}:{second}.{fraction}".format_map(
            group_refs
        )
    )
    timestamp = F.regexp_replace(text, regex, iso_template).try_cast("timestamp_ntz")
    return F.when(F.rlike(text, F.lit(regex)), timestamp)


def try_service_date(text: Column | str) -> Column:
    """Parse an ``M/d/yyyy`` date with optional zero padding, returning null if it is invalid."""
    iso_date = F.regexp_replace(text, SERVICE_DATE_REGEX, "$3-$1-$2")
    return F.when(F.rlike(text, F.lit(SERVICE_DATE_REGEX)), iso_date.try_cast("date"))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the duration between two ``timestamp_ntz`` columns, rounded down to whole seconds."""
    return F.expr(
        f"CAST(floor(CAST({end_col} - {start_col} AS DECIMAL(18, 6))) AS BIGINT)"
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def is_weekend(day: Column | str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return F.weekday(day) >= 5


def distinct_days_sql(time_col: str) -> str:
    """Build a SQL aggregate that collects the distinct days in a date or ``timestamp_ntz`` column.

    Days are returned as epoch days (days since 1970-01-01), which calendar rebasing cannot shift.
    """
    return f"collect_set(unix_date(date({time_col})))"


def to_date(day: int) -> dt.date:
    """Convert an epoch day to a date."""
    return dt.date(1970, 1, 1) + dt.timedelta(days=day)


def date_in_days(date_col: str, days: Collection[int]) -> Column:
    """Build a predicate that a date column is in ``days``, suitable for Parquet filter pushdown."""
    date_list = ", ".join(f"date_from_unix_date({day})" for day in sorted(days))
    return F.expr(f"{date_col} IN ({date_list})" if days else "false")


def near_days(
    start_col: str, end_col: str, days: Collection[int], minutes: int = 0
) -> Column:
    """Build a coarse filter for intervals that come within ``minutes`` of any of ``days``.

    The filter may include false positives. It consists of a few simple range predicates, split at
    the largest gaps between the days, so that it can be pushed down to the scan.
    """
    if not days:
        return F.lit(False)
    sorted_days = sorted(days)
    gaps = [
        (prev, curr)
        for prev, curr in itertools.pairwise(sorted_days)
        if curr > prev + 1
    ]
    largest_gaps = heapq.nlargest(MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    bounds = [sorted_days[0], *itertools.chain(*sorted(largest_gaps)), sorted_days[-1]]
    midnight_sql = "CAST(date_from_unix_date({}) AS TIMESTAMP_NTZ)"
    margin = f"INTERVAL {minutes} MINUTES"
    range_predicates = [
        f"{end_col} >= {midnight_sql.format(first_day)} - {margin}"
        f" AND {start_col} < {midnight_sql.format(last_day + 1)} + {margin}"
        for first_day, last_day in zip(bounds[::2], bounds[1::2])
    ]
    return F.expr(" OR ".join(range_predicates))


def timestamp_in_days(time_col: str, days: Collection[int]) -> Column:
    """Build the :func:`date_in_days` predicate for a ``timestamp_ntz`` column."""
    return near_days(time_col, time_col, days) & date_in_days(
        f"CAST({time_col} AS DATE)", days
    )

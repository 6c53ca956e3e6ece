"""Pair taps into trips, link trips into journeys, and aggregate flows between shelters and routes.

Pairing, linking and numbering use the same per-card partitioning and ordering, so they share one
shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.catalog import query
from tapledger.functions.expressions import named_exprs
from tapledger.functions.times import seconds_between
from tapledger.operators.combine import union_all
from tapledger.operators.timeline import Timeline, apply_over_timelines
from tapledger.plans.routing import UNKNOWN, RouteLookup
from tapledger.plans.taps import CARD_TIMELINE, find_hot_cards, get_customer_taps
from tapledger.schemas import LONG, STRING, TIMESTAMP_NTZ, make_schema
from tapledger.sources.parquet import ParquetTables, Tables

MAX_TRIP_HOURS = 3
MAX_TRANSFER_MINUTES = 45

TRIPS_SCHEMA = make_schema(
    source=STRING,
    line_no=LONG,
    card_number_var=STRING,
    start_time=TIMESTAMP_NTZ,
    origin=STRING,
    end_line_no=LONG,
    end_time=TIMESTAMP_NTZ,
    destination=STRING,
    duration_seconds=LONG,
    trip_amount=LONG,
)


def passages(taps: DataFrame) -> DataFrame:
    """Drop taps with a null card, time or direction and select the columns needed for trips."""
    valid_taps = taps.dropna(subset=["card_number_var", "tap_time", "gate_in_boo"])
    return valid_taps.selectExpr(
        *CARD_TIMELINE.columns, "site", "gate_in_boo", "fare_int"
    )


def pair_entries_with_exits(
    df: DataFrame, timeline: Timeline, *extra_lead_columns: str
) -> DataFrame:
    """Return the tap-ins with the :data:`TRIPS_SCHEMA` columns added.

    A trip is complete if the card's next tap is a tap-out from the same feed within
    ``MAX_TRIP_HOURS`` (the ``in_time`` column). ``extra_lead_columns`` lists additional columns
    to take from that next tap.
    """
    lead_columns = [
        "source",
        "line_no",
        "tap_time",
        "site",
        "gate_in_boo",
        "fare_int",
        *extra_lead_columns,
    ]
    within_time_limit = f"next_tap_time - tap_time <= INTERVAL {MAX_TRIP_HOURS} HOURS"
    return (
        timeline.with_next(df, *lead_columns)
        .filter("gate_in_boo")
        .selectExpr("*", f"{within_time_limit} AS in_time")
        .selectExpr(
            "*", "in_time AND NOT next_gate_in_boo AND next_source = source AS complete"
        )
        .selectExpr(
            "*",
            "tap_time AS start_time",
            "site AS origin",
            "IF(complete, next_line_no, NULL) AS end_line_no",
            "IF(complete, next_tap_time, NULL) AS end_time",
            "IF(complete, next_site, NULL) AS destination",
            "coalesce(fare_int, 0L) + coalesce(IF(complete, next_fare_int, 0), 0L) AS trip_amount",
        )
        .withColumn("duration_seconds", seconds_between("start_time", "end_time"))
    )


def _with_transfer_flag(
    df: DataFrame, timeline: Timeline, *extra_lag_columns: str
) -> DataFrame:
    """Pair taps into trips and set ``is_transfer`` on those that continue the previous trip."""
    trips = pair_entries_with_exits(df, timeline).selectExpr(
        *timeline.columns, "origin", "end_time", "destination", "trip_amount"
    )
    gap_expr = "tap_time - coalesce(previous_end_time, previous_tap_time)"
    return timeline.with_previous(
        trips, "tap_time", "end_time", *extra_lag_columns
    ).selectExpr(
        "*",
        f"({gap_expr} <= INTERVAL {MAX_TRANSFER_MINUTES} MINUTES) IS TRUE AS is_transfer",
    )


def build_trips(taps: DataFrame, hot_cards: Sequence[str] | None = None) -> DataFrame:
    """Return one trip per tap-in; the end columns are null unless a matching tap-out follows."""

    def pair_taps(df: DataFrame, timeline: Timeline) -> DataFrame:
        return pair_entries_with_exits(df, timeline).selectExpr(*TRIPS_SCHEMA.names)

    return apply_over_timelines(passages(taps), CARD_TIMELINE, pair_taps, hot_cards)


def load_trips(tables: Tables) -> DataFrame:
    """Build trips from the two raw tap feeds."""
    return build_trips(get_customer_taps(tables), find_hot_cards(tables))


def filter_shelter_trips(trips: DataFrame) -> DataFrame:
    """Return complete shelter trips with a non-null origin and destination."""
    return trips.filter(
        "source = 'shelter' AND origin IS NOT NULL AND destination IS NOT NULL"
    )


def summarize_flows(trips: DataFrame) -> DataFrame:
    """Aggregate trips, cards, fares and exact travel time quantiles per origin-destination pair.

    Trips are pre-aggregated by card and by duration. Durations are whole seconds within the trip
    time limit, so the quantiles are computed from a histogram of bounded size.
    """
    od_keys = ["origin", "destination"]
    subtotals = (
        filter_shelter_trips(trips)
        .groupingSets(
            [[*od_keys, "card_number_var"], [*od_keys, "duration_seconds"]],
            *od_keys,
            "card_number_var",
            "duration_seconds",
        )
        .agg(*named_exprs(trips="count(*)", amount="sum(trip_amount)"))
    )
    card_filter = "FILTER (WHERE card_number_var IS NOT NULL)"
    flows = subtotals.groupBy(*od_keys).agg(
        *named_exprs(
            trips=f"sum(trips) {card_filter}",
            cards="count(card_number_var)",
            total_amount=f"sum(amount) {card_filter}",
            seconds="percentile(duration_seconds, array(0.5D, 0.9D), trips)",
        )
    )
    return flows.selectExpr(
        "* EXCEPT (seconds)",
        "seconds[0] AS median_seconds",
        "seconds[1] AS p90_seconds",
    )


def build_journeys(
    taps: DataFrame, hot_cards: Sequence[str] | None = None
) -> DataFrame:
    """Sessionize each card's trips into journeys, split at gaps over ``MAX_TRANSFER_MINUTES``."""
    last_time = "coalesce(end_time, tap_time) AS last_time"
    trip_struct = f"struct(tap_time, source, line_no, origin, destination, {last_time})"

    def sessionize_trips(df: DataFrame, timeline: Timeline) -> DataFrame:
        start_flag = "IF(is_transfer, 0, 1)"
        numbered_trips = timeline.with_running(
            _with_transfer_flag(df, timeline), "journey_no", "sum", start_flag
        )
        return numbered_trips.groupBy(*timeline.keys, "journey_no").agg(
            *named_exprs(
                start_time="min(tap_time)",
                origin=f"min({trip_struct}).origin",
                last_time=f"max({trip_struct}).last_time",
                destination=f"max({trip_struct}).destination",
                trips="count(*)",
                bus_trips="count_if(source = 'bus')",
                total_amount="sum(trip_amount)",
            )
        )

    return apply_over_timelines(
        passages(taps), CARD_TIMELINE, sessionize_trips, hot_cards
    )


def infer_chained_destinations(
    taps: DataFrame, hot_cards: Sequence[str] | None = None
) -> DataFrame:
    """Infer a ``chained_destination`` by trip chaining for each shelter trip with a known origin.

    Riders usually start a trip where the previous one ended, and end the day at their first origin
    (Barry et al., 2002). The result is null if it equals the trip's own origin. It is also inferred
    for complete trips, so that its accuracy can be measured.
    """
    day_start = "struct(-unix_date(date(tap_time)) AS day, tap_time, line_no, origin)"
    inferred_destination = (
        "IF(date(next_tap_time) = date(tap_time), next_origin, day_start.origin)"
    )

    def chain_trips(df: DataFrame, timeline: Timeline) -> DataFrame:
        trips = (
            pair_entries_with_exits(df, timeline)
            .filter("source = 'shelter' AND origin IS NOT NULL")
            .selectExpr(*timeline.columns, "origin", "destination")
        )
        trips = timeline.with_next(trips, "tap_time", "origin")
        return timeline.with_running(trips, "day_start", "min", day_start).selectExpr(
            "line_no",
            "card_number_var",
            "tap_time AS start_time",
            "origin",
            "destination",
            f"nullif({inferred_destination}, origin) AS chained_destination",
        )

    return apply_over_timelines(passages(taps), CARD_TIMELINE, chain_trips, hot_cards)


def _with_route_as_site(taps: DataFrame, lookup: RouteLookup) -> DataFrame:
    """Replace ``site`` with its lowest known route code, joining each feed only to its own lookup."""
    min_route_code = F.expr(
        f"coalesce(array_min(array_remove(route_codes, '{UNKNOWN}')), '{UNKNOWN}')"
    )
    routed_taps = union_all(
        feed_lookup.with_route_codes(feed_taps)
        for feed_lookup, feed_taps in lookup.by_feed(taps)
    )
    return routed_taps.withColumn("site", min_route_code)


def count_transfers(
    taps: DataFrame, lookup: RouteLookup, hot_cards: Sequence[str] | None = None
) -> DataFrame:
    """Aggregate transfers, cards and mean wait per route pair, assigning each trip one route."""

    def find_transfers(df: DataFrame, timeline: Timeline) -> DataFrame:
        return (
            _with_transfer_flag(df, timeline, "origin")
            .filter("is_transfer")
            .select(
                "card_number_var",
                seconds_between("previous_end_time", "tap_time").alias("wait"),
                *named_exprs(from_route="previous_origin", to_route="origin"),
            )
        )

    routed_taps = passages(_with_route_as_site(taps, lookup))
    transfers = apply_over_timelines(
        routed_taps, CARD_TIMELINE, find_transfers, hot_cards
    )
    return transfers.groupBy("from_route", "to_route").agg(
        *named_exprs(
            transfers="count(*)",
            cards="count(DISTINCT card_number_var)",
            mean_wait_seconds="avg(wait)",
        )
    )


@query
def pair_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each tap-in with its tap-out into trips with origin, destination, duration and cost."""
    return load_trips(ParquetTables(spark, data_dir))


@query
def od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix between shelters, with trips, revenue and travel times."""
    return summarize_flows(load_trips(ParquetTables(spark, data_dir)))


@query
def link_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link a card's consecutive trips into journeys, so transfers do not count as new passengers."""
    tables = ParquetTables(spark, data_dir)
    return build_journeys(get_customer_taps(tables), find_hot_cards(tables))


@query
def chain_trip_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer where shelter trips ended from the card's next entry, to fill in missing tap-outs."""
    tables = ParquetTables(spark, data_dir)
    return infer_chained_destinations(get_customer_taps(tables), find_hot_cards(tables))


@query
def route_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers from route to route with the mean wait, to find connections to coordinate."""
    tables = ParquetTables(spark, data_dir)
    lookup = RouteLookup.build(tables, standardize=True)
    return count_transfers(get_customer_taps(tables), lookup, find_hot_cards(tables))

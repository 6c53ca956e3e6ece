"""Reconstruct each bus route's stop sequence and passenger loads from its taps.

Stops are detected as peaks in a route's tap density. Each peak is tested against its local
background rather than the route's busier stops, so a quiet stop next to a terminal is retained.
Taps are then aggregated to one row per stop pair, from which :mod:`tapledger.models.stop_order`
infers the order. Memory per task therefore scales with a route's stop count, not its tap count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.analytics.places import with_grid_cell, with_nearest_place
from tapledger.analytics.trips import build_trips
from tapledger.catalog import query
from tapledger.functions.expressions import named_exprs, sum_exprs
from tapledger.functions.geo import to_cartesian, haversine_metres
from tapledger.models.stop_order import ORDERED_STOPS_SCHEMA, order_route
from tapledger.operators.combine import null_safe_join, union_all
from tapledger.plans.cleaning import BUS_FEED, SHELTER_FEED
from tapledger.plans.routing import BUS_DAY_KEYS, get_unambiguous_assignments
from tapledger.plans.taps import CARD_TIMELINE, find_hot_cards, get_customer_taps
from tapledger.sources.parquet import ParquetTables
from tapledger.workspace import materialize

# A stop covers 3x3 grid cells. Its background is estimated within a radius of BACKGROUND_CELLS, and
# its tap count must exceed that background by MIN_DEVIATIONS standard deviations.
BACKGROUND_CELLS = 5
MIN_DEVIATIONS = 5
# Swapped or sign-flipped coordinates also produce peaks, but beyond the extent of any bus route.
MAX_ROUTE_METRES = 150_000
STOP_RADIUS_METRES = 100

_CELL_ID = "bigint(cell_lat) * 1000000 + cell_lon"


def _explode_neighbourhoods(cells: DataFrame, radius: int) -> DataFrame:
    """Emit one row per cell and ``middle`` cell within ``radius``; ``steps`` is their distance."""
    return (
        cells.selectExpr("*", f"explode(sequence(-{radius}, {radius})) AS up")
        .selectExpr("*", f"explode(sequence(-{radius}, {radius})) AS across")
        .selectExpr(
            *cells.columns,
            "cell + up * 1000000 + across AS middle",
            "greatest(abs(up), abs(across)) AS steps",
        )
    )


def _cells_with_peaks(taps: DataFrame) -> DataFrame:
    """Aggregate taps by route and cell; ``stop`` is the busiest cell in the 3x3 neighbourhood."""
    bus_day_hash = f"xxhash64({', '.join(BUS_DAY_KEYS)})"
    cells = taps.groupBy("route_code", "cell").agg(
        *named_exprs(
            taps="count(*)",
            north="sum(latitude)",
            east="sum(longitude)",
            one_bus_day=f"min({bus_day_hash})",
            other_bus_day=f"max({bus_day_hash})",
        )
    )
    centre_cell = f"max(struct({', '.join(cells.columns)})) FILTER (WHERE steps = 0)"
    neighbourhoods = _explode_neighbourhoods(cells, 1).groupBy("route_code", "middle")
    with_peaks = neighbourhoods.agg(
        *named_exprs(stop="max(struct(taps, cell)).cell", own=centre_cell)
    )
    return with_peaks.where("own IS NOT NULL").select("own.*", "stop")


def _confirmed_peaks(cells: DataFrame) -> DataFrame:
    """Return peaks seen on at least two bus-days, or with two taps if the route ran only once."""
    route_window = "OVER (PARTITION BY route_code)"
    return (
        cells.groupBy("route_code", "stop")
        .agg(
            *named_exprs(
                **sum_exprs("taps", "north", "east"),
                cells="collect_list(cell)",
                one="min(one_bus_day)",
                other="max(other_bus_day)",
            )
        )
        .where("array_contains(cells, stop)")
        .selectExpr("*", "north / taps AS latitude", "east / taps AS longitude")
        .selectExpr(
            "*",
            f"min(one) {route_window} = max(other) {route_window} AS run_once",
            f"max(struct(taps, stop, latitude, longitude)) {route_window} AS busiest",
        )
        .where("one != other OR run_once AND taps > 1")
        .where(
            haversine_metres(
                "latitude", "longitude", "busiest.latitude", "busiest.longitude"
            )
            <= MAX_ROUTE_METRES
        )
        .select("route_code", "stop", "cells", "taps", "latitude", "longitude")
    )


def find_stops(taps: DataFrame) -> DataFrame:
    """Detect each route's stops, with their centroid, tap count and covered grid ``cells``.

    The background is the mean tap count of the cells around a peak, each clipped to their median
    plus one. GPS noise therefore raises it, while a busy stop nearby has little effect. If no more
    cells have taps than two neighbouring stops would cover, each cluster counts as one tap.
    """
    cells = materialize(_cells_with_peaks(taps))
    ring_size = (2 * BACKGROUND_CELLS + 1) ** 2 - 9
    peaks = materialize(_confirmed_peaks(cells))
    ring = _explode_neighbourhoods(
        peaks.selectExpr("route_code", "stop AS cell"), BACKGROUND_CELLS
    )
    cell_counts = cells.selectExpr(
        "route_code", "cell AS middle", "taps", "stop AS cluster"
    )
    median = f"coalesce(get(counts, {ring_size // 2}), 0)"
    clipped_sum = (
        f"aggregate(counts, 0L, (total, taps) -> total + least(taps, {median} + 1))"
    )
    backgrounds = (
        ring.where("steps > 1")
        .join(cell_counts, ["route_code", "middle"])
        .groupBy("route_code", *named_exprs(stop="cell"))
        .agg(
            *named_exprs(
                counts="sort_array(collect_list(taps), false)",
                spots="collect_set(cluster)",
            )
        )
        .selectExpr(
            "*", f"IF(size(counts) > 2 * 9, {clipped_sum}, size(spots)) AS around"
        )
        .selectExpr("route_code", "stop", f"around * 9 / {ring_size} AS expected")
    )
    candidates = peaks.join(backgrounds, ["route_code", "stop"], "left").fillna(
        0, ["expected"]
    )
    return candidates.where(
        f"taps > expected + {MIN_DEVIATIONS} * sqrt(expected)"
    ).drop("expected")


def _ride_times(
    taps: DataFrame, stops: DataFrame, hot_cards: Sequence[str] | None
) -> DataFrame:
    """Compute ride counts and geometric mean duration per route and origin-destination pair."""
    stop_cells = stops.selectExpr(
        "route_code", "explode(cells) AS cell", "(route_code, stop) AS site"
    )
    taps_with_site = taps.drop("site").join(stop_cells, ["route_code", "cell"], "left")
    return (
        build_trips(taps_with_site, hot_cards)
        .where(
            "origin.route_code = destination.route_code AND origin.stop != destination.stop"
        )
        .where("duration_seconds > 0")
        .groupBy(
            "origin.route_code",
            *named_exprs(origin="origin.stop", destination="destination.stop"),
        )
        .agg(
            *named_exprs(
                rides="count(*)",
                mornings="count_if(hour(start_time) < 12)",
                seconds="exp(avg(bigint(1e6 * ln(duration_seconds))) / 1e6)",
            )
        )
    )


def trace_routes(
    bus_taps: DataFrame, assignments: DataFrame, hot_cards: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per route and stop, numbered from 1 in the direction of most morning rides.

    If a route has no observed rides, ``seconds_from_start`` is null for all but its first stop.
    """
    routed_taps = null_safe_join(
        with_grid_cell(bus_taps.dropna(subset=BUS_DAY_KEYS)),
        assignments,
        BUS_DAY_KEYS,
        "inner",
    )
    taps = materialize(
        routed_taps.selectExpr(
            *CARD_TIMELINE.columns,
            *BUS_DAY_KEYS,
            "gate_in_boo",
            "fare_int",
            "latitude",
            "longitude",
            f"{_CELL_ID} AS cell",
            "assigned_route AS route_code",
        )
    )
    stops = materialize(find_stops(taps))
    points = stops.withColumns(to_cartesian()).select(
        "route_code", "stop", "x", "y", "z"
    )
    od_pairs = materialize(_ride_times(taps, stops, hot_cards))
    cogrouped = points.groupBy("route_code").cogroup(od_pairs.groupBy("route_code"))
    ordered_stops = cogrouped.applyInPandas(order_route, ORDERED_STOPS_SCHEMA)
    return stops.join(ordered_stops, ["route_code", "stop"]).selectExpr(
        "route_code",
        "stop_no",
        "round(latitude, 6) AS latitude",
        "round(longitude, 6) AS longitude",
        "taps",
        "round(metres) AS metres_from_start",
        "round(seconds) AS seconds_from_start",
    )


def compute_section_loads(rides: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute boardings, alightings and onboard load for each stop in both directions.

    ``rides`` must have ``route_code`` and two distinct stop numbers, ``boarded`` and ``left``.
    """
    keys = ["route_code", "direction", "stop_no"]
    passenger_counts = (
        rides.selectExpr(
            "route_code",
            "IF(boarded < left, 'up', 'down') AS direction",
            "stack(2, boarded, true, left, false) AS (stop_no, boards)",
        )
        .groupBy(*keys)
        .agg(
            *named_exprs(
                boardings="count_if(boards)", alightings="count_if(NOT boards)"
            )
        )
    )
    window_prefix = "PARTITION BY route_code, direction ORDER BY"
    running_load = f"sum(boardings - alightings) OVER ({window_prefix} IF(direction = 'up', stop_no, -stop_no))"
    return (
        stops.withColumn("direction", F.explode(F.lit(["up", "down"])))
        .join(passenger_counts, keys, "left")
        .fillna(0, ["boardings", "alightings"])
        .selectExpr(
            *keys,
            "latitude",
            "longitude",
            "boardings",
            "alightings",
            f"{running_load} AS riders_onward",
        )
        .selectExpr(
            "*",
            f"row_number() OVER ({window_prefix} riders_onward DESC, stop_no) = 1 AS is_peak",
        )
    )


def match_rides_to_stops(
    bus_taps: DataFrame,
    shelter_taps: DataFrame,
    assignments: DataFrame,
    stops: DataFrame,
    hot_cards: Sequence[str] | None = None,
) -> DataFrame:
    """Return complete bus trips whose taps match two different stops on the bus's route.

    All other taps are included when pairing, because any of them can close a card's open trip.
    """
    routes = assignments.withColumnRenamed("assigned_route", "route_code")
    routed_taps = bus_taps.join(routes, BUS_DAY_KEYS, "left")
    taps_with_stop = with_nearest_place(
        routed_taps, stops, "stop_no", STOP_RADIUS_METRES, ["route_code"]
    )
    taps_with_site = taps_with_stop.withColumn(
        "site", F.struct("route_code", "stop_no")
    )
    return (
        build_trips(union_all([taps_with_site, shelter_taps.drop("site")]), hot_cards)
        .where("origin.route_code = destination.route_code")
        .where("origin.stop_no != destination.stop_no")
        .selectExpr(
            "origin.route_code",
            "origin.stop_no AS boarded",
            "destination.stop_no AS left",
        )
    )


@query
def infer_route_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each bus route's ordered stops, distances and running times from its taps."""
    tables = ParquetTables(spark, data_dir)
    taps = get_customer_taps(tables, [BUS_FEED])
    hot_cards = find_hot_cards(tables, [BUS_FEED])
    return trace_routes(taps, get_unambiguous_assignments(tables), hot_cards)


@query
def route_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count boardings, alightings and onboard riders at each bus stop to find crowded sections."""
    tables = ParquetTables(spark, data_dir)
    stops = materialize(infer_route_paths(spark, data_dir))
    bus_taps = get_customer_taps(tables, [BUS_FEED])
    shelter_taps = get_customer_taps(tables, [SHELTER_FEED])
    assignments = get_unambiguous_assignments(tables)
    hot_cards = find_hot_cards(tables)
    rides = match_rides_to_stops(bus_taps, shelter_taps, assignments, stops, hot_cards)
    return compute_section_loads(rides, stops)

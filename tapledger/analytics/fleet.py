"""Fleet analytics: route assignments, revenue, passenger load and vehicle identity resolution.

These functions take customer taps from the bus feed and assignments from ``parse_assignments``. In
both, ``site`` is the normalized body number.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.catalog import query
from tapledger.functions.body_numbers import (
    code_parts,
    format_body_number,
    normalize_body_number,
)
from tapledger.functions.expressions import named_exprs
from tapledger.functions.times import parse_tap_time
from tapledger.operators.combine import null_safe_join, union_all
from tapledger.operators.components import with_connected_components
from tapledger.operators.dedup import deduplicate_by_key
from tapledger.operators.timeline import Timeline, apply_over_timelines, find_hot_keys
from tapledger.plans.cleaning import BUS_FEED
from tapledger.plans.routing import (
    BUS_DAY_KEYS,
    UNKNOWN,
    parse_assignments,
    get_listed_assignments,
)
from tapledger.plans.taps import TOTAL_AMOUNT_EXPR, get_customer_taps
from tapledger.sources.parquet import ParquetTables
from tapledger.workspace import materialize

FALLBACK_DAYS = 7

# Filter on the raw columns to avoid parsing twice; they are null wherever the parsed ones are.
_HAS_JOIN_KEYS = "tanggal_realisasi IS NOT NULL AND bus_body_no IS NOT NULL"
_IS_COMPLETE = f"{_HAS_JOIN_KEYS} AND rute_realisasi IS NOT NULL"


def forward_fill_assignments(
    assignments: DataFrame, max_age_days: int = FALLBACK_DAYS
) -> DataFrame:
    """Return the latest assignment per bus and day, forward-filled for up to ``max_age_days``.

    Each assignment is exploded to the days on which it is the latest. This turns an as-of join
    into an equi-join that cannot duplicate taps.
    """
    daily_assignments = deduplicate_by_key(
        assignments.filter(_IS_COMPLETE), BUS_DAY_KEYS, ["line_no DESC"]
    )
    fill_days = f"least({max_age_days}, datediff(next_tanggal, tanggal) - 1)"
    return (
        Timeline(["site"], ["tanggal"])
        .with_next(daily_assignments, "tanggal")
        .selectExpr("*", f"explode(sequence(0, {fill_days})) AS age")
        .selectExpr(
            "site",
            "date_add(tanggal, age) AS tanggal",
            "tanggal AS assigned_on",
            "rute_realisasi",
        )
    )


def compare_with_dispatch(bus_taps: DataFrame, assignments: DataFrame) -> DataFrame:
    """Aggregate assigned routes, taps and fares for each bus and day present in either input."""
    valid_taps = bus_taps.dropna(subset=["tanggal", "site"])
    valid_assignments = assignments.filter(_HAS_JOIN_KEYS)
    combined = union_all(
        [
            valid_taps.selectExpr("tanggal", "site", "fare_int", "true AS is_tap"),
            valid_assignments.selectExpr(
                "tanggal", "site", "rute_realisasi", "false AS is_tap"
            ),
        ]
    )
    state_expr = """CASE WHEN bool_and(is_tap) THEN 'unassigned'
                    WHEN bool_or(is_tap) THEN 'in_service' ELSE 'no_taps' END"""
    return combined.groupBy("tanggal", *named_exprs(no_body_var_std="site")).agg(
        *named_exprs(
            assigned_routes="count(DISTINCT rute_realisasi)",
            taps="count_if(is_tap)",
            total_amount=TOTAL_AMOUNT_EXPR,
            bus_state=state_expr,
        )
    )


def earnings_per_bus(bus_taps: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute bus count, boardings and revenue per day and route.

    For each bus and day, the assignment with the highest ``line_no`` supersedes earlier ones. All
    dated taps are counted; those with no assignment or body number go under the ``UNKNOWN`` route.
    """
    bus_day_totals = (
        bus_taps.dropna(subset="tanggal")
        .groupBy(*BUS_DAY_KEYS)
        .agg(
            *named_exprs(
                boardings="count_if(gate_in_boo)", total_amount=TOTAL_AMOUNT_EXPR
            )
        )
    )
    latest_route = named_exprs(assigned_route="max_by(rute_realisasi, line_no)")
    return (
        assignments.dropna(subset=BUS_DAY_KEYS)
        .groupBy(*BUS_DAY_KEYS)
        .agg(*latest_route)
        .join(bus_day_totals, BUS_DAY_KEYS, "full")
        .groupBy(
            "tanggal", *named_exprs(route_code=f"coalesce(assigned_route, '{UNKNOWN}')")
        )
        .agg(
            *named_exprs(
                buses="count(site)",
                buses_without_taps="count_if(boardings IS NULL)",
                boardings="coalesce(sum(boardings), 0)",
                total_amount="coalesce(sum(total_amount), 0)",
            )
        )
        .selectExpr("*", "try_divide(boardings, buses) AS boardings_per_bus")
    )


def find_route_streaks(assignments: DataFrame) -> DataFrame:
    """Find the maximal runs of consecutive days on which a bus was assigned to a route.

    Uses gaps and islands: within a run, the date minus its row number per bus and route is constant.
    """
    route_days = (
        assignments.filter(_IS_COMPLETE)
        .select("site", "rute_realisasi", "tanggal")
        .distinct()
    )
    row_number = (
        "row_number() OVER (PARTITION BY site, rute_realisasi ORDER BY tanggal)"
    )
    streak_aggs = named_exprs(
        valid_from="min(tanggal)", valid_to="max(tanggal)", day_count="int(count(*))"
    )
    return (
        route_days.selectExpr("*", f"unix_date(tanggal) - {row_number} AS spell")
        .groupBy(*named_exprs(no_body_var_std="site"), "rute_realisasi", "spell")
        .agg(*streak_aggs)
        .drop("spell")
    )


def daily_peak_loads(
    bus_taps: DataFrame, hot_keys: Sequence[str] | None = None
) -> DataFrame:
    """Compute the peak and end-of-day passenger load per bus and day.

    A tap-out from an empty bus is ignored. The load is therefore the running sum of entries minus
    exits, offset by the most negative value that sum has reached so far.
    ``hot_keys`` lists skewed bus-days, each as the body number concatenated with the date.
    """
    day_timeline = Timeline(["bus_day"], ["tap_time", "line_no"])
    taps = bus_taps.selectExpr(
        "concat(site, tanggal) AS bus_day",
        "tanggal",
        "site",
        *day_timeline.order,
        "gate_in_boo",
    )

    def aggregate_loads(df: DataFrame, timeline: Timeline) -> DataFrame:
        running_totals = timeline.with_running(
            df, "net", "sum", "IF(gate_in_boo, 1, -1)"
        )
        return (
            timeline.with_running(running_totals, "deficit", "min", "least(net, 0)")
            .groupBy(*timeline.keys, "tanggal", *named_exprs(no_body_var_std="site"))
            .agg(
                *named_exprs(
                    boardings="count_if(gate_in_boo)",
                    alightings="count_if(NOT gate_in_boo)",
                    peak_load="max(net - deficit)",
                    peak_time="min(struct(deficit - net, tap_time)).tap_time",
                    closing_load="sum(IF(gate_in_boo, 1, -1)) - min(deficit)",
                )
            )
            .drop("bus_day")
        )

    return apply_over_timelines(taps.dropna(), day_timeline, aggregate_loads, hot_keys)


def group_vehicles(raw_bus_taps: DataFrame) -> DataFrame:
    """Group body numbers into connected components linked by shared fleet ids."""
    body_number = format_body_number(*code_parts("no_body_var")).alias("body")
    vehicle_taps = raw_bus_taps.select("uuid", "line_no", "armada_id_var", body_number)
    pair_counts = materialize(
        deduplicate_by_key(vehicle_taps, ["uuid"], ["line_no"])
        .dropna(subset=["armada_id_var", "body"])
        .groupBy("armada_id_var", "body")
        .agg(*named_exprs(taps="count(*)"))
    )

    # The prefixes prevent collisions between the two id types and sort body numbers first.
    edges = pair_counts.selectExpr(
        "'B' || body AS a", "'F' || armada_id_var AS b", "taps"
    )
    endpoints = edges.selectExpr("stack(2, a, taps, b, NULL) AS (node, taps)")
    nodes = materialize(
        with_connected_components(
            endpoints.groupBy("node").agg(*named_exprs(taps="sum(taps)")), edges
        )
    )
    component_sizes = nodes.groupBy("component").agg(
        *named_exprs(
            group_bodies="count(taps)", group_fleet_ids="count_if(taps IS NULL)"
        )
    )
    return null_safe_join(
        nodes.filter(F.isnotnull("taps")), component_sizes, ["component"]
    ).selectExpr(
        "substr(node, 2) AS no_body_var_std",
        "substr(component, 2) AS group_id",
        "group_bodies",
        "group_fleet_ids",
        "taps",
    )


@query
def route_by_last_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one route to each bus tap, falling back to the bus's most recent assignment."""
    tables = ParquetTables(spark, data_dir)
    effective_assignments = forward_fill_assignments(
        parse_assignments(tables["bus_assignments"])
    )
    dated_taps = get_customer_taps(tables, [BUS_FEED]).filter("tanggal IS NOT NULL")
    return null_safe_join(
        dated_taps.select("line_no", "tanggal", "site"),
        effective_assignments,
        BUS_DAY_KEYS,
    )


@query
def fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile dispatch with taps to find assigned buses without taps and unassigned ones in use."""
    tables = ParquetTables(spark, data_dir)
    assignments = parse_assignments(tables["bus_assignments"])
    return compare_with_dispatch(get_customer_taps(tables, [BUS_FEED]), assignments)


@query
def route_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and boardings per assigned bus by day and route, to guide fleet allocation."""
    tables = ParquetTables(spark, data_dir)
    return earnings_per_bus(
        get_customer_taps(tables, [BUS_FEED]), get_listed_assignments(tables)
    )


@query
def assignment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse daily assignments into contiguous date ranges per bus and route."""
    return find_route_streaks(
        parse_assignments(ParquetTables(spark, data_dir)["bus_assignments"])
    )


@query
def bus_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each bus's daily peak load from the running total of tap-ins minus tap-outs."""
    tables = ParquetTables(spark, data_dir)
    tap_date = parse_tap_time("waktu_transaksi").cast("date").cast("string")
    hot_keys = find_hot_keys(
        tables[BUS_FEED.table], F.concat(normalize_body_number("no_body_var"), tap_date)
    )
    return daily_peak_loads(get_customer_taps(tables, [BUS_FEED]), hot_keys)


@query
def vehicle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link co-occurring fleet ids and body numbers to detect swaps in the vehicle register."""
    return group_vehicles(ParquetTables(spark, data_dir)[BUS_FEED.table])

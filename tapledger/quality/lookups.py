"""Diagnose taps that match no route or multiple routes, and suggest lookup table corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.analytics.fleet import forward_fill_assignments
from tapledger.catalog import query
from tapledger.functions.body_numbers import code_parts, normalize_body_number
from tapledger.functions.expressions import named_exprs, sum_exprs
from tapledger.functions.text import normalize_name
from tapledger.operators.combine import null_safe_join, union_all
from tapledger.operators.fuzzy import edit_distance_join
from tapledger.plans.cleaning import BUS_FEED, SHELTER_FEED
from tapledger.plans.reports import DAY_DIRECTION_KEYS, MEASURES, aggregate_by_site
from tapledger.plans.routing import (
    BUS_DAY_KEYS,
    UNKNOWN,
    RouteLookup,
    parse_assignments,
    get_listed_assignments,
    get_listed_shelters,
)
from tapledger.plans.taps import TOTAL_AMOUNT_EXPR, get_customer_taps
from tapledger.sources.parquet import ParquetTables, Tables
from tapledger.workspace import materialize

MAX_EDIT_DISTANCE = 2

# Reasons a tap has no route, in order of precedence.
UNKNOWN_ROUTE_CAUSES = {
    "route_not_listed": "matched",
    "missing_key": "site IS NULL",
    "shelter_not_listed": "source = 'shelter'",
    "body_spelling": "matches_once_standardized",
}


def build_body_number_crosswalk(tables: Tables) -> DataFrame:
    """Map each raw body number in taps or assignments to its parts, normalized form and row counts."""
    raw_df = union_all(
        [
            tables["bus_taps"].selectExpr("no_body_var AS body_raw", "true AS is_tap"),
            tables["bus_assignments"].selectExpr(
                "bus_body_no AS body_raw", "false AS is_tap"
            ),
        ]
    )
    count_exprs = named_exprs(
        tap_rows="count_if(is_tap)", assignment_rows="count_if(NOT is_tap)"
    )
    variants_df = raw_df.dropna().groupBy("body_raw").agg(*count_exprs)
    letters, digits = code_parts("body_raw")
    return variants_df.select(
        "body_raw",
        letters.alias("letters"),
        digits.alias("digits"),
        normalize_body_number("body_raw").alias("body_std"),
        "tap_rows",
        "assignment_rows",
    )


def explain_unknown_routes(tables: Tables) -> DataFrame:
    """Aggregate reported taps routed only to ``UNKNOWN`` by day, feed and cause, counting each once."""
    totals = (
        get_customer_taps(tables)
        .dropna(subset=DAY_DIRECTION_KEYS)
        .groupBy("tanggal", "source", "site")
        .agg(*named_exprs(taps="count(*)", total_amount=TOTAL_AMOUNT_EXPR))
    )
    routed_df = RouteLookup.build(tables).with_route_codes(totals)
    unrouted_df = routed_df.filter(f"route_codes = array('{UNKNOWN}')")
    normalized_keys = (
        parse_assignments(tables["bus_assignments"])
        .selectExpr("tanggal", "site", "true AS matches_once_standardized")
        .distinct()
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{cause}'"
        for cause, condition in UNKNOWN_ROUTE_CAUSES.items()
    )
    return (
        null_safe_join(unrouted_df, normalized_keys, BUS_DAY_KEYS)
        .groupBy(
            "tanggal",
            "source",
            *named_exprs(cause=f"CASE {when_clauses} ELSE 'no_assignment' END"),
        )
        .agg(*named_exprs(taps="sum(taps)", total_amount="sum(total_amount)"))
    )


def find_key_conflicts(tables: Tables) -> DataFrame:
    """Find duplicate keys in each lookup table and count the distinct values they map to."""
    mappings_df = union_all(
        [
            parse_assignments(tables["bus_assignments"]).selectExpr(
                "'bus_assignments' AS table_name",
                "tanggal",
                "site AS lookup_key",
                "rute_realisasi AS target",
            ),
            tables["shelter_corridors"].selectExpr(
                "'shelter_corridors' AS table_name",
                "shelter_name_var AS lookup_key",
                "CAST(corridor_code AS STRING) AS target",
            ),
            tables["routes"].selectExpr(
                "'routes' AS table_name",
                "route_code AS lookup_key",
                "route_name AS target",
            ),
        ]
    )
    target_count_expr = "count(DISTINCT target) + CAST(bool_or(target IS NULL) AS INT)"
    return (
        mappings_df.groupBy("table_name", "tanggal", "lookup_key")
        .agg(*named_exprs(row_count="count(*)", distinct_targets=target_count_expr))
        .filter("row_count > 1")
    )


def suggest_shelters(
    tables: Tables, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Fuzzy-match unlisted shelter names in raw taps to the closest listed name, ignoring case and spacing."""
    listed_df = get_listed_shelters(tables)
    shelter_names = tables["shelter_taps"].select("shelter_name_var").dropna()
    unmatched_df = materialize(
        shelter_names.groupBy("shelter_name_var")
        .agg(*named_exprs(tap_rows="count(*)"))
        .join(listed_df, F.expr("shelter_name_var = site"), "left_anti")
    )
    candidates_df = edit_distance_join(
        unmatched_df.select(
            "shelter_name_var", normalize_name("shelter_name_var").alias("typed")
        ),
        "typed",
        listed_df.withColumn("listed", normalize_name("site")),
        "listed",
        max_distance,
    )
    best_matches = candidates_df.groupBy("shelter_name_var").agg(
        *named_exprs(best="min(struct(edit_distance, site))")
    )
    return unmatched_df.join(best_matches, "shelter_name_var", "left").selectExpr(
        "shelter_name_var",
        "tap_rows",
        "best.site AS suggested_name",
        "best.edit_distance",
    )


def repair_routes(tables: Tables) -> DataFrame:
    """Aggregate taps and fares by day, route and direction, assigning exactly one route per tap.

    ``basis`` records how the route was resolved: ``listed`` for a same-day assignment or an exact
    shelter match, ``earlier_assignment`` for a forward-filled assignment, ``corrected_name`` for a
    fuzzy shelter match, or ``nothing`` if unresolved. A shelter in multiple corridors is attributed
    to the lowest-numbered one.
    """
    bus_routes = forward_fill_assignments(get_listed_assignments(tables)).selectExpr(
        *BUS_DAY_KEYS,
        "rute_realisasi AS route_code",
        "IF(assigned_on = tanggal, 'listed', 'earlier_assignment') AS basis",
    )
    corridors = (
        tables["shelter_corridors"]
        .join(
            tables["routes"], F.expr("string(corridor_code) = route_code"), "left_semi"
        )
        .groupBy(*named_exprs(name="shelter_name_var"))
        .agg(*named_exprs(route_code="string(min(corridor_code))"))
    )
    exact_matches = get_listed_shelters(tables).selectExpr(
        "site", "site AS name", "'listed' AS basis"
    )
    fuzzy_matches = suggest_shelters(tables).selectExpr(
        "shelter_name_var AS site",
        "suggested_name AS name",
        "'corrected_name' AS basis",
    )
    shelter_routes = exact_matches.unionByName(fuzzy_matches).join(corridors, "name")
    routed_df = union_all(
        [
            null_safe_join(
                aggregate_by_site(get_customer_taps(tables, [BUS_FEED])),
                bus_routes,
                BUS_DAY_KEYS,
            ),
            null_safe_join(
                aggregate_by_site(get_customer_taps(tables, [SHELTER_FEED])),
                shelter_routes,
                ["site"],
            ),
        ]
    )
    return (
        routed_df.fillna({"route_code": UNKNOWN, "basis": "nothing"})
        .groupBy("tanggal", "route_code", "gate_in_boo", "basis")
        .agg(*named_exprs(**sum_exprs(*MEASURES)))
    )


@query
def normalize_body_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crosswalk from each raw bus body number to its normalized form."""
    return build_body_number_crosswalk(ParquetTables(spark, data_dir))


@query
def unknown_route_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the UNKNOWN share of the route report by day and cause."""
    return explain_unknown_routes(ParquetTables(spark, data_dir))


@query
def lookup_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the lookup tables, which cause join fan-out in the route reports."""
    return find_key_conflicts(ParquetTables(spark, data_dir))


@query
def match_unknown_shelters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest listed shelter for each misspelled shelter name in the taps."""
    return suggest_shelters(ParquetTables(spark, data_dir))


@query
def report_route_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route report with missing assignments and misspelled shelters fixed and flagged."""
    return repair_routes(ParquetTables(spark, data_dir))

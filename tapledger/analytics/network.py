"""Graph analytics on passenger flows between listed shelters.

Taps are first aggregated to one row per origin-destination pair. The iterative algorithms run only
on that table, whose size depends on the number of shelters rather than the number of taps.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.analytics.trips import filter_shelter_trips, build_trips, load_trips
from tapledger.catalog import query
from tapledger.functions.expressions import named_exprs
from tapledger.operators.communities import find_communities
from tapledger.operators.fitting import fit_margins
from tapledger.operators.pagerank import page_rank
from tapledger.operators.paths import shortest_paths
from tapledger.plans.routing import get_listed_shelters
from tapledger.plans.taps import CARD_TIMELINE, find_hot_cards, get_customer_taps
from tapledger.sources.parquet import ParquetTables, Tables
from tapledger.workspace import materialize

IPF_ITERATIONS = 20

_OD_COLUMNS = ["origin", "destination"]


def _filter_listed_pairs(pairs: DataFrame, tables: Tables) -> DataFrame:
    shelters = get_listed_shelters(tables)
    for od_col in _OD_COLUMNS:
        pairs = pairs.join(shelters, F.expr(f"{od_col} = site"), "left_semi")
    return materialize(pairs)


def aggregate_shelter_pairs(tables: Tables, **measures: str) -> DataFrame:
    """Apply SQL aggregates to the trips for each ordered pair of distinct listed shelters."""
    trips = filter_shelter_trips(load_trips(tables)).filter("origin != destination")
    return _filter_listed_pairs(
        trips.groupBy(*_OD_COLUMNS).agg(*named_exprs(**measures)), tables
    )


def scale_to_gate_counts(
    od_matrix: DataFrame, gate_counts: DataFrame, iterations: int = IPF_ITERATIONS
) -> DataFrame:
    """Add ``estimated_trips`` by scaling ``observed_trips`` to match each site's gate counts.

    Uses iterative proportional fitting. ``gate_counts`` has ``site``, ``entries`` and ``exits``.
    Exits are undercounted, so they are first scaled by a common factor to match total entries.
    """
    entries = gate_counts.selectExpr("site AS origin", "entries").join(
        od_matrix, "origin", "left_semi"
    )
    exits = gate_counts.selectExpr("site AS destination", "exits").join(
        od_matrix, "destination", "left_semi"
    )
    scale_factor = (
        entries.agg(F.sum("entries")).scalar() / exits.agg(F.sum("exits")).scalar()
    )
    seed_matrix = (
        od_matrix.join(entries, "origin")
        .join(exits, "destination")
        .withColumn("exits", F.col("exits") * scale_factor)
        .withColumn("estimated_trips", F.col("observed_trips").cast("double"))
    )
    targets = {"origin": "entries", "destination": "exits"}
    fitted = fit_margins(seed_matrix, "estimated_trips", targets, iterations)
    return fitted.select(*_OD_COLUMNS, "observed_trips", "estimated_trips")


@query
def balance_od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the origin-destination matrix to the gate counts to correct for missing tap-outs."""
    tables = ParquetTables(spark, data_dir)
    projected = get_customer_taps(tables).select(
        *CARD_TIMELINE.columns, "site", "gate_in_boo", "fare_int"
    )
    taps = materialize(projected)
    trips = filter_shelter_trips(build_trips(taps, find_hot_cards(tables)))
    od_matrix = _filter_listed_pairs(
        trips.groupBy(*_OD_COLUMNS).agg(*named_exprs(observed_trips="count(*)")), tables
    )
    count_aggs = named_exprs(
        entries="count_if(gate_in_boo)", exits="count_if(NOT gate_in_boo)"
    )
    gate_counts = materialize(
        taps.filter("source = 'shelter'").groupBy("site").agg(*count_aggs)
    )
    return scale_to_gate_counts(od_matrix, gate_counts)


@query
def fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest travel times between shelters from median trip durations."""
    edges = aggregate_shelter_pairs(
        ParquetTables(spark, data_dir), cost="median(duration_seconds)"
    )
    paths = shortest_paths(edges).withColumnRenamed("cost", "best_seconds")
    return paths.join(
        edges.withColumnRenamed("cost", "direct_seconds"), _OD_COLUMNS, "left"
    )


@query
def shelter_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank shelters by their PageRank in the passenger flow graph."""
    ranked = page_rank(
        aggregate_shelter_pairs(ParquetTables(spark, data_dir), weight="count(*)")
    )
    return ranked.selectExpr(
        "node AS shelter_name_var",
        "weight_in AS trips_in",
        "weight_out AS trips_out",
        "score",
    )


@query
def travel_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group shelters into candidate fare zones using community detection on passenger flows."""
    edges = aggregate_shelter_pairs(ParquetTables(spark, data_dir), weight="count(*)")
    zones = find_communities(
        edges.selectExpr("origin AS a", "destination AS b", "weight")
    )
    return zones.selectExpr(
        "node AS shelter_name_var", "degree AS trip_ends", "community AS zone_name"
    )

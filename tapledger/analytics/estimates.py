"""Approximate aggregations using mergeable sketches that stay small regardless of tap volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.catalog import query
from tapledger.functions.expressions import named_exprs
from tapledger.functions.times import seconds_between
from tapledger.plans.routing import UNKNOWN, RouteLookup
from tapledger.plans.taps import get_customer_taps, get_transactions
from tapledger.sinks.parquet import ParquetStore
from tapledger.sources.parquet import ParquetTables
from tapledger.workspace import materialize

RIDER_SKETCHES = "daily_rider_sketches"

# HyperLogLog with 2^14 registers takes at most 16 kB and has a standard error below 1%.
HLL_BITS = 14
# A theta sketch of 2^15 hashes estimates an intersection to within about 0.5% of the union.
THETA_BITS = 15
# The quantile rank error is at most 1 / QUANTILE_ACCURACY, as a fraction of the rows.
QUANTILE_ACCURACY = 1000
# A card is a heavy hitter if it accounts for at least one in this many taps.
HEAVY_HITTER_ONE_IN = 10_000

# Hash the card number because sketches skip empty strings, which are valid card numbers here.
_CARD_HASH = "xxhash64(card_number_var)"


def sketch_daily_riders(taps: DataFrame, lookup: RouteLookup) -> DataFrame:
    """Compute exact ``taps`` and an HLL sketch of distinct cards (``riders``) per day and route."""
    valid_taps = taps.dropna(subset=["tanggal", "card_number_var"])
    sketch_expr = f"hll_sketch_agg({_CARD_HASH}, {HLL_BITS})"
    return (
        lookup.subtotals(valid_taps, "tanggal", taps="count(*)", riders=sketch_expr)
        .groupBy("tanggal", "route_code")
        .agg(*named_exprs(taps="sum(taps)", riders="hll_union_agg(riders)"))
    )


def estimate_riders(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct cards per day and over the trailing ``window_days`` from daily sketches."""
    window_spec = f"PARTITION BY route_code ORDER BY unix_date(tanggal) RANGE {window_days - 1} PRECEDING"
    return sketches.selectExpr(
        "tanggal",
        "route_code",
        "taps",
        "hll_sketch_estimate(riders) AS daily_cards",
        f"hll_sketch_estimate(hll_union_agg(riders) OVER ({window_spec})) AS weekly_cards",
    )


def estimate_arrival_lags(taps: DataFrame) -> DataFrame:
    """Estimate quantiles of ingestion lag (seconds from tap to insertion) per feed and day."""
    quantiles = (
        f"percentile_approx(lag, array(0.5D, 0.95D, 0.99D), {QUANTILE_ACCURACY})"
    )
    return (
        taps.withColumn("lag", seconds_between("tap_time", "insert_on_dtm"))
        .dropna(subset=["tap_time", "insert_on_dtm"])
        .groupBy("source", "tanggal")
        .agg(*named_exprs(taps="count(*)", max_lag_seconds="max(lag)", lags=quantiles))
        .selectExpr(
            "* EXCEPT (lags)",
            "lags[0] AS p50_seconds",
            "lags[1] AS p95_seconds",
            "lags[2] AS p99_seconds",
        )
    )


def find_heavy_hitter_cards(
    taps: DataFrame, one_in: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Return cards that account for at least ``1 / one_in`` of all taps with a card number.

    The counts are exact. A frequency sketch with this precision would shuffle about as much data
    per task as the partial counts do, and send all of it to a single reducer.
    """
    cards = taps.select("card_number_var").dropna()
    counts = cards.groupBy("card_number_var").agg(
        *named_exprs(estimated_taps="count(*)")
    )
    total_taps = counts.agg(F.sum("estimated_taps")).scalar()
    return counts.withColumn("all_taps", total_taps).filter(
        f"estimated_taps * {one_in} >= all_taps"
    )


def estimate_route_overlaps(taps: DataFrame, lookup: RouteLookup) -> DataFrame:
    """Estimate shared cards and the Jaccard index for each pair of listed routes with riders.

    Cards are first aggregated into one sketch per route. Only the sketches are self-joined, so the
    pairwise cost depends on the number of routes rather than the number of taps.
    """
    valid_taps = taps.filter("card_number_var IS NOT NULL")
    sketches = materialize(
        lookup.subtotals(
            valid_taps, riders=f"theta_sketch_agg({_CARD_HASH}, {THETA_BITS})"
        )
        .filter(f"route_code != '{UNKNOWN}'")
        .groupBy("route_code")
        .agg(*named_exprs(riders=f"theta_union_agg(riders, {THETA_BITS})"))
    )
    routes = sketches.agg(F.collect_set("route_code")).scalar()
    union_size = f"theta_sketch_estimate(theta_union(a, b, {THETA_BITS}))"
    return (
        sketches.toDF("route_a", "a")
        .withColumn("route_b", F.explode(routes))
        .filter("route_a < route_b")
        .join(sketches.toDF("route_b", "b"), "route_b")
        .selectExpr(
            "*", "theta_sketch_estimate(theta_intersection(a, b)) AS shared_cards"
        )
        .selectExpr(
            "route_a",
            "route_b",
            "shared_cards",
            f"least(shared_cards / {union_size}, 1D) AS overlap_share",
        )
    )


@query
def approx_distinct_riders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and weekly distinct riders per route from persisted daily sketches."""
    tables = ParquetTables(spark, data_dir)
    store = ParquetStore.at(spark, output_dir)
    sketches = sketch_daily_riders(
        get_customer_taps(tables), RouteLookup.build(tables, standardize=True)
    )
    store.replace(RIDER_SKETCHES, sketches)
    return estimate_riders(store.read(RIDER_SKETCHES, sketches.schema))


@query
def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of ingestion lag to monitor feed freshness."""
    return estimate_arrival_lags(get_transactions(ParquetTables(spark, data_dir)))


@query
def approx_heavy_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cards with an outsized share of all taps, such as staff, shared or cloned cards."""
    return find_heavy_hitter_cards(get_customer_taps(ParquetTables(spark, data_dir)))


@query
def approx_route_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rider overlap between each pair of routes."""
    tables = ParquetTables(spark, data_dir)
    return estimate_route_overlaps(
        get_customer_taps(tables), RouteLookup.build(tables, standardize=True)
    )

"""Revenue settlement, restatement and audit queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.catalog import query
from tapledger.functions.expressions import named_exprs
from tapledger.functions.times import seconds_between
from tapledger.operators.dedup import top_n_per_key
from tapledger.operators.timeline import Timeline, apply_over_timelines
from tapledger.plans.reports import DAY_DIRECTION_KEYS
from tapledger.plans.routing import RouteLookup
from tapledger.plans.taps import TOTAL_AMOUNT_EXPR, find_hot_cards, get_customer_taps
from tapledger.sources.parquet import ParquetTables

MORNING_RUN_HOUR = 7
DOUBLE_CHARGE_SECONDS = 60
AUDIT_SAMPLE_SIZE = 20

DEBITED_AMOUNT = "CAST(balance_before_int AS BIGINT) - balance_after_int"


def apportion_fares_by_route(taps: DataFrame, lookup: RouteLookup) -> DataFrame:
    """Sum taps and fares by day, route and direction, splitting each tap evenly across routes."""
    totals = (
        taps.dropna(subset=DAY_DIRECTION_KEYS)
        .groupBy(*DAY_DIRECTION_KEYS, "source", "site")
        .agg(*named_exprs(taps="count(*)", amount=TOTAL_AMOUNT_EXPR))
    )
    return (
        lookup.with_route_codes(totals)
        .selectExpr(
            "*",
            "array_size(route_codes) AS routes",
            "explode(route_codes) AS route_code",
        )
        .groupBy("tanggal", "route_code", "gate_in_boo")
        .agg(
            *named_exprs(
                tap_share="sum(taps / routes)", amount_share="sum(amount / routes)"
            )
        )
    )


def split_by_lateness(taps: DataFrame, run_hour: int = MORNING_RUN_HOUR) -> DataFrame:
    """Split daily taps and fares per feed by whether they arrived before the next morning's run."""
    next_run = f"CAST(tanggal AS TIMESTAMP_NTZ) + INTERVAL {24 + run_hour} HOURS"
    return (
        taps.filter("tanggal IS NOT NULL")
        .selectExpr("*", f"insert_on_dtm >= {next_run} AS is_late")
        .groupBy("tanggal", "source")
        .agg(
            *named_exprs(
                on_time_taps="count_if(NOT is_late)",
                late_taps="count_if(is_late)",
                undated_taps="count_if(is_late IS NULL)",
                on_time_amount="coalesce(sum(fare_int) FILTER (WHERE NOT is_late), 0)",
                late_amount="coalesce(sum(fare_int) FILTER (WHERE is_late), 0)",
                last_inserted="max(insert_on_dtm)",
            )
        )
    )


def monthly_cube(taps: DataFrame) -> DataFrame:
    """Build a monthly cube of taps and fares; ``rolled_up`` is the ``grouping_id`` bitmask.

    Taps are pre-aggregated at the finest grain, so the cube's 16x expansion applies to the
    aggregates rather than to raw taps.
    """
    dimensions = ["month_start", "source", "card_type_var", "free_service_boo"]
    agg_exprs = named_exprs(
        rolled_up="CAST(grouping_id() AS INT)",
        taps="sum(taps)",
        total_amount="sum(total_amount)",
    )
    return (
        taps.filter("tanggal IS NOT NULL")
        .withColumn("month_start", F.trunc("tanggal", "month"))
        .groupBy(*dimensions)
        .agg(*named_exprs(taps="count(*)", total_amount=TOTAL_AMOUNT_EXPR))
        .cube(*dimensions)
        .agg(*agg_exprs)
        .select("rolled_up", *dimensions, "taps", "total_amount")
    )


def find_balance_mismatches(taps: DataFrame) -> DataFrame:
    """Return taps whose debit differs from the fare; a positive ``difference`` is an overcharge."""
    return taps.selectExpr(
        "source",
        "line_no",
        "tanggal",
        "site",
        "card_number_var",
        "fare_int",
        f"{DEBITED_AMOUNT} AS debited",
        f"{DEBITED_AMOUNT} - fare_int AS difference",
    ).filter("difference != 0")


def find_double_charges(
    taps: DataFrame,
    hot_cards: Sequence[str] | None = None,
    max_gap_seconds: int = DOUBLE_CHARGE_SECONDS,
) -> DataFrame:
    """Return paid tap-ins within ``max_gap_seconds`` of the card's previous one at that site."""
    card_site_timeline = Timeline(
        ["card_number_var", "source", "site"], ["tap_time", "line_no"]
    )
    charges = (
        taps.filter("gate_in_boo AND fare_int > 0")
        .select(*card_site_timeline.columns, "fare_int")
        .dropna()
    )

    def find_repeat_charges(df: DataFrame, timeline: Timeline) -> DataFrame:
        return (
            timeline.with_previous(df, "tap_time", "line_no")
            .filter(
                f"tap_time - previous_tap_time <= INTERVAL {max_gap_seconds} SECONDS"
            )
            .withColumn("gap_seconds", seconds_between("previous_tap_time", "tap_time"))
            .selectExpr(
                "source",
                "line_no",
                "card_number_var",
                "site",
                "tap_time",
                "fare_int",
                "previous_line_no",
                "gap_seconds",
            )
        )

    return apply_over_timelines(
        charges, card_site_timeline, find_repeat_charges, hot_cards
    )


def draw_audit_sample(
    taps: DataFrame, seed: int = 0, sample_size: int = AUDIT_SAMPLE_SIZE
) -> DataFrame:
    """Draw a stratified random sample of up to ``sample_size`` taps per day and feed.

    The weights in each stratum sum to its tap count. Taps are selected by a hash of the seed,
    source and line number, so the sample does not depend on row order.
    """
    stratum_keys = ["tanggal", "source"]
    columns = ["source", "line_no", "uuid", "tanggal", "fare_int"]
    dated_taps = taps.filter("tanggal IS NOT NULL").select(*columns)
    # Count via fare_int so the count and the sample read the same columns and reuse one shuffle.
    count_exprs = named_exprs(
        stratum_taps="count(fare_int) + count_if(fare_int IS NULL)"
    )
    stratum_sizes = dated_taps.groupBy(*stratum_keys).agg(*count_exprs)
    hashed_taps = dated_taps.selectExpr(
        "*", f"xxhash64({seed}L, source, line_no) AS lot"
    )
    sample = top_n_per_key(
        hashed_taps, stratum_keys, ["lot", "line_no"], sample_size, "draw"
    ).join(stratum_sizes, stratum_keys)
    weight_expr = f"stratum_taps / least(stratum_taps, {sample_size}) AS sample_weight"
    return sample.selectExpr(*columns, "stratum_taps", weight_expr)


@query
def report_route_apportioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a route report that reconciles with total revenue by apportioning multi-route taps."""
    tables = ParquetTables(spark, data_dir)
    return apportion_fares_by_route(
        get_customer_taps(tables), RouteLookup.build(tables, standardize=True)
    )


@query
def late_tap_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's late-arriving taps and fares, which missed the next morning's run."""
    return split_by_lateness(get_customer_taps(ParquetTables(spark, data_dir)))


@query
def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum monthly taps and revenue by feed, card type and free service for settlement and subsidy."""
    return monthly_cube(get_customer_taps(ParquetTables(spark, data_dir)))


@query
def balance_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer taps where the amount debited from the card differs from the reported fare."""
    return find_balance_mismatches(get_customer_taps(ParquetTables(spark, data_dir)))


@query
def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refund candidates: cards charged again at the same shelter or bus within a minute."""
    tables = ParquetTables(spark, data_dir)
    return find_double_charges(get_customer_taps(tables), find_hot_cards(tables))


@query
def sample_taps_for_audit(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted random sample of taps per day and feed for a revenue audit."""
    return draw_audit_sample(get_customer_taps(ParquetTables(spark, data_dir)), seed)

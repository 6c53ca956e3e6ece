"""Card-level analytics: balances, anomaly detection, usage profiles and retention."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.catalog import query
from tapledger.functions.expressions import named_exprs, sum_exprs
from tapledger.functions.geo import haversine_metres, is_valid_position
from tapledger.functions.times import week_start
from tapledger.operators.timeline import Timeline, apply_over_timelines
from tapledger.plans.routing import UNKNOWN
from tapledger.plans.taps import (
    CARD_TIMELINE,
    TOTAL_AMOUNT_EXPR,
    find_hot_cards,
    get_customer_taps,
)
from tapledger.sources.parquet import ParquetTables
from tapledger.workspace import materialize

MIN_JUMP_KM = 2
MAX_SPEED_KMH = 120
BALANCE_LIMIT = 2**31 - 1
MAX_IDLE_DAYS = 31


def find_balance_discontinuities(
    taps: DataFrame, hot_keys: Sequence[str] | None = None
) -> DataFrame:
    """Return taps whose opening balance differs from the card's previous closing balance."""
    balances = taps.select(
        *CARD_TIMELINE.columns, "balance_before_int", "balance_after_int"
    )
    change_expr = "CAST(balance_before_int AS BIGINT) - previous_balance_after_int"

    def find_discontinuities(df: DataFrame, timeline: Timeline) -> DataFrame:
        return (
            timeline.with_previous(df, "tap_time", "balance_after_int")
            .filter(f"{change_expr} != 0")
            .selectExpr(
                "source",
                "line_no",
                "card_number_var",
                "tap_time",
                "previous_tap_time AS previous_time",
                f"{change_expr} AS balance_change",
                f"IF({change_expr} > 0, 'top_up', 'unexplained_debit') AS kind",
            )
        )

    return apply_over_timelines(
        balances.dropna(), CARD_TIMELINE, find_discontinuities, hot_keys
    )


def _daily_balance_deltas(taps: DataFrame) -> DataFrame:
    """Compute the change in card count and total balance per active day and card type."""
    order_by = ", ".join(CARD_TIMELINE.order)
    is_valid_balance = f"abs(bigint(balance_after_int)) < {BALANCE_LIMIT}"
    closing_balances = (
        taps.dropna(subset=["card_number_var", "tap_time"])
        .groupBy("card_number_var", "tanggal")
        .agg(
            *named_exprs(
                balance=f"max_by(balance_after_int, ({order_by})) FILTER (WHERE {is_valid_balance})",
                kind=f"max_by(card_type_var, ({order_by})) FILTER (WHERE card_type_var IS NOT NULL)",
            )
        )
    )
    card_window = "OVER (PARTITION BY card_number_var ORDER BY tanggal)"
    entries_expr = """stack(2, kind, 1L, balance, previous_kind, -1L, previous_balance)
                 AS (card_type_var, direction, balance)"""
    forward_filled = closing_balances.selectExpr(
        "card_number_var",
        "tanggal",
        f"last(balance) IGNORE NULLS {card_window} AS balance",
        f"coalesce(last(kind) IGNORE NULLS {card_window}, '{UNKNOWN}') AS kind",
    )
    return (
        Timeline(["card_number_var"], ["tanggal"])
        .with_previous(forward_filled, "kind", "balance")
        .selectExpr("tanggal", entries_expr)
        .filter("balance IS NOT NULL")
        .groupBy("tanggal", "card_type_var")
        .agg(
            *named_exprs(
                added="sum(direction)", value_change="sum(direction * balance)"
            )
        )
    )


def daily_stored_value(taps: DataFrame) -> DataFrame:
    """Compute the end-of-day card count and sum of last known balances per card type.

    A card is counted from its first balance onward, under its last known type or ``UNKNOWN``.
    Balances at the card reader's integer limits are faults and are ignored. Totals are cumulative
    sums of per-card deltas and are forward-filled over idle days. Network-wide gaps longer than
    ``MAX_IDLE_DAYS`` are attributed to clock errors and are not filled.
    """
    deltas = materialize(_daily_balance_deltas(taps))
    next_day = "lead(tanggal) OVER (ORDER BY tanggal)"
    fill_until = (
        f"IF(datediff(next_day, tanggal) <= {MAX_IDLE_DAYS + 1}, next_day - 1, tanggal)"
    )
    days = (
        deltas.select("tanggal")
        .distinct()
        .selectExpr("tanggal", f"{next_day} AS next_day")
        .selectExpr(f"flatten(collect_list(sequence(tanggal, {fill_until})))")
    )
    card_types = deltas.groupBy("card_type_var").agg(
        *named_exprs(first_day="min(tanggal)")
    )
    date_spine = card_types.withColumn("days", days.scalar()).withColumn(
        "tanggal", F.explode("days")
    )
    running_window = "OVER (PARTITION BY card_type_var ORDER BY tanggal)"
    return (
        date_spine.filter("tanggal >= first_day")
        .join(deltas, ["card_type_var", "tanggal"], "left")
        .selectExpr(
            "tanggal",
            "card_type_var",
            f"sum(added) {running_window} AS cards",
            f"sum(value_change) {running_window} AS stored_value",
            "coalesce(value_change, 0) AS value_change",
        )
    )


def with_jump_flags(tap_pairs: DataFrame) -> DataFrame:
    """Add the distance ``km`` from the previous tap and an ``is_jump`` impossible-travel flag."""
    metres = haversine_metres(
        "previous_latitude", "previous_longitude", "latitude", "longitude"
    )
    hours = "CAST(tap_time - previous_tap_time AS DECIMAL(18, 6)) / 3600D"
    return tap_pairs.withColumn("km", metres / 1000).selectExpr(
        "*", f"km > {MIN_JUMP_KM} AND km > {MAX_SPEED_KMH} * ({hours}) AS is_jump"
    )


def find_impossible_travel(
    taps: DataFrame, hot_keys: Sequence[str] | None = None
) -> DataFrame:
    """Return cards with consecutive taps that are too far apart for the time between them."""
    located_taps = taps.filter(is_valid_position()).select(
        *CARD_TIMELINE.columns, "latitude", "longitude"
    )

    def aggregate_jumps(df: DataFrame, timeline: Timeline) -> DataFrame:
        flagged = with_jump_flags(
            timeline.with_previous(df, "tap_time", "latitude", "longitude")
        )
        return flagged.groupBy(*timeline.keys).agg(
            *named_exprs(
                taps="count(*)",
                jumps="count_if(is_jump)",
                jump_days="count(DISTINCT IF(is_jump, CAST(tap_time AS DATE), NULL))",
                first_jump_time="min(IF(is_jump, tap_time, NULL))",
                max_jump_km="max(IF(is_jump, km, NULL))",
            )
        )

    return apply_over_timelines(
        located_taps.dropna(), CARD_TIMELINE, aggregate_jumps, hot_keys
    ).filter("jumps > 0")


def summarize_cards(taps: DataFrame) -> DataFrame:
    """Return one summary row per card, with its most frequent first shelter of the day as home.

    Taps are pre-aggregated per card and day, so later group sizes are bounded by the number of days.
    """
    # These aggregations are sort-based; a leading hash key speeds up comparisons between cards.
    card_keys = ["card_hash", "card_number_var"]
    is_shelter_entry = "source = 'shelter' AND gate_in_boo AND site IS NOT NULL"
    card_days = (
        taps.dropna(subset=["card_number_var", "tap_time"])
        .withColumn("card_hash", F.hash("card_number_var"))
        .groupBy(*card_keys, "tanggal")
        .agg(
            *named_exprs(
                first_seen="min(tap_time)",
                last_seen="max(tap_time)",
                active_days="1",
                bus_tap_count="count_if(source = 'bus')",
                shelter_tap_count="count_if(source = 'shelter')",
                total_amount=TOTAL_AMOUNT_EXPR,
                start=f"min(IF({is_shelter_entry}, struct(tap_time, line_no, site), NULL)).site",
            )
        )
    )
    rollup_aggs = {
        "first_seen": "min(first_seen)",
        "last_seen": "max(last_seen)",
        **sum_exprs(
            "active_days", "bus_tap_count", "shelter_tap_count", "total_amount"
        ),
    }
    home_aggs = named_exprs(
        home_shelter="min(IF(start IS NULL, NULL, struct(-active_days, start))).start",
        home_days="max(IF(start IS NULL, 0, active_days))",
    )
    return (
        card_days.repartition(*card_keys)
        .groupBy(*card_keys, "start")
        .agg(*named_exprs(**rollup_aggs))
        .groupBy(*card_keys)
        .agg(*named_exprs(**rollup_aggs), *home_aggs)
        .drop("card_hash")
    )


def cohort_retention(taps: DataFrame) -> DataFrame:
    """Compute weekly active cards and retention for cohorts defined by week of first use.

    The set collected per card is bounded by the number of weeks, regardless of its tap count.
    """
    card_weeks = (
        taps.dropna(subset=["card_number_var", "tanggal"])
        .groupBy("card_number_var")
        .agg(F.collect_set(week_start("tanggal")).alias("weeks"))
        .selectExpr("array_min(weeks) AS cohort_week", "explode(weeks) AS week")
    )
    week_offset = named_exprs(
        weeks_since="CAST(datediff(week, cohort_week) div 7 AS INT)"
    )
    return (
        card_weeks.groupBy("cohort_week", *week_offset)
        .agg(*named_exprs(active_cards="count(*)"))
        .selectExpr(
            "*", "max(active_cards) OVER (PARTITION BY cohort_week) AS cohort_cards"
        )
        .selectExpr("*", "active_cards / cohort_cards AS retention")
    )


@query
def card_balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer top-ups and unexplained debits from discontinuities in each card's balance."""
    tables = ParquetTables(spark, data_dir)
    return find_balance_discontinuities(
        get_customer_taps(tables), find_hot_cards(tables)
    )


@query
def stored_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day stored value by card type, which is the issuers' liability to riders."""
    return daily_stored_value(get_customer_taps(ParquetTables(spark, data_dir)))


@query
def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cloned or shared cards whose consecutive taps imply an impossible travel speed."""
    tables = ParquetTables(spark, data_dir)
    return find_impossible_travel(get_customer_taps(tables), find_hot_cards(tables))


@query
def card_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each card's lifetime, activity, spending and likely home shelter."""
    return summarize_cards(get_customer_taps(ParquetTables(spark, data_dir)))


@query
def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention, grouping cards by the week they were first seen."""
    return cohort_retention(get_customer_taps(ParquetTables(spark, data_dir)))

"""Ridership by route, shelter, hour and day.

A tap counts once for each distinct route it matches, including ``UNKNOWN``, with body numbers
normalized on both sides of the join. Window functions run over daily or hourly aggregates, so
partition sizes are bounded by the date range.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.catalog import query
from tapledger.functions.expressions import named_exprs
from tapledger.functions.times import is_weekend
from tapledger.operators.dedup import top_n_per_key
from tapledger.plans.cleaning import SHELTER_FEED
from tapledger.plans.routing import RouteLookup, get_listed_shelters
from tapledger.plans.taps import TOTAL_AMOUNT_EXPR, get_customer_taps
from tapledger.sources.parquet import ParquetTables
from tapledger.workspace import materialize

TOP_SHELTERS = 10
ANOMALY_DEVIATIONS = 5

_IS_BOARDING = "gate_in_boo AND tanggal IS NOT NULL"


def count_riders(taps: DataFrame, lookup: RouteLookup) -> DataFrame:
    """Count taps, distinct cards and cards new to the route, per day and route."""
    valid_taps = taps.dropna(subset=["tanggal", "card_number_var"])
    card_day_totals = lookup.subtotals(
        valid_taps, "card_number_var", "tanggal", taps="count(*)"
    )
    rider_window = "PARTITION BY hash(card_number_var), card_number_var, route_code ORDER BY tanggal"
    return (
        card_day_totals.selectExpr(
            "*", f"lag(tanggal) OVER ({rider_window}) AS last_day"
        )
        .groupBy("tanggal", "route_code")
        .agg(
            *named_exprs(
                taps="sum(taps)",
                cards="count_if(NOT last_day <=> tanggal)",
                new_cards="count_if(last_day IS NULL)",
            )
        )
    )


def hourly_boardings(taps: DataFrame, lookup: RouteLookup) -> DataFrame:
    """Count boardings per route, day type and hour, flagging the peak hour (earliest on ties)."""
    totals = (
        taps.filter(_IS_BOARDING)
        .groupBy(
            "source", "tanggal", "site", *named_exprs(hour_of_day="hour(tap_time)")
        )
        .agg(*named_exprs(boardings="count(*)"))
    )
    day_type = (
        F.when(is_weekend("tanggal"), "weekend").otherwise("weekday").alias("day_type")
    )
    route_window = "PARTITION BY route_code, day_type"
    return (
        lookup.per_route(totals)
        .groupBy("route_code", day_type, "hour_of_day")
        .agg(*named_exprs(boardings="sum(boardings)"))
        .selectExpr(
            "*",
            f"boardings / sum(boardings) OVER ({route_window}) AS boarding_share",
            f"row_number() OVER ({route_window} ORDER BY boardings DESC, hour_of_day) = 1 AS is_peak",
        )
    )


def daily_boardings(taps: DataFrame, lookup: RouteLookup) -> DataFrame:
    """Count ``boardings`` per route and day, omitting days with no boardings."""
    totals = (
        taps.filter(_IS_BOARDING)
        .groupBy("source", "tanggal", "site")
        .agg(*named_exprs(taps="count(*)"))
    )
    route_totals = lookup.per_route(totals)
    return route_totals.groupBy("route_code", "tanggal").agg(
        *named_exprs(boardings="sum(taps)")
    )


def with_trend(daily_totals: DataFrame) -> DataFrame:
    """Add rolling metrics to the output of :func:`daily_boardings`; missing days count as zero."""
    range_window = "PARTITION BY route_code ORDER BY unix_date(tanggal) RANGE BETWEEN"
    month_window = "PARTITION BY route_code, trunc(tanggal, 'month') ORDER BY tanggal"
    week_ago = f"sum(boardings) OVER ({range_window} 7 PRECEDING AND 7 PRECEDING)"
    return daily_totals.selectExpr(
        "*",
        f"sum(boardings) OVER ({range_window} 6 PRECEDING AND CURRENT ROW) / 7 AS average_7d",
        f"coalesce({week_ago}, 0) AS week_ago",
        f"(boardings - {week_ago}) / {week_ago} AS weekly_change",
        f"sum(boardings) OVER ({month_window}) AS month_to_date",
    )


def rank_busiest_shelters(
    shelter_taps: DataFrame, top_n: int = TOP_SHELTERS
) -> DataFrame:
    """Return each day's ``top_n`` shelters by boardings, with their share of the daily total.

    The daily total is ranked along with the shelters and always sorts first, so a single top-N
    pass, with a limit on both sides of the shuffle, yields both.
    """
    totals = (
        shelter_taps.filter(f"{_IS_BOARDING} AND site IS NOT NULL")
        .groupingSets([["tanggal", "site"], ["tanggal"]], "tanggal", "site")
        .agg(*named_exprs(boardings="count(*)", total_amount=TOTAL_AMOUNT_EXPR))
    )
    order_by = ["boardings DESC", "site NULLS FIRST"]
    return (
        top_n_per_key(totals, ["tanggal"], order_by, top_n + 1, "position")
        .selectExpr(
            "tanggal",
            "position - 1 AS day_rank",
            "site AS shelter_name_var",
            "boardings",
            "total_amount",
            "boardings / max(boardings) OVER (PARTITION BY tanggal) AS day_share",
        )
        .filter("day_rank > 0")
    )


def flag_anomalous_days(
    shelter_taps: DataFrame,
    shelters: DataFrame,
    max_deviations: float = ANOMALY_DEVIATIONS,
) -> DataFrame:
    """Compare each listed shelter's daily boardings with its weekday or weekend median.

    The threshold is ``max_deviations`` times the median absolute deviation (floored at 1). Days
    with no boardings at the shelter are filled with zero so that closures are detected.
    """
    daily_counts = materialize(
        shelter_taps.filter(_IS_BOARDING)
        .groupBy("site", "tanggal")
        .agg(*named_exprs(boardings="count(*)"))
        .join(shelters, "site", "left_semi")
    )
    all_dates = daily_counts.agg(F.collect_set("tanggal")).scalar()
    date_spine = (
        daily_counts.select("site")
        .distinct()
        .withColumn("tanggal", F.explode(all_dates))
    )
    baseline_window = "OVER (PARTITION BY site, is_weekend)"
    threshold = f"{max_deviations} * greatest(usual_deviation, 1)"
    return (
        date_spine.join(daily_counts, ["site", "tanggal"], "left")
        .fillna(0, ["boardings"])
        .withColumn("is_weekend", is_weekend("tanggal"))
        .selectExpr("*", f"median(boardings) {baseline_window} AS usual_boardings")
        .selectExpr(
            "*",
            f"median(abs(boardings - usual_boardings)) {baseline_window} AS usual_deviation",
        )
        .selectExpr(
            "site AS shelter_name_var",
            "tanggal",
            "boardings",
            "usual_boardings",
            "usual_deviation",
            f"""CASE WHEN boardings - usual_boardings > {threshold} THEN 'high'
                     WHEN usual_boardings - boardings > {threshold} THEN 'low'
                     ELSE 'usual' END AS verdict""",
        )
    )


@query
def distinct_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct cards per day and route, and how many of them are new to the route."""
    tables = ParquetTables(spark, data_dir)
    return count_riders(
        get_customer_taps(tables), RouteLookup.build(tables, standardize=True)
    )


@query
def route_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly boardings per route for weekdays and weekends, and flag the peak hour."""
    tables = ParquetTables(spark, data_dir)
    return hourly_boardings(
        get_customer_taps(tables), RouteLookup.build(tables, standardize=True)
    )


@query
def route_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily route boardings with a 7-day average, weekly change and month-to-date total."""
    tables = ParquetTables(spark, data_dir)
    lookup = RouteLookup.build(tables, standardize=True)
    return with_trend(daily_boardings(get_customer_taps(tables), lookup))


@query
def top_shelters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest shelters of each day by boardings."""
    return rank_busiest_shelters(
        get_customer_taps(ParquetTables(spark, data_dir), [SHELTER_FEED])
    )


@query
def ridership_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous days per shelter, which may indicate events, closures or data loss."""
    tables = ParquetTables(spark, data_dir)
    return flag_anomalous_days(
        get_customer_taps(tables, [SHELTER_FEED]), get_listed_shelters(tables)
    )

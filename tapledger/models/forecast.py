"""Forecast next week's boardings per route.

Daily counts are noisy for a single route but stable for the whole network. The forecast therefore
multiplies the network's expected daily boardings by the route's recent share on the same day type
(weekday or weekend).
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tapledger.analytics.ridership import daily_boardings
from tapledger.catalog import query
from tapledger.functions.expressions import named_exprs
from tapledger.functions.times import is_weekend
from tapledger.plans.routing import RouteLookup
from tapledger.plans.taps import get_customer_taps
from tapledger.sources.parquet import ParquetTables
from tapledger.workspace import materialize

CUTOFF = dt.date(2026, 4, 6)
HORIZON_DAYS = 7
LOOKBACK_DAYS = 56
HALF_LIFE_DAYS = 21
SAME_WEEKDAY_WEIGHT = 3
# Days that deviate from their day type's median by more than this fraction are excluded as
# outliers (holidays or missing data).
TYPICAL_SPREAD = 0.25


def _explode_forecast_days(df: DataFrame, cutoff: dt.date) -> DataFrame:
    days = f"sequence(DATE '{cutoff}', date_add(DATE '{cutoff}', {HORIZON_DAYS - 1}))"
    return df.selectExpr("*", f"explode({days}) AS coming_day")


def _compute_day_weights(history: DataFrame, cutoff: dt.date) -> DataFrame:
    """Compute how much one boarding on each historical day contributes to each forecast day."""
    day_type_window = "OVER (PARTITION BY is_weekend)"
    median = (
        f"percentile_disc(0.5) WITHIN GROUP (ORDER BY total DESC) {day_type_window}"
    )
    typical_days = (
        history.groupBy("tanggal", is_weekend("tanggal").alias("is_weekend"))
        .agg(*named_exprs(total="sum(boardings)"))
        .selectExpr("*", f"datediff(max(tanggal) {day_type_window}, tanggal) AS age")
        .filter(f"age < {LOOKBACK_DAYS}")
        .selectExpr("*", f"abs(total / {median} - 1) <= {TYPICAL_SPREAD} AS is_usual")
        .filter("is_usual")
    )

    def window_sum(expr: str) -> str:
        return f"sum({expr}) OVER (PARTITION BY coming_day)"

    weekday_weight = (
        f"IF(weekday(tanggal) = weekday(coming_day), {SAME_WEEKDAY_WEIGHT}, 1)"
    )
    expected_total = (
        f"{window_sum('weight * likeness * total')} / {window_sum('weight * likeness')}"
    )
    return (
        _explode_forecast_days(typical_days, cutoff)
        .filter(is_weekend("coming_day") == is_weekend("tanggal"))
        .selectExpr(
            "*",
            f"pow(0.5, age / {HALF_LIFE_DAYS}) AS weight",
            f"{weekday_weight} AS likeness",
        )
        .selectExpr(
            "tanggal",
            "coming_day",
            f"weight / {window_sum('weight * total')} * {expected_total} AS factor",
        )
    )


def forecast_boardings(daily_counts: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return forecast and actual boardings for the week from ``cutoff``, fitted on earlier days."""
    daily_counts = materialize(daily_counts)
    history = daily_counts.filter(f"tanggal < DATE '{cutoff}'")
    forecasts = (
        history.join(_compute_day_weights(history, cutoff), "tanggal")
        .groupBy("route_code", "coming_day")
        .agg(*named_exprs(forecast="round(sum(boardings * factor), 3)"))
    )
    actuals = daily_counts.withColumnRenamed("tanggal", "coming_day")
    return (
        _explode_forecast_days(history.select("route_code").distinct(), cutoff)
        .join(forecasts, ["route_code", "coming_day"], "left")
        .join(actuals, ["route_code", "coming_day"], "left")
        .selectExpr(
            "route_code",
            "coming_day AS tanggal",
            "coalesce(forecast, 0) AS forecast_boardings",
            "coalesce(boardings, 0) AS actual_boardings",
        )
    )


@query
def forecast_route_ridership(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Forecast each route's daily boardings for the week from a cutoff, alongside the actuals."""
    tables = ParquetTables(spark, data_dir)
    lookup = RouteLookup.build(tables, standardize=True)
    return forecast_boardings(
        daily_boardings(get_customer_taps(tables), lookup), cutoff
    )

"""Infer a bus's route from the locations of its taps.

The model is a naive Bayes classifier over grid cells. Each route is represented by the fraction of
its bus-days with a tap in each cell. Fine cells separate neighbouring routes, while coarse cells
help when taps are sparse.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.catalog import query
from tapledger.functions.expressions import named_exprs
from tapledger.functions.geo import is_valid_position
from tapledger.operators.combine import null_safe_join
from tapledger.plans.cleaning import BUS_FEED
from tapledger.plans.routing import BUS_DAY_KEYS, get_unambiguous_assignments
from tapledger.plans.taps import get_customer_taps
from tapledger.sources.parquet import ParquetTables
from tapledger.workspace import materialize, materialize_with_metrics

CUTOFF = dt.date(2026, 4, 6)
# Cells per degree, giving cell sizes of about 110 m, 440 m and 2.2 km.
GRID_RESOLUTIONS = (1000, 250, 50)
# Smoothing term: the fraction of a route's bus-days assumed to appear in any cell as noise.
OUTLIER_SHARE = 0.01
# Approximate limit on (bus-day, route) aggregates per task; the partition count scales to fit.
SUMS_PER_TASK = 500_000

_CELL_COLUMNS = ["cell_lat", "cell_lon", "grid"]


def _visited_cells(bus_taps: DataFrame) -> DataFrame:
    cell_exprs = named_exprs(
        cell_lat="floor(latitude * grid)", cell_lon="floor(longitude * grid)"
    )
    return (
        bus_taps.filter(is_valid_position())
        .dropna(subset=BUS_DAY_KEYS)
        .selectExpr("*", f"explode(array{GRID_RESOLUTIONS}) AS grid")
        .groupBy(*BUS_DAY_KEYS, "grid", *cell_exprs)
        .agg(*named_exprs(taps="count(*)"))
    )


def _most_likely_routes(
    visits: DataFrame, model: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the route with the highest total score over each bus-day's cells.

    Each cell's routes are exploded only after repartitioning by bus-day, so every aggregate is held
    by a single task. Spark skips the second shuffle when the model is small enough to broadcast.
    """
    by_bus_day = visits.select(*BUS_DAY_KEYS, *_CELL_COLUMNS).repartition(
        num_partitions, *BUS_DAY_KEYS
    )
    return (
        null_safe_join(by_bus_day, model, _CELL_COLUMNS, "inner")
        .repartition(num_partitions, *BUS_DAY_KEYS)
        .select(*BUS_DAY_KEYS, F.inline("routes"))
        .groupBy(*BUS_DAY_KEYS, "route")
        .agg(*named_exprs(evidence="sum(evidence)"))
        .groupBy(*BUS_DAY_KEYS)
        .agg(*named_exprs(route="min(struct(-evidence, route)).route"))
    )


def predict_routes(
    bus_taps: DataFrame, assignments: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Predict the route of every bus-day, training on the assignments before ``cutoff``."""
    train_filter = f"assigned_route IS NOT NULL AND tanggal < DATE '{cutoff}'"
    visits = materialize(
        null_safe_join(_visited_cells(bus_taps), assignments, BUS_DAY_KEYS)
    )
    bus_days, bus_day_metrics = materialize_with_metrics(
        visits.filter(f"grid = {GRID_RESOLUTIONS[-1]}")
        .groupBy(*BUS_DAY_KEYS, "assigned_route")
        .agg(*named_exprs(taps="sum(taps)")),
        bus_days="count(*)",
    )
    route_key = named_exprs(route="assigned_route")
    routes, route_metrics = materialize_with_metrics(
        bus_days.filter(train_filter)
        .groupBy(*route_key)
        .agg(*named_exprs(days="count(*)")),
        routes="count(*)",
    )

    # Integer sums do not depend on summation order, which keeps tie-breaking deterministic.
    log_ratio = (
        f"bigint(1e6 * log1p(visiting_days / days / {OUTLIER_SHARE}D)) AS evidence"
    )
    model = (
        visits.filter(train_filter)
        .groupBy(*_CELL_COLUMNS, *route_key)
        .agg(*named_exprs(visiting_days="count(*)"))
        .join(routes, "route")
        .selectExpr(*_CELL_COLUMNS, "route", log_ratio)
        .groupBy(*_CELL_COLUMNS)
        .agg(*named_exprs(routes="collect_list(struct(route, evidence))"))
    )
    min_partitions = (
        bus_day_metrics["bus_days"] * route_metrics["routes"] // SUMS_PER_TASK + 1
    )
    num_partitions = max(
        min_partitions, visits.sparkSession.sparkContext.defaultParallelism
    )
    predictions = _most_likely_routes(visits, materialize(model), num_partitions)
    most_common_route = routes.selectExpr("min(struct(-days, route)).route").scalar()
    return bus_days.join(predictions, BUS_DAY_KEYS, "left").select(
        "tanggal",
        *named_exprs(no_body_var_std="site"),
        "taps",
        "assigned_route",
        F.coalesce("route", most_common_route).alias("predicted_route"),
    )


@query
def infer_bus_route(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Learn routes from tap positions to infer the route of buses without a usable assignment."""
    tables = ParquetTables(spark, data_dir)
    return predict_routes(
        get_customer_taps(tables, [BUS_FEED]),
        get_unambiguous_assignments(tables),
        cutoff,
    )

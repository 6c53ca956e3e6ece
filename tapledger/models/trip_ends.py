"""Predict the destination and duration of trips that start at a shelter.

Both models are trained on complete shelter trips that ended before a cutoff, and are applied to
trips that start on or after it.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.analytics.trips import load_trips
from tapledger.catalog import query
from tapledger.functions.expressions import named_exprs, sum_exprs
from tapledger.operators.combine import null_safe_join
from tapledger.operators.dedup import deduplicate_by_key
from tapledger.sources.parquet import ParquetTables
from tapledger.workspace import materialize, materialize_with_metrics

TRAIN_CUTOFF_DATE = dt.date(2026, 4, 6)

# Grouping keys known at the start of a trip, ordered from most to least predictive.
BACKOFF_KEYS = (
    ("card_number_var", "origin"),
    ("card_number_var", "period"),
    ("origin",),
)

# Prior strengths for the shelter, hour and shelter-pair effects, as pseudo-counts of trips.
SHELTER_PRIOR, HOUR_PRIOR, PAIR_PRIOR = 3, 10, 0.1

_PERIOD_EXPR = """CASE WHEN weekday(start_time) >= 5 THEN 0
                  WHEN hour(start_time) < 12 THEN -1 ELSE 1 END AS period"""
_HOUR_EXPR = "IF(weekday(start_time) >= 5, 24, 0) + hour(start_time) AS hour"
_SHELTER_PAIR_EXPRS = [
    "least(origin, destination) AS end_a",
    "greatest(origin, destination) AS end_b",
]


def _train_test_split(
    trips: DataFrame, cutoff: dt.date, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split shelter trips at ``cutoff``, materializing first so that taps are paired only once."""
    shelter_trips = trips.filter("source = 'shelter' AND origin IS NOT NULL")
    materialized_trips = materialize(
        shelter_trips.selectExpr(
            "line_no", "origin", "destination", "start_time", "end_time", *columns
        )
    )
    return (
        materialized_trips.filter(
            f"destination IS NOT NULL AND end_time < TIMESTAMP_NTZ '{cutoff}'"
        ),
        materialized_trips.filter(f"start_time >= TIMESTAMP_NTZ '{cutoff}'"),
    )


def predict_exits(trips: DataFrame, cutoff: dt.date) -> DataFrame:
    """Predict the most frequent destination for the first :data:`BACKOFF_KEYS` entry that matches.

    Riders tend to make return trips, so each trip also counts at half weight as its reverse in the
    other half of the day.
    """
    train_df, test_df = _train_test_split(
        trips, cutoff, "card_number_var", _PERIOD_EXPR
    )
    exit_counts = materialize(
        train_df.groupBy("destination").agg(*named_exprs(trips="count(*)"))
    )
    both_directions = """stack(2, origin, destination, period, 2, destination, origin, -period, 1)
        AS (origin, destination, period, votes)"""
    votes = train_df.selectExpr("card_number_var", both_directions)
    votes = null_safe_join(votes, exit_counts, ["destination"], "left_semi")

    candidate_cols = []
    for keys in BACKOFF_KEYS:
        candidate_cols.append(f"by_{'_'.join(keys)}")
        vote_counts = votes.groupBy(*keys, "destination").agg(
            *named_exprs(votes="sum(votes)")
        )
        top_exits = deduplicate_by_key(vote_counts, keys, ["votes DESC", "destination"])
        test_df = null_safe_join(
            test_df,
            top_exits.selectExpr(*keys, f"destination AS {candidate_cols[-1]}"),
            keys,
        )
    non_origin_candidates = [F.nullif(column, "origin") for column in candidate_cols]
    most_common_exit = exit_counts.selectExpr(
        "min(struct(-trips, destination)).destination"
    ).scalar()
    predicted = F.coalesce(*non_origin_candidates, most_common_exit).alias(
        "predicted_destination"
    )
    return test_df.select(
        "line_no", "card_number_var", "origin", "destination", predicted
    )


def _estimate_hour_effects(pair_hour_stats: DataFrame) -> DataFrame:
    """Estimate each hour's effect on log duration, relative to other trips of the same pair."""
    pair_window = "OVER (PARTITION BY end_a, end_b)"
    residual = "(logs - trips * pair_logs / pair_trips) * pair_trips / (pair_trips - 1)"
    return (
        pair_hour_stats.selectExpr(
            "*",
            f"sum(trips) {pair_window} AS pair_trips",
            f"sum(logs) {pair_window} AS pair_logs",
        )
        .filter("pair_trips > 1")
        .groupBy("hour")
        .agg(*named_exprs(hour_effect=f"sum({residual}) / (sum(trips) + {HOUR_PRIOR})"))
    )


def predict_durations(trips: DataFrame, cutoff: dt.date) -> DataFrame:
    """Predict each complete trip's duration in seconds with an additive model of log duration.

    The model has an hour effect and a shelter-pair effect that ignores direction. Pairs with few or
    no trips are shrunk towards the overall effects of their two shelters.
    """
    train_df, test_df = _train_test_split(
        trips, cutoff, "duration_seconds", _HOUR_EXPR, *_SHELTER_PAIR_EXPRS
    )
    pair_hour_stats, metrics = materialize_with_metrics(
        train_df.groupBy("end_a", "end_b", "hour").agg(
            *named_exprs(trips="count(*)", logs="sum(log1p(duration_seconds))")
        ),
        mean="sum(logs) / sum(trips)",
    )
    global_mean = F.lit(metrics["mean"]).cast("double")
    hour_effects = materialize(_estimate_hour_effects(pair_hour_stats))
    pair_residuals = materialize(
        pair_hour_stats.withColumn("mean", global_mean)
        .join(hour_effects, "hour", "left")
        .selectExpr("*", "logs - trips * (mean + coalesce(hour_effect, 0)) AS excess")
        .groupBy("end_a", "end_b")
        .agg(*named_exprs(**sum_exprs("trips", "excess")))
    )
    shelter_effects = (
        pair_residuals.withColumn("shelter", F.explode(F.array("end_a", "end_b")))
        .groupBy("shelter")
        .agg(*named_exprs(effect=f"sum(excess) / (sum(trips) + {SHELTER_PRIOR})"))
    )

    pair_effect = (
        f"(excess + {PAIR_PRIOR}D * (effect_a + effect_b)) / (trips + {PAIR_PRIOR}D)"
    )
    total_effect = F.expr(f"hour_effect + {pair_effect}")
    predicted_seconds = F.round(
        F.expm1(global_mean + F.greatest(total_effect, -global_mean)), 1
    )
    return (
        null_safe_join(
            test_df.filter("destination IS NOT NULL"),
            pair_residuals,
            ["end_a", "end_b"],
        )
        .join(shelter_effects.toDF("end_a", "effect_a"), "end_a", "left")
        .join(shelter_effects.toDF("end_b", "effect_b"), "end_b", "left")
        .join(hour_effects, "hour", "left")
        .fillna(0, ["trips", "excess", "effect_a", "effect_b", "hour_effect"])
        .select(
            "line_no",
            "origin",
            "destination",
            "start_time",
            "duration_seconds",
            predicted_seconds.alias("predicted_seconds"),
        )
    )


@query
def predict_exit_shelter(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Predict where a rider exits the network, to impute destinations for missing tap-outs."""
    return predict_exits(load_trips(ParquetTables(spark, data_dir)), cutoff)


@query
def predict_trip_duration(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Predict travel times between shelters by time of day, for planning and delay detection."""
    return predict_durations(load_trips(ParquetTables(spark, data_dir)), cutoff)

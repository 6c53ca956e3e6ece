"""Rider segmentation and lapse (churn) prediction with Spark MLlib.

Cards with identical features are aggregated into one weighted row before fitting. The iterative
solvers then run on that much smaller table, and only the final scoring processes every card.
"""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.catalog import query
from tapledger.functions.expressions import named_exprs
from tapledger.plans.taps import get_customer_taps
from tapledger.sources.parquet import ParquetTables
from tapledger.workspace import run_in_parallel, materialize, materialize_with_metrics

LAPSE_CUTOFF = dt.date(2026, 3, 30)
LAPSE_DAYS = 14
ACTIVITY_HALF_LIFE_DAYS = 14

NUM_SEGMENTS = 5
SEGMENT_SEEDS = (1, 2, 3)
DAY_PARTS = {
    "morning_share": "weekday(tanggal) < 5 AND hour(tap_time) < 10",
    "midday_share": "weekday(tanggal) < 5 AND hour(tap_time) BETWEEN 10 AND 15",
    "evening_share": "weekday(tanggal) < 5 AND hour(tap_time) >= 16",
    "weekend_share": "weekday(tanggal) >= 5",
}


def _with_features(df: DataFrame, *expressions: str) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(expressions)})"))
    )


def _card_features_as_of(card_days: DataFrame, as_of_date: dt.date) -> DataFrame:
    """Compute usage features and the ``lapsed`` label for cards seen before ``as_of_date``."""
    history_filter = f"FILTER (WHERE tanggal < DATE '{as_of_date}')"
    age_days = f"datediff(DATE '{as_of_date}', tanggal)"
    agg_exprs = named_exprs(
        active_days=f"count(*) {history_filter}",
        last_day=f"max(tanggal) {history_filter}",
        idle_days=f"min({age_days}) {history_filter}",
        activity=f"round(sum(pow(0.5, {age_days} / {ACTIVITY_HALF_LIFE_DAYS})) {history_filter}, 2)",
        lapsed=f"NOT bool_or(-{age_days} BETWEEN 0 AND {LAPSE_DAYS - 1})",
    )
    return (
        card_days.groupBy("card_number_var").agg(*agg_exprs).filter("active_days > 0")
    )


def score_lapse_risk(taps: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return each card's risk of not riding in the two weeks from ``cutoff``, and the outcome.

    A logistic regression is trained on a snapshot from two weeks earlier, whose labels are known at
    the cutoff. If the training set lacks either class, the risk falls back to ``exp(-activity)``.
    """
    card_days = materialize(
        taps.select("card_number_var", "tanggal").dropna().distinct()
    )
    train_df, metrics = materialize_with_metrics(
        _card_features_as_of(card_days, cutoff - dt.timedelta(days=LAPSE_DAYS))
        .groupBy("idle_days", "activity", *named_exprs(label="double(lapsed)"))
        .agg(*named_exprs(cards="count(*)")),
        has_both_answers="min(label) < max(label)",
    )
    features = ("ln(idle_days)", "ln(activity + 0.1)")
    risk_expr = "exp(-activity)"
    if metrics["has_both_answers"]:
        estimator = LogisticRegression(weightCol="cards", regParam=0.001, tol=1e-4)
        model = estimator.fit(_with_features(train_df, *features))
        terms = [
            f"{weight}D * {feature}"
            for weight, feature in zip(model.coefficients, features)
        ]
        risk_expr = f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))"
    return _card_features_as_of(card_days, cutoff).selectExpr(
        "card_number_var",
        "active_days",
        "last_day",
        "lapsed",
        f"round({risk_expr}, 6) AS lapse_risk",
    )


def cluster_by_day_part(taps: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each card's share of boardings per day part, and its k-means segment.

    K-means only finds a local optimum, so it is run with several seeds and the best model is used.
    """
    share_exprs = {
        name: f"count_if({condition}) / count(*)"
        for name, condition in DAY_PARTS.items()
    }
    cards = materialize(
        taps.filter(
            "gate_in_boo AND card_number_var IS NOT NULL AND tap_time IS NOT NULL"
        )
        .groupBy("card_number_var")
        .agg(*named_exprs(boardings="count(*)", **share_exprs))
    )
    patterns, metrics = materialize_with_metrics(
        cards.groupBy(*DAY_PARTS)
        .agg(*named_exprs(cards="count(*)"))
        .sortWithinPartitions(*DAY_PARTS),
        size="count(*)",
    )
    if metrics["size"] < 2:
        return cards.withColumn("segment_id", F.lit(0))

    train_df = _with_features(patterns, *DAY_PARTS)

    def fit(seed: int) -> KMeansModel:
        # MLlib fails if initialized with fewer than k centres; each init step adds at least one.
        k = min(num_segments, metrics["size"])
        estimator = KMeans(k=k, initSteps=k, maxIter=200, seed=seed, weightCol="cards")
        return estimator.setPredictionCol("segment_id").fit(train_df)

    models = run_in_parallel(taps.sparkSession, fit, SEGMENT_SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(_with_features(cards, *DAY_PARTS)).drop("features")


@query
def predict_card_lapse(
    spark: SparkSession, data_dir: str, cutoff: dt.date = LAPSE_CUTOFF
) -> DataFrame:
    """Score each card's risk of not riding in the two weeks from a cutoff."""
    return score_lapse_risk(get_customer_taps(ParquetTables(spark, data_dir)), cutoff)


@query
def segment_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards into rider types, such as commuters and weekend riders, by when they board."""
    return cluster_by_day_part(get_customer_taps(ParquetTables(spark, data_dir)))

"""Sessionize bus taps into service periods separated by more than an hour of inactivity.

Spark's session windows require a watermark, which would drop late taps. Sessions are merged as
intervals instead, so an arbitrarily late tap can still extend a session or merge two.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.catalog import query
from tapledger.functions.expressions import named_exprs
from tapledger.functions.times import distinct_days_sql, near_days
from tapledger.operators.combine import union_all
from tapledger.plans.cleaning import BUS_FEED
from tapledger.plans.taps import TOTAL_AMOUNT_EXPR, filter_customer_taps
from tapledger.schemas import LONG, STRING, TIMESTAMP_NTZ, make_schema
from tapledger.sinks.parquet import ParquetStore
from tapledger.sinks.versioned import VersionedTable, to_change_set
from tapledger.sources.parquet import ParquetTables
from tapledger.streaming.arrivals import TapStream, replay_feeds, make_tap_projection
from tapledger.workspace import materialize_with_metrics

SESSION_GAP_MINUTES = 60

SESSIONS_SCHEMA = make_schema(
    no_body_var_std=STRING,
    session_start=TIMESTAMP_NTZ,
    session_end=TIMESTAMP_NTZ,
    taps=LONG,
    total_amount=LONG,
)


def aggregate_partial_sessions(bus_taps_df: DataFrame) -> DataFrame:
    """Pre-aggregate each bus's taps into time buckets too short to contain a session gap."""
    time_bucket = f"(hour(tap_time) * 60 + minute(tap_time)) div {SESSION_GAP_MINUTES}"
    return (
        bus_taps_df.dropna(subset=["site", "tap_time"])
        .groupBy(
            *named_exprs(no_body_var_std="site", day="date(tap_time)", slot=time_bucket)
        )
        .agg(
            *named_exprs(
                session_start="min(tap_time)",
                session_end="max(tap_time)",
                taps="count(*)",
                total_amount=TOTAL_AMOUNT_EXPR,
            )
        )
        .drop("day", "slot")
    )


def compute_session_changes(stored_df: DataFrame, partial_df: DataFrame) -> DataFrame:
    """Return a change set that inserts new or extended sessions and deletes those they replace."""
    window_spec = (
        "PARTITION BY no_body_var_std ORDER BY session_start, session_end, is_new"
    )
    prev_max_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_within_gap = (
        f"session_start - {prev_max_end} <= INTERVAL {SESSION_GAP_MINUTES} MINUTES"
    )
    replaced_span = (
        "IF(is_new, NULL, struct(session_start, session_end, false AS is_current))"
    )
    merged_span = """struct(
        min(session_start) AS session_start, max(session_end) AS session_end, true AS is_current
    )"""
    sessions_df = (
        union_all([stored_df, partial_df.withColumn("is_new", F.lit(True))])
        .selectExpr("*", f"IF({is_within_gap}, 0, 1) AS opens")
        .selectExpr(
            "*",
            f"sum(opens) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS session_no",
        )
        .groupBy("no_body_var_std", "session_no")
        .agg(
            *named_exprs(
                taps="sum(taps)",
                total_amount="sum(total_amount)",
                has_changed="bool_or(is_new)",
                spans=f"array_append(collect_list({replaced_span}), {merged_span})",
            )
        )
    )
    spans_df = sessions_df.filter("has_changed").selectExpr(
        "* EXCEPT (spans)", "inline(spans)"
    )
    return to_change_set(spans_df, added="is_current", removed="NOT is_current")


def build_bus_sessions_job(store: ParquetStore) -> TapStream:
    """Build the job that maintains the bus sessions table."""
    keys = ["no_body_var_std", "session_start", "session_end"]
    table = VersionedTable(
        store.spark, store.path("bus_sessions"), SESSIONS_SCHEMA, keys, ["session_end"]
    )

    def merge_batch(batch_df: DataFrame, version: int) -> None:
        partial_df, metrics = materialize_with_metrics(
            aggregate_partial_sessions(filter_customer_taps(batch_df)),
            days=distinct_days_sql("session_start"),
        )
        time_filter = near_days(
            "session_start", "session_end", metrics["days"], SESSION_GAP_MINUTES
        )
        stored_df = table.read(time_filter).join(
            partial_df, "no_body_var_std", "left_semi"
        )
        table.commit(version, compute_session_changes(stored_df, partial_df))

    return TapStream(
        [BUS_FEED],
        make_tap_projection("tap_time", "site", "fare_int"),
        merge_batch,
        table,
    )


@query
def stream_bus_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each bus is in service by sessionizing its taps with a one-hour inactivity gap."""
    store = ParquetStore.at(spark, None)
    job = build_bus_sessions_job(store)
    replay_feeds(ParquetTables(spark, data_dir), job)
    return job.result.read()

"""Pair streaming taps into trips and update the trips when late taps arrive.

A tap can only affect a trip that started at most the maximum trip duration before it. Time is
therefore split into buckets of that length, and each batch recomputes only the buckets that contain
or are adjacent to its own taps.
"""

from pyspark.sql import DataFrame, SparkSession

from tapledger.analytics.trips import (
    MAX_TRIP_HOURS,
    TRIPS_SCHEMA,
    pair_entries_with_exits,
    passages,
)
from tapledger.catalog import query
from tapledger.functions.times import distinct_days_sql, near_days
from tapledger.operators.combine import null_safe_join
from tapledger.operators.timeline import Timeline, apply_over_timelines, find_hot_keys
from tapledger.plans.cleaning import FEEDS
from tapledger.plans.taps import CARD_TIMELINE, filter_customer_taps
from tapledger.schemas import BOOLEAN, INT, LONG, STRING, TIMESTAMP_NTZ, make_schema
from tapledger.sinks.parquet import ParquetStore
from tapledger.sinks.versioned import VersionedTable, to_change_set
from tapledger.sources.parquet import ParquetTables
from tapledger.streaming.arrivals import TapStream, replay_feeds, make_tap_projection

GATE_EVENTS_SCHEMA = make_schema(
    card_number_var=STRING,
    tap_time=TIMESTAMP_NTZ,
    source=STRING,
    line_no=LONG,
    site=STRING,
    gate_in_boo=BOOLEAN,
    fare_int=INT,
)

_TIME_BUCKET_EXPR = (
    f"floor((unix_date(date(tap_time)) * 24 + hour(tap_time)) / {MAX_TRIP_HOURS})"
)


def _compute_trip_updates(rows: DataFrame, timeline: Timeline) -> DataFrame:
    """Return trip changes for new tap-ins and old ones now followed by a new tap within the time limit."""
    trips_df = pair_entries_with_exits(rows, timeline, "is_new").filter(
        "is_new OR (next_is_new AND in_time)"
    )
    return to_change_set(trips_df, removed="NOT is_new").selectExpr(
        "change", *TRIPS_SCHEMA.names
    )


def build_trips_job(store: ParquetStore) -> TapStream:
    """Build the job that maintains the trips table and the gate events it is derived from."""
    spark, keys = store.spark, CARD_TIMELINE.columns
    events_table = VersionedTable(
        spark, store.path("passages"), GATE_EVENTS_SCHEMA, keys, ["tap_time"]
    )
    trips_table = VersionedTable(
        spark, store.path("trips"), TRIPS_SCHEMA, ["line_no", "source"], ["start_time"]
    )

    def update_trips(batch_df: DataFrame, version: int) -> None:
        new_events_df = to_change_set(passages(filter_customer_taps(batch_df)))
        days = events_table.commit(
            version, new_events_df, days=distinct_days_sql("tap_time")
        )["days"]
        time_filter = near_days(
            "tap_time", "tap_time", days, minutes=60 * MAX_TRIP_HOURS
        )
        events_df = events_table.read_with_versions(time_filter)
        affected_buckets_df = events_table.touched([version]).selectExpr(
            "card_number_var",
            f"explode(sequence({_TIME_BUCKET_EXPR} - 1, {_TIME_BUCKET_EXPR} + 1)) AS block",
        )
        bucketed_df = events_df.selectExpr(
            "*", f"{_TIME_BUCKET_EXPR} AS block", f"version = {version} AS is_new"
        )
        nearby_df = null_safe_join(
            bucketed_df,
            affected_buckets_df.distinct(),
            ["card_number_var", "block"],
            "left_semi",
        )
        hot_keys = find_hot_keys(events_df, "card_number_var")
        trips_table.commit(
            version,
            apply_over_timelines(
                nearby_df, CARD_TIMELINE, _compute_trip_updates, hot_keys
            ),
        )

    projection = make_tap_projection(
        "card_number_var", "tap_time", "site", "gate_in_boo", "fare_int"
    )
    return TapStream(FEEDS, projection, update_trips, trips_table)


@query
def stream_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair tap-ins with tap-outs as they stream in, updating trips when a late tap arrives."""
    store = ParquetStore.at(spark, None)
    job = build_trips_job(store)
    replay_feeds(ParquetTables(spark, data_dir), job)
    return job.result.read()

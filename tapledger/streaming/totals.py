"""Incremental aggregates: daily reports, shelter load and card balances.

Each batch is aggregated by key and merged with the stored rows for the same keys. Previously
processed taps are never reread.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.catalog import query
from tapledger.functions.expressions import named_exprs, sum_exprs
from tapledger.functions.times import distinct_days_sql, timestamp_in_days, date_in_days
from tapledger.plans.cleaning import FEEDS, SHELTER_FEED
from tapledger.plans.reports import MEASURES, STACKED_KEYS, build_stacked_reports
from tapledger.plans.routing import RouteLookup
from tapledger.plans.taps import TOTAL_AMOUNT_EXPR, filter_customer_taps
from tapledger.schemas import (
    INT,
    LONG,
    STACKED_REPORTS,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
)
from tapledger.sinks.parquet import ParquetStore
from tapledger.sinks.versioned import VersionedTable
from tapledger.sources.parquet import ParquetTables
from tapledger.streaming.arrivals import TapStream, replay_feeds, make_tap_projection
from tapledger.workspace import materialize, materialize_with_metrics

LOAD_WINDOW = "15 minutes"
LOAD_SLIDE = "5 minutes"

SHELTER_LOAD_SCHEMA = make_schema(
    shelter_name_var=STRING,
    window_start=TIMESTAMP_NTZ,
    window_end=TIMESTAMP_NTZ,
    entries=LONG,
    exits=LONG,
)

# The ``latest`` struct sorts in the same order as a card's taps, so its max is the newest balance.
CARD_STATES_SCHEMA = make_schema(
    card_number_var=STRING,
    taps=LONG,
    total_amount=LONG,
    latest=make_schema(
        tap_time=TIMESTAMP_NTZ, source=STRING, line_no=LONG, balance_after_int=INT
    ),
)


def build_reports_job(store: ParquetStore, lookup: RouteLookup) -> TapStream:
    """Build the job that maintains the three reports, stacked in one table for atomic updates."""
    path = store.path("live_reports")
    table = VersionedTable(
        store.spark, path, STACKED_REPORTS, STACKED_KEYS, ["tanggal"]
    )

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        totals_df = build_stacked_reports(filter_customer_taps(batch_df), lookup)
        updates_df, metrics = materialize_with_metrics(
            totals_df, days=distinct_days_sql("tanggal")
        )
        table.upsert(
            version,
            updates_df,
            date_in_days("tanggal", metrics["days"]),
            **sum_exprs(*MEASURES),
        )

    projection = make_tap_projection(
        "tanggal", "site", "card_type_var", "fare_int", "gate_in_boo"
    )
    return TapStream(FEEDS, projection, upsert_batch, table)


def count_entries_and_exits(taps_df: DataFrame) -> DataFrame:
    """Count entries and exits per shelter in sliding windows of wall-clock time."""
    return (
        taps_df.dropna(subset=["tap_time", "site", "gate_in_boo"])
        .groupBy("site", F.window("tap_time", LOAD_WINDOW, LOAD_SLIDE))
        .agg(
            *named_exprs(
                entries="count_if(gate_in_boo)", exits="count_if(NOT gate_in_boo)"
            )
        )
        .selectExpr("site", "window.start", "window.end", "entries", "exits")
        .toDF(*SHELTER_LOAD_SCHEMA.names)
    )


def build_shelter_load_job(store: ParquetStore) -> TapStream:
    """Build the job that maintains entry and exit counts per shelter and window."""
    path = store.path("shelter_load")
    keys = ["window_start", "window_end", "shelter_name_var"]
    table = VersionedTable(
        store.spark, path, SHELTER_LOAD_SCHEMA, keys, ["window_start"]
    )

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        totals_df = count_entries_and_exits(filter_customer_taps(batch_df))
        updates_df, metrics = materialize_with_metrics(
            totals_df, days=distinct_days_sql("window_start")
        )
        time_filter = timestamp_in_days("window_start", metrics["days"])
        table.upsert(version, updates_df, time_filter, **sum_exprs("entries", "exits"))

    return TapStream(
        [SHELTER_FEED],
        make_tap_projection("tap_time", "site", "gate_in_boo"),
        upsert_batch,
        table,
    )


def build_card_balances_job(store: ParquetStore) -> TapStream:
    """Build the job that maintains card totals and balances; see :func:`get_current_balances`."""
    keys = ["card_number_var"]
    path = store.path("card_states")
    table = VersionedTable(
        store.spark, path, CARD_STATES_SCHEMA, keys, row_id="card_number_var"
    )
    balance_struct = f"struct({', '.join(CARD_STATES_SCHEMA['latest'].dataType.names)})"
    latest_expr = f"max({balance_struct}) FILTER (WHERE balance_after_int IS NOT NULL)"

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        totals_df = (
            filter_customer_taps(batch_df)
            .dropna(subset=[*keys, "tap_time"])
            .groupBy(*keys)
            .agg(
                *named_exprs(
                    taps="count(*)", total_amount=TOTAL_AMOUNT_EXPR, latest=latest_expr
                )
            )
        )
        updates_df = materialize(totals_df)
        table.upsert(
            version,
            updates_df,
            latest="max(latest)",
            **sum_exprs("taps", "total_amount"),
        )

    projection = make_tap_projection(
        "card_number_var", "tap_time", "fare_int", "balance_after_int"
    )
    return TapStream(FEEDS, projection, upsert_batch, table)


def get_current_balances(card_states_df: DataFrame) -> DataFrame:
    """Flatten the stored card states into rows with the last known balance and its timestamp."""
    return card_states_df.selectExpr(
        "* EXCEPT (latest)",
        "latest.balance_after_int AS balance",
        "latest.tap_time AS balance_time",
    )


@query
def stream_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the card type, fare and route reports as taps stream in."""
    tables = ParquetTables(spark, data_dir)
    store = ParquetStore.at(spark, None)
    job = build_reports_job(store, RouteLookup.build(tables))
    replay_feeds(tables, job)
    return job.result.read()


@query
def stream_shelter_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries and exits per shelter in 15-minute windows that slide every 5 minutes."""
    store = ParquetStore.at(spark, None)
    job = build_shelter_load_job(store)
    replay_feeds(ParquetTables(spark, data_dir), job)
    return job.result.read()


@query
def stream_card_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each card's last known balance and total spending from both tap streams."""
    store = ParquetStore.at(spark, None)
    job = build_card_balances_job(store)
    replay_feeds(ParquetTables(spark, data_dir), job)
    return get_current_balances(job.result.read())

"""Parse feed timestamps with fallback formats and profile the rows each format recovers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.catalog import query
from tapledger.functions.expressions import named_exprs
from tapledger.functions.times import parse_by_pattern, parse_tap_time
from tapledger.operators.dedup import deduplicate_by_key
from tapledger.plans.cleaning import (
    FEEDS,
    IS_CUSTOMER,
    TIME_COLUMNS,
    write_cleaned_feed,
)
from tapledger.plans.taps import TOTAL_AMOUNT_EXPR, select_raw_columns
from tapledger.sinks.parquet import ParquetStore
from tapledger.sources.parquet import ParquetTables, Tables
from tapledger.workspace import run_in_parallel

FALLBACK_TIME_PATTERNS = ("d/M/yyyy H:mm", "M/d/yyyy H:mm:ss")


def profile_time_formats(tables: Tables, patterns: Sequence[str]) -> DataFrame:
    """Aggregate transactions and customer fares by feed, time column, day and first matching format.

    The format is ``iso``, one of ``patterns``, ``missing`` for null, or otherwise ``unreadable``.
    """
    customer_fare_expr = f"IF({IS_CUSTOMER}, fare_int, NULL) AS fare_int"
    raw_df = select_raw_columns(
        tables, "line_no", "uuid", customer_fare_expr, *TIME_COLUMNS
    )
    unpivoted_df = deduplicate_by_key(raw_df, ["uuid", "source"], ["line_no"]).unpivot(
        ["source", "fare_int"], list(TIME_COLUMNS), "column_name", "text"
    )
    parsed_by_format = {"iso": parse_tap_time("text")} | {
        p: parse_by_pattern("text", p) for p in patterns
    }
    time_format = F.coalesce(
        *[
            F.when(timestamp.isNotNull(), name)
            for name, timestamp in parsed_by_format.items()
        ],
        F.when(F.isnull("text"), "missing").otherwise("unreadable"),
    )
    return (
        unpivoted_df.withColumns(
            {"time_format": time_format, "time": F.coalesce(*parsed_by_format.values())}
        )
        .groupBy(
            "source", "column_name", "time_format", *named_exprs(tanggal="date(time)")
        )
        .agg(
            *named_exprs(
                row_count="count(*)",
                total_amount=TOTAL_AMOUNT_EXPR,
                first_time="min(time)",
                last_time="max(time)",
            )
        )
    )


@query
def recover_tap_times(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    patterns: Sequence[str] = FALLBACK_TIME_PATTERNS,
) -> DataFrame:
    """Write the cleaned taps using fallback timestamp formats and count the rows each recovers."""
    tables = ParquetTables(spark, data_dir)
    store = ParquetStore.at(spark, output_dir)
    profile_df = profile_time_formats(tables, patterns)
    run_in_parallel(
        spark,
        lambda feed: write_cleaned_feed(store, tables[feed.table], feed, patterns),
        FEEDS,
    )
    return profile_df

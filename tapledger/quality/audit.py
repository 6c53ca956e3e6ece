"""Audit and reconcile row counts between the raw feeds and the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.catalog import query
from tapledger.functions.expressions import named_exprs
from tapledger.operators.combine import union_all
from tapledger.plans.cleaning import FEEDS, IS_CUSTOMER
from tapledger.plans.reports import (
    DAY_DIRECTION_KEYS,
    REPORTS,
    build_reports_from_sources,
)
from tapledger.plans.taps import TOTAL_AMOUNT_EXPR, select_raw_columns, get_transactions
from tapledger.sources.parquet import ParquetTables, Tables

LOOKUP_TABLES = ("bus_assignments", "shelter_corridors", "routes")

# Reasons a deduplicated row is excluded from at least one report, in order of precedence.
DROP_CONDITIONS = {
    "not_customer": "NOT is_pelanggan",
    "bad_time": "tap_time IS NULL",
    "null_gate": "gate_in_boo IS NULL",
    "null_card_type": "card_type_var IS NULL",
    "null_fare": "fare_int IS NULL",
    "null_uuid": "uuid IS NULL",
}

# Raw columns that must match for rows with the same ID to count as a harmless resend.
REPORT_INPUT_COLUMNS = (
    "waktu_transaksi",
    "card_type_var",
    "fare_int",
    "gate_in_boo",
    "status_var",
)


def count_duplicates(tables: Tables) -> DataFrame:
    """Count rows read, duplicates removed and rows written per tap table, scanning only the IDs."""
    return union_all(
        tables[feed.table]
        .groupBy("uuid")
        .agg(*named_exprs(copies="count(*)"))
        .selectExpr(
            f"'{feed.table}' AS table_name",
            "coalesce(sum(copies), 0) AS rows_read",
            "coalesce(sum(copies - 1), 0) AS duplicates_removed",
            "count(*) AS rows_written",
        )
        for feed in FEEDS
    )


def count_table_rows(tables: Tables) -> DataFrame:
    """Count rows read, removed and written for the five sources and the three reports."""
    lookup_counts = [
        tables[name].selectExpr(f"'{name}' AS table_name", "count(*) AS rows_read")
        for name in LOOKUP_TABLES
    ]
    map_entries = ", ".join(
        f"'{r.table}', count_if(report = '{r.name}')" for r in REPORTS
    )
    report_counts = build_reports_from_sources(tables).selectExpr(
        f"explode(map({map_entries})) AS (table_name, rows_written)"
    )
    return union_all([count_duplicates(tables), *lookup_counts, report_counts])


def reconcile_stacked_reports(stacked_df: DataFrame) -> DataFrame:
    """Compare tap counts and fare totals across the stacked reports, per day and direction."""
    aggregates = {
        f"{r.name}_{suffix}": f"sum(IF(report = '{r.name}', {measure}, 0))"
        for suffix, measure in (
            ("taps", "jumlah_pelanggan"),
            ("amount", "total_amount"),
        )
        for r in REPORTS
    }
    totals_match_expr = """card_type_taps = fare_taps AND fare_taps = route_taps
        AND card_type_amount = fare_amount AND fare_amount = route_amount"""
    return (
        stacked_df.groupBy(*DAY_DIRECTION_KEYS)
        .agg(*named_exprs(**aggregates))
        .withColumn("agrees", F.expr(totals_match_expr))
    )


def build_loss_funnel(tables: Tables) -> DataFrame:
    """Break down each raw feed's row count and fare total by outcome.

    Duplicate totals are computed as the raw totals minus the deduplicated totals. The duplicate
    rows are never shuffled, so a heavily duplicated ID does not cause skew.
    """
    measures = named_exprs(row_count="count(*)", total_amount=TOTAL_AMOUNT_EXPR)
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in DROP_CONDITIONS.items()
    )
    outcome = named_exprs(outcome=f"CASE {when_clauses} ELSE 'reported' END")
    deduplicated_totals = (
        get_transactions(tables).groupBy("source", *outcome).agg(*measures)
    )
    signed_totals = deduplicated_totals.selectExpr(
        "source",
        """stack(2, outcome, row_count, total_amount, 'duplicate', -row_count, -total_amount)
            AS (outcome, row_count, total_amount)""",
    )
    raw_totals = select_raw_columns(tables, "fare_int").groupBy("source").agg(*measures)
    return (
        signed_totals.unionByName(raw_totals.withColumn("outcome", F.lit("duplicate")))
        .groupBy("source", "outcome")
        .agg(*named_exprs(row_count="sum(row_count)", total_amount="sum(total_amount)"))
        .filter("row_count > 0")
    )


def find_duplicate_ids(tables: Tables) -> DataFrame:
    """Find IDs duplicated within or across feeds and flag those that can affect the reports."""
    raw_df = select_raw_columns(
        tables,
        "uuid",
        "line_no",
        f"IF({IS_CUSTOMER}, line_no, NULL) AS customer_line",
        f"struct({', '.join(REPORT_INPUT_COLUMNS)}) AS content",
    ).filter("uuid IS NOT NULL")

    def format_per_feed(template: str) -> list[str]:
        return [
            template.format(own=f"FILTER (WHERE source = '{feed.source}')")
            for feed in FEEDS
        ]

    conflict_exprs = format_per_feed(
        "(min(content) {own} != max(content) {own}) IS TRUE"
    )
    dropped_customer_exprs = format_per_feed(
        "(min(customer_line) {own} > min(line_no) {own}) IS TRUE"
    )
    counted_exprs = format_per_feed(
        "(min(customer_line) {own} = min(line_no) {own}) IS TRUE"
    )
    flagged_df = raw_df.groupBy("uuid").agg(
        *named_exprs(
            bus_rows="count_if(source = 'bus')",
            shelter_rows="count_if(source = 'shelter')",
            conflicting=" OR ".join(conflict_exprs),
            hides_customer=" OR ".join(dropped_customer_exprs),
            counted_twice=" AND ".join(counted_exprs),
        )
    )
    return flagged_df.filter("bus_rows + shelter_rows > 1")


@query
def audit_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that deduplication removes from each tap table."""
    return count_duplicates(ParquetTables(spark, data_dir))


@query
def audit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a run's audit record: rows read, duplicates removed and rows written per table."""
    return count_table_rows(ParquetTables(spark, data_dir))


@query
def reconcile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the three reports agree on taps and fares for every day and gate direction."""
    return reconcile_stacked_reports(
        build_reports_from_sources(ParquetTables(spark, data_dir))
    )


@query
def tap_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down raw taps and fares by outcome: fully reported, or the rule that dropped them."""
    return build_loss_funnel(ParquetTables(spark, data_dir))


@query
def repeated_tap_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate IDs as resends, conflicts, dropped customer taps or double counts."""
    return find_duplicate_ids(ParquetTables(spark, data_dir))

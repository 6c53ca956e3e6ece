"""The three daily reports: customer taps and fares by card type, by fare and by route.

``jumlah_pelanggan`` counts taps with a non-null id, not distinct cards. A tap with a null key is
excluded only from the reports that group by that key.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapledger import schemas
from tapledger.catalog import query
from tapledger.functions.expressions import named_exprs
from tapledger.operators.combine import union_all
from tapledger.plans.routing import RouteLookup
from tapledger.plans.taps import TOTAL_AMOUNT_EXPR, get_customer_taps
from tapledger.sinks.csv import read_records, write_csv_file
from tapledger.sinks.parquet import ParquetStore
from tapledger.sources.parquet import ParquetTables, Tables
from tapledger.workspace import run_in_parallel, materialize, new_scratch_path

MEASURES = {"jumlah_pelanggan": "count(uuid)", "total_amount": TOTAL_AMOUNT_EXPR}
DAY_DIRECTION_KEYS = ["tanggal", "gate_in_boo"]
STACKED_KEYS = ["report", "tanggal", "group_key", "route_name", "gate_in_boo"]

_WEIGHTED_MEASURES = {name: f"sum({name} * copies)" for name in MEASURES}


@dataclass(frozen=True)
class Report:
    """A report's schema, with conversions to and from the stacked schema shared by all three."""

    name: str
    schema: StructType
    group_column: str

    @property
    def table(self) -> str:
        return f"report_{self.name}"

    @property
    def keys(self) -> list[str]:
        return [name for name in self.schema.names if name not in MEASURES]

    def to_stacked(self, df: DataFrame) -> DataFrame:
        """Convert to the stacked schema, adding the ``report`` name and a string ``group_key``."""
        return df.selectExpr(
            f"'{self.name}' AS report",
            "tanggal",
            f"CAST({self.group_column} AS STRING) AS group_key",
            (
                "route_name"
                if "route_name" in self.keys
                else "CAST(NULL AS STRING) AS route_name"
            ),
            "gate_in_boo",
            *MEASURES,
        )

    def from_stacked(self, stacked: DataFrame) -> DataFrame:
        """Filter stacked rows to this report and convert them to its schema."""
        group_value = F.col("group_key").try_cast(
            self.schema[self.group_column].dataType
        )
        report_df = stacked.filter(f"report = '{self.name}'").withColumn(
            self.group_column, group_value
        )
        return report_df.selectExpr(*self.schema.names)

    def export(self, df: DataFrame, export_dir: str) -> str:
        """Overwrite the report's CSV file in ``export_dir``, sorted by key, and return its path."""
        return write_csv_file(df, self.keys, export_dir, f"{self.table}.csv")

    def read_export(self, spark: SparkSession, path: str) -> DataFrame:
        """Read an exported CSV file using the report's schema."""
        df = spark.read.csv(path, self.schema, header=True, multiLine=True, escape='"')
        return df.fillna("")


CARD_TYPE_REPORT = Report("card_type", schemas.REPORT_CARD_TYPE, "card_type_var")
FARE_REPORT = Report("fare", schemas.REPORT_FARE, "tarif")
ROUTE_REPORT = Report("route", schemas.REPORT_ROUTE, "route_code")
REPORTS = (CARD_TYPE_REPORT, FARE_REPORT, ROUTE_REPORT)


def aggregate_by_card_type(taps: DataFrame) -> DataFrame:
    """Aggregate customer taps into the card type report."""
    return (
        taps.dropna(subset=CARD_TYPE_REPORT.keys)
        .groupBy(*CARD_TYPE_REPORT.keys)
        .agg(*named_exprs(**MEASURES))
    )


def aggregate_by_fare(taps: DataFrame) -> DataFrame:
    """Aggregate customer taps into the fare report."""
    valid_taps = taps.selectExpr("*", "fare_int AS tarif").dropna(
        subset=FARE_REPORT.keys
    )
    return valid_taps.groupBy(*FARE_REPORT.keys).agg(*named_exprs(**MEASURES))


def aggregate_by_site(taps: DataFrame) -> DataFrame:
    """Aggregate the report measures by day, direction and site (bus or shelter)."""
    valid_taps = taps.dropna(subset=DAY_DIRECTION_KEYS)
    return valid_taps.groupBy(*DAY_DIRECTION_KEYS, "source", "site").agg(
        *named_exprs(**MEASURES)
    )


def aggregate_by_route(site_totals: DataFrame, lookup: RouteLookup) -> DataFrame:
    """Build the route report from :func:`aggregate_by_site` output to avoid a tap-level join."""
    return (
        lookup.route_totals(site_totals)
        .groupBy(*ROUTE_REPORT.keys)
        .agg(*named_exprs(**_WEIGHTED_MEASURES))
    )


def build_stacked_reports(taps: DataFrame, lookup: RouteLookup) -> DataFrame:
    """Build all three reports in the stacked schema, in a single pass over the customer taps."""
    groups = [["card_type_var"], ["tarif"], ["source", "site"]]
    grouping_cols = itertools.chain(DAY_DIRECTION_KEYS, *groups)
    report_expr = """CASE WHEN grouping(card_type_var) = 0 THEN 'card_type'
                     WHEN grouping(tarif) = 0 THEN 'fare' ELSE 'route' END"""
    totals = (
        taps.dropna(subset=DAY_DIRECTION_KEYS)
        .selectExpr("*", "fare_int AS tarif")
        .groupingSets([DAY_DIRECTION_KEYS + group for group in groups], *grouping_cols)
        .agg(*named_exprs(report=report_expr, **MEASURES))
    )
    group_key_expr = "IF(report = 'route', route_code, coalesce(card_type_var, CAST(tarif AS STRING)))"
    route_name_expr = "IF(report = 'route', route_name, NULL)"
    return (
        lookup.route_totals(totals)
        .withColumns(
            {"group_key": F.expr(group_key_expr), "route_name": F.expr(route_name_expr)}
        )
        .filter("group_key IS NOT NULL")
        .groupBy(*STACKED_KEYS)
        .agg(*named_exprs(**_WEIGHTED_MEASURES))
    )


def build_reports_from_sources(tables: Tables) -> DataFrame:
    """Build the stacked reports from the five raw source tables."""
    return build_stacked_reports(get_customer_taps(tables), RouteLookup.build(tables))


def read_stored_reports(store: ParquetStore) -> DataFrame:
    """Read the three stored report tables and union them in the stacked schema."""
    return union_all(r.to_stacked(store.read(r.table, r.schema)) for r in REPORTS)


def _overwrite_and_read(table: str, df: DataFrame, output_dir: str | None) -> DataFrame:
    store = ParquetStore.at(df.sparkSession, output_dir)
    store.replace(table, df)
    return store.read(table, df.schema)


@query
def report_card_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily customer taps and fares by card type and gate direction."""
    taps = get_customer_taps(ParquetTables(spark, data_dir))
    return _overwrite_and_read(
        CARD_TYPE_REPORT.table, aggregate_by_card_type(taps), output_dir
    )


@query
def report_fare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily customer taps and fares by fare level and gate direction."""
    return _overwrite_and_read(
        FARE_REPORT.table,
        aggregate_by_fare(get_customer_taps(ParquetTables(spark, data_dir))),
        output_dir,
    )


@query
def report_route(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily customer taps and fares by route and gate direction."""
    tables = ParquetTables(spark, data_dir)
    report = aggregate_by_route(
        aggregate_by_site(get_customer_taps(tables)), RouteLookup.build(tables)
    )
    return _overwrite_and_read(ROUTE_REPORT.table, report, output_dir)


@query
def report_route_normalized(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the route report, normalizing body numbers on both join sides to match more buses."""
    tables = ParquetTables(spark, data_dir)
    report = aggregate_by_route(
        aggregate_by_site(get_customer_taps(tables)),
        RouteLookup.build(tables, standardize=True),
    )
    return _overwrite_and_read("report_route_normalized", report, output_dir)


@query
def build_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three daily reports stacked in one table, without writing them."""
    return build_reports_from_sources(ParquetTables(spark, data_dir))


@query
def export_report_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each of the three reports to a sorted CSV file and return the records written."""
    export_dir = output_dir or new_scratch_path(spark, "output")
    stacked = materialize(build_reports_from_sources(ParquetTables(spark, data_dir)))
    paths = run_in_parallel(
        spark, lambda r: r.export(r.from_stacked(stacked), export_dir), REPORTS
    )
    report_name = F.regexp_extract("file_name", r"report_(.+)\.csv", 1).alias("report")
    return read_records(spark, paths).select(report_name, "line_pos", "line_text")

"""Queries that run each step of the daily job in isolation, over full tables.

Use these to debug a report figure by inspecting the effect of a single rule. They call the same
functions as the job and keep ``line_no`` so that each row can be traced back to its source feed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.catalog import query
from tapledger.functions.body_numbers import (
    code_parts,
    format_body_number,
    trim_and_upper,
    unpunctuated,
)
from tapledger.operators.combine import union_all
from tapledger.plans.cleaning import (
    BUS_FEED,
    SHELTER_FEED,
    Feed,
    clean_feed,
    prepare_taps,
    with_standard_body,
)
from tapledger.plans.refresh import OUTPUT_TABLES, rebuild_tables
from tapledger.plans.reports import (
    CARD_TYPE_REPORT,
    FARE_REPORT,
    ROUTE_REPORT,
    aggregate_by_card_type,
    aggregate_by_fare,
    aggregate_by_route,
    aggregate_by_site,
)
from tapledger.plans.routing import RouteLookup, parse_assignments, fill_unknown_routes
from tapledger.plans.taps import get_customer_taps, get_raw_taps, get_transactions
from tapledger.schemas import conform_to_schema, drop_fields
from tapledger.sinks.csv import write_csv_parts
from tapledger.sinks.parquet import ParquetStore
from tapledger.sources.csv import read_csv
from tapledger.sources.parquet import ParquetTables
from tapledger.workspace import run_in_parallel, new_scratch_path

_TAP_ID_COLUMNS = ["source", "line_no", "uuid"]


@query
def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bus taps from CSV as the job does, typing columns by header and parsing null markers."""
    path = new_scratch_path(spark, "delivery")
    write_csv_parts(
        ParquetTables(spark, data_dir)[BUS_FEED.table].drop("line_no"), path
    )
    return read_csv(spark, path, drop_fields(BUS_FEED.schema, "line_no"))


@query
def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the tap and insert timestamps of every raw tap; unparseable values become null."""
    taps = get_raw_taps(ParquetTables(spark, data_dir))
    return taps.selectExpr(
        "source", "line_no", "tap_time AS waktu_transaksi", "insert_on_dtm"
    )


@query
def tap_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the reporting date of every raw tap."""
    taps = get_raw_taps(ParquetTables(spark, data_dir))
    return taps.select("source", "line_no", "tap_time", "tanggal")


@query
def parse_date_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date of every bus assignment, failing on any invalid date."""
    assignments = parse_assignments(ParquetTables(spark, data_dir)["bus_assignments"])
    return assignments.selectExpr(
        "line_no", "tanggal AS tanggal_realisasi", "bus_body_no", "rute_realisasi"
    )


def _read_raw_body_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetTables(spark, data_dir)[BUS_FEED.table].select(
        "line_no", "no_body_var"
    )


@query
def upper_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase the body number of every bus tap."""
    return _read_raw_body_numbers(spark, data_dir).withColumn(
        "tidied", trim_and_upper("no_body_var")
    )


@query
def remove_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only letters, digits and whitespace in each trimmed, uppercased body number."""
    return upper_strip(spark, data_dir).withColumn(
        "unpunctuated", unpunctuated("tidied")
    )


@query
def extract_code_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the letters and digits from the body number of every bus tap."""
    letters, digits = code_parts("no_body_var")
    return _read_raw_body_numbers(spark, data_dir).withColumns(
        {"letters": letters, "digits": digits}
    )


@query
def format_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the extracted letters and digits as a padded, hyphenated code; null if none exist."""
    return extract_code_parts(spark, data_dir).withColumn(
        "code", format_body_number("letters", "digits")
    )


@query
def normalize_body_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalized body number of every bus tap."""
    return with_standard_body(_read_raw_body_numbers(spark, data_dir))


@query
def flag_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw tap with its status and the customer flag derived from it."""
    taps = get_raw_taps(ParquetTables(spark, data_dir))
    return taps.select(*_TAP_ID_COLUMNS, "status_var", "is_pelanggan")


@query
def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each feed by transaction ID, keeping the first row."""
    return get_transactions(ParquetTables(spark, data_dir)).select(
        *_TAP_ID_COLUMNS, "status_var", "fare_int"
    )


@query
def filter_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the deduplicated rows to the customer taps used in the reports."""
    return get_customer_taps(ParquetTables(spark, data_dir)).select(
        *_TAP_ID_COLUMNS, "status_var", "fare_int"
    )


@query
def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform every raw bus tap, including duplicates, to the schema of the stored table."""
    prepared_df = prepare_taps(ParquetTables(spark, data_dir)[BUS_FEED.table], BUS_FEED)
    return conform_to_schema(prepared_df, BUS_FEED.clean_schema, BUS_FEED.clean_table)


@query
def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project shelter customer taps to the columns used by the card type and fare reports."""
    taps = get_customer_taps(ParquetTables(spark, data_dir), [SHELTER_FEED])
    return taps.select("line_no", "uuid", *CARD_TYPE_REPORT.keys, "fare_int")


@query
def union_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the customer taps of both feeds as input to the card type and fare reports."""
    return get_customer_taps(ParquetTables(spark, data_dir)).select(
        *_TAP_ID_COLUMNS, *CARD_TYPE_REPORT.keys, "fare_int"
    )


@query
def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the fare column of the unioned taps to match the fare report."""
    return union_taps(spark, data_dir).withColumnRenamed(
        "fare_int", FARE_REPORT.group_column
    )


def _load_taps_with_lookup_code(
    spark: SparkSession, data_dir: str, feed: Feed
) -> tuple[DataFrame, RouteLookup]:
    tables = ParquetTables(spark, data_dir)
    lookup = RouteLookup.build(tables).only(feed)
    return lookup.with_lookup_code(get_customer_taps(tables, [feed])), lookup


_BUS_ASSIGNMENT_COLUMNS = [
    "line_no",
    "tanggal",
    "site AS no_body_var_std",
    "lookup_code AS rute_realisasi",
]
_SHELTER_CORRIDOR_COLUMNS = ["line_no", "tanggal", "site AS shelter_name_var"]


@query
def join_bus_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bus customer tap to the route assigned to its bus that day."""
    taps, _ = _load_taps_with_lookup_code(spark, data_dir, BUS_FEED)
    return taps.selectExpr(*_BUS_ASSIGNMENT_COLUMNS)


@query
def join_bus_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bus customer tap to the routes table for its assigned route's code and name."""
    taps, lookup = _load_taps_with_lookup_code(spark, data_dir, BUS_FEED)
    return lookup.with_listed_route(taps).selectExpr(
        *_BUS_ASSIGNMENT_COLUMNS, "route_code", "route_name"
    )


@query
def cast_key_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shelter customer tap with its corridor number, also cast to a string route code."""
    taps, _ = _load_taps_with_lookup_code(spark, data_dir, SHELTER_FEED)
    return taps.selectExpr(
        *_SHELTER_CORRIDOR_COLUMNS, "corridor_code", "lookup_code AS route_code_shelter"
    )


@query
def join_shelter_corridor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each shelter customer tap to every corridor listed for its shelter."""
    return cast_key_to_string(spark, data_dir).drop("route_code_shelter")


@query
def join_corridor_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each shelter customer tap to the routes table for its corridor's route code and name."""
    taps, lookup = _load_taps_with_lookup_code(spark, data_dir, SHELTER_FEED)
    return lookup.with_listed_route(taps).selectExpr(
        *_SHELTER_CORRIDOR_COLUMNS,
        "lookup_code AS route_code_shelter",
        "route_code",
        "route_name",
    )


@query
def union_routed_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the customer taps of both feeds after the route lookups, leaving unmatched routes null."""
    tables = ParquetTables(spark, data_dir)
    routed_df = union_all(
        lookup.with_listed_route(lookup.with_lookup_code(taps))
        for lookup, taps in RouteLookup.build(tables).by_feed(get_customer_taps(tables))
    )
    return routed_df.select(*_TAP_ID_COLUMNS, *ROUTE_REPORT.keys, "fare_int")


@query
def fill_unknown_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null route codes and names with UNKNOWN, as the route report does before grouping."""
    return fill_unknown_routes(union_routed_taps(spark, data_dir))


@query
def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the route report in CSV export order and number the rows within each day."""
    tables = ParquetTables(spark, data_dir)
    report_df = aggregate_by_route(
        aggregate_by_site(get_customer_taps(tables)), RouteLookup.build(tables)
    )
    row_number_expr = f"row_number() OVER (PARTITION BY tanggal ORDER BY {', '.join(ROUTE_REPORT.keys)})"
    return report_df.withColumn("position_in_day", F.expr(row_number_expr)).orderBy(
        *ROUTE_REPORT.keys
    )


@query
def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and reset the five output tables in a scratch store, counting rows before and after."""
    store = ParquetStore.at(spark, None)
    row_counts = rebuild_tables(ParquetTables(spark, data_dir), store)

    def reset_table(table: str) -> DataFrame:
        store.reset(table, OUTPUT_TABLES[table])
        stored_df = spark.read.parquet(store.path(table))
        return stored_df.selectExpr(
            f"'{table}' AS table_name",
            f"{len(stored_df.columns)} AS column_count",
            f"{row_counts[table]}L AS rows_before",
            "count(*) AS rows_after",
        )

    return union_all(run_in_parallel(spark, reset_table, OUTPUT_TABLES))


@query
def sink_table_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reset the cleaned bus table, append the taps, including non-customers, and read it back."""
    cleaned_df = clean_feed(ParquetTables(spark, data_dir)[BUS_FEED.table], BUS_FEED)
    store = ParquetStore.at(spark, output_dir)
    store.reset(BUS_FEED.clean_table, BUS_FEED.clean_schema)
    store.append(BUS_FEED.clean_table, cleaned_df)
    return store.read(BUS_FEED.clean_table, BUS_FEED.clean_schema)


@query
def sink_table_replace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reset the card type report table, overwrite its schema and data, and read it back."""
    report_df = aggregate_by_card_type(
        get_customer_taps(ParquetTables(spark, data_dir))
    )
    store = ParquetStore.at(spark, output_dir)
    store.reset(CARD_TYPE_REPORT.table, CARD_TYPE_REPORT.schema)
    store.replace(CARD_TYPE_REPORT.table, report_df)
    return store.read(CARD_TYPE_REPORT.table, CARD_TYPE_REPORT.schema)


@query
def sink_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fare report as a single sorted CSV file and read it back with its schema."""
    report_df = aggregate_by_fare(get_customer_taps(ParquetTables(spark, data_dir)))
    path = FARE_REPORT.export(
        report_df, output_dir or new_scratch_path(spark, "output")
    )
    return FARE_REPORT.read_export(spark, path)

"""Validate and load source files, quarantining invalid lines and rejecting invalid files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.catalog import query
from tapledger.functions.expressions import named_exprs
from tapledger.operators.combine import null_safe_join
from tapledger.plans.cleaning import FEEDS
from tapledger.sinks.parquet import ParquetStore
from tapledger.sources.lines import FILE_KEYS, FILE_SCHEMAS, parse_lines
from tapledger.sources.parquet import ParquetTables
from tapledger.workspace import materialize

# Union of both tap feeds' columns; the two that are specific to the other feed are null.
TAP_FILE_COLUMNS = [
    "uuid",
    "waktu_transaksi",
    "shelter_name_var",
    "terminal_name_var",
    "armada_id_var",
    "no_body_var",
    "card_number_var",
    "card_type_var",
    "balance_before_int",
    "fare_int",
    "balance_after_int",
    "transcode_txt",
    "gate_in_boo",
    "p_latitude_flo",
    "p_longitude_flo",
    "status_var",
    "free_service_boo",
    "insert_on_dtm",
]


def load_tap_files(source_lines: DataFrame, store: ParquetStore) -> DataFrame:
    """Load tap files in one pass and return the accepted rows, with timestamps still as strings.

    Typed rows are written to ``tap_lines/outcome=accepted/feed=<feed>``. All other data lines go to
    ``outcome=quarantined`` with their file, line number, raw text and ``reason``.
    """
    parsed = parse_lines(source_lines, [feed.table for feed in FEEDS]).filter("is_data")
    classified = parsed.selectExpr(
        "line_no",
        *FILE_KEYS,
        *TAP_FILE_COLUMNS,
        "fault AS reason",
        "IF(fault IS NULL, NULL, line_text) AS line_text",
        "IF(fault IS NULL, 'accepted', 'quarantined') AS outcome",
    )
    stored = store.replace_split("tap_lines", classified, "outcome", "feed")
    return stored.filter("outcome = 'accepted'").selectExpr(
        "line_no", *FILE_KEYS, *TAP_FILE_COLUMNS
    )


def load_assignment_files(source_lines: DataFrame, store: ParquetStore) -> DataFrame:
    """Write and return the rows of all error-free assignment files.

    A partial load would silently leave buses without a route, so any error rejects the whole file.
    ``rejected_assignment_files`` lists each with the line number and reason of its first error.
    """
    parsed = parse_lines(source_lines, ["bus_assignments"])
    lines = materialize(parsed.drop("line_text"))
    has_missing_columns = "array_size(missing_columns) > 0"
    errors = lines.filter(f"fault IS NOT NULL OR {has_missing_columns}").selectExpr(
        "file_name",
        "line_no",
        f"IF({has_missing_columns}, 'missing ' || array_join(missing_columns, ','), fault) AS reason",
    )
    first_errors = errors.groupBy("file_name").agg(
        *named_exprs(line_no="min(line_no)", reason="min_by(reason, line_no)")
    )
    store.replace("rejected_assignment_files", first_errors)

    rejected = store.read("rejected_assignment_files", first_errors.schema).select(
        "file_name"
    )
    accepted = null_safe_join(
        lines.filter("is_data"), rejected, ["file_name"], "left_anti"
    ).selectExpr("line_no", "file_name", *FILE_SCHEMAS["bus_assignments"].names)
    store.replace("assignment_lines", accepted)
    return store.read("assignment_lines", accepted.schema)


def validate_files(source_lines: DataFrame) -> DataFrame:
    """Summarize errors per file; line-level results are null if the header is missing columns."""
    is_bad_value = "startswith(fault, 'unreadable')"
    parsed = parse_lines(source_lines, list(FILE_SCHEMAS))
    file_stats = parsed.groupBy(
        *FILE_KEYS, F.array_join("missing_columns", ",").alias("missing")
    ).agg(
        *named_exprs(
            data_lines="count_if(is_data)",
            malformed_lines=f"count_if(NOT {is_bad_value})",
            bad_value_lines=f"count_if({is_bad_value})",
            first_bad_line="min(IF(fault IS NULL, NULL, line_no))",
        )
    )
    line_error_cols = ["malformed_lines", "bad_value_lines", "first_bad_line"]
    return file_stats.selectExpr(
        *FILE_KEYS,
        "data_lines",
        "missing AS missing_columns",
        *[f"IF(missing = '', {name}, NULL) AS {name}" for name in line_error_cols],
        "missing = '' AND first_bad_line IS NULL AS loadable",
    )


@query
def ingest_tap_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse tap files with varying layouts into typed rows, quarantining invalid lines."""
    lines = ParquetTables(spark, data_dir)["source_lines"]
    return load_tap_files(lines, ParquetStore.at(spark, output_dir))


@query
def ingest_assignment_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load bus assignment files with parsed dates, rejecting any file that contains an error."""
    lines = ParquetTables(spark, data_dir)["source_lines"]
    return load_assignment_files(lines, ParquetStore.at(spark, output_dir))


@query
def validate_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source files would fail to load, and why, before running the load."""
    return validate_files(ParquetTables(spark, data_dir)["source_lines"])

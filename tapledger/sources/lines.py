"""Parsing of delivered CSV files that are stored as one row per line.

The files differ in column order and may have extra or missing columns. Each header is mapped to a
list of field positions and joined to the file's lines, so a file of any size is parsed in parallel.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tapledger.functions.csv_values import (
    split_record,
    try_strict_cast,
    nullify_markers,
)
from tapledger.functions.expressions import named_exprs
from tapledger.operators.combine import null_safe_join
from tapledger.schemas import (
    BUS_TAPS,
    DATE,
    SHELTER_TAPS,
    STRING,
    make_schema,
    drop_fields,
)
from tapledger.workspace import materialize

FILE_KEYS = ["feed", "file_name"]
FILE_SCHEMAS = {
    "shelter_taps": drop_fields(SHELTER_TAPS, "line_no"),
    "bus_taps": drop_fields(BUS_TAPS, "line_no"),
    "bus_assignments": make_schema(
        tanggal_realisasi=DATE, bus_body_no=STRING, rute_realisasi=STRING
    ),
}

_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def _sql_string_array(values: Collection[str]) -> str:
    return "array(" + ", ".join(f"'{value}'" for value in values) + ")"


def _parse_headers(
    lines_df: DataFrame, feeds: Collection[str], columns: Collection[str]
) -> DataFrame:
    """Return each file's header line number, field count, missing columns and column positions."""
    required_columns_sql = " ".join(
        f"WHEN '{feed}' THEN {_sql_string_array(FILE_SCHEMAS[feed].names)}"
        for feed in feeds
    )
    position_sql = "IF(array_contains(required, name), CAST(array_position(names, name) AS INT), 0) - 1"
    return (
        lines_df.groupBy(*FILE_KEYS)
        .agg(
            *named_exprs(
                header_line="min(line_no)", header="min_by(line_text, line_no)"
            )
        )
        .withColumn("header", F.regexp_replace("header", _BYTE_ORDER_MARK, ""))
        .withColumn("names", split_record("header"))
        .withColumn("required", F.expr(f"CASE feed {required_columns_sql} END"))
        .selectExpr(
            *FILE_KEYS,
            "header_line",
            "array_size(names) AS width",
            "sort_array(coalesce(array_except(required, names), required)) AS missing_columns",
            f"transform({_sql_string_array(columns)}, name -> {position_sql}) AS positions",
        )
    )


def parse_lines(source_lines_df: DataFrame, feeds: Collection[str]) -> DataFrame:
    """Parse every line of the given feeds into typed columns and flag parse errors.

    ``is_data`` is false for a file's header (its lowest ``line_no``) and for empty lines. On data
    lines, ``fault`` is null or the first that applies of ``missing_columns``, ``broken_quoting``,
    ``surplus_fields`` and ``unreadable <column>``. Short lines are padded with nulls.
    """
    column_types: dict[str, DataType] = {
        f.name: f.dataType for feed in feeds for f in FILE_SCHEMAS[feed]
    }
    cast_columns = [
        name for name, data_type in column_types.items() if data_type != STRING
    ]
    lines_df = source_lines_df.filter(F.col("feed").isin(*feeds))
    headers_df = materialize(_parse_headers(lines_df, feeds, column_types))

    # One transform() instead of a check per column keeps the generated code small enough to compile.
    cells_sql = (
        f"transform(positions, place -> {nullify_markers('get(fields, place)')})"
    )
    raw_value_exprs = [
        f"get(cells, {index}) AS {name}{'_text' if name in cast_columns else ''}"
        for index, name in enumerate(column_types)
    ]
    cast_errors_sql = " ".join(
        f"WHEN {name} IS NULL AND {name}_text IS NOT NULL THEN 'unreadable {name}'"
        for name in cast_columns
    )
    fault_sql = f"""
        CASE
            WHEN NOT is_data THEN NULL
            WHEN array_size(missing_columns) > 0 THEN 'missing_columns'
            WHEN fields IS NULL THEN 'broken_quoting'
            WHEN array_size(fields) > width THEN 'surplus_fields'
            {cast_errors_sql}
        END"""
    is_data = F.expr("line_no > header_line AND line_text != ''")
    return (
        null_safe_join(lines_df, headers_df, FILE_KEYS, "inner")
        .withColumns({"is_data": is_data, "fields": split_record("line_text")})
        .withColumn("cells", F.expr(cells_sql))
        .selectExpr("*", *raw_value_exprs)
        .withColumns(
            {
                name: try_strict_cast(f"{name}_text", column_types[name])
                for name in cast_columns
            }
        )
        .selectExpr(
            "line_no",
            *FILE_KEYS,
            "line_text",
            "is_data",
            "missing_columns",
            f"{fault_sql} AS fault",
            *column_types,
        )
    )

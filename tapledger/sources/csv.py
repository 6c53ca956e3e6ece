"""Readers for the daily job's five CSV sources, each a file or a directory of same-header files."""

import re
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tapledger import files
from tapledger.catalog import query
from tapledger.errors import InputError
from tapledger.functions.csv_values import try_cast, nullify_markers
from tapledger.functions.expressions import named_exprs
from tapledger.operators.combine import union_all
from tapledger.schemas import (
    DOUBLE,
    BOOLEAN,
    INT,
    SOURCE_SCHEMAS,
    STRING,
    require_columns,
    drop_fields,
)
from tapledger.sinks.csv import write_csv_sources
from tapledger.sources.parquet import ParquetTables, Tables
from tapledger.sources.records import (
    IS_BLANK,
    read_header,
    number_lines,
    scan_lines,
    deterministic_splits,
)
from tapledger.workspace import (
    HIGH_COMPRESSION_CODEC,
    run_in_parallel,
    materialize_with_metrics,
    temporary_folder,
)

_RAISED_ERROR_PATTERN = r"\[USER_RAISED_EXCEPTION\] (.*?)\s*SQLSTATE"

# SQL expression summed for a column's control total, by data type.
_CHECKSUM_TEMPLATES = {
    STRING: "length({})",
    INT: "{}",
    BOOLEAN: "CAST({} AS INT)",
    DOUBLE: "CAST({} < 0 AS INT)",
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV with a header, resolving columns by name. Types are inferred if no schema is given.

    Null markers become null, short lines are padded, quoted values may contain line breaks and
    nothing is trimmed. With a schema, files are read in splits and eagerly parsed once into a
    staging table; extra fields, an unclosed quote or a value that cannot be cast raise an
    :class:`InputError`. If the schema has ``line_no``, it is not read from the file but set to the
    line on which the row starts, excluding headers.
    """
    if not files.exists(spark, path):
        raise InputError(f"{path} does not exist")
    if schema is None:
        options = {
            "header": True,
            "escape": '"',
            "multiLine": True,
            "enforceSchema": False,
        }
        raw_df = spark.read.csv(path, inferSchema=True, **options)
        return _replace_null_markers(
            raw_df, [f.name for f in raw_df.schema if f.dataType == STRING]
        )
    try:
        with deterministic_splits(spark):
            return _stage_parsed_rows(scan_lines(spark, path), schema, path).selectExpr(
                *schema.names
            )
    except (PySparkException, Py4JJavaError) as error:
        if error_match := re.search(_RAISED_ERROR_PATTERN, str(error), re.DOTALL):
            raise InputError(error_match.group(1)) from error
        if "MALFORMED_CSV_RECORD" in str(error):
            raise InputError(f"{path} holds a line with surplus fields") from error
        raise


def _stage_parsed_rows(lines_df: DataFrame, schema: StructType, path: str) -> DataFrame:
    """Parse and materialize the rows. Multiline records are reassembled and parsed in a second pass."""
    header = read_header(lines_df)
    file_schema = drop_fields(schema, "line_no")
    require_columns(header, file_schema, path)
    numbered_df = number_lines(lines_df, header, path).filter(
        f"record IS NOT NULL OR NOT {IS_BLANK}"
    )
    classified_df = numbered_df.selectExpr(
        "line_no",
        "record",
        "IF(record IS NULL, value, NULL) AS whole",
        "IF(record IS NULL, NULL, value) AS piece",
    )
    staged_df, metrics = materialize_with_metrics(
        _parse_records(classified_df, header, file_schema, path),
        HIGH_COMPRESSION_CODEC,
        pieces="count(piece)",
    )
    if not metrics["pieces"]:
        return staged_df
    sorted_lines_sql = "array_sort(collect_list(struct(line_no, piece))).piece"
    reassembled_df = (
        staged_df.filter("record IS NOT NULL")
        .groupBy("record")
        .agg(
            *named_exprs(
                line_no="min(line_no)", whole=f"array_join({sorted_lines_sql}, chr(10))"
            )
        )
    )
    multiline_df, _ = materialize_with_metrics(
        _parse_records(reassembled_df, header, file_schema, path),
        HIGH_COMPRESSION_CODEC,
    )
    return union_all([staged_df.filter("record IS NULL"), multiline_df])


def _parse_records(
    records_df: DataFrame, header: list[str], schema: StructType, path: str
) -> DataFrame:
    """Replace the raw record text in the ``whole`` column with typed columns."""
    record_text = F.expr(
        "IF(endswith(whole, chr(13)), left(whole, length(whole) - 1), whole)"
    )
    schema_ddl = ", ".join(f"field_{index} string" for index in range(len(header)))
    fields = F.from_csv(
        record_text, schema_ddl, {"escape": '"', "maxColumns": str(len(header))}
    )
    columns_by_name = {
        name: F.col(f"fields.field_{header.index(name)}") for name in schema.names
    }
    parsed_df = (
        records_df.withColumn("fields", fields)
        .withColumns(columns_by_name)
        .drop("whole", "fields")
    )
    typed_columns = {
        f.name: _cast_or_raise(f, path) for f in schema if f.dataType != STRING
    }
    return _replace_null_markers(parsed_df, schema.names).withColumns(typed_columns)


def _replace_null_markers(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns(
        {name: F.expr(nullify_markers(f"`{name}`")) for name in columns}
    )


def _cast_or_raise(field: StructField, path: str) -> Column:
    error_message = F.concat(
        F.lit(f"{path} holds an unreadable {field.name}: "), field.name
    )
    return F.coalesce(
        try_cast(field.name, field.dataType),
        F.when(F.isnotnull(field.name), F.raise_error(error_message)),
    )


def read_csv_sources(
    spark: SparkSession, input_dir: str, file_names: Mapping[str, str] | None = None
) -> Tables:
    """Read all five sources, each from ``<name>.csv`` unless overridden in ``file_names``.

    Missing or malformed input raises an :class:`InputError` that names the source.
    """

    def read_source(name: str) -> DataFrame:
        file_name = (file_names or {}).get(name, f"{name}.csv")
        try:
            return read_csv(spark, f"{input_dir}/{file_name}", SOURCE_SCHEMAS[name])
        except InputError as error:
            raise InputError(f"source {name}: {error}") from error

    with deterministic_splits(spark):
        return dict(
            zip(SOURCE_SCHEMAS, run_in_parallel(spark, read_source, SOURCE_SCHEMAS))
        )


def compute_control_totals(tables: Tables) -> DataFrame:
    """Compute the row count, null count and checksum of each source column, in one scan per source.

    Depending on the column type, the checksum is the sum of string lengths, the sum of integers,
    the count of true booleans or the count of negative doubles.
    """

    def compute_table_totals(name: str) -> DataFrame:
        column_stats = [f"""named_struct(
                'table_name', '{name}', 'column_name', '{f.name}',
                'row_count', count(*), 'null_count', count(*) - count({f.name}),
                'control_total', coalesce(sum({_CHECKSUM_TEMPLATES[f.dataType].format(f.name)}), 0)
            )""" for f in drop_fields(SOURCE_SCHEMAS[name], "line_no")]
        return tables[name].selectExpr(f"inline(array({', '.join(column_stats)}))")

    return union_all(compute_table_totals(name) for name in SOURCE_SCHEMAS)


@query
def load_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the five source tables through CSV and return control totals per column."""
    with temporary_folder(spark) as temp_dir:
        write_csv_sources(spark, ParquetTables(spark, data_dir), temp_dir)
        return compute_control_totals(read_csv_sources(spark, temp_dir))

"""CSV output: large tables as directories of ordered part files, reports as single sorted files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger import files
from tapledger.functions.csv_values import format_record
from tapledger.functions.expressions import named_exprs
from tapledger.operators.combine import union_all
from tapledger.schemas import SOURCE_SCHEMAS
from tapledger.sources.parquet import Tables
from tapledger.workspace import run_in_parallel, temporary_folder

# Gzip files are not splittable, so cap the number of records per file.
GZIP_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "250000",
}


def write_csv_parts(rows: DataFrame, path: str, **options: str) -> None:
    """Write a table of any size as part files, sorting by and dropping ``line_no`` if present."""
    if "line_no" in rows.columns:
        rows = rows.orderBy("line_no").drop("line_no")
    rows.write.options(**options).csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_csv_sources(spark: SparkSession, tables: Tables, output_dir: str) -> None:
    """Export the daily job's five source tables, each as a directory of gzipped CSV part files."""

    def export_table(name: str) -> None:
        write_csv_parts(tables[name], f"{output_dir}/{name}.csv", **GZIP_WRITE_OPTIONS)

    run_in_parallel(spark, export_table, SOURCE_SCHEMAS)


def write_csv_file(
    report_df: DataFrame, sort_columns: Sequence[str], output_dir: str, file_name: str
) -> str:
    """Write a single sorted CSV file with a header, creating its directory, and return its path.

    A single task writes the file, so use this for aggregated reports and :func:`write_csv_parts` for
    tables that grow with tap volume. An existing file is replaced only once the new one is complete.
    """
    spark = report_df.sparkSession
    header_df = spark.range(0, 1, 1, 1).select(
        F.lit(",".join(report_df.columns)).alias("_record")
    )
    records_df = report_df.select(
        format_record(report_df.schema).alias("_record"), *sort_columns
    )
    lines_df = union_all([header_df, records_df.withColumn("_is_data", F.lit(True))])
    sorted_df = (
        lines_df.repartition(1)
        .sortWithinPartitions("_is_data", *sort_columns)
        .select("_record")
    )
    path = f"{output_dir}/{file_name}"
    with temporary_folder(spark, output_dir) as staging_dir:
        sorted_df.write.text(staging_dir, compression="none")
        (part_file,) = files.matching(spark, f"{staging_dir}/part-*")
        files.move(spark, part_file, path)
    return path


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read raw records from report files as ``file_name``, 1-based ``line_pos`` and ``line_text``.

    A line that starts inside a quoted value is appended to the previous record.
    """
    file_window = "OVER (PARTITION BY file_name ORDER BY block, position ROWS UNBOUNDED PRECEDING)"
    lines_df = spark.read.text(list(paths), lineSep="\n").selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        "regexp_count(value, '\"') AS quotes",
        "value",
    )
    sorted_lines_sql = "array_sort(collect_list(struct(block, position, value))).value"
    return (
        lines_df.selectExpr(
            "*", f"(sum(quotes) {file_window} - quotes) % 2 = 0 AS starts_record"
        )
        .selectExpr("*", f"sum(CAST(starts_record AS INT)) {file_window} AS line_pos")
        .groupBy("file_name", "line_pos")
        .agg(*named_exprs(line_text=f"array_join({sorted_lines_sql}, chr(10))"))
    )

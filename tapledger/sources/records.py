"""Line numbering for CSV files that are read in splits and may contain multiline quoted values.

The first pass counts the lines in each split, which determines the global line numbers, and finds
the lines with an odd number of quotes, where a multiline record can start or end. The second pass
then assigns each line to its record without a shuffle.
"""

import csv
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.errors import InputError
from tapledger.functions.expressions import named_exprs
from tapledger.operators.timeline import Timeline, apply_over_timelines
from tapledger.workspace import default_settings, materialize, materialize_with_metrics

# Matches complete fields followed by an unclosed quoted field. A mid-field quote is a literal.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)
IS_BLANK = r"value IN ('', '\r')"

_SPLIT_KEYS = ["file", "block"]


def deterministic_splits(spark: SparkSession):
    """Return a context manager that keeps file splits stable even if the executor count changes."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return default_settings(spark, {"spark.sql.files.minPartitionNum": parallelism})


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as ``value``, with its split and an ``id`` that is sequential within the split."""
    return spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS id",
        "value",
    )


def read_header(lines_df: DataFrame) -> list[str]:
    """Return the column names from the header of one file, or an empty list if all files are empty."""
    header_row = lines_df.filter(f"block = 0 AND NOT {IS_BLANK}").head()
    return next(csv.reader(header_row.value.splitlines())) if header_row else []


def _natural_sort_key(name: str) -> list:
    return [
        int(part) if part.isdecimal() else part for part in re.split(r"(\d+)", name)
    ]


def _compute_split_offsets(spark: SparkSession, splits: list) -> DataFrame:
    """Return each split's ``header`` line ID, if any, and the ``shift`` from ID to line number."""
    offsets, preceding_lines = [], 0
    for split in sorted(
        splits, key=lambda split: (_natural_sort_key(split.file), split.block)
    ):
        first_data_id = split.first if split.header is None else split.header + 1
        offsets.append(split.asDict() | {"shift": preceding_lines + 1 - first_data_id})
        preceding_lines += split.last + 1 - first_data_id
    arrow_types = {
        "file": pa.string(),
        **dict.fromkeys(("block", "header", "shift"), pa.int64()),
    }
    return spark.createDataFrame(pa.Table.from_pylist(offsets, pa.schema(arrow_types)))


def _find_multiline_records(odd_quote_lines_df: DataFrame, path: str) -> DataFrame:
    """Map each ``line_no`` in a multiline record to the record's first line number, as ``record``.

    A line with an odd quote count that cannot open a quoted field resets the state to unquoted.
    The odd-quote lines after it alternate between opening and closing a field.
    """

    def pair_quote_lines(df: DataFrame, timeline: Timeline) -> DataFrame:
        ranked_df = timeline.with_running(
            timeline.with_next(df, "line_no"), "rank", "sum", "1"
        )
        with_reset_df = timeline.with_running(
            ranked_df, "since", "min", "IF(can_open, 0, -rank)"
        )
        opening_lines_df = with_reset_df.filter("(rank + since) % 2 = 1")
        return opening_lines_df.selectExpr(
            "line_no AS record", "next_line_no AS last_line"
        )

    records_df, metrics = materialize_with_metrics(
        apply_over_timelines(
            odd_quote_lines_df, Timeline(["file"], ["line_no"]), pair_quote_lines
        ),
        unclosed="min(IF(last_line IS NULL, record, NULL))",
    )
    if metrics["unclosed"]:
        raise InputError(
            f"{path} never closes the quote opened in line {metrics['unclosed']}"
        )
    return records_df.selectExpr(
        "record", "explode(sequence(record, last_line)) AS line_no"
    )


def number_lines(lines_df: DataFrame, header: list[str], path: str) -> DataFrame:
    """Return the data lines as ``line_no``, ``value`` and, for multiline records, ``record``.

    Lines are numbered from 1 across files in natural file name order, so the numbering depends
    neither on the splits nor on how rows are distributed across files. Evaluate the result within
    the same :func:`deterministic_splits` context. Evaluation fails if a file has a different header.
    """
    has_odd_quotes = (
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
    )
    can_open_quote = f"odd_id IS NOT NULL AND value RLIKE r'{_UNCLOSED_QUOTE_PATTERN}'"
    index_df = materialize(
        lines_df.withColumn("odd_id", F.expr(f"IF({has_odd_quotes}, id, NULL)"))
        .groupBy(*_SPLIT_KEYS, "odd_id", *named_exprs(can_open=can_open_quote))
        .agg(
            *named_exprs(
                first="min(id)",
                last="max(id)",
                header=f"min(IF(block = 0 AND NOT {IS_BLANK}, id, NULL))",
            )
        )
    )
    # Safe to broadcast: one row per split, and Spark already holds as many entries to plan the scan.
    split_aggs = named_exprs(
        first="min(first)", last="max(last)", header="min(header)", odd="count(odd_id)"
    )
    splits = index_df.groupBy(*_SPLIT_KEYS).agg(*split_aggs).collect()
    offsets_df = F.broadcast(_compute_split_offsets(lines_df.sparkSession, splits))

    is_expected_header = F.translate("value", '"\r', "") == ",".join(header).replace(
        '"', ""
    )
    is_data = (
        F.when(F.isnull("shift"), F.raise_error(f"{path} changed while it was read"))
        .when(F.isnull("header") | (F.col("id") > F.col("header")), True)
        .when((F.col("id") < F.col("header")) | is_expected_header, False)
        .otherwise(F.raise_error(f"{path} has parts with different headers"))
    )
    data_lines_df = lines_df.join(offsets_df, _SPLIT_KEYS, "left").filter(is_data)
    numbered_df = data_lines_df.selectExpr("id + shift AS line_no", "value")
    if not any(split.odd for split in splits):
        return numbered_df.withColumn("record", F.lit(None).cast("long"))
    odd_quote_lines_df = index_df.filter("odd_id IS NOT NULL").join(
        offsets_df, _SPLIT_KEYS
    )
    odd_quote_lines_df = odd_quote_lines_df.selectExpr(
        "file", "odd_id + shift AS line_no", "can_open"
    )
    return numbered_df.join(
        _find_multiline_records(odd_quote_lines_df, path), "line_no", "left"
    )

"""Helpers for reading corpus tables and joining per-document decisions back to the documents.

Operators make their decisions on narrow rows of hashes and counts. Document text is shuffled at
most once, when :func:`apply_decisions` joins the decisions back to it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD_REGEX = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_REGEX)).cast("long")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _unique_column_name(name: str, docs: DataFrame) -> str:
    existing_names = {column.lower() for column in docs.columns}
    return _unique_column_name(f"_{name}", docs) if name in existing_names else name


def row_key(docs: DataFrame) -> Column:
    """Build a non-null key that only identical rows share. It sorts by ``doc_id``, nulls last."""
    columns = [F.col(_quote_identifier(name)) for name in docs.columns]
    hash_inputs = [
        part for column in columns for part in (column.isNull(), column.cast("string"))
    ]
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64(*hash_inputs).alias("content"),
    ).alias("row_key")


def apply_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join ``docs`` to ``decisions`` on :func:`row_key`, returning one document per decision row.

    Other columns of ``decisions`` are added, replacing any with the same name. Identical rows are
    deduplicated before the shuffle, so ``decisions`` alone determines how often each one appears.
    """
    added_cols = [name for name in decisions.columns if name != "row_key"]
    key_col, row_number_col = (
        _unique_column_name(name, docs) for name in ("row_key", "occurrence")
    )
    # Match the key types exactly so that the join needs no cast and reuses the window's shuffle.
    distinct_docs = (
        docs.withColumn(
            key_col, row_key(docs).cast(decisions.schema["row_key"].dataType)
        )
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col, *added_cols)
    )
    # Decisions scale with the corpus, so never broadcast them. Use a sort-merge join, since the
    # documents are already sorted.
    return distinct_docs.join(
        decisions.withColumnRenamed("row_key", key_col).hint("merge"), key_col
    ).drop(key_col)

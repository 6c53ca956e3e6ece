"""Small test corpora. All texts, addresses and credentials in them are synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we zi ön ña".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key document occurrence fingerprint component size tokens group copies score cell spans "
    "matches host path template tree verdict kept shard a.b"
).split()


def make_text(seed, num_words: int) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


LONG_TEXT = "\n".join(make_text(f"long {line}", 12) for line in range(8000))

# Nulls in every column, empty and very long texts, duplicate rows, and one id with two texts.
EDGE_CASE_DOCUMENTS = [
    (901, None, "a"),
    (902, "", None),
    (903, " \t\n", "a"),
    (None, make_text("no id", 30), "b"),
    (None, None, None),
    (904, make_text("twice", 30), "b"),
    (904, make_text("twice", 30), "b"),
    (905, make_text("one", 30), "a"),
    (905, make_text("other", 30) + " 𝄞 \0 İ", "a"),
    (906, LONG_TEXT, "b"),
]


def table(
    spark: SparkSession, rows: Sequence[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame from tuples, padding short tuples with nulls."""
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def _with_extra_columns(df: DataFrame) -> DataFrame:
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("key"), F.lit(1)).alias("meta")
    )


def documents(spark: SparkSession, rows: Sequence[tuple] = ()) -> DataFrame:
    """Create a DataFrame of id, text and source, plus columns that collide with internal names."""
    return _with_extra_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())
    )


def pages(spark: SparkSession, rows: Sequence[tuple] = ()) -> DataFrame:
    """Create a DataFrame of id, URL and HTML, plus columns that collide with internal names."""
    return _with_extra_columns(
        table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    )


def read_sample_rows(sample_dir: str, name: str) -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()


def collect_ids(rows) -> list:
    """Return the first value of each row, sorted with nulls first."""
    return sorted(
        (row[0] for row in rows), key=lambda value: (value is not None, value)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

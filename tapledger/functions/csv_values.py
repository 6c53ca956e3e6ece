"""Column expressions for parsing and formatting CSV values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tapledger.functions.times import try_service_date

# Strings that export tools write for a missing value.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A field is either fully quoted, with embedded quotes doubled, or contains no quotes.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

_TYPE_PATTERNS = {
    IntegerType(): r"\A[+-]?[0-9]++(\.0)?\z",
    BooleanType(): r"\A(?i:true|false)\z",
    DoubleType(): r"\A[+-]?[0-9]++(\.[0-9]++)?\z",
}


def nullify_markers(expression: str) -> str:
    """Return SQL that converts empty strings and null markers in ``expression`` to null."""
    markers = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return f"IF({expression} IN ({markers}), NULL, {expression})"


def split_record(column: str) -> Column:
    """Split the CSV record in ``column`` into unquoted fields, or null if its quoting is malformed.

    ``from_csv`` silently repairs malformed quotes, so it cannot be used to detect corrupt records.
    """
    return F.expr(rf"""
        CASE
            WHEN NOT contains({column}, '"') THEN split({column}, ',')
            WHEN {column} RLIKE r'\A{_FIELD}(?:,{_FIELD})*+\z' THEN transform(
                regexp_extract_all(concat({column}, ','), r'({_FIELD}),'),
                field -> IF(
                    startswith(field, '"'),
                    replace(substr(field, 2, length(field) - 2), '""', '"'),
                    field
                )
            )
        END
    """)


def try_cast(column: str, data_type: DataType) -> Column:
    """Cast a string column using Spark's rules, or return null; integers may end in ``.0``."""
    value = column
    if isinstance(data_type, IntegerType):
        value = f"IF(endswith({column}, '.0'), left({column}, length({column}) - 2), {column})"
    return F.expr(f"try_cast({value} AS {data_type.simpleString()})")


def try_strict_cast(column: str, data_type: DataType) -> Column:
    """Like :func:`try_cast`, but return null unless the value is in the type's standard format."""
    if isinstance(data_type, DateType):
        return try_service_date(column)
    return F.when(
        F.rlike(column, F.lit(_TYPE_PATTERNS[data_type])), try_cast(column, data_type)
    )


def format_record(schema: StructType) -> Column:
    """Format a row as a CSV record with ``True``/``False``, ISO dates and minimal quoting."""
    return F.concat_ws(
        ",", *[F.coalesce(_format_field(field), F.lit("")) for field in schema]
    )


def _format_field(field: StructField) -> Column:
    text = F.expr(f"CAST(`{field.name}` AS STRING)")
    if isinstance(field.dataType, BooleanType):
        return F.initcap(text)
    if not isinstance(field.dataType, StringType):
        return text
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)

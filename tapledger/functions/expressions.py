"""Helpers for building columns from SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_exprs(**expressions: str) -> list[Column]:
    """Alias each expression by keyword: ``named_exprs(taps="count(*)")`` is ``count(*) AS taps``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def sum_exprs(*columns: str) -> dict[str, str]:
    """Return keyword arguments for :func:`named_exprs` that sum each column under its own name."""
    return {column: f"sum({column})" for column in columns}


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value

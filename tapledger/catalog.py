"""Registry of named queries and their reference SQL definitions.

A query is a function that takes a Spark session and a directory of Parquet input tables. If its
result can be expressed in SQL, ``sql/<name>.sql`` next to its module defines it in DuckDB's
dialect. These files favor readability over scalability, and the tests check each Spark job against
its reference SQL.
"""

import functools
import importlib
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGE = Path(__file__).parent
_QUERY_PACKAGES = ("analytics", "models", "plans", "quality", "sources", "streaming")
_QUERIES: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a function of ``(spark, data_dir)`` as a CLI query under its own name."""
    _QUERIES[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Import the query modules and return all registered queries, keyed by name."""
    for package in _QUERY_PACKAGES:
        for module in pkgutil.iter_modules(
            [str(_PACKAGE / package)], f"{__package__}.{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_QUERIES.items()))


@functools.cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in _PACKAGE.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    header = re.search(r"^-- uses: (.+)$", _load_sql_statements()[name], re.MULTILINE)
    direct_deps = header.group(1).split(", ") if header else []
    return list(
        dict.fromkeys(
            cte_name
            for dep in direct_deps
            for cte_name in [*_resolve_dependencies(dep), dep]
        )
    )


def has_sql(name: str) -> bool:
    """Return whether the query has a reference SQL definition."""
    return name in _load_sql_statements()


def sql_definition(name: str) -> str:
    """Return the query's reference SQL, with its ``-- uses:`` dependencies prepended as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_load_sql_statements()[cte_name]})"
        for cte_name in [*_resolve_dependencies(name), name]
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

"""Deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    ``order_by`` holds SQL sort expressions, and null is treated as a regular key. Spark applies the
    limit on both sides of the shuffle, so each input task emits at most ``n`` rows per key
    regardless of skew.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    ranked = df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}")
    return ranked.filter(f"{rank_col} <= {n}")


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``order_by``; ``dropDuplicates`` keeps an arbitrary one."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")

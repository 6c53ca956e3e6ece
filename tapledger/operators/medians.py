"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tapledger.functions.expressions import named_exprs
from tapledger.operators.combine import null_safe_join


def _find_median_bins(df: DataFrame, keys: Sequence[str], bin_expr: str) -> DataFrame:
    """Return the ``low`` and ``high`` bins that contain each key's middle values.

    In the input, ``smaller`` and ``larger`` count the values already excluded from ``df``. In the
    result, they count the values below and above the returned bins.
    """
    histogram = df.groupBy(*keys, "smaller", "larger", *named_exprs(bin=bin_expr)).agg(
        *named_exprs(n="count(*)")
    )
    partition_by = f"PARTITION BY {', '.join(keys)}"
    return (
        histogram.selectExpr(
            *keys,
            "bin",
            "n",
            f"smaller + sum(n) OVER ({partition_by} ORDER BY bin) - n AS before",
            f"smaller + sum(n) OVER ({partition_by}) + larger AS size",
        )
        .filter("2 * before <= size AND 2 * (before + n) >= size")
        .groupBy(*keys, "size")
        .agg(
            *named_exprs(
                low="min(bin)",
                high="max(bin)",
                smaller="min(before)",
                larger="size - max(before + n)",
            )
        )
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, bin_widths: Sequence[float]
) -> DataFrame:
    """Return the group ``size`` and exact ``median`` of a non-null column per key.

    Even-sized groups use the mean of the two middle values. Spark's ``median`` holds all distinct
    values of a group in one task's memory. This instead narrows the range using histograms with
    decreasing ``bin_widths``, which are partially aggregated before the shuffle. Only the values in
    the final median bins are sorted.
    """
    candidates = df.selectExpr("*", "0L AS smaller", "0L AS larger")
    for width in bin_widths:
        bin_expr = f"floor({value_col} / {width}D)"
        with_bounds = null_safe_join(
            df, _find_median_bins(candidates, keys, bin_expr), keys, "inner"
        )
        candidates = with_bounds.filter(f"{bin_expr} BETWEEN low AND high")
    return _find_median_bins(candidates, keys, value_col).selectExpr(
        *keys, "size", "(low + high) / 2 AS median"
    )

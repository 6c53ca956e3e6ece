"""Distributed prefix sums over groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapledger.operators.combine import null_safe_join

# Fixed rather than read from the session config, so that results do not depend on the cluster.
NUM_BUCKETS = 1024


def hash_bucket(key: Column | str, seed: int = 0) -> Column:
    """Hash the key into one of ``NUM_BUCKETS`` buckets."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(NUM_BUCKETS))


def with_prefix_sum(
    df: DataFrame,
    value_col: str,
    group_col: str,
    bucket_cols: Sequence[str],
    order_col: str,
) -> DataFrame:
    """Add ``sum_before``, the exclusive prefix sum of ``value_col`` within each ``group_col``.

    Rows are ordered by ``bucket_cols`` and then by ``order_col``. Each window partition covers only
    one bucket. Bucket offsets are computed recursively as a prefix sum over the bucket totals.
    """
    partition_cols = [group_col, *bucket_cols]
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bucket_prefix_sum = F.sum(value_col).over(running_window) - F.col(value_col)
    if not bucket_cols:
        return df.withColumn("sum_before", bucket_prefix_sum)
    totals_df = df.groupBy(*partition_cols).agg(F.sum(value_col).alias(value_col))
    offsets_df = with_prefix_sum(
        totals_df, value_col, group_col, bucket_cols[:-1], bucket_cols[-1]
    ).drop(value_col)
    joined_df = null_safe_join(df, offsets_df, partition_cols, "inner")
    return joined_df.withColumn("sum_before", F.col("sum_before") + bucket_prefix_sum)

"""Sharding by vector bin packing, which balances bytes, tokens and rows jointly.

Document groups are processed in descending order of size. Each is assigned to the shard that
maximizes the dot product of the group's demand and the shard's residual capacity (Panigrahy et al.,
"Heuristics for Vector Bin Packing", 2011).

To parallelize this, groups are hash-partitioned into lanes of bounded size, and each lane packs its
own proportional share of every shard's residual capacity. An unusually large group would overflow
that share, so groups are assigned in size tiers, largest first, with each tier using the capacity
left by the previous tiers.
"""

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.llm.corpus import apply_decisions, row_key, text_or_empty, word_count
from tapledger.llm.prefix_sums import hash_bucket, with_prefix_sum
from tapledger.operators.combine import union_all
from tapledger.workspace import materialize, materialize_with_metrics

# Demand dimensions and their weights in the dot product. When the dimensions conflict, as with
# many empty documents, balancing bytes takes priority.
DIMENSION_WEIGHTS = {"size": 4.0, "tokens": 1.0, "rows": 1.0}


def pack_best_fit(
    demands: np.ndarray, capacity: np.ndarray, passes: int = 4
) -> np.ndarray:
    """Greedily assign each demand to the bin whose residual has the highest dot product with it.

    Each subsequent pass removes and reassigns every demand by the same rule, which never increases
    the weighted sum of squared residuals.
    """
    residual = capacity.copy()
    weighted_demands = demands * np.array(list(DIMENSION_WEIGHTS.values()))
    bins = np.empty(len(demands), np.int32)
    for pass_idx, (item_idx, demand) in itertools.product(
        range(passes), enumerate(demands)
    ):
        if pass_idx:
            residual[bins[item_idx]] += demand
        bins[item_idx] = best_bin = (residual @ weighted_demands[item_idx]).argmax()
        residual[best_bin] -= demand
    return bins


def _pack_tier(groups_df: DataFrame, num_lanes: int, residual: np.ndarray) -> DataFrame:
    """Assign each group a ``shard``, given the shards' residual capacity per dimension."""
    capacity_shares = np.maximum(residual, np.finfo(float).eps)
    capacity_shares /= capacity_shares.sum(axis=0)

    def pack_lane(key: tuple[pa.Scalar, ...], lane: pa.Table) -> pa.Table:
        lane = lane.sort_by([("bulk", "descending"), ("group", "ascending")])
        demands = np.column_stack([lane[name].to_numpy() for name in DIMENSION_WEIGHTS])
        # Rotate the shard order per lane so that tie-breaking is not biased towards any shard.
        shard_order = np.roll(
            np.arange(len(capacity_shares), dtype=np.int32), -key[0].as_py()
        )
        bins = pack_best_fit(
            demands, capacity_shares[shard_order] * demands.sum(axis=0)
        )
        return lane.select(["group", *DIMENSION_WEIGHTS]).append_column(
            "shard", pa.array(shard_order[bins])
        )

    grouped_by_lane = groups_df.withColumn(
        "lane", F.pmod(F.xxhash64("group"), F.lit(num_lanes))
    ).groupBy("lane")
    schema = groups_df.select(
        "group", *DIMENSION_WEIGHTS, F.lit(None).cast("int").alias("shard")
    ).schema
    return grouped_by_lane.applyInArrow(pack_lane, schema)


def _assign_groups_to_shards(
    groups_df: DataFrame, row_count: int, num_shards: int, lane_groups: int
) -> DataFrame:
    """Return each ``group`` with its ``shard``. Demands are given as fractions of the corpus total."""
    mean_demand = sum(F.col(name) for name in DIMENSION_WEIGHTS) / len(
        DIMENSION_WEIGHTS
    )
    # With this ratio, even a tier's largest group uses only a quarter of a lane's per-shard load.
    tier_ratio = max(2.0, lane_groups / num_shards / 4)
    tier = F.floor(F.log(tier_ratio, F.greatest(mean_demand * row_count, F.lit(1.0))))
    tiered_df = materialize(groups_df.withColumns({"bulk": mean_demand, "tier": tier}))
    tier_counts = sorted(tiered_df.groupBy("tier").count().collect(), reverse=True) or [
        (0, 1)
    ]

    residual = np.full((num_shards, len(DIMENSION_WEIGHTS)), 1 / num_shards)
    assignment_dfs: list[DataFrame] = []
    for tier_id, group_count in tier_counts:
        if assignment_dfs:
            for shard, *load in (
                assignment_dfs[-1].groupBy("shard").sum(*DIMENSION_WEIGHTS).collect()
            ):
                # Round away floating-point differences caused by nondeterministic summation order.
                residual[shard] -= np.round(load, 9)
        tier_groups_df = tiered_df.filter(F.col("tier") == tier_id)
        assignment_dfs.append(
            materialize(
                _pack_tier(
                    tier_groups_df, math.ceil(group_count / lane_groups), residual
                )
            )
        )
    return union_all(assignment_dfs).select("group", "shard")


def plan_shards(
    docs_df: DataFrame,
    num_shards: int,
    keep: Sequence[Column | str] = ("doc_id",),
    group: Column | None = None,
    tokens: Column | None = None,
    lane_groups: int = 16_384,
) -> DataFrame:
    """Assign each document a ``shard`` and a ``slot``, its contiguous zero-based index in the shard.

    Returns one row per input row: the ``keep`` columns, ``size`` (UTF-8 bytes plus one for a
    separator), ``tokens`` (word count by default; pass any tokenizer's count), ``shard`` and ``slot``.
    Rows within a shard are in deterministic pseudo-random order, and results do not depend on the
    input partitioning.

    Documents with the same ``group`` (the text by default) are co-located in one shard. Null and
    empty values form one group, and duplicate rows each get their own slot. A group is split only if
    it alone exceeds a shard's capacity, regardless of its row count. Each task packs about
    ``lane_groups`` groups, which should be many times the number of shards.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    text = text_or_empty()
    group_key = text if group is None else F.coalesce(group.cast("string"), F.lit(""))
    tokens = (
        word_count(text)
        if tokens is None
        else F.coalesce(tokens.cast("long"), F.lit(0))
    )
    sized_df, totals = materialize_with_metrics(
        docs_df.select(
            F.struct(*keep).alias("kept"),
            F.unhex(F.md5(group_key)).alias("group"),
            (F.octet_length(text).cast("long") + 1).alias("size"),
            tokens.alias("tokens"),
            F.lit(1).cast("long").alias("rows"),
        ),
        **{name: f"greatest(sum(`{name}`), 1)" for name in DIMENSION_WEIGHTS},
    )
    share_aggs = [
        (F.sum(name) / totals[name]).alias(name) for name in DIMENSION_WEIGHTS
    ]

    # Safe to collect: fewer than ``num_shards`` groups can be oversized in each dimension.
    oversized_df = (
        sized_df.groupBy("group")
        .agg(*share_aggs)
        .filter(F.greatest(*DIMENSION_WEIGHTS) > 1 / num_shards)
    )
    is_oversized = F.col("group").isin([row.group for row in oversized_df.collect()])
    salted_key = F.concat(
        "group", hash_bucket("kept", seed=1).cast("string").cast("binary")
    )
    salted_df = sized_df.withColumn(
        "group", F.when(is_oversized, salted_key).otherwise(F.col("group"))
    )

    assignments_df = _assign_groups_to_shards(
        salted_df.groupBy("group").agg(*share_aggs),
        totals["rows"],
        num_shards,
        lane_groups,
    )
    sharded_df = materialize(salted_df.join(assignments_df, "group").drop("group"))
    bucketed_df = sharded_df.withColumn("slice", hash_bucket("kept"))
    indexed_df = with_prefix_sum(bucketed_df, "rows", "shard", ["slice"], "kept")
    return indexed_df.select(
        "kept.*", "size", "tokens", "shard", F.col("sum_before").alias("slot")
    )


def shard_documents(docs_df: DataFrame, num_shards: int, **options) -> DataFrame:
    """Add the ``shard`` and ``slot`` columns from :func:`plan_shards` to every input row."""
    plan_df = plan_shards(docs_df, num_shards, keep=[row_key(docs_df)], **options)
    return apply_decisions(docs_df, plan_df.select("row_key", "shard", "slot"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with file names sorting in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)

"""Mix sources to target weights using systematic sampling (Madow, 1949).

The expected copy counts of a source's documents form consecutive intervals, shifted by a single
random offset. A document is emitted once for each integer in its interval, which equals its
expected copy count rounded down or up. Documents are sorted by size so that rounding errors cancel:
each source deviates from its target by less than the size of its longest document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapledger.llm.corpus import apply_decisions, row_key, text_or_empty, word_count
from tapledger.llm.prefix_sums import hash_bucket, with_prefix_sum
from tapledger.operators.combine import null_safe_join
from tapledger.workspace import materialize, materialize_with_metrics

# Fixed-point scale: expected copies are multiples of 1 / ONE_COPY, so sums are order-independent.
ONE_COPY = 10**12

Weights = Callable[[Column], Column]


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Look up weights by source name. Unlisted sources get weight 0 and are excluded."""

    def get_weight(source: Column) -> Column:
        cases = [
            F.when(source.eqNullSafe(name), value) for name, value in weights.items()
        ]
        return F.coalesce(*cases, F.lit(0))

    return get_weight


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign the ``cycle`` weights round-robin to sources sorted by code point, nulls last."""

    def get_weight(source: Column) -> Column:
        rank = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit([float(weight) for weight in cycle])[rank % len(cycle)]

    return get_weight


def compute_source_targets(
    sized_df: DataFrame, weights: Weights, share: float, max_copies: int
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and the ``target`` size to sample from it.

    The budget, ``share`` of the total size, is allocated by weight. Each source is capped at
    ``max_copies`` repetitions, and the excess is redistributed until no source exceeds its cap.
    """
    source_sizes_df = sized_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df, metrics = materialize_with_metrics(
        source_sizes_df.withColumn("weight", weights(F.col("source")).cast("double")),
        size="coalesce(sum(source_size), 0)",
        weight="coalesce(sum(weight), 0)",
        lightest="coalesce(min(weight), 0)",
    )
    if metrics["lightest"] < 0:
        raise ValueError("a source cannot have a negative weight")
    budget = share * metrics["size"]
    size_cap = F.col("source_size") * max_copies

    size_per_weight = 0.0
    num_capped = 0
    capped_size = 0
    uncapped_weight = metrics["weight"]
    while uncapped_weight:
        size_per_weight = max(size_per_weight, (budget - capped_size) / uncapped_weight)
        is_capped = F.col("weight") * size_per_weight > size_cap
        new_num_capped, capped_size, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, size_cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if new_num_capped == num_capped:
            break
        num_capped = new_num_capped
    target = F.least(F.col("weight") * size_per_weight, size_cap.cast("double"))
    return sources_df.select("source", "source_size", target.alias("target"))


def plan_mix(
    docs_df: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    Returns one row per input row: ``row_key``, ``doc_id``, ``source``, ``size`` (word count by
    default), ``source_size``, ``target``, ``expected_copies`` and ``copies``. The same rows and seed
    produce the same plan on any cluster.

    A null source is treated as a separate source. Null or empty text has size 0 and is sampled
    normally, unless its entire source has size 0, in which case nothing is sampled from that source.
    Duplicate rows are sampled individually.
    """
    size = (
        word_count(text_or_empty())
        if size is None
        else F.coalesce(size.cast("long"), F.lit(0))
    )
    source = F.col("source").cast("string")
    sized_df = materialize(
        docs_df.select(row_key(docs_df), source.alias("source"), size.alias("size"))
    )

    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    sources_df = compute_source_targets(
        sized_df, weights, share, max_copies
    ).withColumns(
        {
            "expected_copies": sampling_rate,
            "stretch": (sampling_rate * ONE_COPY).cast("decimal(18, 0)"),
            "shift": F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(ONE_COPY)),
        }
    )
    joined_df = null_safe_join(
        sized_df.withColumn("slice", hash_bucket("row_key", seed)),
        sources_df,
        ["source"],
    )
    cumulative_df = with_prefix_sum(
        joined_df, "stretch", "source", ["size", "slice"], "row_key"
    )
    start_expr = "shift + sum_before"
    return cumulative_df.selectExpr(
        "row_key",
        "row_key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "expected_copies",
        f"int(({start_expr} + stretch) div {ONE_COPY} - ({start_expr}) div {ONE_COPY}) AS copies",
    )


def mix_sources(docs_df: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return the mixed corpus, with each document repeated unchanged according to :func:`plan_mix`."""
    plan_df = plan_mix(docs_df, weights, **options)
    sampled_keys_df = plan_df.select(
        F.explode(F.array_repeat("row_key", "copies")).alias("row_key")
    )
    return apply_decisions(docs_df, sampled_keys_df)

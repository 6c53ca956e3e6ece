"""Skew-tolerant lag, lead and running aggregates over each key's ordered rows.

A window sorts all rows of a key in one task. That works for a typical card, but not for a staff
card that accounts for a large share of the table. :func:`apply_over_timelines` therefore uses two
code paths: plain windows for regular keys, and for hot keys, range slices that are sorted in
parallel and reconciled at their boundaries. Both give exact results, so the choice of hot keys
affects performance only.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.operators.combine import null_safe_join, union_all
from tapledger.workspace import materialize, materialize_with_metrics

MIN_CROWD = 10_000
SAMPLE_RATE = 0.01
SLICES_PER_PARTITION = 4

_FRAME_THROUGH_CURRENT_ROW = "ROWS UNBOUNDED PRECEDING"
_FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_OFFSET_FUNCTIONS = {"previous": "lag", "next": "lead"}
_REVERSE_OFFSET_FUNCTIONS = {"previous": "lead", "next": "lag"}
_CARRY_TEMPLATES = {"sum": "{} + coalesce(_carry, 0)", "min": "least({}, _carry)"}


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``keys`` and sorted ascending by ``order``.

    The ``order`` columns must be non-null and must not tie within a key.
    """

    keys: Sequence[str]
    order: Sequence[str]

    @property
    def columns(self) -> list[str]:
        """The columns that must be preserved between operations on this timeline."""
        return [*self.keys, *self.order]

    def with_previous(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous_<column>`` from the preceding row, null on a key's first row."""
        return self._with_neighbour(rows, "previous", columns)

    def with_next(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add ``next_<column>`` from the following row, null on a key's last row."""
        return self._with_neighbour(rows, "next", columns)

    def with_running(
        self, rows: DataFrame, name: str, agg_func: str, value_expr: str
    ) -> DataFrame:
        """Add the running ``sum`` or ``min`` of a non-null SQL expression, current row included."""
        window = self._over(self.keys, _FRAME_THROUGH_CURRENT_ROW)
        return rows.selectExpr("*", f"{agg_func}({value_expr}) {window} AS {name}")

    def _over(self, partition_cols: Sequence[str], frame: str = "") -> str:
        partition_by = ", ".join(partition_cols)
        order_by = ", ".join(self.order)
        return f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame})"

    def _shifted(
        self, partition_cols: Sequence[str], direction: str, columns: Sequence[str]
    ) -> list[str]:
        return [
            f"{_OFFSET_FUNCTIONS[direction]}({c}) {self._over(partition_cols)} AS {direction}_{c}"
            for c in columns
        ]

    def _with_neighbour(
        self, rows: DataFrame, direction: str, columns: Sequence[str]
    ) -> DataFrame:
        return rows.selectExpr("*", *self._shifted(self.keys, direction, columns))


class SlicedTimeline(Timeline):
    """A timeline range-partitioned into equal-sized slices.

    At most two rows per slice reach the single task that reconciles a key's slices.
    """

    @property
    def columns(self) -> list[str]:
        return [*super().columns, "_slice"]

    def cut(self, rows: DataFrame) -> DataFrame:
        """Assign slice ids. Range bounds are sampled, so each step materializes its result."""
        num_slices = SLICES_PER_PARTITION * _get_shuffle_partitions(rows)
        partitioned = rows.repartitionByRange(num_slices, *self.keys, *self.order)
        return partitioned.withColumn("_slice", F.spark_partition_id())

    def with_running(
        self, rows: DataFrame, name: str, agg_func: str, value_expr: str
    ) -> DataFrame:
        slice_keys = [*self.keys, "_slice"]
        partial_expr = f"{agg_func}({value_expr}) {self._over(slice_keys, _FRAME_THROUGH_CURRENT_ROW)} AS {name}"
        partial = materialize(rows.selectExpr("*", partial_expr))
        carry_window = f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _slice {_FRAME_BEFORE_CURRENT_ROW})"
        carries = (
            partial.groupBy(*slice_keys)
            .agg(F.expr(f"{agg_func}({value_expr}) AS _total"))
            .selectExpr(*slice_keys, f"{agg_func}(_total) {carry_window} AS _carry")
        )
        final_expr = F.expr(_CARRY_TEMPLATES[agg_func].format(name))
        return (
            null_safe_join(partial, carries, slice_keys)
            .withColumn(name, final_expr)
            .drop("_carry")
        )

    def _with_neighbour(
        self, rows: DataFrame, direction: str, columns: Sequence[str]
    ) -> DataFrame:
        slice_keys = [*self.keys, "_slice"]
        partial = materialize(
            rows.selectExpr(
                "*",
                *self._shifted(slice_keys, direction, columns),
                f"{_OFFSET_FUNCTIONS[direction]}(_slice) {self._over(slice_keys)} IS NULL AS _seeks",
                f"{_REVERSE_OFFSET_FUNCTIONS[direction]}(_slice) {self._over(slice_keys)} IS NULL AS _sought",
            )
        )
        boundary_rows = partial.filter("_seeks OR _sought").drop(
            *[f"{direction}_{c}" for c in columns]
        )
        reconciled = (
            super()._with_neighbour(boundary_rows, direction, columns).filter("_seeks")
        )
        return (
            partial.filter("NOT _seeks")
            .unionByName(reconciled)
            .drop("_seeks", "_sought")
        )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(rows: DataFrame, key: Column | str) -> list:
    """Return the key values that fill at least half a shuffle partition, estimated from a sample.

    There are at most two such keys per partition, regardless of table size.
    """
    max_hot_keys = 2 * _get_shuffle_partitions(rows)
    sampled = rows.sample(SAMPLE_RATE, seed=0).select(key).toDF("value").dropna()
    candidates = (
        sampled.rollup("value").count().filter(f"count >= {MIN_CROWD * SAMPLE_RATE}")
    )
    counts = dict(candidates.orderBy(F.desc("count")).limit(max_hot_keys + 1).collect())
    total = counts.pop(None, 0)
    return [value for value, count in counts.items() if count * max_hot_keys >= total]


def apply_over_timelines(
    rows: DataFrame,
    timeline: Timeline,
    transform: Callable[[DataFrame, Timeline], DataFrame],
    crowded: Sequence | None = None,
) -> DataFrame:
    """Apply ``transform``, which must process each key independently, slicing any hot keys.

    Keys must not be null. Grouping by the ``keys`` of the timeline passed to ``transform`` needs no
    extra shuffle. ``crowded`` lists the hot values of the first key column. Pass it when they can
    be found from a cheaper table than ``rows``; otherwise ``rows`` is materialized and sampled.
    """
    key = timeline.keys[0]
    if crowded is None:
        rows, metrics = materialize_with_metrics(rows, size="count(*)")
        crowded = find_hot_keys(rows, key) if metrics["size"] >= MIN_CROWD else []
    elif crowded:
        rows = materialize(rows)

    # Sort by a hash first: Spark's sort is fast when the 8-byte prefix differs, but card numbers
    # share a common prefix.
    keys = ["_key_hash", *timeline.keys]
    rows = rows.selectExpr("*", f"hash({', '.join(timeline.keys)}) AS _key_hash")
    unsliced = Timeline(keys, timeline.order)
    sliced = SlicedTimeline(keys, timeline.order)
    if not crowded:
        return transform(rows, unsliced).drop("_key_hash")
    is_hot_key = F.col(key).isin(*crowded)
    results = [
        transform(rows.filter(~is_hot_key), unsliced),
        transform(sliced.cut(rows.filter(is_hot_key)), sliced),
    ]
    return union_all(results).drop("_key_hash")


def with_global_rank(
    rows: DataFrame, name: str, score_col: str, tie_breaker: str
) -> DataFrame:
    """Rank all rows from 1 by descending score, treating a large table as a single hot key."""

    def add_row_number(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.with_running(df, name, "sum", "1").selectExpr(
            *rows.columns, name
        )

    keyed = rows.selectExpr("*", "0 AS _everything", f"-{score_col} AS _descending")
    return apply_over_timelines(
        keyed, Timeline(["_everything"], ["_descending", tie_breaker]), add_row_number
    )

"""All-pairs shortest paths on a directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.functions.expressions import named_exprs
from tapledger.workspace import materialize, materialize_with_metrics

HOPS_PER_CHECKPOINT = 6


def _extend_paths(paths: DataFrame, hops: DataFrame) -> DataFrame:
    """Extend each newly improved path by one edge and keep the minimum cost per node pair."""
    join_condition = F.expr("IF(improved, destination, NULL) = hop_from")
    candidates = paths.join(hops, join_condition, "left").selectExpr(
        "origin",
        "coalesce(hop_to, destination) AS destination",
        "cost + coalesce(hop_cost, 0) AS cost",
        "hop_from <=> hop_to AS is_known",
    )
    improved_expr = "NOT min(cost) <=> min(cost) FILTER (WHERE is_known)"
    return candidates.groupBy("origin", "destination").agg(
        *named_exprs(cost="min(cost)", improved=improved_expr)
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` from each ``origin`` to every other reachable ``destination``.

    ``edges`` has these three columns, one row per pair and no negative costs. Runs Bellman-Ford
    from all origins at once. Paths stay partitioned by origin, so as long as the edges are small
    enough to broadcast, consecutive hops need no shuffle.
    """
    self_loops = edges.selectExpr(
        "origin", "origin AS destination", "0 AS cost"
    ).distinct()
    hops = materialize(edges.select(*self_loops.columns).union(self_loops))
    hops = hops.toDF("hop_from", "hop_to", "hop_cost")
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism

    paths = edges.withColumn("improved", F.lit(True))
    improving = True
    while improving:
        paths = paths.repartition(num_partitions, "origin")
        for _ in range(HOPS_PER_CHECKPOINT):
            paths = _extend_paths(paths, hops)
        paths, metrics = materialize_with_metrics(
            paths, improving="count_if(improved) > 0"
        )
        improving = metrics["improving"]
    return paths.filter("origin != destination").drop("improved")

"""Connected components, by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Path lengths
shrink geometrically with each iteration, and the edge count never grows. Joins on high-degree
nodes are salted, so the degree distribution may be arbitrarily skewed.
"""

from pyspark.sql import DataFrame

from tapledger.functions.expressions import named_exprs
from tapledger.operators.salting import salted_join
from tapledger.workspace import materialize, materialize_with_metrics


def _summarize_neighborhoods(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Return each node's neighborhood minimum and degree, and whether the graph has converged.

    It has converged when all components are stars: a node with a smaller neighbor has no others.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, high, low, low, high) AS (node, neighbour)"
    )
    agg_exprs = named_exprs(smallest="least(node, min(neighbour))", key_rows="count(*)")
    neighborhoods, metrics = materialize_with_metrics(
        symmetric_edges.groupBy("node").agg(*agg_exprs),
        unsettled="count_if(smallest < node AND key_rows > 1)",
    )
    return neighborhoods, not metrics["unsettled"]


def _large_star(edges: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood."""
    low_neighborhoods = neighborhoods.withColumnRenamed("node", "low")
    joined = salted_join(edges, low_neighborhoods, ["low"], "high", "inner")
    return joined.selectExpr("high", "smallest AS low", "low AS former")


def _small_star(edges: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("high").agg(*named_exprs(smallest="min(low)"))
    degrees = neighborhoods.withColumnRenamed("node", "high")
    joined = salted_join(edges, min_neighbors, ["high"], "former", "inner", degrees)
    new_high_expr = "IF(low = smallest, high, low)"
    return joined.selectExpr(f"{new_high_expr} AS high", "smallest AS low").distinct()


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column to ``nodes``: the smallest node in each ``node``'s component.

    ``edges`` has the columns ``a`` and ``b``, of the same sortable type as ``node``.
    """
    canonical_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    current_edges = materialize(canonical_edges.distinct())
    neighborhoods, converged = _summarize_neighborhoods(current_edges)
    while not converged:
        current_edges = materialize(
            _small_star(_large_star(current_edges, neighborhoods), neighborhoods)
        )
        neighborhoods, converged = _summarize_neighborhoods(current_edges)
    nodes_with_roots = nodes.join(
        current_edges.withColumnRenamed("high", "node"), "node", "left"
    )
    return nodes_with_roots.selectExpr(
        "* EXCEPT (low)", "coalesce(low, node) AS component"
    )

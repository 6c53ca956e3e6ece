"""PageRank on a weighted, directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.functions.expressions import named_exprs
from tapledger.workspace import materialize, materialize_with_metrics

ITERATIONS_PER_CHECKPOINT = 12


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each ``node`` with its ``weight_in``, ``weight_out`` and ``score``; scores sum to 1.

    ``edges`` has ``origin``, ``destination`` and a positive ``weight``. The scores are the
    stationary distribution of a random walk that follows an edge with probability ``damping`` and
    otherwise, or from a dangling node, teleports to a random node. Iteration stops when the L1
    change in scores between checkpoints is below ``tolerance``.
    """
    endpoints = edges.selectExpr(
        "stack(2, destination, weight, 0L, origin, 0L, weight) AS (node, weight_in, weight_out)"
    )
    nodes, metrics = materialize_with_metrics(
        endpoints.groupBy("node").agg(
            *named_exprs(weight_in="sum(weight_in)", weight_out="sum(weight_out)")
        ),
        total="count(*)",
        stranded="count_if(weight_out = 0)",
    )
    num_nodes = metrics["total"]
    scores = nodes.withColumn("score", F.lit(1.0))
    if not num_nodes:
        return scores

    # Zero-probability self-loops keep nodes without incoming edges from being dropped.
    out_edges = edges.join(nodes, F.expr("origin = node"))
    transitions = materialize(
        out_edges.selectExpr(
            "origin", "destination", "weight / weight_out AS chance"
        ).union(nodes.selectExpr("node", "node", "0D"))
    )
    while True:
        teleport_mass = (1 - damping) * metrics["total"] + damping * metrics["stranded"]
        score_expr = F.expr(
            f"{teleport_mass / num_nodes}D + {damping}D * sum(score * chance) AS score"
        )
        current_scores = scores.selectExpr("node AS origin", "score")
        for _ in range(ITERATIONS_PER_CHECKPOINT):
            next_scores = (
                current_scores.join(transitions, "origin", "left")
                .groupBy("destination")
                .agg(score_expr)
            )
            current_scores = next_scores.toDF("origin", "score")
        previous_scores = scores.selectExpr(
            "node", "weight_in", "weight_out", "score AS earlier"
        )
        scores, metrics = materialize_with_metrics(
            current_scores.toDF("node", "score").join(previous_scores, "node"),
            total="sum(score)",
            stranded="sum(IF(weight_out = 0, score, 0))",
            moved="sum(abs(score - earlier))",
        )
        if metrics["moved"] < tolerance * metrics["total"]:
            return scores.selectExpr(
                *nodes.columns, f"score / {metrics['total']}D AS score"
            )

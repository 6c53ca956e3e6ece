"""Community detection on a weighted, undirected graph by greedy modularity optimization.

As in the Louvain method (Blondel et al., 2008), individual nodes move between communities until no
move improves modularity, and then whole communities are merged. Each iteration uses a few joins to
apply a batch of moves, selected so that modularity strictly increases and cannot oscillate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.functions.expressions import named_exprs
from tapledger.operators.dedup import deduplicate_by_key
from tapledger.workspace import materialize, materialize_with_metrics

# The (ID column, degree column) for each level at which moves are made.
_NODE_LEVEL_COLUMNS = ("node", "degree")
_COMMUNITY_LEVEL_COLUMNS = ("community", "volume")


def _with_community_volumes(membership: DataFrame) -> DataFrame:
    return membership.selectExpr(
        "*", "sum(degree) OVER (PARTITION BY community) AS volume"
    )


def _label_edges(adjacency: DataFrame, membership: DataFrame) -> DataFrame:
    """Label each edge with the ``community`` of ``node`` and that of ``other`` as ``target``."""
    neighbours = membership.selectExpr(
        "node AS other", "community AS target", "volume AS target_volume"
    )
    return adjacency.join(membership, "node").join(neighbours, "other")


def _find_best_moves(
    labelled_edges: DataFrame,
    level: tuple[str, str],
    total_weight: int,
    min_gain: float,
) -> DataFrame:
    """Return each ``mover``'s best target community, if the modularity gain exceeds ``min_gain``."""
    id_col, degree_col = level
    target_weights = (
        labelled_edges.filter(
            "community != target" if level == _COMMUNITY_LEVEL_COLUMNS else "true"
        )
        .groupBy(
            *named_exprs(mover=id_col, mass=degree_col),
            "community",
            "volume",
            "target",
            "target_volume",
        )
        .agg(*named_exprs(pull="sum(weight)"))
    )
    internal_weight = "sum(IF(target = community, pull, 0)) OVER (PARTITION BY mover)"
    expected = f"mass / {total_weight}D * (target_volume - volume + mass) / 2"
    gains = target_weights.selectExpr(
        "*", f"(pull - {internal_weight} - {expected}) / {total_weight}D AS gain"
    )
    candidates = gains.filter(f"target != community AND gain > {min_gain}D")
    return deduplicate_by_key(candidates, ["mover"], ["gain DESC", "target"])


def _select_compatible_moves(moves: DataFrame, total_weight: int) -> DataFrame:
    """Select moves that still increase modularity as a batch, always including the best move.

    In each iteration a community either loses or gains members, as determined by its best move. The
    only remaining interaction is that moves out of or into the same community reduce each other's
    gain by a known amount.
    """
    gain_window = (
        "OVER (PARTITION BY touched ORDER BY gain DESC, mover ROWS UNBOUNDED PRECEDING)"
    )
    preceding_degree = f"IF(takes, sum(IF(takes, mass, 0)) {gain_window}, sum(IF(takes, 0, mass)) {gain_window}) - mass"
    return (
        moves.selectExpr(
            "*", "stack(2, community, false, target, true) AS (touched, takes)"
        )
        .selectExpr(
            "*",
            f"takes = first(takes) {gain_window} AS fits",
            f"{preceding_degree} AS mass_ahead",
        )
        .groupBy("mover", "target", "mass", "gain")
        .agg(*named_exprs(fits="bool_and(fits)", mass_ahead="sum(mass_ahead)"))
        .filter(
            f"fits AND gain > mass / {total_weight}D * mass_ahead / {total_weight}D / 2"
        )
        .select("mover", "target")
    )


def _apply_moves(
    membership: DataFrame, moves: DataFrame, level: tuple[str, str]
) -> DataFrame:
    return membership.join(moves, F.expr(f"{level[0]} = mover"), "left").selectExpr(
        "node",
        "degree",
        "coalesce(target, community) AS community",
        "target IS NOT NULL AS moved",
    )


def find_communities(edges: DataFrame, min_gain: float = 1e-4) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``community``, labelled by its smallest node.

    ``edges`` must have distinct endpoints ``a`` and ``b`` and an integer ``weight``; duplicate and
    reversed edges are summed. The result is deterministic and has non-negative modularity, which no
    node move or merge of two communities can increase by more than ``min_gain``.
    """
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)", "weight")
    adjacency, graph_metrics = materialize_with_metrics(
        directed_edges.groupBy("node", "other").agg(*named_exprs(weight="sum(weight)")),
        total="sum(weight) div 2",
        first_node="min(node)",
    )
    total_weight = graph_metrics["total"]
    if not total_weight:
        return adjacency.selectExpr("node", "weight AS degree", "node AS community")
    degrees = adjacency.groupBy("node").agg(*named_exprs(degree="sum(weight)"))
    membership = materialize(
        degrees.selectExpr("*", "node AS community", "degree AS volume")
    )

    level = _NODE_LEVEL_COLUMNS
    while level:
        moves = _select_compatible_moves(
            _find_best_moves(
                _label_edges(adjacency, membership), level, total_weight, min_gain
            ),
            total_weight,
        )
        updated_membership = _with_community_volumes(
            _apply_moves(membership, moves, level)
        )
        membership, step_metrics = materialize_with_metrics(
            updated_membership, moved="count_if(moved)"
        )
        if step_metrics["moved"]:
            level = _NODE_LEVEL_COLUMNS
        else:
            level = _COMMUNITY_LEVEL_COLUMNS if level == _NODE_LEVEL_COLUMNS else None

    unnormalized_modularity = f"sum(weight * (CAST(community = target AS INT) - volume / {2 * total_weight}D))"
    if (
        _label_edges(adjacency, membership)
        .selectExpr(unnormalized_modularity)
        .head()[0]
        < 0
    ):
        return membership.select(
            "node", "degree", F.lit(graph_metrics["first_node"]).alias("community")
        )
    min_node = "min(node) OVER (PARTITION BY community)"
    return membership.selectExpr("node", "degree", f"{min_node} AS community")

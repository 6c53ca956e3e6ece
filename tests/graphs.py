"""Brute-force reference graph algorithms on lists of ``(src, dst, weight)`` edges."""

import itertools
from collections import Counter

import numpy as np


def _build_adjacency_matrix(
    edges: list[tuple], fill_value: float
) -> tuple[list, np.ndarray]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    matrix = np.full((len(nodes), len(nodes)), fill_value)
    for src, dst, weight in edges:
        matrix[node_index[src], node_index[dst]] = weight
    return nodes, matrix


def reference_shortest_paths(edges: list[tuple]) -> dict[tuple, float]:
    """Compute shortest-path costs for all connected pairs of distinct nodes with Floyd-Warshall."""
    nodes, costs = _build_adjacency_matrix(edges, np.inf)
    for via in range(len(nodes)):
        costs = np.minimum(costs, costs[:, [via]] + costs[via])
    return {
        (nodes[src], nodes[dst]): costs[src, dst]
        for src, dst in np.argwhere(costs < np.inf)
        if src != dst
    }


def reference_page_rank(edges: list[tuple], damping: float = 0.85) -> dict[str, float]:
    """Compute PageRank by solving its linear system directly."""
    nodes, weights = _build_adjacency_matrix(edges, 0.0)
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * transition_matrix.T, teleport
            ),
        )
    )


def modularity(edges: list[tuple], communities: dict) -> float:
    """Compute modularity directly from its definition."""
    total_weight, internal_weight, volumes = 0, 0, Counter()
    for src, dst, weight in edges:
        total_weight += weight
        internal_weight += weight * (communities[src] == communities[dst])
        volumes[communities[src]] += weight
        volumes[communities[dst]] += weight
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def max_modularity_gain(edges: list[tuple], communities: dict) -> float:
    """Return the largest modularity gain from moving one node or merging two communities."""
    labels = set(communities.values())
    moves = ({**communities, node: label} for node in communities for label in labels)
    merges = (
        {node: a if label == b else label for node, label in communities.items()}
        for a, b in itertools.combinations(labels, 2)
    )
    best_modularity = max(
        modularity(edges, candidate) for candidate in itertools.chain(moves, merges)
    )
    return best_modularity - modularity(edges, communities)

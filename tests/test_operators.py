"""Tests for the generic operators, compared with brute-force Python implementations."""

import itertools
import statistics
from random import Random

import numpy as np
import pytest

from tapledger.operators import timeline
from tapledger.operators.combine import null_safe_join
from tapledger.operators.communities import find_communities
from tapledger.operators.components import with_connected_components
from tapledger.operators.dedup import deduplicate_by_key
from tapledger.operators.fitting import fit_margins
from tapledger.operators.fuzzy import edit_distance_join
from tapledger.operators.medians import exact_medians
from tapledger.operators.pagerank import page_rank
from tapledger.operators.paths import shortest_paths
from tapledger.operators.timeline import (
    Timeline,
    apply_over_timelines,
    find_hot_keys,
    with_global_rank,
)
from tests.comparing import assert_same_rows, collect_sorted
from tests.graphs import (
    reference_shortest_paths,
    max_modularity_gain,
    modularity,
    reference_page_rank,
)


@pytest.fixture
def everything_is_large(monkeypatch):
    """Force small inputs through the code paths that normally run only at scale."""
    monkeypatch.setattr(timeline, "MIN_CROWD", 1)
    monkeypatch.setattr(timeline, "SAMPLE_RATE", 1.0)


def test_deduplicate_keeps_first_row_in_order_and_treats_null_as_key(spark):
    df = spark.createDataFrame(
        [("a", 9), (None, 4), ("a", 2), (None, 3), ("A", 5)], "id string, n int"
    )
    assert collect_sorted(deduplicate_by_key(df, ["id"], ["n"])) == [
        (None, 3),
        ("A", 5),
        ("a", 2),
    ]


def test_null_safe_join_matches_nulls_and_fans_out_on_duplicate_keys(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "key string")
    lookup_df = spark.createDataFrame(
        [("a", 1), ("a", 1), (None, 2), ("c", 3)], "key string, n int"
    )
    assert collect_sorted(null_safe_join(df, lookup_df, ["key"])) == [
        (None, 2),
        ("a", 1),
        ("a", 1),
        ("b", None),
    ]


@pytest.mark.parametrize("crowded", [[], ["hot"], ["hot", "k1", "absent"]])
def test_timeline_results_are_exact_for_any_hot_keys(spark, crowded):
    rng = Random(0)
    rows = [
        (
            rng.choice(["hot", f"k{rng.randrange(40)}"]),
            rng.randrange(3),
            n,
            rng.randint(-5, 5),
        )
        for n in range(400)
    ]
    expected = []
    for _, group in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        _, _, lines, values = zip(*group)
        running_sums = list(itertools.accumulate(values))
        expected += zip(
            lines,
            [None, *values],
            [*lines[1:], None],
            running_sums,
            itertools.accumulate(running_sums, min),
        )

    def add_window_columns(df, window):
        df = window.with_next(window.with_previous(df, "value"), "line")
        df = window.with_running(
            window.with_running(df, "total", "sum", "value"), "low", "min", "total"
        )
        return df.select("line", "previous_value", "next_line", "total", "low")

    input_df = spark.createDataFrame(rows, "key string, time int, line int, value int")
    result_df = apply_over_timelines(
        input_df, Timeline(["key"], ["time", "line"]), add_window_columns, crowded
    )
    assert_same_rows(result_df.collect(), expected)


def test_hot_key_is_detected_and_sliced_evenly_despite_tied_times(spark):
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id)) AS key", "0 AS time", "id"
    )
    assert find_hot_keys(df, "key") == ["hot"]
    sliced_df = timeline.SlicedTimeline(["key"], ["time", "id"]).cut(
        df.filter("key = 'hot'")
    )
    assert max(size for _, size in sliced_df.groupBy("_slice").count().collect()) < 3000


def test_global_rank_has_no_gaps_across_slices(spark, everything_is_large):
    rows = [(f"c{n:03d}", n * 7 % 10 / 2) for n in range(200)]
    df = spark.createDataFrame(rows, "name string, score double")
    ranked_df = with_global_rank(df, "rank", "score", "name")
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert_same_rows(
        ranked_df.collect(), [(*row, rank) for rank, row in enumerate(sorted_rows, 1)]
    )


def test_medians_are_exact_for_even_and_odd_counts_and_duplicates(spark):
    rng = Random(0)
    groups = {
        f"g{size}": [float(rng.randrange(5)) for _ in range(size)]
        for size in range(1, 20)
    }
    groups["hot"] = [rng.gauss(0, 1) for _ in range(300)]
    groups["narrow"] = [rng.gauss(-4.6, 1e-7) for _ in range(100)]
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians_df = exact_medians(
        spark.createDataFrame(rows, "key string, value double"),
        ["key"],
        "value",
        [0.1, 1e-7],
    )
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert_same_rows(medians_df.collect(), expected)


def _edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize("edits", [0, 2])
def test_edit_distance_join_finds_all_matching_pairs(spark, edits):
    rng = Random(0)
    words = {
        "".join(rng.choices("ab\U0001f68c", k=rng.randrange(10))) for _ in range(150)
    }
    df = spark.createDataFrame([(word,) for word in words], "a string")
    matches_df = edit_distance_join(df, "a", df.toDF("b"), "b", edits).distinct()
    pairs = [(a, b, _edit_distance(a, b)) for a in words for b in words]
    assert_same_rows(matches_df.collect(), [pair for pair in pairs if pair[2] <= edits])


def test_connected_components_handle_long_chains_hubs_and_isolated_nodes(spark):
    nodes = Random(0).sample(range(1000), 700)
    shuffled_chain = nodes[:300]
    sorted_chain = sorted(nodes[300:500])
    star = nodes[500:695]
    isolated = nodes[695:]
    edges = [
        *itertools.pairwise(shuffled_chain),
        *itertools.pairwise(sorted_chain),
        (isolated[0], isolated[0]),
    ]
    edges += [(star[0], leaf) for leaf in star] * 2
    components_df = with_connected_components(
        spark.createDataFrame(zip(nodes), "node int"),
        spark.createDataFrame(edges, "a int, b int"),
    )
    groups = [shuffled_chain, sorted_chain, star, *zip(isolated)]
    assert dict(components_df.collect()) == {
        node: min(group) for group in groups for node in group
    }


def _random_links(num_nodes: int, num_edges: int) -> list[tuple[str, str, int]]:
    rng = Random(0)
    pairs = rng.sample(list(itertools.permutations(range(num_nodes), 2)), num_edges)
    return [(f"n{a}", f"n{b}", rng.randint(1, 9)) for a, b in pairs]


def test_shortest_paths_handle_long_chains_and_zero_cost_edges(spark):
    chain = [(f"c{n}", f"c{n + 1}", n % 2 / 2) for n in range(20)]
    edges = [
        *chain,
        ("c0", "c20", 99.0),
        *[(a, b, w - 1.0) for a, b, w in _random_links(20, 35)],
    ]
    paths_df = shortest_paths(
        spark.createDataFrame(edges, "origin string, destination string, cost double")
    )
    assert {
        (a, b): cost for a, b, cost in paths_df.collect()
    } == reference_shortest_paths(edges)


def test_page_rank_handles_dangling_nodes_unreachable_nodes_and_cycles(spark):
    edges = [
        *_random_links(15, 25),
        ("source", "ping", 1),
        ("ping", "pong", 1),
        ("pong", "ping", 1),
    ]
    edges.append(("n1", "dead end", 5))
    ranked_df = page_rank(
        spark.createDataFrame(edges, "origin string, destination string, weight long")
    )
    assert dict(ranked_df.select("node", "score").collect()) == pytest.approx(
        reference_page_rank(edges), abs=1e-9
    )


def test_communities_reach_local_modularity_optimum(spark):
    edges = _random_links(24, 50)
    edges_df = spark.createDataFrame(edges, "a string, b string, weight long")
    communities_df = find_communities(edges_df, 1e-4)
    communities = dict(communities_df.select("node", "community").collect())
    assert max_modularity_gain(edges, communities) <= 1e-4
    assert modularity(edges, communities) > 0.3
    assert all(
        communities[label] == label <= node for node, label in communities.items()
    )


def test_complete_graph_forms_single_community(spark):
    edges = [(a, b, 1) for a, b in itertools.combinations("abcdefgh", 2)]
    communities_df = find_communities(
        spark.createDataFrame(edges, "a string, b string, weight long"), 0.05
    )
    assert collect_sorted(communities_df) == [(node, 7, "a") for node in "abcdefgh"]


def test_fit_margins_scales_rows_then_columns(spark):
    matrix = np.array([[1.0, 2.0, 0.0], [3.0, 0.0, 4.0], [5.0, 6.0, 7.0]])
    row_totals = np.array([10.0, 20.0, 30.0])
    col_totals = np.array([25.0, 15.0, 20.0])
    cells = [
        (*cell, matrix[cell], row_totals[cell[0]], col_totals[cell[1]])
        for cell in zip(*matrix.nonzero())
    ]
    df = spark.createDataFrame(
        np.array(cells).tolist(), ["i", "j", "value", "across", "down"]
    )
    for _ in range(3):
        matrix *= (row_totals / matrix.sum(axis=1))[:, None]
        matrix *= col_totals / matrix.sum(axis=0)
    fitted_df = fit_margins(df, "value", {"i": "across", "j": "down"}, 3)
    assert [row[2] for row in collect_sorted(fitted_df)] == pytest.approx(
        matrix[matrix > 0]
    )

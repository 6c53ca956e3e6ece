"""Tests for source mixing: per-source target sizes and systematic sampling."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tapledger.llm.mixing import mix_sources, named_weights, plan_mix, cyclic_weights
from tapledger.llm.queries import source_mix
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    collect_ids,
    make_text,
    read_sample_rows,
)


def reference_targets(sizes: dict, weight_cycle=(5, 2, 1)) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[rank % len(weight_cycle)]
        for rank, source in enumerate(sources)
    }
    capped = {}
    while True:
        budget = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = {
            name: 3 * sizes[name]
            for name in uncapped
            if targets[name] > 3 * sizes[name]
        }
        if not over_cap:
            return targets | capped
        capped |= over_cap


def assert_near_targets(plan) -> None:
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    targets = reference_targets(
        {source: sum(row.size for row in rows) for source, rows in by_source.items()}
    )
    for source, rows in by_source.items():
        assert [row.target for row in rows] == pytest.approx(
            [targets[source]] * len(rows)
        )
        rate = targets[source] / (rows[0].source_size or 1)
        assert {row.copies for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1
        sampled_size = sum(row.copies * row.size for row in rows)
        assert abs(sampled_size - targets[source]) <= max(row.size for row in rows)


def test_redistributes_excess_iteratively_regardless_of_partitioning(spark):
    rng = random.Random(1)
    counts = {"B": 3, "a": 40, "b": 600, "é": 170, "ü": 30, None: 50}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, make_text(n, rng.randint(1, 30)), source)
        for n, source in enumerate(sources)
    ]
    docs_df = documents(spark, [*rows, (-1, "", "wordless")])
    plan = plan_mix(docs_df, cyclic_weights((5, 2, 1))).collect()
    assert_near_targets(plan)
    repartitioned_plan = plan_mix(
        docs_df.repartition(7), cyclic_weights((5, 2, 1))
    ).collect()
    assert sorted(repartitioned_plan) == sorted(plan)


def test_emits_edge_case_rows_unchanged_with_planned_copy_counts(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    weights = named_weights({"a": 1, "b": 1, None: 1})
    plan = plan_mix(docs_df, weights, share=2.0).collect()
    assert collect_ids([row.doc_id] for row in plan) == collect_ids(EDGE_CASE_DOCUMENTS)
    assert {row.copies for row in plan if row.source == "a"} == {3}
    assert {row.copies for row in plan if row.source is None} == {0}

    mixed_df = mix_sources(docs_df, weights, share=2.0)
    assert mixed_df.columns == docs_df.columns
    emitted = [row[:3] for row in mixed_df.collect()]
    assert set(emitted) <= set(EDGE_CASE_DOCUMENTS)
    assert Counter(collect_ids(emitted)) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )


def test_empty_input_returns_no_rows_and_negative_weight_raises(spark):
    assert mix_sources(documents(spark), named_weights({})).collect() == []
    with pytest.raises(ValueError):
        plan_mix(documents(spark, [(1, "x", "a")]), named_weights({"a": -1}))


def test_sample_sources_are_within_tolerance_of_targets(spark, sample_dir):
    plan = source_mix(spark, sample_dir).collect()
    rows = read_sample_rows(sample_dir, "documents")
    sizes = {row["doc_id"]: len(row["text"].encode().split()) for row in rows}
    assert dict(row[:2] for row in plan) == sizes
    assert all(row.taken == row.copies * row.size <= 3 * row.size for row in plan)
    assert_near_targets(plan)

"""Tests for assigning documents to shards with vector bin packing."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tapledger.llm.queries import shard_layout
from tapledger.llm.sharding import (
    pack_best_fit,
    plan_shards,
    shard_documents,
    write_shards,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    documents,
    collect_ids,
    make_text,
    read_sample_rows,
)


def group_by_shard(rows) -> dict:
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def shard_imbalance(rows) -> np.ndarray:
    """Return the maximum relative deviation from the shard mean for bytes, tokens and rows."""
    shards = group_by_shard(rows).values()
    loads = np.array(
        [np.sum([(r.size, r.tokens, 1) for r in shard], axis=0) for shard in shards]
    )
    return np.abs(loads / loads.mean(axis=0) - 1).max(axis=0)


def test_best_fit_picks_bin_with_most_capacity_in_required_dimensions():
    capacity = np.array([[9.0, 5.0, 1.0], [1.0, 5.0, 9.0]])
    demands = np.array([[0.0, 0, 2], [2, 0, 0], [0, 1, 0], [0, 1, 0]])
    assert pack_best_fit(demands, capacity).tolist() == [1, 0, 0, 1]


def test_parallel_packing_balances_all_dimensions_and_splits_only_hot_group(spark):
    rng = random.Random(2)
    texts = [make_text(n, int(rng.lognormvariate(3, 1)) + 3) for n in range(2400)]
    texts += [make_text("warm", 30)] * 150 + [make_text("hot", 30)] * 1300
    docs_df = documents(spark, list(enumerate(texts)))
    plan = plan_shards(docs_df, 5, lane_groups=500).collect()
    assert (shard_imbalance(plan) < 0.02).all()

    shards_by_text = defaultdict(set)
    for row in plan:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert {text for text, shards in shards_by_text.items() if len(shards) > 1} == {
        make_text("hot", 30)
    }
    assert sorted(
        plan_shards(docs_df.repartition(3), 5, lane_groups=500).collect()
    ) == sorted(plan)


@pytest.mark.parametrize("copies", [40, 1000, 1001])
def test_splits_byte_skewed_group_regardless_of_row_count(spark, copies):
    texts = [make_text(n, 20) for n in range(3000)]
    texts += [make_text("hot", 2000)[: sum(map(len, texts)) // 2 // copies]] * copies
    plan = plan_shards(documents(spark, list(enumerate(texts))), 16).collect()
    assert collect_ids(plan) == list(range(len(texts)))
    assert shard_imbalance(plan)[0] < 0.05


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    sharded_df = shard_documents(documents(spark, EDGE_CASE_DOCUMENTS), 3)
    other_columns = ["doc_id", "text", "source", "meta", "slot"]
    assert sorted(sharded_df.columns) == sorted(other_columns + CONFLICTING_COLUMNS)
    write_shards(sharded_df, str(tmp_path / "shards"))

    rows_by_shard = defaultdict(list)
    for part_file in sorted(tmp_path.glob("shards/shard=*/*.parquet")):
        rows_by_shard[part_file.parent.name] += (
            pq.ParquetFile(part_file).read().to_pylist()
        )
    assert all(
        [row["slot"] for row in rows] == list(range(len(rows)))
        for rows in rows_by_shard.values()
    )
    written_rows = [
        tuple(row.values())[:3] for rows in rows_by_shard.values() for row in rows
    ]
    assert sorted(written_rows, key=repr) == sorted(EDGE_CASE_DOCUMENTS, key=repr)


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert shard_documents(documents(spark), 4).collect() == []
    with pytest.raises(ValueError):
        plan_shards(documents(spark), 0)


def test_sample_documents_are_balanced_across_sixteen_shards(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows(sample_dir, "documents")
    }
    layout = shard_layout(spark, sample_dir).collect()
    assert collect_ids(layout) == sorted(texts)
    assert all(
        row[1:3] == (len(texts[row[0]]) + 1, zlib.crc32(texts[row[0]]))
        for row in layout
    )
    assert sorted(group_by_shard(layout)) == list(range(16))
    assert (shard_imbalance(layout) < 0.03).all()
    assert len({(texts[row.doc_id], row.shard) for row in layout}) == len(
        set(texts.values())
    )

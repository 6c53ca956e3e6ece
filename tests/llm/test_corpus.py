"""Tests for the helpers shared by the corpus operators."""

import re
from itertools import accumulate

from tapledger.llm.corpus import apply_decisions, read_table, row_key
from tapledger.llm.prefix_sums import with_prefix_sum
from tapledger.workspace import materialize
from tests.comparing import get_final_plan


def test_apply_decisions_shuffles_each_side_once_without_broadcast(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    plan = get_final_plan(
        apply_decisions(docs_df, materialize(docs_df.select(row_key(docs_df))))
    )
    assert len(re.findall("- Exchange ", plan)) == 2
    assert "Broadcast" not in plan


def test_prefix_sum_accumulates_across_buckets_within_group(spark):
    df = spark.range(200).selectExpr(
        "id",
        "IF(id < 150, NULL, 'b') AS key",
        "id div 40 AS coarse",
        "id div 7 AS fine",
        "id AS n",
    )
    rows = (
        with_prefix_sum(df, "n", "key", ["coarse", "fine"], "id")
        .orderBy("id")
        .collect()
    )
    expected = [
        *accumulate(range(149), initial=0),
        *accumulate(range(150, 199), initial=0),
    ]
    assert [row.sum_before for row in rows] == expected

"""Tests that salted joins match unsalted joins and distribute skewed keys evenly."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tapledger.operators import salting
from tapledger.operators.combine import null_safe_join
from tapledger.operators.components import with_connected_components
from tapledger.operators.salting import salted_join


@pytest.fixture
def shuffling(spark):
    """Return a session that forces shuffle joins, so small tables are joined like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture(autouse=True)
def small_salts(monkeypatch):
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(salting, "SALTED_KEYS", 2)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join_regardless_of_key_counts(shuffling, how):
    df = shuffling.range(600).selectExpr("id", "nullif(id % 6, 0) AS key")
    lookup_df = shuffling.sql(
        "SELECT * FROM VALUES (NULL, 'a'), (1L, 'b'), (1L, 'c'), (2L, 'd'), (3L, 'e') t(key, value)"
    )
    key_counts = shuffling.sql(
        "SELECT * FROM VALUES (NULL, 100), (1L, 900), (2L, 100), (5L, 3) t(key, key_rows)"
    )
    salted = salted_join(df, lookup_df, ["key"], "id", how, key_counts)
    assert Counter(salted.collect()) == Counter(
        null_safe_join(df, lookup_df, ["key"], how).collect()
    )


def test_salted_join_spreads_skewed_key_across_partitions(shuffling):
    df = shuffling.range(9000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    lookup_df = df.groupBy("key").agg(
        F.min("id").alias("first"), F.count("*").alias("key_rows")
    )
    joined = salted_join(df, lookup_df, ["key"], "id", "inner")
    sizes = Counter(
        row.task for row in joined.withColumn("task", F.spark_partition_id()).collect()
    )
    assert sizes.total() == 9000
    assert max(sizes.values()) < 1.5 * 9000 / 16


@pytest.mark.parametrize("hub", [0, 150, 299])
def test_connected_components_of_star_graph_with_any_hub_id(shuffling, hub):
    nodes = shuffling.range(302).toDF("node")
    edges = shuffling.range(300).selectExpr("id AS a", f"{hub}L AS b")
    components = dict(with_connected_components(nodes, edges).collect())
    assert components == dict.fromkeys(range(300), 0) | {300: 300, 301: 301}


def test_connected_components_without_edges(spark):
    nodes = spark.range(2).toDF("node")
    edges = spark.createDataFrame([], "a long, b long")
    assert dict(with_connected_components(nodes, edges).collect()) == {0: 0, 1: 1}

"""Tests for the query plan and workspace properties needed to scale to a large cluster."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tapledger import workspace
from tapledger.catalog import all_queries
from tapledger.errors import InputError
from tapledger.operators.combine import null_safe_join
from tapledger.workspace import materialize, scratch_scope
from tests.comparing import get_final_plan

QUERIES = all_queries()


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("customer_taps", 1),
        ("pair_trips", 2),
        ("link_journeys", 2),
        ("impossible_travel", 2),
        ("bus_peak_load", 2),
        ("top_shelters", 3),
        ("build_reports", 4),
        ("device_failure_rates", 3),
        ("repeated_tap_ids", 1),
    ],
)
def test_plan_limits_scans_and_shuffles_and_avoids_python_udfs(
    spark, sample_dir, name, shuffles
):
    plan = get_final_plan(QUERIES[name](spark, sample_dir))
    assert not re.search("Python|Pandas|NestedLoop|Cartesian|SinglePartition", plan)
    assert len(re.findall(r"- Exchange ", plan)) <= shuffles
    scans = re.findall(r"FileScan parquet \[(line_no\S*uuid\S*)\]", plan)
    assert 1 <= len(scans) <= 2
    assert not any("transcode_txt" in columns for columns in scans)


def test_duplicate_ids_are_dropped_before_shuffle(spark, sample_dir):
    plan = get_final_plan(QUERIES["customer_taps"](spark, sample_dir))
    assert re.search(
        r"Exchange hashpartitioning\(uuid.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_lookup_joins_respect_broadcast_threshold(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "Broadcast" not in get_final_plan(
        QUERIES["routed_taps"](session, sample_dir)
    )


def test_skew_join_optimization_applies_to_join_with_own_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id))"
    )
    assert "skew=true" in get_final_plan(
        null_safe_join(df, df.groupBy("key").count(), ["key"])
    )


@pytest.mark.parametrize(
    "name",
    [
        "report_route",
        "routed_taps",
        "assignment_spells",
        "lookup_key_conflicts",
        "stream_reports",
    ],
)
def test_invalid_assignment_date_raises_even_without_matching_taps(
    spark, folder_of, name
):
    with pytest.raises(InputError, match="2/30/2026"):
        QUERIES[name](spark, folder_of(bus_assignments=[(1, "2/30/2026", None, None)]))


def test_rejects_table_missing_schema_column(spark, folder_of):
    input_dir = folder_of()
    spark.range(1).toDF("line_no").write.parquet(
        f"{input_dir}/bus_taps.parquet", mode="overwrite"
    )
    with pytest.raises(InputError, match="bus_taps lacks the column.* uuid"):
        QUERIES["report_fare"](spark, input_dir)


def test_materialized_tables_stay_in_checkpoint_dir_until_scope_exits(spark):
    def get_input_files(df: DataFrame) -> list[Path]:
        return [Path(file.removeprefix("file://")) for file in df.inputFiles()]

    unscoped_files = get_input_files(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_files = get_input_files(materialize(spark.range(3)))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        file.is_relative_to(checkpoint_dir) for file in unscoped_files + scoped_files
    )
    assert {file.exists() for file in unscoped_files} == {True}
    assert {file.exists() for file in scoped_files} == {False}

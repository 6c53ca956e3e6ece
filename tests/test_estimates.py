"""Tests for estimates and samples, compared with exact results from the same tables."""

import datetime as dt
import itertools
import statistics
from collections import defaultdict

import pytest

from tapledger.analytics import estimates
from tapledger.analytics.revenue import draw_audit_sample, sample_taps_for_audit
from tapledger.plans.routing import RouteLookup
from tapledger.plans.taps import get_customer_taps
from tapledger.sources.parquet import ParquetTables
from tests.comparing import collect_sorted


def group_values(rows: list[dict], value_col: str, *key_cols: str) -> dict[tuple, list]:
    """Group a column's values by key, skipping rows with a null key or value."""
    groups = defaultdict(list)
    for row in rows:
        if all(row[column] is not None for column in (value_col, *key_cols)):
            groups[tuple(row[key] for key in key_cols)].append(row[value_col])
    return dict(groups)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark, tables_of):
    tables = tables_of(
        shelter_corridors=[("0", 1, ""), ("1", 2, "")], routes=[("1", ""), ("2", "")]
    )
    taps_df = spark.range(600_000).selectExpr(
        "'shelter' AS source",
        "string(id % 2) AS site",
        "date_add(DATE '2026-03-02', int(id div 300000)) AS tanggal",
        "string(id div 2 + id % 2 * 200000) AS card_number_var",
    )
    lookup = RouteLookup.build(tables)
    sketches_df = estimates.sketch_daily_riders(taps_df, lookup)
    assert sketches_df.selectExpr("max(length(riders))").head()[0] < 17_000
    for row in estimates.estimate_riders(sketches_df).collect():
        assert row.daily_cards == pytest.approx(150_000, rel=0.03)
        assert row.weekly_cards == pytest.approx(
            150_000 * (row.tanggal.day - 1), rel=0.03
        )
    assert collect_sorted(estimates.estimate_route_overlaps(taps_df, lookup)) == [
        ("1", "2", pytest.approx(100_000, abs=5_000), pytest.approx(0.2, abs=0.01))
    ]


def test_audit_sample_depends_on_seed_not_row_order(spark, sample_dir):
    taps_df = get_customer_taps(ParquetTables(spark, sample_dir))
    sample = collect_sorted(draw_audit_sample(taps_df, seed=5))
    assert collect_sorted(draw_audit_sample(taps_df.repartition(3), seed=5)) == sample
    assert collect_sorted(draw_audit_sample(taps_df, seed=6)) != sample

"""Tests for the models: holdout evaluation, injected patterns and data leakage checks."""

import datetime as dt
import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapledger.analytics.ridership import route_trend
from tapledger.analytics.trips import pair_trips
from tapledger.models import bus_routes, riders, trip_ends
from tapledger.models.misuse import score_card_misuse
from tests.building import tap
from tests.comparing import run_reference_query, collect_sorted

HOLDOUT_START_DATE = dt.date(2026, 4, 6)
HOLDOUT_START_TIME = dt.datetime(2026, 4, 6)


def split_holdout_trips(data_dir: str) -> tuple[list[dict], list[dict]]:
    trips = run_reference_query("pair_trips", data_dir)
    trips = [t for t in trips if t["source"] == "shelter" and t["origin"] is not None]
    train_trips = [
        t
        for t in trips
        if t["destination"] is not None and t["end_time"] < HOLDOUT_START_TIME
    ]
    return train_trips, [
        trip for trip in trips if trip["start_time"] >= HOLDOUT_START_TIME
    ]


def test_assigns_only_unique_known_route_and_predicts_most_common_for_unseen_buses(
    spark, folder_of
):
    routes_by_bus = {"A1": ["N1", "N1", "GONE", None], "B1": ["N1", "N2"], "C1": []}
    assignments = [
        (body_no, route)
        for body_no, routes in routes_by_bus.items()
        for route in routes
    ]
    data_dir = folder_of(
        routes=[("N1", ""), ("N2", "")],
        bus_assignments=[
            (n, "3/2/2026", *assignment) for n, assignment in enumerate(assignments)
        ],
        bus_taps=[
            tap(n, no_body_var=body_no, p_latitude_flo=n + 1.0, p_longitude_flo=1.0)
            for n, body_no in enumerate(routes_by_bus)
        ],
    )
    assert [
        row[3:] for row in collect_sorted(bus_routes.infer_bus_route(spark, data_dir))
    ] == [
        ("N1", "N1"),
        (None, "N1"),
        (None, "N1"),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_route_evidence_shuffle_partitions_scale_with_fleet_size(
    spark, folder_of, monkeypatch, broadcast_limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    monkeypatch.setattr(bus_routes, "SUMS_PER_TASK", 2, raising=False)
    buses = range(spark.sparkContext.defaultParallelism + 10)
    data_dir = folder_of(
        routes=[("N0", ""), ("N1", "")],
        bus_assignments=[(n, "3/2/2026", f"A{n}", f"N{n % 2}") for n in buses],
        bus_taps=[
            tap(
                n,
                no_body_var=f"A{n}",
                p_latitude_flo=1.001 + n % 2 / 100,
                p_longitude_flo=1.0,
            )
            for n in buses
        ],
    )
    result_df = bus_routes.infer_bus_route(session, data_dir)
    predicted = sorted(
        (row.no_body_var_std, row.predicted_route) for row in result_df.collect()
    )
    assert predicted == [(f"A-{n:03}", f"N{n % 2}") for n in buses]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    agg_input_plan = plan.split("partial_sum(evidence")[1]
    exchange = next(line for line in agg_input_plan.splitlines() if "Exchange" in line)
    assert "hashpartitioning(site" in exchange and f", {len(buses) + 1})" in exchange


@pytest.mark.parametrize(
    ("predict", "outcome", "altered"),
    [
        (trip_ends.predict_exits, "destination", "origin"),
        (trip_ends.predict_durations, "duration_seconds", "1"),
    ],
)
def test_trip_predictions_do_not_leak_holdout_labels(
    spark, sample_dir, predict, outcome, altered
):
    trips_df = pair_trips(spark, sample_dir)
    ends_in_holdout = f"end_time >= TIMESTAMP_NTZ '{HOLDOUT_START_DATE}'"
    altered_df = trips_df.withColumn(
        outcome, F.expr(f"IF({ends_in_holdout}, {altered}, {outcome})")
    )
    expected = collect_sorted(predict(trips_df, HOLDOUT_START_DATE).drop(outcome))
    assert (
        collect_sorted(predict(altered_df, HOLDOUT_START_DATE).drop(outcome))
        == expected
    )


@pytest.mark.parametrize(
    "predict", [trip_ends.predict_exit_shelter, trip_ends.predict_trip_duration]
)
def test_trip_prediction_is_null_only_without_training_data(spark, folder_of, predict):
    def make_trip(line_no: int, day: str, card: str, shelter: str) -> list[dict]:
        fields = {"card_number_var": card, "shelter_name_var": shelter}
        return [
            tap(line_no, f"{day} 08:00:00", **fields),
            tap(line_no + 1, f"{day} 08:00:00", gate_in_boo=False, **fields),
        ]

    train = make_trip(1, "2026-03-02", "1", "North")
    unseen = make_trip(3, "2026-04-11", "2", "South")
    assert predict(spark, folder_of(shelter_taps=unseen)).head()[-1] is None
    assert predict(spark, folder_of(shelter_taps=train + unseen)).head()[-1] in (
        "North",
        0.0,
    )


def test_segmentation_separates_riders_with_fewer_profiles_than_segments(
    spark, folder_of
):
    taps = [
        tap(n, f"2026-03-02 {8 + n % 2 * 10:02d}:00:00", card_number_var=str(n))
        for n in range(4)
    ]
    cards = collect_sorted(riders.segment_riders(spark, folder_of(bus_taps=taps)))
    first, second, third, fourth = (card[-1] for card in cards)
    assert first == third != second == fourth


def test_injected_misuse_ranks_highest_with_expected_signal(spark, folder_of):
    overrides_by_card = {
        "cloned": lambda n: {"p_latitude_flo": 1.0 + n % 2 * 50},
        "free": lambda n: {"free_service_boo": True},
        "refused": lambda n: {"status_var": "F"},
        **{f"plain{card}": lambda n: {} for card in range(40)},
        "unlucky": lambda n: {"status_var": "S" if n else "F"},
    }
    line_numbers = itertools.count()
    position = {"p_latitude_flo": 1.0, "p_longitude_flo": 1.0}
    taps = [
        tap(
            next(line_numbers),
            f"2026-03-02 {n + 10}:00:00",
            card_number_var=card,
            **position,
        )
        | overrides(n)
        for card, overrides in overrides_by_card.items()
        for n in range(10)
    ]
    ranked = (
        score_card_misuse(spark, folder_of(bus_taps=taps))
        .orderBy("inspection_rank")
        .collect()
    )
    assert [row.inspection_rank for row in ranked] == list(
        range(1, len(overrides_by_card) + 1)
    )
    assert {row.card_number_var: row.main_sign for row in ranked[:3]} == {
        "cloned": "jumps",
        "free": "free_rides",
        "refused": "refusals",
    }
    assert ranked[3].card_number_var == "unlucky"
    assert {(row.misuse_score, row.main_sign) for row in ranked[4:]} == {(0.0, None)}

"""Tests for inferred stops, stop order and loads on synthetic routes with known ground truth."""

import datetime as dt
import itertools
from random import Random

import numpy as np
import pytest

from tapledger.models.route_paths import infer_route_paths, route_load_profile
from tapledger.models.stop_order import ODRideStats, optimize_stop_order
from tests.building import tap
from tests.comparing import collect_sorted

FEEDER_STOPS = [(2.0, 2 + stop / 300) for stop in range(26)]
# Two parallel legs 330 metres apart, with stops every 670 metres along each leg.
U_SHAPED_STOPS = [(3.0, 3 + 0.006 * n) for n in range(6)] + [
    (3.003, 3.03 - 0.006 * n) for n in range(6)
]


def make_network_tables(**routes: tuple[list, list]) -> dict:
    """Build source tables from each route's stops and rides.

    Each route is served by two buses, and consecutive stops are 100 seconds apart.
    """
    rng, taps, assignments = Random(0), [], []
    for route_code, (stops, rides) in routes.items():
        assignments += [
            (len(assignments) + n, "3/2/2026", f"{route_code}{n}", route_code)
            for n in (0, 1)
        ]
        for ride_id, ride in enumerate(rides):
            for is_tap_in, stop in zip((True, False), ride):
                lat, lon = (rng.gauss(degrees, 0.0001) for degrees in stops[stop])
                tap_time = dt.datetime(2026, 3, 2, 8) + dt.timedelta(
                    seconds=100 * abs(stop - ride[0])
                )
                body_no = f"{route_code}{rng.randrange(2)}"
                id_fields = {
                    "card_number_var": f"{route_code}{ride_id}",
                    "no_body_var": body_no,
                }
                position = {"p_latitude_flo": lat, "p_longitude_flo": lon}
                taps.append(
                    tap(
                        len(taps),
                        str(tap_time),
                        gate_in_boo=is_tap_in,
                        **id_fields,
                        **position,
                    )
                )
    return {
        "bus_taps": taps,
        "bus_assignments": assignments,
        "routes": [(c, "") for c in routes],
    }


def test_infers_low_volume_feeder_stops_and_u_shaped_stop_order(spark, folder_of):
    tables = make_network_tables(
        F=(FEEDER_STOPS, [(stop, 25) for stop in range(25)] * 40),
        U=(U_SHAPED_STOPS, list(itertools.combinations(range(12), 2)) * 3),
    )
    paths_pdf = (
        infer_route_paths(spark, folder_of(**tables)).orderBy("stop_no").toPandas()
    )
    for route_code, stops in (("F", FEEDER_STOPS), ("U", U_SHAPED_STOPS)):
        path_pdf = paths_pdf[paths_pdf["route_code"] == route_code]
        positions = path_pdf[["latitude", "longitude"]].to_numpy()
        assert positions == pytest.approx(np.array(stops), abs=1e-4)
        expected_seconds = np.arange(len(stops)) * 100
        assert list(path_pdf["seconds_from_start"]) == pytest.approx(
            expected_seconds, abs=15
        )


@pytest.mark.parametrize(
    "pairs", [list(itertools.pairwise(range(12))), [(stop, 11) for stop in range(11)]]
)
def test_stop_order_is_recovered_from_single_hop_or_terminus_rides(pairs):
    labels = np.array(Random(1).sample(range(12), 12))
    points = np.array(U_SHAPED_STOPS)[labels.argsort()] * 111_000
    origin, destination = np.array(pairs).T
    seconds = 100.0 * (destination - origin)
    ride_stats = ODRideStats(
        labels[origin], labels[destination], seconds, np.full(11, 20)
    )
    order = optimize_stop_order(
        np.linalg.norm(points[:, None] - points, axis=2), ride_stats
    )
    assert order.tolist() in (labels.tolist(), labels[::-1].tolist())


def test_load_profile_counts_riders_per_direction(spark, folder_of):
    tables = make_network_tables(
        F=(FEEDER_STOPS[:3], [(0, 2)] * 20 + [(1, 2)] * 12 + [(2, 1)] * 5 + [(1, 1)])
    )
    # A tap at a shelter ends the first card's bus trip before its tap-out.
    shelter_tap = tap(0, "2026-03-02 08:01:00", card_number_var="F0")
    loads_df = route_load_profile(
        spark, folder_of(shelter_taps=[shelter_tap], **tables)
    )
    assert collect_sorted(loads_df.drop("route_code", "latitude", "longitude")) == [
        ("down", 1, 0, 0, 0, False),
        ("down", 2, 0, 5, 0, False),
        ("down", 3, 5, 0, 5, True),
        ("up", 1, 19, 0, 19, False),
        ("up", 2, 12, 0, 31, True),
        ("up", 3, 0, 31, 0, False),
    ]


def test_hairpin_route_is_inferred_in_travel_order_despite_gps_outliers(
    spark, folder_of
):
    rng = Random(0)
    grid_points = [
        (0, 0),
        (0, 1),
        (0, 2),
        (0, 3),
        (1, 3),
        (2, 3),
        (2, 2),
        (2, 1),
        (2, 0),
        (3, 0),
    ][::-1]
    stops = [(1 + y / 200, 1 + x / 200) for y, x in grid_points]
    taps = []
    for ride_id in range(300):
        for is_tap_in, stop in zip(
            (True, False), sorted(rng.sample(range(len(stops)), 2))
        ):
            noise = 0.05 if ride_id % 30 == 0 else 0.0001
            lat, lon = (rng.gauss(degrees, noise) for degrees in stops[stop])
            fields = {
                "card_number_var": str(ride_id),
                "p_latitude_flo": lat,
                "p_longitude_flo": lon,
            }
            taps.append(
                tap(
                    len(taps),
                    f"2026-03-02 08:{2 * stop:02d}:00",
                    gate_in_boo=is_tap_in,
                    **fields,
                )
            )
    data_dir = folder_of(
        bus_taps=taps,
        routes=[("N1", "")],
        bus_assignments=[(1, "3/2/2026", "qhf57", "N1")],
    )
    path_pdf = infer_route_paths(spark, data_dir).orderBy("stop_no").toPandas()
    assert list(path_pdf["stop_no"]) == list(range(1, 11))
    assert path_pdf[["latitude", "longitude"]].to_numpy() == pytest.approx(
        np.array(stops), abs=1e-4
    )
    assert list(path_pdf["metres_from_start"]) == pytest.approx(
        np.arange(10) * 556, abs=25
    )
    assert list(path_pdf["seconds_from_start"]) == pytest.approx(
        np.arange(10) * 120, abs=10
    )

"""Infer the stop sequence of a single route from the ride times between its stops.

Ride time is roughly proportional to the distance along the route, regardless of the straight-line
distance between the two stops. The search looks for the order whose distances best fit the observed
ride times. When rides are sparse, penalties on path length and circuity determine the result.
"""

import sys
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDERED_STOPS_SCHEMA = (
    "route_code string, stop bigint, stop_no int, metres double, seconds double"
)

# Relative standard deviations of ride time for one stop pair, and of speed across legs.
RIDE_SPREAD, LEG_SPREAD = 0.2, 0.15
# Penalty for a detour of one typical leg length, in standard errors of a ride time.
DETOUR_COST = 3.0
# Weight of the circuity penalty relative to the ride time residual.
CIRCUITY_WEIGHT = 0.33


class ODRideStats(NamedTuple):
    """Ride statistics per origin-destination pair, with stops given as stop list indices."""

    origin: np.ndarray
    destination: np.ndarray
    seconds: np.ndarray
    count: np.ndarray


def _cumulative_distances(orders: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Return each stop's path distance from the first stop, for every candidate order."""
    cumulative = np.pad(
        distances[orders[:, :-1], orders[:, 1:]].cumsum(axis=1), ((0, 0), (1, 0))
    )
    return np.take_along_axis(cumulative, orders.argsort(axis=1), axis=1)


def _compute_order_costs(
    orders: np.ndarray, distances: np.ndarray, rides: ODRideStats
) -> np.ndarray:
    cumulative = _cumulative_distances(orders, distances)
    typical_leg_metres = np.median(np.sort(distances, axis=1)[:, 1]) + 1
    costs = DETOUR_COST * cumulative.max(axis=1) / typical_leg_metres
    if len(rides.count):
        weights = (RIDE_SPREAD**2 / rides.count + LEG_SPREAD**2) ** -0.5
        metres = (
            np.abs(cumulative[:, rides.destination] - cumulative[:, rides.origin]) + 1
        )
        log_paces = np.log(rides.seconds / metres)
        residuals = np.abs(log_paces - np.average(log_paces, 1, weights, keepdims=True))
        log_circuity = np.log(metres / (distances[rides.origin, rides.destination] + 1))
        costs += (residuals + CIRCUITY_WEIGHT * log_circuity) @ weights
    return costs


def _build_initial_orders(distances: np.ndarray, rides: ODRideStats) -> np.ndarray:
    """Build two candidate orders from each stop: by shortest travel time and by distance."""
    seconds = np.full_like(distances, np.inf)
    seconds[rides.origin, rides.destination] = rides.seconds
    seconds = np.minimum(seconds, seconds.T)
    np.fill_diagonal(seconds, 0)
    for via in range(len(seconds)):
        seconds = np.minimum(seconds, seconds[:, [via]] + seconds[via])
    return np.vstack(
        [np.lexsort([distances, seconds]), distances.argsort(kind="stable")]
    )


def _generate_neighbor_orders(order: np.ndarray, index: int) -> np.ndarray:
    """Return all relocations of the stop at ``index`` and all 2-opt reversals starting there."""
    remaining = np.delete(order, index)
    segment_ends = range(index + 2, len(order) + 1)
    relocations = [
        np.insert(remaining, new_index, order[index]) for new_index in range(len(order))
    ]
    return np.array(
        relocations
        + [
            np.r_[order[:index], order[index:end][::-1], order[end:]]
            for end in segment_ends
        ]
    )


def optimize_stop_order(distances: np.ndarray, rides: ODRideStats) -> np.ndarray:
    """Run local search from the best initial order until no relocation or reversal lowers cost."""
    if len(distances) < 3:
        return np.arange(len(distances))
    orders = _build_initial_orders(distances, rides)
    costs = _compute_order_costs(orders, distances, rides)
    best_order = orders[costs.argmin()]
    best_cost = costs.min()
    improved = True
    while improved:
        improved = False
        for index in range(len(best_order)):
            orders = _generate_neighbor_orders(best_order, index)
            costs = _compute_order_costs(orders, distances, rides)
            if costs.min() < best_cost - 1e-6:
                best_order = orders[costs.argmin()]
                best_cost = costs.min()
                improved = True
    return best_order


def estimate_leg_seconds(
    order: np.ndarray, leg_metres: np.ndarray, rides: ODRideStats
) -> np.ndarray:
    """Estimate leg durations by least squares; unobserved legs use the route's average pace."""
    if not len(rides.count):
        return np.full(len(leg_metres), np.nan)
    endpoints = order.argsort()[np.column_stack([rides.origin, rides.destination])]
    legs = np.arange(len(leg_metres))
    leg_mask = (endpoints.min(axis=1, keepdims=True) <= legs) & (
        legs < endpoints.max(axis=1, keepdims=True)
    )
    prior_seconds = (
        leg_metres
        * (rides.count @ rides.seconds)
        / (rides.count @ (leg_mask @ leg_metres))
    )
    weights = np.sqrt(rides.count) / RIDE_SPREAD
    design_matrix = np.vstack(
        [
            leg_mask * prior_seconds * (weights / rides.seconds)[:, None],
            np.eye(len(legs)),
        ]
    )
    factors = np.linalg.lstsq(design_matrix, np.r_[weights, np.ones(len(legs))])[0]
    return np.maximum(prior_seconds * factors, 1)


def order_route(stops: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    """Number a route's stops in the direction of most morning rides, using all rides on a tie."""
    stops, pairs = stops.sort_values("stop"), pairs.sort_values(
        ["origin", "destination"]
    )
    points = stops[["x", "y", "z"]].to_numpy()
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    od_indices = (
        stops["stop"].searchsorted(pairs[column])
        for column in ("origin", "destination")
    )
    rides = ODRideStats(
        *od_indices, pairs["seconds"].to_numpy(), pairs["rides"].to_numpy()
    )

    order = optimize_stop_order(distances, rides)
    directions = np.sign(
        order.argsort()[rides.destination] - order.argsort()[rides.origin]
    )
    if (directions @ pairs["mornings"].to_numpy(), directions @ rides.count) < (0, 0):
        order = order[::-1]
    leg_metres = distances[order[:-1], order[1:]]
    return stops.iloc[order][["route_code", "stop"]].assign(
        stop_no=np.arange(len(order), dtype=np.int32) + 1,
        metres=np.r_[0, leg_metres.cumsum()],
        seconds=np.r_[0, estimate_leg_seconds(order, leg_metres, rides).cumsum()],
    )

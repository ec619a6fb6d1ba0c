"""Travelling salesman (TSP) kernels that order a bounded number of one fleet's stops.

Input rows are legs ``(fleet_id, from_depot, to_depot, cost)`` that also carry the ``start`` depot and its
``start_no``. Output rows ``(fleet_id, depot_id, stop_no)`` are the stops after the start.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa

from macadam.kernels.arrays import factorize_endpoints, values

_MAX_BRUTE_FORCE_STOPS = 8


def plan_tour(legs: pa.Table) -> pa.Table:
    """Find the optimal tour by brute force for few stops, or else improve a nearest-neighbour tour by local search."""
    ids, tails, heads = factorize_endpoints(
        values(legs, "from_depot"), values(legs, "to_depot")
    )
    cost = np.zeros((len(ids), len(ids)), values(legs, "cost").dtype)
    cost[tails, heads] = values(legs, "cost")
    tour = _nearest_neighbour_tour(legs, ids, tails, heads)
    if len(tour) <= _MAX_BRUTE_FORCE_STOPS:
        candidates = np.array(
            [(tour[0], *rest) for rest in permutations(tour[1:].tolist())]
        )
        return _build_stops_table(
            legs, ids[candidates[_tour_costs(candidates, cost).argmin()]]
        )
    while True:
        candidates = np.array(
            [tour, _apply_best_two_opt(tour, cost), _apply_best_relocation(tour, cost)]
        )
        if not (best_index := _tour_costs(candidates, cost).argmin()):
            return _build_stops_table(legs, ids[tour])
        tour = candidates[best_index]


def walk_nearest(legs: pa.Table) -> pa.Table:
    """Order stops by the nearest-neighbour heuristic, until no leg leads to an unvisited stop."""
    ids, tails, heads = factorize_endpoints(
        values(legs, "from_depot"), values(legs, "to_depot")
    )
    return _build_stops_table(
        legs, ids[_nearest_neighbour_tour(legs, ids, tails, heads)]
    )


def _nearest_neighbour_tour(
    legs: pa.Table, ids: np.ndarray, tails: np.ndarray, heads: np.ndarray
) -> np.ndarray:
    order = np.lexsort((heads, values(legs, "cost"), tails))
    offsets = np.searchsorted(tails[order], np.arange(len(ids) + 1))
    heads = heads[order]
    visited = np.zeros(len(ids), bool)
    tour = []
    candidates = np.searchsorted(ids, values(legs, "start")[:1])
    while len(candidates):
        tour.append(stop := candidates[0])
        visited[stop] = True
        candidates = heads[offsets[stop] : offsets[stop + 1]]
        candidates = candidates[~visited[candidates]]
    return np.array(tour)


def _tour_costs(tours: np.ndarray, cost: np.ndarray) -> np.ndarray:
    return cost[tours, np.roll(tours, -1, axis=1)].sum(axis=1)


def _apply_best_two_opt(tour: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Apply the 2-opt segment reversal that reduces the tour cost most, accounting for asymmetric costs."""
    next_stops = np.roll(tour, -1)
    leg_costs = cost[tour, next_stops]
    reversal_cumsum = np.concatenate(
        [[0], np.cumsum(cost[next_stops, tour] - leg_costs)]
    )
    delta = (
        cost[np.ix_(tour, tour)]
        + cost[np.ix_(next_stops, next_stops)]
        - leg_costs[:, None]
        - leg_costs
    )
    i, j = divmod(
        np.triu(delta + reversal_cumsum[:-1] - reversal_cumsum[1:, None], 2).argmin(),
        len(tour),
    )
    return np.concatenate([tour[: i + 1], tour[j:i:-1], tour[j + 1 :]])


def _apply_best_relocation(tour: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Apply the single-stop relocation that reduces the tour cost most."""
    prev_stops = np.roll(tour, 1)
    next_stops = np.roll(tour, -1)
    positions = np.arange(len(tour))
    removal_gain = (
        cost[prev_stops, tour] + cost[tour, next_stops] - cost[prev_stops, next_stops]
    )
    delta = (
        cost[np.ix_(tour, tour)].T
        + cost[np.ix_(tour, next_stops)]
        - cost[tour, next_stops]
        - removal_gain[:, None]
    )
    delta[0], delta[positions, positions], delta[positions, positions - 1] = 0, 0, 0
    stop_index, insert_after = divmod(delta.argmin(), len(tour))
    return np.insert(
        np.delete(tour, stop_index),
        insert_after + (insert_after < stop_index),
        tour[stop_index],
    )


def _build_stops_table(legs: pa.Table, depots: np.ndarray) -> pa.Table:
    stop_numbers = values(legs, "start_no")[0] + np.arange(1, len(depots))
    fleet_ids = pa.repeat(legs.column("fleet_id")[0], len(stop_numbers))
    return pa.table(
        {"fleet_id": fleet_ids, "depot_id": depots[1:], "stop_no": stop_numbers}
    )

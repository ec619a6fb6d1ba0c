"""Closed tours through the depots of each fleet."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, row_number

from macadam.kernels.tours import plan_tour, walk_nearest
from macadam.operators.routing.cells import CellGraph
from macadam.operators.routing.depots import depot_distance_matrix
from macadam.operators.skew import semi_join_on_keys, lookup
from macadam.scratch import (
    discard,
    materialize,
    materialize_counted,
    materialize_observed,
)
from macadam.session import get_shuffle_partitions

_TOUR_SCHEMA = "fleet_id bigint, depot_id bigint, stop_no bigint"


def fleet_tours(
    graph: CellGraph, depots: DataFrame, window_size: int = 500
) -> DataFrame:
    """Plan a short tour per fleet, returning ``(depot_id, fleet_id, stop_no, leg_cost)``.

    ``leg_cost`` is the cost to the next stop. A tour starts at the fleet's lowest-id depot that is on a vertex,
    and visits every depot that it can reach and return from. An initial nearest-neighbour tour is optimized in
    windows of ``window_size`` consecutive stops with fixed endpoints, so no task holds more than
    ``window_size ** 2`` distances. A window of up to eight stops is solved exactly.
    """
    distances = materialize(
        depot_distance_matrix(graph, depots).filter("cost IS NOT NULL").drop("status")
    )
    stops = materialize(_find_reachable_stops(depots, graph.vertices, distances))
    fleets, metrics = materialize_observed(
        stops.groupBy("fleet_id").agg(
            F.min("depot_id").alias("start"), count("*").alias("stops")
        ),
        largest="coalesce(max(stops), 0)",
    )
    legs = distances
    for endpoint in ("from_depot", "to_depot"):
        legs = legs.join(
            stops.selectExpr(f"depot_id AS {endpoint}"), endpoint, "left_semi"
        )

    # If a fleet fits in a single window, the initial order of its stops does not matter.
    initial_stops = lookup(stops, fleets, "fleet_id").filter(
        f"stops <= {window_size} OR depot_id = start"
    )
    segments = [
        initial_stops.selectExpr(
            "fleet_id", "depot_id", "bigint(depot_id != start) AS stop_no"
        )
    ]
    if metrics["largest"] > window_size:
        starts = fleets.filter(f"stops > {window_size}").selectExpr(
            "*", "0L AS start_no"
        )
        segments += _iter_nearest_neighbour_segments(legs, starts, window_size)
    initial_tours = materialize(
        lookup(reduce(DataFrame.unionByName, segments), fleets, "fleet_id")
    )
    optimized_tours = materialize(
        _optimize_tour_windows(initial_tours, legs, window_size)
    )
    return (
        lookup(optimized_tours, fleets, "fleet_id")
        .selectExpr(
            "fleet_id",
            "depot_id AS from_depot",
            "stop_no",
            "(stop_no + 1) % stops AS next_no",
        )
        .join(
            optimized_tours.toDF("fleet_id", "to_depot", "next_no"),
            ["fleet_id", "next_no"],
        )
        .join(distances.drop("fleet_id"), ["from_depot", "to_depot"], "left")
        .selectExpr(
            "from_depot AS depot_id",
            "fleet_id",
            "int(stop_no) AS stop_no",
            "coalesce(cost, 0) AS leg_cost",
        )
    )


def _find_reachable_stops(
    depots: DataFrame, vertices: DataFrame, distances: DataFrame
) -> DataFrame:
    """Return ``(fleet_id, depot_id)`` for each fleet's base depot and the depots with a route both to and from it."""
    valid_depots = lookup(
        depots.filter("fleet_id IS NOT NULL"), vertices, "node_id", "left_semi"
    )
    base_depots = valid_depots.groupBy("fleet_id").agg(
        F.min("depot_id").alias("depot_id")
    )
    connected_depots = (
        lookup(distances, base_depots, "fleet_id")
        .filter("depot_id IN (from_depot, to_depot)")
        .groupBy(
            "fleet_id",
            expr("if(depot_id = from_depot, to_depot, from_depot) AS depot_id"),
        )
        .count()
        .filter("count = 2")
    )
    return base_depots.unionByName(connected_depots.drop("count"))


def _optimize_tour_windows(
    tours: DataFrame, legs: DataFrame, window_size: int
) -> DataFrame:
    """Optimize each window as a closed tour, treating the leg to the next window as the return leg."""
    window_stops = tours.selectExpr(
        "fleet_id",
        "depot_id",
        "stop_no",
        "stops",
        f"stop_no - stop_no % {window_size} AS start_no",
    )
    first_stops = window_stops.filter("stop_no = start_no")
    starts = first_stops.selectExpr("fleet_id", "start_no", "depot_id AS start")
    window_key = ["fleet_id", "start_no"]
    origins = lookup(window_stops, starts, window_key).selectExpr(
        "depot_id AS from_depot", "start", "start_no"
    )
    predecessor_window_sql = (
        f"pmod(stop_no - 1, stops) div {window_size} * {window_size} AS start_no"
    )
    destinations = (
        window_stops.selectExpr(
            "fleet_id",
            "depot_id AS to_depot",
            "stop_no = start_no AS is_first",
            predecessor_window_sql,
        )
        .transform(lookup, starts, window_key)
        .select("to_depot", "is_first", "start")
    )
    optimized_stops = (
        legs.join(origins, "from_depot")
        .join(destinations, ["to_depot", "start"])
        .withColumn("to_depot", expr("if(is_first, start, to_depot)"))
        .filter("from_depot != to_depot")
        .repartition(get_shuffle_partitions(legs.sparkSession), "start")
        .groupBy("start")
        .applyInArrow(plan_tour, _TOUR_SCHEMA)
    )
    return first_stops.select("fleet_id", "depot_id", "stop_no").unionByName(
        optimized_stops
    )


def _iter_nearest_neighbour_segments(
    legs: DataFrame, starts: DataFrame, window_size: int
) -> Iterator[DataFrame]:
    """Yield segments of the nearest-neighbour tours until all stops are visited.

    A task receives the ``window_size`` nearest unvisited neighbours of the current stop and of each of those
    neighbours. It extends the tour for as long as these lists determine the next stop, and the next segment
    resumes from there.
    """
    candidate_legs = (
        lookup(legs, starts, "fleet_id")
        .filter("to_depot != start")
        .select(*legs.columns)
    )
    legs, remaining = materialize_counted(candidate_legs)
    distance_rank = row_number().over(
        Window.partitionBy("from_depot").orderBy("cost", "to_depot")
    )
    last_stop_aggs = expr("max_by(depot_id, stop_no) AS start"), expr(
        "max(stop_no) AS start_no"
    )
    while remaining:
        nearest_legs = lookup(
            legs.withColumn("rank", distance_rank).filter(f"rank <= {window_size}"),
            starts,
            "fleet_id",
        )
        nearby_stops = nearest_legs.filter("from_depot = start").selectExpr(
            "explode(array(from_depot, to_depot)) AS from_depot"
        )
        ordered_stops = (
            semi_join_on_keys(nearest_legs, nearby_stops, "from_depot")
            .groupBy("fleet_id")
            .applyInArrow(walk_nearest, _TOUR_SCHEMA)
        )
        segment = materialize(ordered_stops)
        yield segment
        starts = segment.groupBy("fleet_id").agg(*last_stop_aggs)
        previous_legs = legs
        visited = segment.selectExpr("depot_id AS to_depot")
        legs, remaining = materialize_counted(
            previous_legs.join(visited, "to_depot", "left_anti")
        )
        discard(previous_legs)

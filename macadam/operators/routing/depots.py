"""Depot catchments, service areas and per-fleet distance matrices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit

from macadam.operators.network.graph import RoadGraph
from macadam.operators.ordering import with_row_index
from macadam.operators.routing.cells import CellGraph
from macadam.operators.routing.routes import route_requests, shortest_distances
from macadam.operators.routing.search import sweep
from macadam.operators.skew import lookup, salted_join

# Must exceed the hop count of any route.
_HOPS_PER_RANK = 2**28
_AREA_METRIC_COLUMNS = ["vertices", "arcs", "length_mm"]


def nearest_depot(graph: CellGraph, depots: DataFrame) -> DataFrame:
    """Return ``(node_id, depot_id, cost)`` with the lowest-cost depot for each vertex, or nulls if unreachable.

    Runs one multi-source search from all depots. The search breaks ties by hop count, so each depot's initial
    hop count is offset by its rank. Ties then go to the smallest id, and a label's hop count encodes its depot.
    """
    sites = (
        depots.groupBy("node_id")
        .agg(F.min("depot_id").alias("depot_id"))
        .join(graph.vertices, "node_id")
    )
    ranked = with_row_index(
        sites.select("depot_id", "node_id", "cell"), ["depot_id"], "rank"
    )
    initial_labels = ranked.selectExpr(
        "0 AS source",
        "0 AS scenario",
        "node_id AS node",
        "cell",
        "0 AS cost",
        f"rank * {_HOPS_PER_RANK} AS hops",
    )
    reached = sweep(graph, initial_labels).selectExpr(
        "node AS node_id", f"hops div {_HOPS_PER_RANK} AS rank", "cost"
    )
    assignments = lookup(reached, ranked.select("rank", "depot_id"), "rank")
    return graph.vertices.join(assignments, "node_id", "left").select(
        "node_id", "depot_id", "cost"
    )


def service_areas(
    graph: RoadGraph, depots: DataFrame, limits_m: Sequence[int] = (500, 2_000, 5_000)
) -> DataFrame:
    """Return ``(depot_id, limit_m, vertices, arcs, length_mm)`` for the network fully reachable within each limit."""
    cell_graph = CellGraph.by_length(graph)
    reached = shortest_distances(
        cell_graph,
        depots.selectExpr("node_id AS source"),
        max_cost=max(limits_m) * 1000,
    )
    elements = graph.arcs.selectExpr(
        "src AS node_id", "true AS is_arc", "dist_mm"
    ).unionByName(
        cell_graph.vertices.selectExpr("node_id", "false AS is_arc", "0L AS dist_mm")
    )
    limits = sorted(set(limits_m))
    # Aggregate each arc or vertex under the smallest limit that covers it, then accumulate the few subtotals.
    min_limit = coalesce(
        *(
            expr(f"if(cost + dist_mm <= {limit * 1000}, {limit}, NULL)")
            for limit in limits
        )
    )
    agg_exprs = (
        "count_if(NOT is_arc) AS vertices",
        "count_if(is_arc) AS arcs",
        "sum(dist_mm) AS length_mm",
    )
    areas = (
        lookup(reached, elements, "node_id")
        .groupBy("source", min_limit.alias("least_limit"))
        .agg(*map(expr, agg_exprs))
        .withColumn("limit_m", explode(lit(limits)))
        .filter("limit_m >= least_limit")
        .groupBy(col("source").alias("node_id"), "limit_m")
        .agg(*(F.sum(name).alias(name) for name in _AREA_METRIC_COLUMNS))
    )
    depot_areas = lookup(
        depots.withColumn("limit_m", explode(lit(limits))),
        areas,
        ["node_id", "limit_m"],
        "left",
    )
    return depot_areas.select("depot_id", "limit_m", *_AREA_METRIC_COLUMNS).fillna(
        0, _AREA_METRIC_COLUMNS
    )


def depot_distance_matrix(graph: CellGraph, depots: DataFrame) -> DataFrame:
    """Return ``(from_depot, to_depot, fleet_id, status, cost)`` for every ordered pair of depots in a fleet.

    The self-join is unavoidable because the output contains every pair. Salting spreads a large fleet's pairs
    across tasks, and each row of the matrix takes one search.
    """
    fleet_depots = depots.filter("fleet_id IS NOT NULL")
    pairs = salted_join(
        fleet_depots.selectExpr(
            "fleet_id", "depot_id AS from_depot", "node_id AS source"
        ),
        fleet_depots.selectExpr(
            "fleet_id", "depot_id AS to_depot", "node_id AS target"
        ),
        key="fleet_id",
        spread_by="from_depot",
        share=100,
    )
    routes = route_requests(graph, pairs.filter("from_depot != to_depot"), paths=False)
    return routes.select("from_depot", "to_depot", "fleet_id", "status", "cost")

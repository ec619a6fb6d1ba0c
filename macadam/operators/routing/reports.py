"""Route reports: turn-by-turn directions, traffic per arc, detour ratios and road closure detours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    try_divide,
)

from macadam.functions.tags import tag_value
from macadam.operators.network.edges import with_min_way_id, paired_arcs
from macadam.operators.network.graph import RoadGraph
from macadam.operators.routing.cells import AGAINST, ALONG, CellGraph
from macadam.operators.routing.routes import (
    OK,
    UNREACHABLE,
    check_endpoints,
    explode_route_arcs,
    route_requests,
    straight_line_mm,
)
from macadam.operators.skew import lookup
from macadam.scratch import materialize

_PAIR_KEY = ["source", "target"]


def route_directions(
    graph: RoadGraph, roads: DataFrame, requests: DataFrame
) -> DataFrame:
    """Split each request's shortest route into legs of consecutive arcs with the same street name.

    Where roads overlap, the name comes from the smallest ``way_id``. Names are looked up only for arcs on a route.

    Returns:
        ``(request_id, leg_no, street_name, from_node, to_node, hops, dist_mm)``.
    """
    routes = route_requests(
        CellGraph.by_length(graph),
        requests.select(*_PAIR_KEY).distinct(),
        distinct=True,
    )
    arcs = explode_route_arcs(materialize(routes.filter("hops > 0")), *_PAIR_KEY)
    streets = roads.select("way_id", tag_value("name").alias("street_name"))
    arc_names = (
        with_min_way_id(graph.routable_edges, arcs)
        .join(streets, "way_id")
        .select("src", "dst", "street_name")
    )
    route_window = Window.partitionBy(*_PAIR_KEY).orderBy("arc_no")
    is_new_leg = (col("arc_no") == 0) | ~lag("street_name").over(
        route_window
    ).eqNullSafe(col("street_name"))
    legs = (
        lookup(arcs, arc_names, ["src", "dst"])
        .withColumn("turns", is_new_leg)
        .withColumn("leg_no", count_if("turns").over(route_window).cast("int"))
        .groupBy(*_PAIR_KEY, "leg_no", "street_name")
        .agg(
            expr("min_by(src, arc_no) AS from_node"),
            expr("max_by(dst, arc_no) AS to_node"),
            expr("int(count(*)) AS hops"),
            expr("sum(weight) AS dist_mm"),
        )
    )
    return lookup(requests.select("request_id", *_PAIR_KEY), legs, _PAIR_KEY).drop(
        *_PAIR_KEY
    )


def edge_loads(graph: CellGraph, requests: DataFrame) -> DataFrame:
    """Return ``(src, dst, requests, accounts, weight)`` for each arc on any request's lowest-cost route."""
    demand = requests.groupBy(*_PAIR_KEY, "account_id").agg(
        count("*").alias("requests")
    )
    return (
        explode_route_arcs(route_requests(graph, demand), "account_id", "requests")
        .groupBy("src", "dst")
        .agg(
            F.sum("requests").alias("requests"),
            count_distinct("account_id").alias("accounts"),
            F.min("weight").alias("weight"),
        )
    )


def route_detours(graph: RoadGraph, requests: DataFrame) -> DataFrame:
    """Compare route length with straight-line and return distances for each routable pair of distinct endpoints.

    The return route is found by a backward search from the source, which avoids one search per target.

    Returns:
        ``(source, target, requests, dist_mm, return_mm, straight_mm, detour_ratio)``.
    """
    cell_graph = CellGraph.both_ways(graph)
    pairs = (
        requests.filter("source != target")
        .groupBy(*_PAIR_KEY)
        .agg(count("*").alias("requests"))
    )
    lengths = (
        route_requests(
            cell_graph,
            pairs.selectExpr("*", f"explode(array({ALONG}, {AGAINST})) AS scenario"),
            paths=False,
        )
        .groupBy(*_PAIR_KEY, "requests")
        .agg(
            expr(f"max(if(scenario = {ALONG}, cost, NULL)) AS dist_mm"),
            expr(f"max(if(scenario = {AGAINST}, cost, NULL)) AS return_mm"),
        )
        .filter("dist_mm IS NOT NULL")
    )
    return (
        check_endpoints(lengths, cell_graph.vertices, "lat", "lon")
        .select(*lengths.columns, straight_line_mm().alias("straight_mm"))
        .withColumn("detour_ratio", try_divide("dist_mm", "straight_mm"))
    )


def closure_detours(
    graph: RoadGraph, roads: DataFrame, max_mm: int = 2_000_000
) -> DataFrame:
    """Return ``(way_id, from_node, to_node, detour_mm)``: the detour between a road's endpoints if only it is closed.

    Each closure is a scenario of one shared graph. Detours longer than ``max_mm`` are reported as null.
    """
    arcs = paired_arcs(
        graph.routable_edges,
        dist_mm="min(dist_mm)",
        first_way="min(way_id)",
        last_way="max(way_id)",
    )
    arcs = arcs.selectExpr(
        "*", "if(first_way = last_way, first_way, NULL) AS closed_in"
    )
    closures = roads.selectExpr(
        "way_id AS scenario",
        "get(refs, 0) AS source",
        "get(refs, size(refs) - 1) AS target",
        f"{max_mm}L AS max_cost",
    )
    cell_graph = CellGraph.with_arcs(graph, arcs)
    return (
        route_requests(cell_graph, closures.filter("source != target"), paths=False)
        .filter(col("status").isin(OK, UNREACHABLE))
        .selectExpr(
            "scenario AS way_id",
            "source AS from_node",
            "target AS to_node",
            "cost AS detour_mm",
        )
    )

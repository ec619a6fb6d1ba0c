"""Jobs that run shortest-path searches on the road graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, min_by

from macadam.functions.parsing import format_route
from macadam.functions.times import utc_hour
from macadam.operators.network.edges import drop_isolated_vertices, forward_segments
from macadam.operators.routing import (
    alternatives,
    labels,
    landmarks,
    profiles,
    reports,
    routes,
    shortcuts,
    turns,
)
from macadam.operators.routing.batches import LOT_REQUESTS, answer_missing
from macadam.operators.routing.cells import CellGraph
from macadam.operators.routing.traffic import spread_trips
from macadam.plans.outputs import flatten_routes, resolve_output_dir
from macadam.scratch import materialize, materialize_counted
from macadam.sinks import text
from macadam.sinks.tables import KeyedTable, write_table
from macadam.sources.tables import DataFolder
from macadam.sources.text import read_lines

ROUTE_COLUMNS = ("request_id", "source", "target", "status", "dist_mm", "hops", "route")


def route_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the status, distance and shortest route for each request."""
    data = DataFolder(spark, data_dir)
    results = routes.route_requests(
        CellGraph.by_length(data.graph()), _load_requests(data)
    )
    return write_table(
        flatten_routes(results).select(*ROUTE_COLUMNS),
        resolve_output_dir(spark, output_dir),
    )


def write_routes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
    batch_size: int | None = None,
) -> DataFrame:
    """Route requests in checkpointed batches, write the routes as text in request order, and read the lines back.

    The first batch is processed separately. The remaining requests are then determined from the saved results,
    exactly as when an interrupted job is restarted with the same ``output_dir``. The default ``batch_size`` splits
    the requests into at least two batches; a size that covers all requests avoids the second search.
    """
    data = DataFolder(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    graph = CellGraph.by_length(data.graph())
    results_table = KeyedTable(spark, f"{output_path}/answers", ["request_id"])
    requests, request_count = materialize_counted(_load_requests(data))
    batch_size = batch_size or min(request_count // 2 + 1, LOT_REQUESTS)
    if answer_missing(graph, requests, results_table, batch_size, max_lots=1):
        answer_missing(graph, requests, results_table, batch_size)
    text.write_routes(results_table.read(), f"{output_path}/text", single_file)
    return read_lines(spark, f"{output_path}/text").select("line_no", "line_text")


def check_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each request's source and target are graph vertices, without running a search."""
    data = DataFolder(spark, data_dir)
    return routes.check_endpoints(
        _load_requests(data),
        drop_isolated_vertices(data.nodes(), forward_segments(data.roads())),
    )


def shortest_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each landmark's shortest-path tree over the whole network."""
    data = DataFolder(spark, data_dir)
    sources = data.landmarks().selectExpr("node_id AS source")
    trees = routes.shortest_distances(CellGraph.by_length(data.graph()), sources)
    return trees.selectExpr("source", "node_id", "cost AS dist_mm", "hops", "pred")


def shortest_path(
    spark: SparkSession,
    data_dir: str,
    source: int | None = None,
    target: int | None = None,
    weight: str = "dist_mm",
) -> DataFrame:
    """Return the vertices of a shortest path, by default from the first landmark to the last."""
    data = DataFolder(spark, data_dir)
    if source is None or target is None:
        endpoint_exprs = min_by("node_id", "landmark_id"), max_by(
            "node_id", "landmark_id"
        )
        default_source, default_target = (
            data.landmarks().select(*endpoint_exprs).first()
        )
        source = default_source if source is None else source
        target = default_target if target is None else target
    return routes.shortest_path(data.graph(), source, target, weight)


def hop_limited_distances(
    spark: SparkSession, data_dir: str, max_hops: int = 8
) -> DataFrame:
    """Compute the shortest distance from each depot to every vertex, using at most ``max_hops`` hops."""
    initial_labels, arcs = _load_depot_labels_and_arcs(spark, data_dir)
    distances = labels.hop_limited_distances(initial_labels, arcs, max_hops)
    return distances.selectExpr("source", "node_id", "cost AS dist_mm", "hops")


def cheapest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest distance from each depot to every vertex, using exactly two hops."""
    initial_labels, arcs = _load_depot_labels_and_arcs(spark, data_dir)
    return labels.cheapest_offers(
        labels.cheapest_offers(initial_labels, arcs), arcs
    ).withColumnRenamed("cost", "dist_mm")


def merge_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each depot's distance labels within two hops, flagging those added or improved by the second hop."""
    initial_labels, arcs = _load_depot_labels_and_arcs(spark, data_dir)
    first_hop = materialize(labels.cheapest_offers(initial_labels, arcs))
    merged = labels.merge_labels(
        initial_labels.unionByName(first_hop), labels.cheapest_offers(first_hop, arcs)
    )
    return merged.withColumnRenamed("cost", "dist_mm")


def fastest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fastest route for each request using measured road speeds."""
    data = DataFolder(spark, data_dir)
    results = routes.route_requests(
        profiles.weight_by_travel_time(data.graph(), data.speed_readings()),
        _load_requests(data),
    )
    return flatten_routes(results, "travel_ms").select(
        "request_id", "status", "travel_ms", "route"
    )


def departure_hour_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's minimum travel time using typical speeds for its departure hour."""
    data = DataFolder(spark, data_dir)
    departure_hour = utc_hour("requested_at").alias("departure_hour")
    requests = data.requests().select("request_id", "source", "target", departure_hour)
    results = routes.route_requests(
        profiles.weight_by_hourly_travel_time(data.graph(), data.speed_readings()),
        requests.withColumn("scenario", profiles.hour_scenario("departure_hour")),
        paths=False,
    )
    return results.selectExpr(
        "request_id", "departure_hour", "status", "cost AS travel_ms"
    )


def car_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each request using only the roads and directions open to cars."""
    data = DataFolder(spark, data_dir)
    results = routes.route_requests(
        profiles.build_car_graph(data.graph(), data.roads()), _load_requests(data)
    )
    return flatten_routes(results).select("request_id", "status", "dist_mm", "route")


def turn_restricted_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each request subject to turn restrictions."""
    data = DataFolder(spark, data_dir)
    results = turns.turn_restricted_routes(
        data.graph(), data.turn_restrictions(), _load_requests(data)
    )
    return flatten_routes(results).select("request_id", "status", "dist_mm", "route")


def alternative_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to two alternatives per request, with limited detour and overlap relative to the shortest route."""
    data = DataFolder(spark, data_dir)
    return flatten_routes(
        alternatives.alternative_routes(data.graph(), _load_requests(data))
    ).drop("path")


def route_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate street-by-street directions for each request."""
    data = DataFolder(spark, data_dir)
    return reports.route_directions(data.graph(), data.roads(), _load_requests(data))


def route_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trip's length with its straight-line and return distances to detect missing links."""
    data = DataFolder(spark, data_dir)
    return reports.route_detours(data.graph(), _load_requests(data))


def edge_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests and accounts whose shortest routes use each arc."""
    data = DataFolder(spark, data_dir)
    return reports.edge_loads(
        CellGraph.by_length(data.graph()), data.requests()
    ).withColumnRenamed("weight", "dist_mm")


def assign_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all requested trips to routes under congestion, iterating to an approximate user equilibrium."""
    data = DataFolder(spark, data_dir)
    assignments = spread_trips(data.graph(), _load_requests(data)).withColumn(
        "route", format_route("path")
    )
    return assignments.select(
        "source", "target", "route", "trips", "dist_mm", "cost_mm"
    )


def closure_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the local detour for each road, assuming only that road is closed."""
    data = DataFolder(spark, data_dir)
    return reports.closure_detours(data.graph(), data.roads())


def landmark_distance_bounds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the distances to and from the landmarks, and derive lower and upper distance bounds for each request."""
    data = DataFolder(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    distances = write_table(
        landmarks.compute_landmark_distances(data.graph(), data.landmarks()),
        output_path,
    )
    return landmarks.with_distance_bounds(distances, _load_requests(data)).select(
        "request_id", "lower_mm", "upper_mm"
    )


def build_shortcut_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write a shortcut hierarchy that reduces any route to a small number of hops."""
    index = shortcuts.build_shortcut_index(DataFolder(spark, data_dir).graph())
    return write_table(index, resolve_output_dir(spark, output_dir))


def shortcut_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's exact distance using the shortcut hierarchy."""
    data = DataFolder(spark, data_dir)
    graph = data.graph()
    results = shortcuts.shortcut_distances(
        graph, shortcuts.build_shortcut_index(graph), _load_requests(data)
    )
    return results.selectExpr("request_id", "status", "cost AS dist_mm")


def _load_requests(data: DataFolder) -> DataFrame:
    return data.requests().select("request_id", "source", "target")


def _load_depot_labels_and_arcs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    data = DataFolder(spark, data_dir)
    graph = data.graph()
    return labels.initialize_labels(data.depots(), graph.vertices), graph.arcs

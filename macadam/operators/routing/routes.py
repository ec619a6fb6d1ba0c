"""Shortest-path routing. Ties on cost are broken by fewest arcs, then by smallest predecessor id at each vertex."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from macadam.functions.geo import great_circle_mm, has_valid_coordinates
from macadam.functions.parsing import format_route
from macadam.kernels.cell_search import route_inside
from macadam.operators.network.graph import RoadGraph
from macadam.operators.routing.cells import NO_CELL, CellGraph
from macadam.operators.routing.funnels import find_targets
from macadam.operators.routing.search import sweep
from macadam.operators.routing.steps import MAX_STEPS, SEARCH_KEY, path_type
from macadam.operators.skew import lookup
from macadam.scratch import materialize_observed

OK = "ok"
UNREACHABLE = "unreachable"
UNKNOWN_SOURCE = "unknown_source"
UNKNOWN_TARGET = "unknown_target"

# Nearly all routes are shorter than this multiple of the straight-line distance plus this allowance.
_TYPICAL_DETOUR_FACTOR = 3
_DETOUR_ALLOWANCE_MM = 1_000_000
# Coordinates rounded to about 100 m are precise enough for that estimate and take less space.
ROUNDED_COORDINATES = [
    f"float(rint({coord} * 1024) / 1024) AS {coord}" for coord in ("lat", "lon")
]
_SOURCE_POSITION = ("source_lat", "source_lon")
_TARGET_POSITION = ("target_lat", "target_lon")


def check_endpoints(
    requests: DataFrame, vertices: DataFrame, *vertex_cols: str
) -> DataFrame:
    """Add ``source_known`` and ``target_known`` flags, plus each of ``vertex_cols`` for both endpoints."""
    for endpoint in ("source", "target"):
        prefixed_cols = (f"{name} AS {endpoint}_{name}" for name in vertex_cols)
        known_vertices = vertices.selectExpr(
            f"node_id AS {endpoint}", *prefixed_cols, f"true AS {endpoint}_known"
        )
        requests = lookup(requests, known_vertices, endpoint, "left").fillna(
            {f"{endpoint}_known": False}
        )
    return requests


def route_requests(
    graph: CellGraph,
    requests: DataFrame,
    *,
    paths: bool = True,
    max_steps: int = MAX_STEPS,
    ends: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Compute the shortest route for each request.

    Requests with the same source share one search, and all searches run together. When a large number of
    sources have the same single target, one backward search from that target guides all of them.

    Args:
        requests: Rows with ``source`` and ``target``. Optional columns: ``scenario`` (see
            :meth:`CellGraph.build`) and ``max_cost``, beyond which a target counts as unreachable.
        paths: Whether to return the full paths, or only their totals.
        ends: The rows of ``graph.vertices`` that the requests reference, if available from an earlier search.
            Coordinates are only used to estimate the search bound, so they can be omitted if every ``max_cost``
            is tight.
        distinct: Whether each source-target pair occurs at most a few times. If so, requests are shuffled to
            their cell, and those whose routes cannot leave it are resolved there without keeping search state.

    Returns:
        The requests with ``status``, ``cost`` and ``hops``, and with ``paths`` also ``path`` (the
        vertex ids) and ``path_costs`` (the cumulative cost at each). These are null unless the status is
        ``ok``. The other statuses are, in order of precedence, ``unknown_target``, ``unknown_source`` and
        ``unreachable``.

    Raises:
        NotConvergedError: If a search has not converged after ``max_steps``.
    """
    max_cost = (
        f"{graph.cost_type}(max_cost)" if "max_cost" in requests.columns else "NULL"
    )
    ends = graph.vertices if ends is None else ends
    if "lat" in ends.columns:
        ends = ends.selectExpr("node_id", "cell", *ROUNDED_COORDINATES)
        estimated_mm = (
            coalesce(straight_line_mm(), lit(0)) * _TYPICAL_DETOUR_FACTOR
            + _DETOUR_ALLOWANCE_MM
        )
    else:
        ends = ends.select("node_id", "cell")
        estimated_mm = expr("bigint(NULL)")
    # Source and target stay as top-level columns, so blank out their copies in the request struct.
    request_struct = (
        struct("*").withField("source", lit(False)).withField("target", lit(False))
    )
    original_cols = (
        name if name in ("source", "target") else f"request.`{name}`"
        for name in requests.columns
    )
    queries = requests.select("*", request_struct.alias("_request")).selectExpr(
        "_request AS request",
        "source",
        "target",
        _scenario_sql(requests),
        f"coalesce({max_cost}, {graph.cost_limit()}) AS max_cost",
    )
    both_known = "source_known AND target_known"
    is_local = (
        f"(source_cell = target_cell AND source_cell != {NO_CELL}) IS TRUE"
        if distinct
        else "false"
    )
    queries, metrics = materialize_observed(
        check_endpoints(queries, ends, *ends.columns[1:])
        .withColumn("guess", estimated_mm * graph.cost_per_mm)
        .drop(*_SOURCE_POSITION, *_TARGET_POSITION),
        searches=_approx_search_count_sql(f"{both_known} AND NOT ({is_local})"),
        local=_approx_search_count_sql(is_local),
    )
    search_count = metrics["searches"]
    path_fields = ", path.node AS path, path.cost AS path_costs" if paths else ""
    result_sql = f"if(cost IS NULL, NULL, struct(cost, int(hops) AS hops{path_fields})) AS answer"
    if metrics["local"]:
        local_results, pending_count = _route_within_cells(
            graph, queries.filter(is_local), metrics["local"], paths
        )
        queries = queries.filter(f"NOT ({is_local})").unionByName(
            local_results.filter("pending").select(queries.columns)
        )
        search_count += pending_count
    goals = queries.filter(both_known).selectExpr(
        *SEARCH_KEY,
        "source_cell",
        "target AS node",
        "target_cell AS cell",
        "max_cost",
        "guess",
    )
    routes = find_targets(graph, goals, search_count, paths, max_steps).selectExpr(
        *SEARCH_KEY, "node AS target", result_sql
    )
    results = lookup(queries, routes, [*SEARCH_KEY, "target"], "left")
    if metrics["local"]:
        results = results.unionByName(
            local_results.filter("NOT pending").selectExpr(*queries.columns, result_sql)
        )
    results = results.withColumn(
        "answer", expr("if(answer.cost <= max_cost, answer, NULL)")
    )
    return results.select(*original_cols, route_status("answer"), "answer.*")


def straight_line_mm() -> Column:
    """Return the great-circle distance between endpoints, or null unless :func:`check_endpoints` located both."""
    both_located = has_valid_coordinates(*_SOURCE_POSITION) & has_valid_coordinates(
        *_TARGET_POSITION
    )
    return when(both_located, great_circle_mm(*_SOURCE_POSITION, *_TARGET_POSITION))


def route_status(result_col: str) -> Column:
    """Return the ``status`` of a :func:`check_endpoints` row, where a null ``result_col`` means no route."""
    return expr(
        f"""CASE WHEN NOT target_known THEN '{UNKNOWN_TARGET}' WHEN NOT source_known THEN '{UNKNOWN_SOURCE}'
                 WHEN {result_col} IS NULL THEN '{UNREACHABLE}' ELSE '{OK}' END AS status"""
    )


def shortest_distances(
    graph: CellGraph,
    sources: DataFrame,
    *,
    max_cost: float | None = None,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Compute the shortest-path tree of each distinct ``source`` (and ``scenario``, if given) that is a vertex.

    Returns:
        ``(source, scenario, node_id, cost, hops, pred)`` for every vertex reached within ``max_cost``.

    Raises:
        NotConvergedError: If a search has not converged after ``max_steps``.
    """
    searches = sources.selectExpr(
        "source AS node_id", _scenario_sql(sources)
    ).distinct()
    starts = searches.join(graph.vertices, "node_id").selectExpr(
        "node_id AS source",
        "scenario",
        "node_id AS node",
        "cell",
        "0 AS cost",
        "0 AS hops",
    )
    labels = sweep(graph, starts, max_cost, max_steps)
    return labels.selectExpr(
        *SEARCH_KEY, "node AS node_id", "cost", "int(hops) AS hops", "pred"
    )


def shortest_path(
    graph: RoadGraph, source: int | None, target: int | None, weight: str = "dist_mm"
) -> DataFrame:
    """Compute a single shortest path by any edge weight column. The result is empty if no path exists.

    Returns:
        ``(step_no, node_id, lat, lon)`` per vertex, plus the cumulative cost in a column named after ``weight``.
    """
    cell_graph = CellGraph.by_weight(graph, weight)
    request_sql = "VALUES (bigint(:source), bigint(:target)) AS request(source, target)"
    route = route_requests(
        cell_graph,
        graph.vertices.sparkSession.sql(
            request_sql, {"source": source, "target": target}
        ),
    )
    route_vertices = explode_route_vertices(route).join(cell_graph.vertices, "node_id")
    return route_vertices.select(
        "step_no", "node_id", "lat", "lon", col("cost").alias(weight)
    )


def explode_route_vertices(routes: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode routes into one ``(step_no, node_id, cost)`` row per vertex, keeping ``extra_cols``."""
    return routes.selectExpr(
        *extra_cols, "posexplode(arrays_zip(path, path_costs)) AS (step_no, step)"
    ).selectExpr(
        *extra_cols, "step_no", "step.path AS node_id", "step.path_costs AS cost"
    )


def explode_route_arcs(routes: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode routes into one ``(arc_no, src, dst, weight)`` row per arc, keeping ``extra_cols``."""
    arc_sql = "struct(i AS arc_no, path[i] AS src, next AS dst, path_costs[i + 1] - path_costs[i] AS weight)"
    return routes.selectExpr(
        *extra_cols, f"inline(transform(slice(path, 2, hops), (next, i) -> {arc_sql}))"
    )


def format_route_line() -> Column:
    """Format a route file line: the route, just the target if there is no route, or empty if the target is unknown."""
    return when(col("status") == UNKNOWN_TARGET, "").otherwise(
        coalesce(format_route("path"), col("target").cast("string"))
    )


def _route_within_cells(
    graph: CellGraph, queries: DataFrame, search_count: int, paths: bool
) -> tuple[DataFrame, int]:
    """Route requests within their own cell.

    Returns:
        The materialized requests with ``cost``, ``hops`` and ``path``, and the approximate number of searches
        that are still ``pending``.
    """
    rows = queries.withColumnRenamed("target", "node").selectExpr(
        "*",
        "source_cell AS cell",
        "true AS pending",
        f"{graph.cost_type}(NULL) AS cost",
        "bigint(NULL) AS hops",
        f"cast({'array()' if paths else 'NULL'} AS {path_type(graph)}) AS path",
    )
    results = graph.visit(
        rows, search_count, route_inside, rows.schema.toNullable().toDDL()
    )
    results = results.withColumn(
        "path", expr("concat(path, array(struct(node, cost)))")
    )
    results, metrics = materialize_observed(
        results.withColumnRenamed("node", "target"),
        left=_approx_search_count_sql("pending"),
    )
    return results, metrics["left"]


def _approx_search_count_sql(condition: str) -> str:
    return f"approx_count_distinct(if({condition}, xxhash64(source, scenario), NULL))"


def _scenario_sql(df: DataFrame) -> str:
    return (
        "bigint(scenario) AS scenario" if "scenario" in df.columns else "0L AS scenario"
    )

"""Alternative routes.

An alternative follows the shortest path to a side street, then takes it to rejoin the request's shortest route.
All alternatives come from the source's shortest-path tree, so requests with the same source still share a search
and no backward search is needed per target. Such a route never visits a vertex twice. Candidates store only
the part that differs from the shortest route, and full paths are built only for the two that are selected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from macadam.operators.network.graph import RoadGraph
from macadam.operators.routing.cells import CellGraph
from macadam.operators.routing.routes import route_requests
from macadam.operators.skew import semi_join_on_keys, lookup
from macadam.scratch import materialize

_TRIP_KEY = ["source", "goal"]


def alternative_routes(
    graph: RoadGraph,
    requests: DataFrame,
    max_stretch: float = 1.4,
    max_overlap: float = 0.7,
) -> DataFrame:
    """Return up to two alternatives per request, preferring short routes with little overlap.

    Args:
        max_stretch: The maximum ratio of an alternative's length to the shortest route's length.
        max_overlap: The maximum length an alternative may share with the shortest route or with the
            other alternative, as a fraction of the shortest route's length.

    Returns:
        The request columns plus ``alternative_no`` (1 or 2), ``dist_mm``, ``shortest_mm``,
        ``shared_mm`` (overlap with the shortest route) and ``path``.
    """
    cell_graph = CellGraph.by_length(graph)
    shortest_routes = materialize(
        route_requests(
            cell_graph, requests.select("source", "target").distinct(), distinct=True
        )
        .filter("cost > 0")
        .selectExpr(
            "source",
            "target AS goal",
            "cost AS shortest_mm",
            "path AS best",
            "path_costs AS best_costs",
        )
    )
    overlap_limit_sql = f"{max_overlap}D * shortest_mm"
    candidates = materialize(
        _find_detours(graph, cell_graph, shortest_routes, max_stretch).filter(
            f"shared_mm <= {overlap_limit_sql}"
        )
    )
    first_alternatives = materialize(_select_best_candidates(candidates))
    # Two alternatives share a prefix, a suffix, and any section of the shortest route between their detours.
    overlap_with_first_sql = f"""
        coalesce(get(detour_costs, {_common_prefix_length_sql("detour", "first.detour")} - 1), least(fork_mm, first.fork_mm))
        + shortest_mm - greatest(join_mm, first.join_mm)
        + greatest(fork_mm - first.join_mm, first.fork_mm - join_mm, 0)"""
    second_alternatives = _select_best_candidates(
        candidates.join(
            first_alternatives.selectExpr(
                *_TRIP_KEY, "struct(detour, fork_mm, join_no, join_mm) AS first"
            ),
            _TRIP_KEY,
        )
        .filter(
            f"(detour != first.detour OR join_no != first.join_no) AND {overlap_with_first_sql} <= {overlap_limit_sql}"
        )
        .drop("first")
    )
    alternatives = (
        first_alternatives.withColumn("alternative_no", lit(1))
        .unionByName(second_alternatives.withColumn("alternative_no", lit(2)))
        .join(shortest_routes.select(*_TRIP_KEY, "best"), _TRIP_KEY)
        .withColumn(
            "path",
            expr(
                "concat(slice(best, 1, fork_no), detour, slice(best, join_no + 1, size(best)))"
            ),
        )
    )
    request_alternatives = lookup(
        requests, alternatives.withColumnRenamed("goal", "target"), ["source", "target"]
    )
    return request_alternatives.select(
        *requests.columns,
        "alternative_no",
        "dist_mm",
        "shortest_mm",
        "shared_mm",
        "path",
    )


def _find_detours(
    graph: RoadGraph,
    cell_graph: CellGraph,
    shortest_routes: DataFrame,
    max_stretch: float,
) -> DataFrame:
    """Find each ``detour`` within ``max_stretch`` that leaves a shortest route at ``fork_no`` and rejoins at ``join_no``.

    All shortest routes from a source reach a junction by the same path, so its detours are computed only once per source.
    """
    junction_sql = (
        "struct(dst, i AS join_no, best_costs[i] AS join_mm, get(best, i - 1) AS pred)"
    )
    junctions = shortest_routes.selectExpr(
        *_TRIP_KEY,
        "shortest_mm",
        f"inline(transform(best, (dst, i) -> {junction_sql}))",
    )
    slack_sql = f"floor({max_stretch}D * shortest_mm) - shortest_mm"
    shortest_path_trees = junctions.groupBy(
        "source", "dst", "join_no", "join_mm", "pred"
    ).agg(expr(f"max({slack_sql}) AS slack_mm"), expr("min(goal) AS goal"))
    arcs = graph.routable_edges.selectExpr("src AS target", "dst", "dist_mm AS side_mm")
    side_streets = (
        lookup(
            shortest_path_trees,
            semi_join_on_keys(arcs, junctions, "dst").distinct(),
            "dst",
        )
        .filter("target != pred")
        .selectExpr(
            "* EXCEPT (pred, slack_mm)", "join_mm + slack_mm - side_mm AS max_cost"
        )
        .filter("max_cost >= 0")
    )
    detours = (
        route_requests(
            cell_graph,
            side_streets,
            ends=cell_graph.vertices.select("node_id", "cell"),
            distinct=True,
        )
        .filter("cost IS NOT NULL AND NOT get(path, join_no) <=> dst")
        .join(shortest_routes.select(*_TRIP_KEY, "best"), _TRIP_KEY)
        .withColumn("common", expr(_common_prefix_length_sql("path", "best")))
        .selectExpr(
            "source",
            "dst",
            "join_no",
            "join_mm",
            "common - 1 AS fork_no",
            "path_costs[common - 1] AS fork_mm",
            "cost + side_mm - join_mm AS extra_mm",
            "slice(path, common, size(path)) AS detour",
            "slice(path_costs, common, size(path)) AS detour_costs",
        )
    )
    length_exprs = (
        "shortest_mm + extra_mm AS dist_mm",
        "fork_mm + shortest_mm - join_mm AS shared_mm",
    )
    candidates = lookup(
        junctions.select(*_TRIP_KEY, "shortest_mm", "dst"), detours, ["source", "dst"]
    )
    return candidates.filter(f"extra_mm <= {slack_sql}").selectExpr(
        "* EXCEPT (dst, extra_mm)", *length_exprs
    )


def _common_prefix_length_sql(left_path: str, right_path: str) -> str:
    """Return SQL for the number of leading vertices that two paths share."""
    return f"int(array_position(concat(zip_with({left_path}, {right_path}, (a, b) -> a <=> b), array(false)), false) - 1)"


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    best_candidate = expr(
        "min_by(struct(*), struct(dist_mm + shared_mm, join_no, detour)) AS winner"
    )
    return candidates.groupBy(*_TRIP_KEY).agg(best_candidate).select("winner.*")

"""Landmark-based bounds on route lengths, using the triangle inequality (Goldberg and Harrelson, 2005)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from macadam.operators.network.graph import RoadGraph
from macadam.operators.routing.cells import AGAINST, ALONG, CellGraph
from macadam.operators.routing.routes import shortest_distances
from macadam.operators.skew import lookup


def compute_landmark_distances(graph: RoadGraph, landmarks: DataFrame) -> DataFrame:
    """Return ``(node_id, from_landmark, to_landmark)`` per vertex, with distance maps keyed by landmark node id."""
    cell_graph = CellGraph.both_ways(graph)
    searches = landmarks.selectExpr(
        "node_id AS source", f"explode(array({ALONG}, {AGAINST})) AS scenario"
    )
    distance_maps = (
        expr(
            f"map_from_entries(collect_list(if(scenario = {scenario}, struct(source, cost), NULL))) AS {name}"
        )
        for name, scenario in (("from_landmark", ALONG), ("to_landmark", AGAINST))
    )
    labels = shortest_distances(cell_graph, searches).unionByName(
        cell_graph.vertices.select("node_id"), allowMissingColumns=True
    )
    return labels.groupBy("node_id").agg(*distance_maps)


def with_distance_bounds(distances: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``lower_mm`` and ``upper_mm`` to requests whose endpoints are vertices, using two joins and no search."""

    def combine_distances(left: str, operator: str, right: str) -> str:
        return f"map_values(map_zip_with({left}, {right}, (landmark, a, b) -> a {operator} b))"

    enriched = requests
    for end in ("source", "target"):
        endpoint_distances = distances.selectExpr(
            f"node_id AS {end}",
            f"from_landmark AS to_{end}",
            f"to_landmark AS from_{end}",
        )
        enriched = lookup(enriched, endpoint_distances, end)
    forward_lower_bounds = combine_distances("to_target", "-", "to_source")
    backward_lower_bounds = combine_distances("from_source", "-", "from_target")
    upper_bounds = combine_distances("from_source", "+", "to_target")
    return enriched.selectExpr(
        *requests.columns,
        f"greatest(0L, array_max({forward_lower_bounds}), array_max({backward_lower_bounds})) AS lower_mm",
        f"array_min({upper_bounds}) AS upper_mm",
    )

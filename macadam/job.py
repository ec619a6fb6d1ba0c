"""End-to-end routing job: read map XML and route requests, and write the adjacency list and routes as text."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import SparkSession

from macadam.filesystem import is_within_directory
from macadam.operators.network.edges import adjacency_list
from macadam.operators.network.elements import (
    node_coordinates,
    road_ways,
    way_node_refs,
)
from macadam.operators.network.graph import RoadGraph
from macadam.operators.routing.cells import CellGraph
from macadam.operators.routing.routes import route_requests
from macadam.sinks.text import write_adjacency, write_routes
from macadam.sources.osm_xml import read_osm
from macadam.sources.text import read_route_requests


def graph_from_xml(spark: SparkSession, map_path: str) -> RoadGraph:
    """Build the road graph from an OSM XML file or a directory of possibly overlapping extracts."""
    nodes_df, ways_df = read_osm(spark, map_path)
    return RoadGraph.build(
        node_coordinates(nodes_df), road_ways(way_node_refs(ways_df))
    )


def run_routing_job(
    spark: SparkSession,
    map_path: str,
    requests_path: str,
    adjacency_path: str,
    routes_path: str,
    *,
    single_file: bool = False,
) -> None:
    """Write a map's adjacency list and the shortest route for each line of the request files.

    Both outputs are directories of text files and overwrite any existing output.

    Raises:
        ValueError: If overwriting an output would delete an input or the other output.
    """
    for output_path, other_output_path in permutations([adjacency_path, routes_path]):
        for protected_path in (map_path, requests_path, other_output_path):
            if is_within_directory(spark, output_path, protected_path):
                raise ValueError(
                    f"Writing to {output_path} would replace {protected_path}"
                )
    graph = graph_from_xml(spark, map_path)
    write_adjacency(adjacency_list(graph.edges), adjacency_path, single_file)
    routes_df = route_requests(
        CellGraph.by_length(graph), read_route_requests(spark, requests_path)
    )
    write_routes(routes_df, routes_path, single_file)

"""Road-network building, routing and analysis on Apache Spark."""

from macadam.errors import NotConvergedError
from macadam.job import graph_from_xml, run_routing_job
from macadam.operators.network.edges import adjacency_list
from macadam.operators.network.graph import RoadGraph
from macadam.operators.routing.cells import CellGraph
from macadam.operators.routing.routes import (
    route_requests,
    shortest_distances,
    shortest_path,
)
from macadam.sinks.text import write_adjacency, write_routes
from macadam.sources.tables import DataFolder
from macadam.sources.text import read_route_requests

__version__ = "0.1.0"

__all__ = [
    "CellGraph",
    "DataFolder",
    "NotConvergedError",
    "RoadGraph",
    "adjacency_list",
    "graph_from_xml",
    "read_route_requests",
    "route_requests",
    "run_routing_job",
    "shortest_distances",
    "shortest_path",
    "write_adjacency",
    "write_routes",
]

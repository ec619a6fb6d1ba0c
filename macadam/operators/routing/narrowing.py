"""Graph pruning that keeps only the arcs a batch of long routes can use.

Hundreds of long searches cross every cell many times and label all its side streets each time. Within a cell,
however, an optimal route is a shortest path from a boundary or source to a boundary or target, ties included.
One pass finds the few arcs on those paths, and repartitioning them into fewer cells leaves fewer boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from macadam.kernels.cell_search import through_arcs
from macadam.operators.routing.cells import MAX_CELL_VERTICES, CellGraph, assign_cells
from macadam.operators.skew import semi_join_on_keys
from macadam.scratch import materialize, materialize_counted

# Stop pruning once a pass retains more than this fraction of the arcs.
_MAX_RETAINED_FRACTION = 0.5


def prune_graph_for_requests(graph: CellGraph, requests: DataFrame) -> CellGraph:
    """Return a subgraph of a single-scenario graph that gives the same results for the ``(source, target)`` requests."""
    endpoints = requests.selectExpr(
        "stack(2, source, true, target, false) AS (node_id, is_source)"
    ).distinct()
    agg_exprs = (
        "collect_set(if(is_source, node_id, NULL)) AS sources",
        "collect_set(node_id) AS ends",
    )
    while graph.cell_count > 1:
        endpoints_by_cell = (
            endpoints.join(graph.vertices, "node_id")
            .groupBy("cell")
            .agg(*map(expr, agg_exprs))
        )
        arcs = (
            graph.cells.join(endpoints_by_cell, "cell", "left")
            .repartitionById(graph.cell_count, "cell")
            .mapInArrow(
                through_arcs, f"src bigint, dst bigint, weight {graph.cost_type}"
            )
        )
        if graph.hub_arcs is not None:
            arcs = arcs.unionByName(
                graph.hub_arcs.selectExpr("src", "dst", "weights[0] AS weight")
            )
        arcs = materialize(arcs)
        previous_arc_count = graph.arc_count
        used_nodes = arcs.selectExpr("explode(array(src, dst)) AS node_id").unionByName(
            endpoints.select("node_id")
        )
        vertices, count = materialize_counted(
            semi_join_on_keys(graph.vertices.drop("cell"), used_nodes, "node_id")
        )
        graph = CellGraph.build(
            assign_cells(vertices, count, MAX_CELL_VERTICES),
            arcs,
            "weight",
            graph.cost_per_mm,
        )
        if graph.arc_count > _MAX_RETAINED_FRACTION * previous_arc_count:
            break
    return graph

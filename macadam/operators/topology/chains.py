"""Vertex degrees and contraction of unbranched chains of shape points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from macadam.operators.network.graph import RoadGraph
from macadam.operators.topology.components import label_components
from macadam.operators.topology.pointers import resolve_roots
from macadam.scratch import materialize


def vertex_degrees(graph: RoadGraph) -> DataFrame:
    """Return ``(node_id, out_degree, in_degree, neighbours, predecessors)`` per vertex, counting distinct arcs."""
    degrees = (
        _neighbour_directions(graph.routable_edges)
        .groupBy("node_id")
        .agg(
            expr("count_if(leaves) AS out_degree"),
            expr("count_if(enters) AS in_degree"),
            expr("count(*) AS neighbours"),
            expr(
                "sort_array(collect_list(if(enters, neighbour, NULL))) AS predecessors"
            ),
        )
    )
    return graph.vertices.join(degrees, "node_id", "left").selectExpr(
        "node_id",
        *(
            f"int(coalesce({name}, 0)) AS {name}"
            for name in ("out_degree", "in_degree", "neighbours")
        ),
        "coalesce(predecessors, array()) AS predecessors",
    )


def contract_chains(graph: RoadGraph) -> DataFrame:
    """Contract each chain of arcs through shape points into one edge, preserving distances between other vertices.

    Returns:
        ``(src, first_step, dst, hops, dist_mm, path)`` per chain. Every arc belongs to exactly one chain.
    """
    arcs = materialize(
        graph.placed_arcs.withColumn("id", monotonically_increasing_id())
    )
    arcs_to_pass_through = arcs.join(
        _find_pass_through_vertices(arcs).selectExpr("node_id AS dst"),
        "dst",
        "left_semi",
    )
    predecessors = arcs_to_pass_through.selectExpr(
        "src AS came_from", "dst AS through", "id AS next"
    )
    back_pointers = arcs.join(
        predecessors, expr("src = through AND dst != came_from"), "left"
    )
    ranked = resolve_roots(
        back_pointers.selectExpr("id", "next", "place", "1 AS arc_no"), sums=["arc_no"]
    )
    return (
        arcs.join(ranked, "id")
        .groupBy("root")
        .agg(
            expr("min_by(src, arc_no) AS src"),
            expr("sort_array(collect_list(struct(arc_no, dst))).dst AS onward"),
            expr("sum(dist_mm) AS dist_mm"),
        )
        .selectExpr(
            "src",
            "onward[0] AS first_step",
            "element_at(onward, -1) AS dst",
            "size(onward) AS hops",
            "dist_mm",
            "concat(array(src), onward) AS path",
        )
    )


def _neighbour_directions(arcs: DataFrame) -> DataFrame:
    """Return ``(node_id, neighbour, leaves, enters)``, flagging outgoing and incoming arcs per neighbour."""
    return (
        arcs.selectExpr(
            "stack(2, src, dst, true, dst, src, false) AS (node_id, neighbour, outward)"
        )
        .groupBy("node_id", "neighbour")
        .agg(expr("bool_or(outward) AS leaves"), expr("bool_or(NOT outward) AS enters"))
    )


def _find_pass_through_vertices(arcs: DataFrame) -> DataFrame:
    """Return vertices with exactly two neighbours and equal in-degree and out-degree.

    In a cycle made up entirely of such vertices, the smallest id is excluded to serve as the chain's endpoint.
    """
    candidates = materialize(
        _neighbour_directions(arcs)
        .groupBy("node_id")
        .agg(expr("count(*) = 2 AND count_if(leaves) = count_if(enters) AS passes"))
        .filter("passes")
        .select("node_id")
    )
    interior_arcs = arcs.join(candidates.toDF("src"), "src", "left_semi").join(
        candidates.toDF("dst"), "dst", "left_semi"
    )
    undirected = interior_arcs.selectExpr(
        "least(src, dst) AS node_a", "greatest(src, dst) AS node_b", "place"
    )
    links = materialize(undirected.distinct())
    link_counts = links.groupBy(col("node_a").alias("node_id")).count()
    cycles = (
        label_components(links)
        .join(link_counts, "node_id", "left")
        .groupBy("component_id")
        .agg(expr("sum(count) = count(*) AS closed"))
        .filter("closed")
    )
    return candidates.join(
        cycles.selectExpr("component_id AS node_id"), "node_id", "left_anti"
    )

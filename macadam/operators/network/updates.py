"""Incrementally update derived tables from map edits.

Only roads containing an affected node id are read, and only edges incident to those ids are recomputed and written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sort_array

from macadam.operators.network.edges import (
    directed_edges,
    edge_coordinates,
    edge_lengths,
)
from macadam.operators.network.store import MapStore, MapUpdate
from macadam.operators.skew import semi_join_on_keys
from macadam.scratch import materialize
from macadam.sinks.tables import KeyedTable


def diff_arcs(arcs: DataFrame, update: MapUpdate) -> DataFrame:
    """Return ``(src, dst, arc_change, old_dist_mm, new_dist_mm)`` for each arc an update adds, removes or reweights."""
    affected_ids = update.touched
    edges = materialize(
        _filter_incident_edges(
            directed_edges(update.roads).filter("src != dst").select("src", "dst"),
            affected_ids,
        )
    )
    endpoints = semi_join_on_keys(
        update.nodes, edges.selectExpr("explode(array(src, dst)) AS node_id"), "node_id"
    )
    new_arcs = edge_lengths(edge_coordinates(edges, endpoints).filter("dst_declared"))
    return (
        _filter_incident_edges(
            arcs.selectExpr("src", "dst", "dist_mm AS old_dist_mm"), affected_ids
        )
        .join(
            new_arcs.selectExpr("src", "dst", "dist_mm AS new_dist_mm"),
            ["src", "dst"],
            "full",
        )
        .filter("NOT old_dist_mm <=> new_dist_mm")
        .selectExpr(
            "src",
            "dst",
            """CASE WHEN old_dist_mm IS NULL THEN 'added' WHEN new_dist_mm IS NULL THEN 'removed'
                    ELSE 'reweighted' END AS arc_change""",
            "old_dist_mm",
            "new_dist_mm",
        )
    )


def update_arcs(
    store: MapStore, arc_table: KeyedTable, changes: DataFrame
) -> DataFrame:
    """Apply a change feed batch to a map store and its ``(src, dst, dist_mm)`` table, and return the arc diff."""
    update = store.prepare(changes)
    arc_diff = materialize(diff_arcs(arc_table.read(), update))
    upserts = arc_diff.selectExpr(
        "src", "dst", "new_dist_mm AS dist_mm", "new_dist_mm IS NULL AS gone"
    )
    arc_table.upsert(upserts, deleted="gone")
    store.commit(update)
    return arc_diff


def update_adjacency(
    store: MapStore, adjacency_table: KeyedTable, changes: DataFrame
) -> None:
    """Apply a change feed batch to a map store and its ``(src, neighbours)`` table."""
    update = store.prepare(changes)
    affected_ids = update.touched
    adjacency_lists = (
        directed_edges(update.roads)
        .selectExpr("stack(2, src, dst, dst, NULL) AS (node_id, neighbour)")
        .join(affected_ids, "node_id", "left_semi")
        .groupBy("node_id")
        .agg(sort_array(collect_set("neighbour")).alias("neighbours"))
        .join(
            update.nodes.join(affected_ids, "node_id", "left_semi"),
            "node_id",
            "left_semi",
        )
    )
    upserts = affected_ids.join(adjacency_lists, "node_id", "left")
    adjacency_table.upsert(
        upserts.selectExpr(
            "node_id AS src", "neighbours", "neighbours IS NULL AS gone"
        ),
        "gone",
    )
    store.commit(update)


def _filter_incident_edges(edges: DataFrame, node_ids: DataFrame) -> DataFrame:
    edges_by_endpoint = edges.selectExpr("*", "explode(array(src, dst)) AS node_id")
    return (
        edges_by_endpoint.join(node_ids, "node_id", "left_semi")
        .drop("node_id")
        .distinct()
    )

"""Convert roads to directed, weighted edges.

A *segment* is two consecutive nodes of a road. An *edge* is a segment in a direction of travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, greatest, least, sort_array

from macadam.functions.geo import great_circle_m, has_valid_coordinates, to_millimetres
from macadam.operators.network.elements import two_way_roads
from macadam.operators.skew import lookup

_OPPOSITE_ENDPOINT = {"src": "dst", "dst": "src"}


def forward_segments(roads: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode roads into ``(way_id, segment_no, src, dst)`` in node order, plus the road columns in ``extra_cols``.

    A null reference leaves a gap: its neighbours are not connected and later segments are not renumbered.
    """
    # Zip before exploding to keep the cost linear: no exploded row has to hold the whole array.
    pairs_sql = "arrays_zip(refs, slice(refs, 2, greatest(size(refs), 0)))"
    return (
        roads.selectExpr(
            "way_id",
            *extra_cols,
            f"posexplode(cast({pairs_sql} AS array<struct<src: bigint, dst: bigint>>)) AS (segment_no, ends)",
        )
        .select("way_id", "segment_no", "ends.src", "ends.dst", *extra_cols)
        .filter("src IS NOT NULL AND dst IS NOT NULL")
    )


def reverse_segments(roads: DataFrame) -> DataFrame:
    """Return the segments of two-way roads in the reverse direction."""
    return reverse_edges(forward_segments(two_way_roads(roads)))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap every ``src*`` column with the corresponding ``dst*`` column."""
    return edges.selectExpr(
        *(f"{_opposite_end_column(name)} AS {name}" for name in edges.columns)
    )


def expand_travel_directions(segments: DataFrame) -> DataFrame:
    """Emit a forward edge per segment and, unless it is ``one_way``, a reverse edge, flagged by ``is_forward``."""
    select_exprs = [
        (
            f"if(is_forward, {name}, {_opposite_end_column(name)}) AS {name}"
            if _opposite_end_column(name) != name
            else name
        )
        for name in segments.columns
        if name != "one_way"
    ]
    directions_sql = (
        "explode(if(one_way, array(true), array(true, false))) AS is_forward"
    )
    return segments.selectExpr("*", directions_sql).selectExpr(
        *select_exprs, "is_forward"
    )


def paired_arcs(edges: DataFrame, **aggregates: str) -> DataFrame:
    """Group edges into ``(src, dst, two_way)`` arcs with the named SQL ``aggregates``. Self-loops are dropped.

    Opposite arcs with equal aggregates share one ``two_way`` row, which roughly halves every downstream shuffle.
    """

    def aggregate_direction(condition: str) -> Column:
        fields = ", ".join(
            f"{agg_sql} FILTER (WHERE {condition}) AS {name}"
            for name, agg_sql in aggregates.items()
        )
        return expr(f"if(bool_or({condition}), struct({fields}), NULL)")

    return (
        edges.groupBy(least("src", "dst").alias("a"), greatest("src", "dst").alias("b"))
        .agg(
            aggregate_direction("src < dst").alias("there"),
            aggregate_direction("src > dst").alias("back"),
        )
        .selectExpr(
            "there <=> back AS two_way",
            "stack(2, a, b, there, b, a, if(there <=> back, NULL, back)) AS (src, dst, arc)",
        )
        .filter("arc IS NOT NULL")
        .select("src", "dst", "two_way", "arc.*")
    )


def each_way(arcs: DataFrame) -> DataFrame:
    """Expand ``two_way`` rows into one row per direction. Input without that column is returned unchanged."""
    if "two_way" not in arcs.columns:
        return arcs
    segments = arcs.selectExpr("* EXCEPT (two_way)", "two_way IS NOT TRUE AS one_way")
    return expand_travel_directions(segments).drop("is_forward")


def with_min_way_id(edges: DataFrame, arcs: DataFrame) -> DataFrame:
    """Return ``(src, dst, dist_mm, way_id)`` for each distinct arc, using the minimum ``way_id`` among its edges.

    The edges are shuffled only once, with both directions of a node pair combined into one row.
    """
    link_key = least("src", "dst").alias("a"), greatest("src", "dst").alias("b")
    way_id_aggs = (
        "min(if(src < dst, way_id, NULL)) AS there",
        "min(if(src > dst, way_id, NULL)) AS back",
    )
    links = edges.groupBy(*link_key).agg(
        F.min("dist_mm").alias("dist_mm"), *map(expr, way_id_aggs)
    )
    matched_arcs = (
        arcs.select("src", "dst")
        .distinct()
        .select("*", *link_key)
        .join(links, ["a", "b"])
    )
    return matched_arcs.selectExpr(
        "src", "dst", "dist_mm", "if(src < dst, there, back) AS way_id"
    )


def directed_edges(roads: DataFrame) -> DataFrame:
    """Build all directed edges of the roads in one pass, without a shuffle. Duplicates and self-loops are kept."""
    edges = expand_travel_directions(forward_segments(roads, "one_way"))
    return edges.select("way_id", "segment_no", "is_forward", "src", "dst")


def dead_ends(edges: DataFrame) -> DataFrame:
    """Return ``(node_id, entering_edges)`` for nodes with incoming edges but no outgoing edges."""
    return (
        edges.selectExpr("stack(2, src, true, dst, false) AS (node_id, leaves)")
        .groupBy("node_id")
        .agg(expr("bool_or(leaves) AS has_exit"), expr("count(*) AS entering_edges"))
        .filter("NOT has_exit")
        .drop("has_exit")
    )


def pad_dead_ends(edges: DataFrame) -> DataFrame:
    """Add a placeholder edge ``(id, null)`` per dead end, so that every endpoint appears as a ``src``."""
    return edges.unionByName(
        dead_ends(edges).selectExpr("node_id AS src"), allowMissingColumns=True
    )


def with_end_nodes(edges: DataFrame, nodes: DataFrame, *extra_cols: str) -> DataFrame:
    """Add ``_lat``, ``_lon``, the node columns in ``extra_cols`` and ``_declared`` (node exists) for both endpoints."""
    for endpoint in ("src", "dst"):
        declared_col = f"{endpoint}_declared"
        columns = (
            f"{name} AS {endpoint}_{name}" for name in ("lat", "lon", *extra_cols)
        )
        endpoint_nodes = nodes.selectExpr(
            f"node_id AS {endpoint}", *columns, f"true AS {declared_col}"
        )
        edges = lookup(edges, endpoint_nodes, endpoint, "left").fillna(
            {declared_col: False}
        )
    return edges


def edge_coordinates(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join both endpoints' coordinates. Edges with an unmatched ``src`` are dropped; an unmatched ``dst`` is allowed."""
    return with_end_nodes(edges, nodes).filter("src_declared").drop("src_declared")


def edge_lengths(located_edges: DataFrame) -> DataFrame:
    """Add the great-circle length as ``dist_m`` and ``dist_mm``. A missing coordinate is treated as 0."""
    distance_m = great_circle_m("src_lat", "src_lon", "dst_lat", "dst_lon")
    return located_edges.withColumn("dist_m", distance_m).withColumn(
        "dist_mm", to_millimetres("dist_m")
    )


def located_segments(roads: DataFrame, nodes: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the forward segments whose endpoints both have valid coordinates, with coordinates and length.

    Only these segments have a meaningful length and shape, so totals and geometry are derived from them.
    """
    segments = with_end_nodes(forward_segments(roads, *extra_cols), nodes)
    return edge_lengths(
        segments.filter(
            has_valid_coordinates("src_lat", "src_lon")
            & has_valid_coordinates("dst_lat", "dst_lon")
        )
    )


def drop_isolated_vertices(
    nodes: DataFrame, edges: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Keep the nodes that are an endpoint of at least one edge.

    ``agg_exprs`` add aggregates over each node's incident edges, and may reference ``neighbour`` and ``is_src``.
    """
    endpoints = edges.selectExpr(
        "*", "stack(2, src, dst, true, dst, src, false) AS (node_id, neighbour, is_src)"
    )
    if agg_exprs:
        return nodes.join(endpoints.groupBy("node_id").agg(*agg_exprs), "node_id")
    return nodes.join(endpoints.select("node_id").distinct(), "node_id", "left_semi")


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges from overlapping roads, recording the number of occurrences as ``copies``."""
    return edges.groupBy("src", "dst").agg(
        F.min("dist_mm").alias("dist_mm"), count("*").alias("copies")
    )


def adjacency_list(edges: DataFrame) -> DataFrame:
    """Return ``(src, neighbours)`` with the distinct destinations in ascending order; empty for a padded dead end."""
    return edges.groupBy("src").agg(sort_array(collect_set("dst")).alias("neighbours"))


def _opposite_end_column(column: str) -> str:
    prefix, separator, attribute = column.partition("_")
    return _OPPOSITE_ENDPOINT.get(prefix, prefix) + separator + attribute

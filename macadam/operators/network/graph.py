"""The directed road graph and its standard views."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, greatest, least, lit, min_by

from macadam.functions.geo import great_circle_m, has_valid_coordinates, z_order_key
from macadam.operators.network.edges import (
    drop_isolated_vertices,
    each_way,
    edge_lengths,
    forward_segments,
    expand_travel_directions,
    with_end_nodes,
)
from macadam.scratch import discard, materialize, materialize_counted
from macadam.sinks.tables import write_table

# An edge's endpoint coordinates, ordered by node id.
_COORDINATES_BY_ID = (
    "if(src < dst, src_lat, dst_lat) AS lat_a",
    "if(src < dst, src_lon, dst_lon) AS lon_a",
    "if(src < dst, dst_lat, src_lat) AS lat_b",
    "if(src < dst, dst_lon, src_lon) AS lon_b",
)


@dataclass(frozen=True)
class RoadGraph:
    """A road network weighted by great-circle length.

    Attributes:
        vertices: ``(node_id, lat, lon, place, is_hub)`` for every node that is an edge endpoint. ``place`` is
            a Z-order key, so sorting by it clusters nearby vertices. A hub has hundreds of neighbours or more.
        edges: ``(way_id, segment_no, is_forward, src, dst, dst_declared, dist_m, dist_mm)`` and both
            endpoints' coordinates, for every outgoing edge of a vertex. Duplicates, self-loops and edges
            to undeclared ids are retained, and each dead end has one edge with a null ``dst``. ``has_reverse``
            is true if the edge's road is two-way, and ``at_hub`` is true if either endpoint is a hub.
        size: The approximate number of vertices, used to choose partition counts.
    """

    vertices: DataFrame
    edges: DataFrame
    size: int

    @classmethod
    def build(cls, nodes: DataFrame, roads: DataFrame) -> RoadGraph:
        """Build the graph from the current nodes and roads, reading each input only once.

        Segments are joined to nodes and measured before being expanded into directed edges, which halves
        the rows in the two largest joins. Nodes that are not on a road (the majority) are excluded from those joins.
        Vertices are aggregated from the segments' node ids alone, so coordinates are shuffled only to the segments.
        """
        road_refs = materialize(roads.select("way_id", "refs", "one_way"))
        raw_segments = forward_segments(road_refs, "one_way")
        has_exit = expr("bool_or(is_src OR NOT one_way) AS has_exit")
        endpoints = drop_isolated_vertices(
            nodes.select("node_id", "lat", "lon"),
            raw_segments,
            is_hub("neighbour"),
            has_exit,
        )
        endpoints = materialize(
            endpoints.select(
                "node_id",
                "lat",
                "lon",
                z_order_key().alias("place"),
                "is_hub",
                "has_exit",
            )
        )
        weighted_segments = edge_lengths(
            with_end_nodes(raw_segments, endpoints, "is_hub")
        ).selectExpr(
            "* EXCEPT (src_is_hub, dst_is_hub)",
            "NOT one_way AS has_reverse",
            "(src_is_hub OR dst_is_hub) IS TRUE AS at_hub",
        )
        segments, size = materialize_counted(weighted_segments.drop("dist_m"))
        discard(road_refs)
        vertices = _fill_missing_z_order(endpoints, segments)
        segments = segments.withColumn(
            "dist_m", great_circle_m("src_lat", "src_lon", "dst_lat", "dst_lon")
        )
        edges = (
            expand_travel_directions(segments.select(weighted_segments.columns))
            .filter("src_declared")
            .drop("src_declared")
        )
        dead_end_edges = vertices.filter("NOT has_exit").selectExpr(
            "node_id AS src",
            "lat AS src_lat",
            "lon AS src_lon",
            "double(NULL) AS dst_lat",
            "double(NULL) AS dst_lon",
            "false AS dst_declared",
        )
        return cls(
            vertices.drop("has_exit"),
            edges.unionByName(edge_lengths(dead_end_edges), allowMissingColumns=True),
            size,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RoadGraph:
        """Load a graph written by :meth:`save`."""
        vertices = spark.read.parquet(f"{path}/vertices")
        return cls(vertices, spark.read.parquet(f"{path}/edges"), vertices.count())

    def save(self, path: str) -> RoadGraph:
        """Overwrite the ``vertices`` and ``edges`` tables under ``path`` and return the saved graph."""
        vertices = write_table(self.vertices, f"{path}/vertices")
        return RoadGraph(vertices, write_table(self.edges, f"{path}/edges"), self.size)

    @property
    def routable_edges(self) -> DataFrame:
        """The edges between two distinct vertices, including duplicates from overlapping roads."""
        return self.edges.filter("dst_declared AND src != dst")

    @property
    def segments(self) -> DataFrame:
        """The routable edges in their way's forward direction. A ``two_way`` row also represents the reverse edge."""
        return self.routable_edges.filter("is_forward").withColumnRenamed(
            "has_reverse", "two_way"
        )

    @property
    def arcs(self) -> DataFrame:
        """``(src, dst, dist_m, dist_mm)``: the deduplicated routable edges."""
        min_lengths = expr("min(dist_m) AS dist_m"), expr("min(dist_mm) AS dist_mm")
        return self.routable_edges.groupBy("src", "dst").agg(*min_lengths)

    @property
    def placed_arcs(self) -> DataFrame:
        """``(src, dst, dist_mm, place)``: the arcs, with both directions of a link sharing its Z-order key."""
        return each_way(self.placed_pairs)

    @property
    def placed_pairs(self) -> DataFrame:
        """:attr:`placed_arcs` with each pair of opposite arcs merged into one row flagged ``two_way``."""
        src_sql = "min(if(two_way, least(src, dst), src))"
        dst_sql = "max(if(two_way, greatest(src, dst), dst))"
        segments = self.segments.selectExpr(
            "src", "dst", "dist_mm", "two_way", *_COORDINATES_BY_ID
        )
        by_link = segments.withColumn("place", _link_z_order()).groupBy(
            least("src", "dst"), greatest("src", "dst")
        )
        agg_exprs = {
            "src": src_sql,
            "dst": dst_sql,
            "dist_mm": "min(dist_mm)",
            "place": "min(place)",
        }
        agg_exprs["two_way"] = (
            "bool_or(two_way OR src < dst) AND bool_or(two_way OR src > dst)"
        )
        return by_link.agg(
            *(expr(sql).alias(name) for name, sql in agg_exprs.items())
        ).select(*agg_exprs)

    @property
    def links(self) -> DataFrame:
        """The undirected edges: pairs ``node_a < node_b`` with an arc in either direction.

        Includes ``dist_mm``, the coordinates ``lat_a, lon_a, lat_b, lon_b`` and the Z-order key ``place``.
        """
        undirected_edges = self.routable_edges.filter("is_forward").selectExpr(
            "least(src, dst) AS node_a",
            "greatest(src, dst) AS node_b",
            "dist_mm",
            *_COORDINATES_BY_ID,
        )
        return undirected_edges.dropDuplicates(["node_a", "node_b"]).withColumn(
            "place", _link_z_order()
        )


def is_hub(neighbour_col: str) -> Column:
    """Return an aggregate that estimates whether a vertex has more than a few hundred distinct neighbours.

    Each neighbour is hashed into a 64-bit bitmap, which ignores duplicates and avoids collecting a set.
    """
    return expr(
        f"bit_or(shiftleft(1L, pmod(hash({neighbour_col}), 64))) = -1 AS is_hub"
    )


def _link_z_order() -> Column:
    return coalesce(
        z_order_key("lat_a", "lon_a"), z_order_key("lat_b", "lon_b"), lit(0)
    )


def _fill_missing_z_order(vertices: DataFrame, segments: DataFrame) -> DataFrame:
    """Give each vertex without valid coordinates a neighbour's Z-order key, defaulting to 0."""
    partly_located = segments.filter(
        has_valid_coordinates("src_lat", "src_lon")
        != has_valid_coordinates("dst_lat", "dst_lon")
    )
    neighbours = partly_located.selectExpr(
        "stack(2, src, dst, dst_lat, dst_lon, dst, src, src_lat, src_lon) AS (node_id, neighbour, lat, lon)"
    )
    fallback_keys = (
        neighbours.filter(has_valid_coordinates())
        .groupBy("node_id")
        .agg(min_by(z_order_key(), "neighbour").alias("place"))
    )
    filled_vertices = (
        vertices.filter("place IS NULL")
        .drop("place")
        .join(fallback_keys, "node_id", "left")
        .fillna({"place": 0})
    )
    return vertices.filter("place IS NOT NULL").unionByName(
        materialize(filled_vertices)
    )

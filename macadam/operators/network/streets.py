"""Build road geometries and named streets from nodes and ways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    size,
    when,
    zip_with,
)

from macadam.functions.geo import great_circle_mm, has_valid_coordinates
from macadam.functions.tags import tag_value
from macadam.operators.network.edges import located_segments
from macadam.operators.network.elements import node_coordinates
from macadam.operators.skew import lookup
from macadam.operators.topology.components import label_components
from macadam.scratch import materialize


def road_geometries(roads: DataFrame, raw_nodes: DataFrame) -> DataFrame:
    """Return ``(way_id, complete, wkt, length_mm)`` per road, preserving the source coordinates' digits in the WKT.

    A road is complete if it has two or more nodes and all have valid coordinates; otherwise its geometry is null.
    """
    nodes = node_coordinates(
        raw_nodes.withColumn("point_text", concat_ws(" ", "lon", "lat"))
    ).filter(has_valid_coordinates())
    polylines = (
        lookup(
            roads.selectExpr("way_id", "posexplode_outer(refs) AS (ref_no, node_id)"),
            nodes,
            "node_id",
            "left",
        )
        .groupBy("way_id")
        .agg(
            expr("count(*) >= 2 AND count(*) = count(point_text) AS complete"),
            expr(
                "sort_array(collect_list(struct(ref_no, lat, lon, point_text))) AS points"
            ),
        )
    )
    num_segments = size("points") - 1
    segment_lengths = zip_with(
        F.slice("points", 1, num_segments),
        F.slice("points", 2, num_segments),
        lambda a, b: great_circle_mm(a["lat"], a["lon"], b["lat"], b["lon"]),
    )
    total_length = aggregate(
        segment_lengths, lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return polylines.select(
        "way_id",
        "complete",
        expr(
            "if(complete, concat('LINESTRING (', array_join(points.point_text, ', '), ')'), NULL) AS wkt"
        ),
        when(col("complete"), total_length).alias("length_mm"),
    )


def merge_streets(roads: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(street_id, street_name, ways, length_mm)`` for each connected component of roads with the same name."""
    street_name = tag_value("name").alias("street_name")
    named_roads = materialize(
        roads.select("way_id", "refs", street_name).filter("street_name != ''")
    )
    way_nodes = named_roads.selectExpr(
        "way_id", "street_name", "explode(refs) AS node_id"
    ).filter("node_id IS NOT NULL")
    # Link each road at a junction to the one with the lowest way id, which connects them without enumerating all pairs.
    junctions = (
        way_nodes.groupBy("street_name", "node_id")
        .agg(F.min("way_id").alias("first_way"), F.max("way_id").alias("last_way"))
        .filter("first_way < last_way")
    )
    way_links = lookup(way_nodes, junctions, ["street_name", "node_id"]).selectExpr(
        "first_way AS node_a", "way_id AS node_b"
    )
    components = label_components(way_links).selectExpr(
        "node_id AS way_id", "component_id"
    )
    way_lengths = (
        located_segments(named_roads, nodes)
        .groupBy("way_id")
        .agg(F.sum("dist_mm").alias("length_mm"))
    )
    return (
        named_roads.join(components, "way_id", "left")
        .join(way_lengths, "way_id", "left")
        .groupBy(coalesce("component_id", "way_id").alias("street_id"), "street_name")
        .agg(count("*").alias("ways"), expr("coalesce(sum(length_mm), 0) AS length_mm"))
    )

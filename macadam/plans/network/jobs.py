"""Jobs that build the road graph, expose its intermediate stages, and export it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from macadam.functions.geo import has_valid_coordinates
from macadam.functions.parsing import format_ids
from macadam.operators.network import edges, elements, streets
from macadam.operators.topology import partitioning
from macadam.plans.outputs import resolve_output_dir
from macadam.sinks import text
from macadam.sinks.tables import write_table
from macadam.sources.tables import DataFolder
from macadam.sources.text import read_lines

_LOCATED_EDGE_COLUMNS = ("src", "dst", "src_lat", "src_lon", "dst_lat", "dst_lon")


def build_road_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the graph's vertex and edge tables, and return the edges with their lengths."""
    saved_graph = (
        DataFolder(spark, data_dir).graph().save(resolve_output_dir(spark, output_dir))
    )
    return saved_graph.edges.select(*_LOCATED_EDGE_COLUMNS, "dist_mm")


def write_adjacency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the adjacency list as text, one line per vertex, and read the lines back."""
    output_path = resolve_output_dir(spark, output_dir)
    text.write_adjacency(
        edges.adjacency_list(DataFolder(spark, data_dir).graph().edges),
        output_path,
        single_file,
    )
    lines = read_lines(spark, output_path)
    return lines.selectExpr(
        "bigint(substring_index(line_text, ' ', 1)) AS src", "line_no", "line_text"
    )


def write_graph_tiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the graph partitioned by map tile so regions can be loaded separately, and return per-tile counts."""
    vertices, arcs = partitioning.write_tiles(
        DataFolder(spark, data_dir).graph(), resolve_output_dir(spark, output_dir)
    )
    return partitioning.summarize_tiles(vertices, arcs)


def road_geometries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each road's length and well-known text (WKT) geometry for use in GIS tools."""
    data = DataFolder(spark, data_dir)
    return write_table(
        streets.road_geometries(data.roads(), data.table("map_nodes")),
        resolve_output_dir(spark, output_dir),
    )


def merge_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge connected ways with the same name into streets."""
    data = DataFolder(spark, data_dir)
    return streets.merge_streets(data.roads(), data.nodes())


def node_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's latest coordinates with a validity flag."""
    return (
        DataFolder(spark, data_dir)
        .nodes()
        .select("node_id", "lat", "lon", has_valid_coordinates().alias("located"))
    )


def way_node_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered node ids of the latest revision of each way, including non-road ways."""
    return (
        DataFolder(spark, data_dir)
        .ways()
        .select("way_id", format_ids("refs").alias("refs"))
    )


def road_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ways that are roads, with their class, one-way flag and node references."""
    return _flatten_roads(DataFolder(spark, data_dir).roads())


def two_way_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roads that are open in both directions."""
    return _flatten_roads(
        elements.two_way_roads(DataFolder(spark, data_dir).roads())
    ).drop("one_way")


def forward_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every road into pairs of consecutive nodes."""
    return edges.forward_segments(DataFolder(spark, data_dir).roads())


def reverse_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reverse-direction segments of two-way roads."""
    return edges.reverse_segments(DataFolder(spark, data_dir).roads())


def directed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one edge per segment and allowed direction of travel."""
    return edges.directed_edges(DataFolder(spark, data_dir).roads())


def dead_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find node ids with incoming but no outgoing edges, and flag whether they exist in the node table."""
    data = DataFolder(spark, data_dir)
    declared_nodes = data.nodes().selectExpr("node_id", "true AS declared")
    dead_end_nodes = edges.dead_ends(edges.directed_edges(data.roads()))
    return dead_end_nodes.join(declared_nodes, "node_id", "left").fillna(
        {"declared": False}
    )


def pad_dead_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges, plus a placeholder edge with no destination for each dead end."""
    return edges.pad_dead_ends(directed_edges(spark, data_dir).select("src", "dst"))


def edge_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add source and destination coordinates to the edges whose source exists in the node table."""
    nodes = DataFolder(spark, data_dir).nodes()
    return edges.edge_coordinates(pad_dead_ends(spark, data_dir), nodes).select(
        *_LOCATED_EDGE_COLUMNS
    )


def edge_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle length of each edge."""
    return edges.edge_lengths(edge_coordinates(spark, data_dir)).select(
        "src", "dst", "dist_mm"
    )


def drop_isolated_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the nodes that belong to a road segment."""
    nodes = DataFolder(spark, data_dir).nodes().select("node_id", "lat", "lon")
    return edges.drop_isolated_vertices(nodes, forward_segments(spark, data_dir))


def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate edges from overlapping roads, and count the occurrences of each edge."""
    return edges.distinct_edges(DataFolder(spark, data_dir).graph().edges)


def adjacency_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outgoing neighbours of each vertex."""
    adjacency = edges.adjacency_list(DataFolder(spark, data_dir).graph().edges)
    return adjacency.withColumn("neighbours", format_ids("neighbours"))


def _flatten_roads(roads: DataFrame) -> DataFrame:
    ref_count = expr("greatest(size(refs), 0) AS ref_count")
    return roads.select(
        "way_id", "highway", "one_way", ref_count, format_ids("refs").alias("refs")
    )

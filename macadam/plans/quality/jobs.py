"""Jobs that detect, and in some cases repair, data quality issues in the map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macadam.operators.network import quality
from macadam.operators.spatial import crossings, points
from macadam.plans.outputs import resolve_output_dir
from macadam.sinks.tables import write_table
from macadam.sources.tables import DataFolder


def validate_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a validation report of invalid nodes and roads."""
    data = DataFolder(spark, data_dir)
    return write_table(
        quality.validate_map(data.table("map_nodes"), data.roads()),
        resolve_output_dir(spark, output_dir),
    )


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references from roads to nodes that are missing from the map."""
    data = DataFolder(spark, data_dir)
    return quality.dangling_references(data.roads(), data.nodes())


def oneway_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roads where the strict one-way rule disagrees with the direction implied by their tags."""
    return quality.oneway_audit(DataFolder(spark, data_dir).roads())


def near_miss_road_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roads that end within five metres of another road without connecting to it."""
    return points.near_miss_road_ends(DataFolder(spark, data_dir).graph())


def crossings_without_junction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roads that cross at ground level without a shared node."""
    data = DataFolder(spark, data_dir)
    return crossings.crossings_without_junction(data.roads(), data.nodes())


def merge_coincident_vertices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge vertices within one metre of each other, write the resulting arcs, and return the merged vertices."""
    graph = DataFolder(spark, data_dir).graph()
    vertex_groups = points.coincident_vertices(graph.vertices)
    write_table(
        points.merge_vertices(graph, vertex_groups),
        resolve_output_dir(spark, output_dir),
    )
    return vertex_groups

"""Nearest-neighbour search over graph vertices.

Positions are indexed in a 3D Cartesian grid of cubes, so the poles and the antimeridian need no special
handling. Vertices are first deduplicated by location, and cubes that are still dense are subdivided as
in an octree. This bounds the number of candidate vertices per point and cube.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, nth_value, row_number

from macadam.functions.geo import (
    EARTH_RADIUS_M,
    great_circle_mm,
    has_valid_coordinates,
    unit_vector,
)
from macadam.operators.network.edges import edge_lengths, with_end_nodes
from macadam.operators.network.graph import RoadGraph
from macadam.operators.skew import lookup
from macadam.operators.topology.components import (
    label_components,
    relabel,
    with_component_sizes,
)
from macadam.scratch import materialize, materialize_counted

# Cubes over the location limit are subdivided by the factor along each axis.
MAX_LOCATIONS_PER_CUBE = 256
_SUBDIVISION_FACTOR = 4
# Much smaller cubes would barely reduce the vertices per cube, and each point would have to probe more of them.
_MIN_CUBE_SIDE_MM = 8_000
_AXES = ("x", "y", "z")
_CHORD_LENGTH_SQL = "sqrt((x - near_x) * (x - near_x) + (y - near_y) * (y - near_y) + (z - near_z) * (z - near_z))"


def snap_points_to_vertices(
    points: DataFrame, vertices: DataFrame, radius_mm: int = 100_000
) -> DataFrame:
    """Return ``(point_id, node_id, offset_mm)`` for each point's nearest vertex within the radius, or nulls if none.

    Ties are broken by the smallest id. ``points`` has one ``(point_id, lat, lon)`` row per point.
    """
    points = points.select("point_id", "lat", "lon")
    nearest = _select_nearest(
        _find_nearby_pairs(
            points, _limit_per_location(vertices), "point_id", radius_mm
        ),
        "point_id",
    )
    return points.join(nearest, "point_id", "left").selectExpr(
        "point_id", "near_id AS node_id", "gap_mm AS offset_mm"
    )


def near_miss_road_ends(graph: RoadGraph, radius_mm: int = 5_000) -> DataFrame:
    """Return ``(node_id, near_id, gap_mm)`` for each dead end with a non-adjacent vertex within the radius."""
    adjacency = graph.routable_edges.filter("is_forward").selectExpr(
        "stack(2, src, dst, src_lat, src_lon, dst, src, dst_lat, dst_lon) AS (node_id, linked_id, lat, lon)"
    )
    dead_ends = (
        adjacency.groupBy("node_id", "lat", "lon")
        .agg(
            F.min("linked_id").alias("linked_id"),
            F.max("linked_id").alias("last_linked_id"),
        )
        .filter("linked_id = last_linked_id")
    )
    # Only the dead end itself and its neighbour are excluded, so the three nearest vertices always suffice.
    pairs = _find_nearby_pairs(
        dead_ends,
        _limit_per_location(graph.vertices, 3),
        "node_id",
        radius_mm,
        nearest=3,
    )
    return _select_nearest(
        pairs.filter("near_id NOT IN (node_id, linked_id)"), "node_id"
    )


def coincident_vertices(vertices: DataFrame, radius_mm: int = 1_000) -> DataFrame:
    """Return ``(node_id, kept_id, group_size)`` for vertices grouped by single-linkage clustering within the radius."""
    # Vertices in a cube with a side of half the radius are all within range of each other,
    # so a single link to such a cluster connects all of its members.
    cluster_side_mm = max(radius_mm, 0.5) / 2
    located = materialize(
        _with_cartesian_coordinates(vertices.select("node_id", "lat", "lon"))
    )
    located = located.selectExpr("*", f"{_cube_key_sql(cluster_side_mm)} AS clump")
    clusters = located.groupBy("clump").agg(
        F.min("node_id").alias("first_id"), count("*").alias("size")
    )
    intra_cluster_links = lookup(located, clusters.filter("size > 1"), "clump").select(
        "node_id", "first_id"
    )

    locations = _limit_per_location(located)
    inter_cluster_links = (
        _find_nearby_pairs(
            locations, locations, "node_id", radius_mm, per_cube_mm=cluster_side_mm
        )
        .filter("near_id != node_id")
        .groupBy("node_id", expr(_cube_key_sql(cluster_side_mm, "near_")))
        .agg(F.min("near_id").alias("first_id"))
        .select("node_id", "first_id")
    )
    links = intra_cluster_links.unionByName(inter_cluster_links).toDF(
        "node_a", "node_b"
    )
    return with_component_sizes(label_components(links)).toDF(
        "node_id", "kept_id", "group_size"
    )


def merge_vertices(graph: RoadGraph, groups: DataFrame) -> DataFrame:
    """Return the arcs ``(src, dst, dist_mm)`` after merging each :func:`coincident_vertices` group into one vertex."""
    labels = groups.selectExpr("node_id", "kept_id AS component_id")
    arcs = (
        relabel(graph.routable_edges.select("src", "dst"), labels, "src", "dst")
        .filter("src != dst")
        .distinct()
    )
    return edge_lengths(with_end_nodes(arcs, graph.vertices)).select(
        "src", "dst", "dist_mm"
    )


def _select_nearest(pairs: DataFrame, point_key: str) -> DataFrame:
    nearest = pairs.groupBy(point_key).agg(expr("min(struct(gap_mm, near_id)) AS best"))
    return nearest.select(point_key, "best.near_id", "best.gap_mm")


def _limit_per_location(vertices: DataFrame, limit: int = 1) -> DataFrame:
    rank = row_number().over(Window.partitionBy("lat", "lon").orderBy("node_id"))
    ranked = vertices.filter(has_valid_coordinates()).select(
        "node_id", "lat", "lon", rank.alias("rank")
    )
    return ranked.filter(f"rank <= {limit}").drop("rank")


def _find_nearby_pairs(
    points: DataFrame,
    vertices: DataFrame,
    point_key: str,
    radius_mm: int,
    nearest: int = 1,
    per_cube_mm: float = math.inf,
) -> DataFrame:
    """Join points with valid coordinates to vertices within the radius, adding ``near_id`` and ``gap_mm``.

    The result is guaranteed to include each point's k nearest vertices (k = ``nearest``) and any ties,
    either overall or within each cube of side ``per_cube_mm``.
    """
    search_radius = radius_mm + 1
    cube_side = (
        max(2 * search_radius, _MIN_CUBE_SIDE_MM)
        if math.isinf(per_cube_mm)
        else per_cube_mm * _SUBDIVISION_FACTOR**2
    )
    probes = _explode_cubes_in_range(
        _with_cartesian_coordinates(points), cube_side, search_radius
    ).withColumn("contest", lit(0))
    vertices = _with_cartesian_coordinates(vertices).selectExpr(
        "node_id AS near_id", *(f"{c} AS near_{c}" for c in ("lat", "lon", *_AXES))
    )
    candidate_pairs = []
    while True:
        vertices = materialize(
            vertices.withColumn("cube", expr(_cube_key_sql(cube_side, "near_")))
        )
        dense_cubes, dense_count = materialize_counted(
            vertices.groupBy("cube").count().filter(f"count > {MAX_LOCATIONS_PER_CUBE}")
        )
        # Below one millimetre all vertices in a cube may tie, so further subdivision would prune nothing.
        if not dense_count or cube_side < 1:
            candidate_pairs.append(lookup(probes, vertices, "cube"))
            break
        probes = materialize(probes)
        candidate_pairs.append(
            lookup(probes, lookup(vertices, dense_cubes, "cube", "left_anti"), "cube")
        )
        vertices = lookup(vertices, dense_cubes, "cube", "left_semi")
        cube_side = cube_side / _SUBDIVISION_FACTOR
        probes = _refine_probe_cubes(
            probes,
            vertices,
            point_key,
            cube_side,
            search_radius,
            nearest,
            apart=cube_side >= per_cube_mm,
        )
    return (
        reduce(
            DataFrame.unionByName, (part.drop("contest") for part in candidate_pairs)
        )
        .filter(f"{_CHORD_LENGTH_SQL} <= {search_radius}")
        .withColumn("gap_mm", great_circle_mm("lat", "lon", "near_lat", "near_lon"))
        .filter(f"gap_mm <= {radius_mm}")
    )


def _refine_probe_cubes(
    probes: DataFrame,
    vertices: DataFrame,
    point_key: str,
    cube_side: float,
    search_radius: float,
    nearest: int,
    apart: bool,
) -> DataFrame:
    """Reassign probes to the subcubes of side ``cube_side`` that may contain a nearest neighbour.

    Each subcube has one representative vertex. A subcube is pruned if it lies entirely beyond the
    representatives of ``nearest`` other subcubes in the same ranking group (the ``contest`` column).
    If ``apart`` is true, each subcube forms its own ranking group.
    """
    subcubes = (
        vertices.groupBy("cube", expr(f"{_cube_key_sql(cube_side, 'near_')} AS part"))
        .agg(expr("min(struct(near_x, near_y, near_z)) AS spot"))
        .select("cube", "part", "spot.*")
    )
    candidates = lookup(probes, subcubes, "cube").withColumn(
        "chord", expr(_CHORD_LENGTH_SQL)
    )
    if apart:
        candidates = candidates.withColumn("contest", col("part"))
    distance_window = Window.partitionBy(point_key, "contest").orderBy("chord")
    # Distances are compared in whole millimetres, so a slightly more distant vertex may still tie.
    upper_bound = least(
        nth_value("chord", nearest).over(distance_window) + 2, lit(search_radius)
    )
    within_bound = candidates.withColumn("bound", upper_bound).filter(
        f"chord - {cube_side * math.sqrt(3)}D <= bound"
    )
    return within_bound.withColumn("cube", col("part")).select(*probes.columns)


def _with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Keep rows with valid coordinates and add Earth-centred ``x``, ``y`` and ``z`` in millimetres."""
    coordinates = {
        axis: component * (EARTH_RADIUS_M * 1000)
        for axis, component in zip(_AXES, unit_vector(), strict=True)
    }
    return df.filter(has_valid_coordinates()).withColumns(coordinates)


def _cube_key_sql(cube_side: float, prefix: str = "") -> str:
    return f"struct({', '.join(f'floor({prefix}{axis} / {cube_side}D) AS {axis}' for axis in _AXES)})"


def _explode_cubes_in_range(
    points: DataFrame, cube_side: float, search_radius: float
) -> DataFrame:
    probes = points
    for axis in _AXES:
        index_range_sql = f"sequence(floor(({axis} - {search_radius}) / {cube_side}D), floor(({axis} + {search_radius}) / {cube_side}D))"
        probes = probes.withColumn(f"cube_{axis}", expr(f"explode({index_range_sql})"))
    return probes.selectExpr(
        *points.columns, "struct(cube_x AS x, cube_y AS y, cube_z AS z) AS cube"
    )

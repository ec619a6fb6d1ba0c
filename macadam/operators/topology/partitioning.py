"""Graph partitioning into map tiles, or into cells with few cut edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from macadam.functions.geo import has_valid_coordinates, tile_index
from macadam.kernels.clustering import partition_region
from macadam.operators.network.graph import RoadGraph
from macadam.operators.ordering import with_row_index
from macadam.scratch import materialize
from macadam.sinks.tables import write_table

TILES_PER_DEGREE = 4
_TILE_KEY = ["tile_row", "tile_col"]
_REGION_VERTICES = 16_000


def partition_graph(
    graph: RoadGraph, max_vertices: int = 500
) -> tuple[DataFrame, DataFrame]:
    """Partition the graph into cells of at most ``max_vertices``, on average more than half full.

    Regions are fixed-size ranges along the space-filling curve, so the result is deterministic.
    Within a region, cuts follow the sparse connections between towns and districts.

    Returns:
        ``(node_id, cell_id, on_border)``, and ``(src, dst, dist_mm, src_cell, dst_cell)`` for the arcs
        between cells.
    """
    region_size = max_vertices * max(_REGION_VERTICES // max_vertices, 1)
    indexed = with_row_index(
        graph.vertices.select("node_id", "place"), ["place", "node_id"], "position"
    )
    vertices = indexed.selectExpr(
        "node_id", "position", f"position div {region_size} AS region"
    )
    links = (
        graph.links.join(vertices.toDF("node_a", "position_a", "region_a"), "node_a")
        .join(vertices.toDF("node_b", "position_b", "region_b"), "node_b")
        .filter("region_a = region_b")
        .select("region_a", "position_a", "position_b")
    )
    cells = materialize(
        vertices.groupBy("region")
        .cogroup(links.groupBy("region_a"))
        .applyInArrow(
            lambda region_vertices, region_links: partition_region(
                region_vertices, region_links, max_vertices
            ),
            "node_id bigint, cell_id bigint",
        )
    )
    cut_arcs = materialize(
        graph.arcs.join(cells.toDF("src", "src_cell"), "src")
        .join(cells.toDF("dst", "dst_cell"), "dst")
        .filter("src_cell != dst_cell")
        .select("src", "dst", "dist_mm", "src_cell", "dst_cell")
    )
    border_vertices = cut_arcs.selectExpr(
        "explode(array(src, dst)) AS node_id", "true AS on_border"
    ).distinct()
    return (
        cells.join(border_vertices, "node_id", "left").fillna({"on_border": False}),
        cut_arcs,
    )


def write_tiles(graph: RoadGraph, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``vertices`` and ``arcs`` partitioned by map tile, and return both tables as read back.

    Each arc is stored in the tile of its ``src`` and also records the tile of its ``dst``. Vertices without
    valid coordinates go to the null partition. Large tiles are split across several files and tasks.
    """
    vertices = graph.vertices.select("node_id", "lat", "lon").withColumns(
        _tile_columns("lat", "lon")
    )
    arcs = (
        graph.routable_edges.withColumns(
            _tile_columns("src_lat", "src_lon")
            | _tile_columns("dst_lat", "dst_lon", "dst_")
        )
        .select("src", "dst", "dist_mm", "dst_tile_row", "dst_tile_col", *_TILE_KEY)
        .distinct()
    )
    return (
        write_table(
            vertices.hint("rebalance", *_TILE_KEY), f"{path}/vertices", _TILE_KEY
        ),
        write_table(arcs.hint("rebalance", *_TILE_KEY), f"{path}/arcs", _TILE_KEY),
    )


def read_tile(
    spark: SparkSession, path: str, row: int | None, column: int | None
) -> tuple[DataFrame, DataFrame]:
    """Read the vertices and arcs of one tile written by :func:`write_tiles`. Partition pruning skips other tiles."""
    tile_filter = col("tile_row").eqNullSafe(row) & col("tile_col").eqNullSafe(column)
    return spark.read.parquet(f"{path}/vertices").filter(
        tile_filter
    ), spark.read.parquet(f"{path}/arcs").filter(tile_filter)


def summarize_tiles(vertices: DataFrame, arcs: DataFrame) -> DataFrame:
    """Count each tile's ``vertices``, ``arcs``, outgoing ``border_arcs`` and the ``neighbour_tiles`` they reach."""
    neighbour_tile_sql = "if(tile_row <=> dst_tile_row AND tile_col <=> dst_tile_col, NULL, struct(dst_tile_row, dst_tile_col))"
    return (
        arcs.selectExpr(*_TILE_KEY, "true AS is_arc", f"{neighbour_tile_sql} AS beyond")
        .unionByName(
            vertices.selectExpr(*_TILE_KEY, "false AS is_arc"), allowMissingColumns=True
        )
        .groupBy(*_TILE_KEY)
        .agg(
            expr("count_if(NOT is_arc) AS vertices"),
            expr("count_if(is_arc) AS arcs"),
            expr("count(beyond) AS border_arcs"),
            expr("count(DISTINCT beyond) AS neighbour_tiles"),
        )
    )


def _tile_columns(lat: str, lon: str, prefix: str = "") -> dict[str, Column]:
    has_coordinates = has_valid_coordinates(lat, lon)
    return {
        f"{prefix}tile_row": when(has_coordinates, tile_index(lat, TILES_PER_DEGREE)),
        f"{prefix}tile_col": when(has_coordinates, tile_index(lon, TILES_PER_DEGREE)),
    }

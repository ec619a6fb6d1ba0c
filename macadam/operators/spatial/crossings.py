"""Detection of crossing road segments in the longitude/latitude plane.

Each segment is indexed in the grid cells (the ``square`` column) it passes through. Dense cells are
subdivided until they contain few segments, or are no larger than their segments, at which point most
candidate pairs are true crossings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from macadam.functions.tags import is_bridge_or_tunnel
from macadam.operators.network.edges import located_segments
from macadam.operators.skew import lookup, salted_join
from macadam.scratch import materialize, materialize_counted

# Coordinates have seven decimal places, so this scale allows exact integer arithmetic in the crossing test.
_UNITS_PER_DEGREE = 10_000_000
# Cells start at about 3 km per side. Those over the segment limit are subdivided by the factor along each axis.
_INITIAL_GRID_SIZE = 2**18
MAX_SEGMENTS_PER_SQUARE = 128
_SUBDIVISION_FACTOR = 16


def crossings_without_junction(roads: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(way_a, segment_a, way_b, segment_b)`` for properly crossing segments of two ground-level roads.

    Touching and overlapping segments are excluded. Identical geometries are deduplicated before testing.
    """
    coord_columns = {"x1": "src_lon", "y1": "src_lat", "x2": "dst_lon", "y2": "dst_lat"}
    shape = struct(
        *(
            (col(coord_columns[name]).cast("decimal(10, 7)") * _UNITS_PER_DEGREE)
            .cast("bigint")
            .alias(name)
            for name in coord_columns
        )
    )
    segments = materialize(
        located_segments(roads.filter(~is_bridge_or_tunnel()), nodes)
        .filter("abs(dst_lon - src_lon) <= 180")
        .select("way_id", "segment_no", shape.alias("shape"))
    )
    indexed = _assign_adaptive_grid(
        segments.select("shape.*").filter("x1 != x2 OR y1 != y2").distinct()
    )
    crossings = (
        salted_join(
            indexed.toDF("square", "p"),
            indexed.toDF("square", "q"),
            "square",
            "p",
            share=MAX_SEGMENTS_PER_SQUARE,
        )
        .filter(
            f"p < q AND {_straddles_line_sql('p', 'q')} AND {_straddles_line_sql('q', 'p')}"
        )
        .select("p", "q")
        .distinct()
    )
    for name in ("p", "q"):
        segments_by_shape = segments.selectExpr(
            f"shape AS {name}", f"struct(way_id, segment_no) AS {name}_segment"
        )
        crossings = lookup(crossings, segments_by_shape, name)
    return (
        crossings.filter("p_segment.way_id != q_segment.way_id")
        .selectExpr(
            "least(p_segment, q_segment) AS a", "greatest(p_segment, q_segment) AS b"
        )
        .selectExpr(
            "a.way_id AS way_a",
            "a.segment_no AS segment_a",
            "b.way_id AS way_b",
            "b.segment_no AS segment_b",
        )
    )


def _assign_adaptive_grid(segments: DataFrame) -> DataFrame:
    """Index segments as ``(square, shape)`` rows, such that any two intersecting segments share a grid cell."""
    root_cell_sql = (
        f"struct({2**32}L AS side, {-(2**31)}L AS west, {-(2**31)}L AS south) AS square"
    )
    pending = segments.selectExpr("*", root_cell_sql)
    cell_size = _INITIAL_GRID_SIZE
    sparse_parts = []
    while True:
        indexed = materialize(_subdivide_squares(pending, cell_size))
        should_split_sql = f"count(*) > {MAX_SEGMENTS_PER_SQUARE} AND avg(least(hypot(x2 - x1, y2 - y1) / {cell_size}, 1)) < 0.5"
        cells = indexed.groupBy("square").agg(expr(f"{should_split_sql} AS is_crowded"))
        dense_cells, dense_count = materialize_counted(cells.filter("is_crowded"))
        if not dense_count:
            return reduce(DataFrame.unionByName, sparse_parts, indexed).selectExpr(
                "square", "struct(x1, y1, x2, y2) AS shape"
            )
        sparse_parts.append(lookup(indexed, dense_cells, "square", "left_anti"))
        pending = lookup(indexed, dense_cells, "square", "left_semi")
        cell_size = max(cell_size // _SUBDIVISION_FACTOR, 1)


def _subdivide_squares(segments: DataFrame, cell_size: int) -> DataFrame:
    """Explode each segment into the subcells it touches within its current ``square``, one grid row at a time."""

    def explode_cell_origins_sql(low: str, high: str, parent_origin: str) -> str:
        first, last = (
            f"least(greatest({value}, {parent_origin}), {parent_origin} + square.side - 1)"
            for value in (low, high)
        )
        return f"explode(sequence(floor({first} / {cell_size}) * {cell_size}, floor({last}), {cell_size}))"

    def interpolate_x_sql(y: str, fraction_if_horizontal: int) -> str:
        return f"x1 + (x2 - x1) * least(1, greatest(0, coalesce(try_divide({y} - y1, y2 - y1), {fraction_if_horizontal})))"

    # Pad by one unit to absorb rounding errors in the interpolation.
    x_origins_sql = explode_cell_origins_sql(
        "least(south_x, north_x) - 1", "greatest(south_x, north_x) + 1", "square.west"
    )
    return (
        segments.selectExpr(
            "*",
            f"{explode_cell_origins_sql('least(y1, y2)', 'greatest(y1, y2)', 'square.south')} AS south",
        )
        .selectExpr(
            "*",
            f"{interpolate_x_sql('south', 0)} AS south_x",
            f"{interpolate_x_sql(f'south + {cell_size}', 1)} AS north_x",
        )
        .selectExpr("*", f"{x_origins_sql} AS west")
        .selectExpr(
            "x1",
            "y1",
            "x2",
            "y2",
            f"struct({cell_size}L AS side, west, south) AS square",
        )
    )


def _straddles_line_sql(line: str, segment: str) -> str:
    """Build a SQL predicate for whether the endpoints of ``segment`` lie strictly on opposite sides of ``line``.

    The two terms of each cross product are compared, since subtracting them could overflow 64 bits.
    """

    def orientation_sql(endpoint: int) -> str:
        left = f"({line}.x2 - {line}.x1) * ({segment}.y{endpoint} - {line}.y1)"
        right = f"({line}.y2 - {line}.y1) * ({segment}.x{endpoint} - {line}.x1)"
        return f"(int({left} > {right}) - int({left} < {right}))"

    return f"{orientation_sql(1)} * {orientation_sql(2)} < 0"

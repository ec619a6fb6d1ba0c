"""Helpers for applying a kernel to a DataFrame in sorted blocks of bounded size.

The jobs in this package contract a graph iteratively. Each pass sorts the rows so that neighbours are
colocated in a block, resolves what it can locally within each block, and outputs a much smaller table
for the next pass. Iteration stops when the remaining rows fit into one small block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

from macadam.kernels.arrays import make_blockwise_mapper
from macadam.operators.ordering import with_row_index
from macadam.operators.skew import lookup
from macadam.session import get_shuffle_partitions, get_task_slots

# Default for `spark.macadam.blockRows`. Tables with up to this many rows are not worth splitting.
SMALL_BLOCK_ROWS = 32_768
_MAX_BLOCK_SIZE_FACTOR = 16
_MAX_TASKS = 20_000


def fits_one_block(df: DataFrame, row_count: int) -> bool:
    """Return whether :func:`map_blocks` would process all rows in a single kernel call."""
    return row_count <= _small_block_rows(df)


def map_blocks(
    df: DataFrame,
    row_count: int,
    order_by: Sequence[str],
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply a kernel to contiguous blocks of the sorted rows. ``row_count`` may be an upper bound."""
    small_block_rows = _small_block_rows(df)
    max_block_rows = small_block_rows * _MAX_BLOCK_SIZE_FACTOR
    if fits_one_block(df, row_count):
        blocks = df.coalesce(1)
    else:
        num_partitions = max(
            min(
                math.ceil(2 * row_count / small_block_rows),
                get_task_slots(df.sparkSession),
            ),
            math.ceil(row_count / max_block_rows),
        )
        blocks = df.repartitionByRange(
            min(num_partitions, _MAX_TASKS), *order_by
        ).sortWithinPartitions(*order_by)
    return blocks.mapInArrow(make_blockwise_mapper(kernel, max_block_rows), schema)


def map_deterministic_blocks(
    arcs: DataFrame,
    order_by: Sequence[str],
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like :func:`map_blocks`, but with deterministic block boundaries, for kernels whose output depends on them.

    The kernel also receives ``(node_id, degree)`` for the block's boundary vertices, which have arcs in other blocks.
    """
    block_id_sql = f"int(_position div {_small_block_rows(arcs)}) AS _block"
    block_arcs = with_row_index(arcs, order_by, "_position").selectExpr(
        "* EXCEPT (_position)", block_id_sql
    )
    grouped_endpoints = block_arcs.selectExpr(
        "_block AS _holder", "explode(array(src, dst)) AS node_id"
    ).groupBy("_holder", "node_id")
    degrees = grouped_endpoints.count().withColumn(
        "degree", F.sum("count").over(Window.partitionBy("node_id"))
    )
    num_partitions = get_shuffle_partitions(arcs.sparkSession)
    boundary_vertices = (
        degrees.filter("degree > count")
        .repartition(num_partitions, "_holder")
        .groupBy("_holder")
    )
    return (
        block_arcs.repartition(num_partitions, "_block")
        .groupBy("_block")
        .cogroup(boundary_vertices)
        .applyInArrow(kernel, schema)
    )


def with_endpoint_degrees(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Add ``<endpoint>_degree`` for both endpoints, so a block can tell whether it has all of a vertex's edges."""
    degrees = (
        edges.select(explode(array(src_col, dst_col)).alias("end"))
        .groupBy("end")
        .count()
    )
    for endpoint in (src_col, dst_col):
        edges = lookup(
            edges,
            degrees.selectExpr(f"end AS {endpoint}", f"count AS {endpoint}_degree"),
            endpoint,
        )
    return edges


def _small_block_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get("spark.macadam.blockRows", str(SMALL_BLOCK_ROWS))
    )

"""A weighted graph spatially partitioned into cells of bounded size for shortest-path searches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, IntegralType, NumericType

from macadam.functions.geo import has_valid_coordinates, z_order_key
from macadam.kernels.cell_search import pack_cell, reweigh_cell
from macadam.operators.network.edges import each_way, paired_arcs, reverse_edges
from macadam.operators.network.graph import RoadGraph
from macadam.operators.ordering import assign_sorted_ranges
from macadam.operators.skew import lookup
from macadam.scratch import (
    discard,
    materialize,
    materialize_bucketed,
    materialize_counted,
    materialize_observed,
)
from macadam.session import get_shuffle_partitions, get_task_slots

Kernel = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

ALONG, AGAINST = 0, 1
# Hubs are not assigned to a cell because a single hub may have too many arcs for one task.
NO_CELL = -1

# Larger cells need fewer steps per search; smaller cells allow more parallelism.
MIN_CELL_VERTICES = 16_384
MAX_CELL_VERTICES = 65_536
# Labels of neighbouring cells share a partition directory, so each step reads only the active regions.
CELLS_PER_REGION = 64
# Up to this many cells, shuffling all of them is cheaper than determining which are active.
_SMALL_CELL_COUNT = 8
# Searches per lane (salt bucket). Too few do not amortize copying the cell; too many cause long-running tasks.
_MIN_LANE_SEARCHES = 32
_MAX_LANE_SEARCHES = 2_048
# Maximum number of lanes processed locally by the task that reads a cell.
_MAX_RESIDENT_LANES = 16
# A prime stride spreads the lanes of one cell across different tasks.
_LANE_STRIDE = 10_007
_MAX_RANGES = 20_000
# Sampling this many vertices per cell keeps the variation in cell size to about 10%.
_SAMPLES_PER_CELL = 100
_MAX_TASKS_PER_SLOT = 16
# Fractional weights are quantized to this many bits relative to their total, so sums and ties are exact.
_WEIGHT_BITS = 51


def assign_cells(
    vertices: DataFrame, count: int, min_cell_size: int = MIN_CELL_VERTICES
) -> DataFrame:
    """Range-partition about ``count`` vertices by ``place`` and materialize them with a ``cell`` column.

    The target cell size is ``spark.macadam.cellVertices``. It defaults to an even split across task
    slots, but at least ``min_cell_size``. No cell exceeds twice :data:`MAX_CELL_VERTICES`, even if all vertices
    have the same position. Cell assignment affects search performance, never results.
    """
    num_ranges = min(
        max(math.ceil(count / _target_cell_size(vertices, count, min_cell_size)), 1),
        _MAX_RANGES,
    )
    cell = f"if(is_hub, {NO_CELL}, int(_range + {num_ranges} * (_offset div {2 * MAX_CELL_VERTICES}))) AS cell"
    return materialize(
        assign_sorted_ranges(vertices, ["place", "node_id"], num_ranges).selectExpr(
            *vertices.columns, cell
        )
    )


def _target_cell_size(
    vertices: DataFrame, count: int, min_cell_size: int = MIN_CELL_VERTICES
) -> float:
    spark = vertices.sparkSession
    default_size = min(
        max(count / get_task_slots(spark), min_cell_size), MAX_CELL_VERTICES
    )
    return float(spark.conf.get("spark.macadam.cellVertices", str(default_size)))


def _partition_by_z_order(
    graph: RoadGraph,
) -> tuple[DataFrame, Callable[[Column, str], Column]]:
    """Return the vertices with a ``cell`` column, and a function mapping a non-hub's place and id to its cell.

    The cells resemble those of :func:`assign_cells`, but only their sampled range boundaries are kept. Vertices
    are not shuffled or materialized again, and any row with a vertex's position can derive its cell without a join.
    """
    cell_size, bounds = (
        min(_target_cell_size(graph.vertices, graph.size), 2 * MAX_CELL_VERTICES),
        [],
    )
    if graph.size > cell_size:
        sample_interval = max(int(cell_size) // _SAMPLES_PER_CELL, 1)
        sampled = graph.vertices.filter(
            f"pmod(xxhash64(node_id), {sample_interval}) = 0"
        ).select("place", "node_id")
        sample = sorted(sampled.collect())
        num_ranges = min(
            math.ceil(max(graph.size, len(sample) * sample_interval) / cell_size),
            len(sample),
        )
        bounds = [sample[i * len(sample) // num_ranges] for i in range(1, num_ranges)]
    bounds_array = expr(
        f"array({', '.join(f'array({place}L, {node}L)' for place, node in bounds)})"
    )
    strides = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def bisect_bounds(key: Column) -> Column:
        return aggregate(
            strides,
            lit(0),
            lambda acc, step: when(
                get(bounds_array, acc + step - 1) <= key, acc + step
            ).otherwise(acc),
        )

    def get_cell(place: Column, node_col: str) -> Column:
        # Wrap the key in an array so that it is evaluated once rather than once per stride.
        return (
            transform(array(array(place, node_col)), bisect_bounds)[0]
            if bounds
            else lit(0)
        )

    cell = when(col("is_hub"), NO_CELL).otherwise(get_cell(col("place"), "node_id"))
    return graph.vertices.withColumn("cell", cell), get_cell


@dataclass(frozen=True)
class CellGraph:
    """Weighted arcs packed by cell, built once and reusable across searches.

    Attributes:
        vertices: ``(node_id, lat, lon, cell)``.
        arcs: ``(src, dst, weights, closed_in, src_cell, dst_cell)``, recomputed on every read.
        cells: One row per cell with the arcs that start or end in it, as arrays.
        buckets: The number of buckets in which ``cells`` is stored, or 0 if there are too few cells to bucket.
        hub_arcs: The outgoing arcs of hubs, one per row, or None if there are no hubs.
        cell_count: The number of rows in ``cells``.
        arc_count: The number of arcs in ``cells``.
        cost_type: ``bigint`` for integer weights, else ``double``.
        cost_per_mm: The typical weight per millimetre of road, used to estimate the search radius.
        has_closures: Whether scenarios differ in which arcs they may use.
    """

    vertices: DataFrame
    arcs: DataFrame
    cells: DataFrame
    buckets: int
    hub_arcs: DataFrame | None
    cell_count: int
    arc_count: int
    cost_type: str
    cost_per_mm: float
    has_closures: bool

    @classmethod
    def by_length(cls, graph: RoadGraph) -> CellGraph:
        """Build a graph weighted by ``dist_mm``. Segments are shuffled once, to cells derived from their coordinates."""
        (vertices, get_cell), (weights, cost_type) = _partition_by_z_order(
            graph
        ), _validated_weights_sql(graph.segments, "dist_mm")
        arc_cols = (
            "src",
            "dst",
            "two_way",
            expr(weights),
            expr("bigint(NULL) AS closed_in"),
        )
        can_derive_cells = (
            has_valid_coordinates("src_lat", "src_lon")
            & has_valid_coordinates("dst_lat", "dst_lon")
            & ~col("at_hub")
        )
        cell_cols = (
            get_cell(z_order_key(f"{end}_lat", f"{end}_lon"), end).alias(f"{end}_cell")
            for end in ("src", "dst")
        )
        joined_arcs = _with_end_cells(
            graph.segments.filter(~can_derive_cells).select(*arc_cols), vertices
        )
        packed = _pack(
            vertices,
            graph.segments.filter(can_derive_cells)
            .select(*arc_cols, *cell_cols)
            .unionByName(joined_arcs),
            _deduplicate_arcs,
        )
        return cls(
            vertices, **packed, cost_type=cost_type, cost_per_mm=1, has_closures=False
        )

    @classmethod
    def by_weight(
        cls, graph: RoadGraph, weight: str, cost_per_mm: float = 1
    ) -> CellGraph:
        """Build a graph weighted by a numeric column of the road graph's edges."""
        grouped_edges = graph.routable_edges.groupBy(
            least("src", "dst"), greatest("src", "dst"), weight
        )
        arcs = grouped_edges.agg(
            *map(
                expr,
                (
                    "min(src) AS src",
                    "max(dst) AS dst",
                    "min(src) < max(src) AS two_way",
                ),
            )
        )
        return cls.with_arcs(
            graph, arcs.select("src", "dst", "two_way", weight), weight, cost_per_mm
        )

    @classmethod
    def both_ways(cls, graph: RoadGraph) -> CellGraph:
        """Build a length-weighted graph, searched forward in scenario ``ALONG`` and backward in ``AGAINST``."""
        edges = graph.routable_edges.selectExpr(
            "dist_mm",
            f"stack(2, src, dst, {ALONG}, dst, src, {AGAINST}) AS (src, dst, open_in)",
        )
        arcs = paired_arcs(
            edges, dist_mm="min(dist_mm)", first="min(open_in)", last="max(open_in)"
        )
        closed_in = f"if(first = last, {ALONG + AGAINST} - first, NULL) AS closed_in"
        return cls.with_arcs(graph, arcs.selectExpr("*", closed_in))

    @classmethod
    def with_arcs(
        cls,
        graph: RoadGraph,
        arcs: DataFrame,
        weight: str = "dist_mm",
        cost_per_mm: float = 1,
    ) -> CellGraph:
        """Build a graph from the road graph's vertices and custom arcs or weights; see :meth:`build`."""
        return cls.build(_partition_by_z_order(graph)[0], arcs, weight, cost_per_mm)

    @classmethod
    def build(
        cls,
        vertices: DataFrame,
        arcs: DataFrame,
        weight: str = "dist_mm",
        cost_per_mm: float = 1,
    ) -> CellGraph:
        """Pack ``arcs`` (``src``, ``dst`` and the weight) by cell, given ``vertices`` from :func:`assign_cells`.

        Every search runs in a numbered *scenario*, 0 by default. If the weight column is an array, it
        holds an arc's weight in each scenario. The optional ``closed_in`` column gives the one scenario
        in which the arc cannot be used. If the optional ``two_way`` column is true, the row also
        represents the reverse arc.

        Raises:
            ValueError: If a weight is negative, null, NaN, infinite or non-numeric, or if a positive
                weight is too small to represent relative to the total weight.
        """
        weights, cost_type = _validated_weights_sql(arcs, weight)
        has_closures = "closed_in" in arcs.columns
        closed_in = "closed_in" if has_closures else "NULL"
        arc_cols = (
            "bigint(src) AS src",
            "bigint(dst) AS dst",
            *{"two_way"}.intersection(arcs.columns),
        )
        arcs_with_cells = _with_end_cells(
            arcs.selectExpr(*arc_cols, weights, f"bigint({closed_in}) AS closed_in"),
            vertices,
        )
        packed = _pack(vertices, arcs_with_cells)
        return cls(
            vertices,
            **packed,
            cost_type=cost_type,
            cost_per_mm=cost_per_mm,
            has_closures=has_closures,
        )

    def repacked(self, arcs: DataFrame) -> CellGraph:
        """Return a copy with :attr:`arcs` replaced, keeping the vertices and their cell assignment."""
        return replace(self, **_pack(self.vertices, arcs))

    def reweighted(
        self, updates: DataFrame, factor: int, cost_per_mm: float
    ) -> CellGraph:
        """Apply distinct ``(src, dst, weight)`` updates and multiply all other weights by ``factor``.

        Only the updates are shuffled. They are read more than once and should be cheap to read.
        """

        def apply_updates(arcs: DataFrame) -> DataFrame:
            weights = expr(
                f"transform(weights, old -> coalesce(weight, old * {factor}))"
            )
            return (
                lookup(arcs, updates, ["src", "dst"], "left")
                .withColumn("weights", weights)
                .drop("weight")
            )

        # A cross-cell arc is packed in both cells, but only traversed from its source cell.
        cell_updates = lookup(
            updates, self.vertices.selectExpr("node_id AS src", "cell"), "src"
        ).filter(f"cell != {NO_CELL}")
        cogrouped = self.cells.groupBy("cell").cogroup(cell_updates.groupBy("cell"))
        cells = cogrouped.applyInArrow(partial(reweigh_cell, factor), self.cells.schema)
        return replace(
            self,
            arcs=apply_updates(self.arcs),
            cells=(
                _bucket_by_cell(cells, self.buckets)
                if self.buckets
                else materialize(cells)
            ),
            hub_arcs=(
                None
                if self.hub_arcs is None
                else materialize(apply_updates(self.hub_arcs))
            ),
            cost_per_mm=cost_per_mm,
        )

    def reversed(self) -> CellGraph:
        """Return the graph with every arc reversed."""
        return self.repacked(reverse_edges(self.arcs))

    @property
    def has_regions(self) -> bool:
        """Whether there are enough cells for a step to benefit from partition pruning by region."""
        return self.cell_count > CELLS_PER_REGION

    def cost_limit(self, max_cost: float | None = None) -> str:
        """Return a SQL expression for a cost limit, effectively unbounded by default."""
        if max_cost is None:
            max_cost = 2**63 - 1 if self.cost_type == "bigint" else "'inf'"
        return f"cast({max_cost} AS {self.cost_type})"

    def weightless(self) -> CellGraph:
        """Return the graph with all weights set to zero, for reachability queries."""
        zero_weights = expr("array(0L)")
        return replace(
            self,
            arcs=self.arcs.withColumn("weights", zero_weights),
            cells=self.cells.withColumn("weightless", lit(True)),
            hub_arcs=(
                None
                if self.hub_arcs is None
                else self.hub_arcs.withColumn("weights", zero_weights)
            ),
            cost_type="bigint",
        )

    def visit(
        self, rows: DataFrame, searches: int, kernel: Kernel, schema: str
    ) -> DataFrame:
        """Apply a kernel to the rows and packed arcs of each ``cell`` that has a ``pending`` row.

        ``searches`` is the approximate number of searches in ``rows``. Rows in a hot cell are salted into lanes,
        each with its own copy of the cell, so a group holds at most one cell and a bounded number of searches.
        Rows are shuffled to the task that reads their cell. The cell itself is shuffled only for lanes that
        exceed that task's share of the work, once per additional batch of lanes.
        """
        slots = get_task_slots(rows.sparkSession)
        lane_size = min(max(searches // slots, _MIN_LANE_SEARCHES), _MAX_LANE_SEARCHES)
        if self.buckets:
            lane_counts = _count_active_cell_lanes(rows, lane_size)
            num_lanes = lit(1)
            for count in set(lane_counts.values()) - {1}:
                num_lanes = when(
                    _in_filter(
                        "cell",
                        (cell for cell in lane_counts if lane_counts[cell] == count),
                    ),
                    count,
                ).otherwise(num_lanes)
            cells, rows = (
                df.filter(_in_filter("cell", lane_counts)) for df in (self.cells, rows)
            )
            max_lanes = max(lane_counts.values(), default=0)
            local_lanes = min(
                max(sum(lane_counts.values()) // (2 * slots), 1), _MAX_RESIDENT_LANES
            )
        else:
            max_lanes = searches // (lane_size * max(self.cell_count, 1)) + 1
            local_lanes = 0
            cells, num_lanes = self.cells, lit(max_lanes)
        rows = rows.withColumn("lane", pmod(F.hash("source", "scenario"), num_lanes))
        all_lanes = explode(sequence(lit(0), num_lanes - 1))
        replicas = cells.selectExpr("cell", "struct(*) AS packed").withColumn(
            "lane", all_lanes
        )

        groups, is_local = [], col("lane") < local_lanes
        if local_lanes:
            # A union of co-partitioned tables needs no additional shuffle.
            local_rows = rows.filter(is_local).repartition(self.buckets, "cell")
            colocated = local_rows.unionByName(
                replicas.filter(is_local), allowMissingColumns=True
            )
            groups.append(colocated.withColumn("task", lit(0)).groupBy("cell", "lane"))
        if max_lanes > local_lanes:
            num_tasks = slots * min(
                max(self.cell_count // (4 * slots), 1), _MAX_TASKS_PER_SLOT
            )
            lanes_per_batch = max(local_lanes, 1)
            lane = col("lane")
            last_lane = when(col("packed").isNull(), lane).otherwise(
                least(lane + lanes_per_batch, num_lanes) - 1
            )
            groups.append(
                rows.unionByName(
                    replicas.filter(lane % lanes_per_batch == 0),
                    allowMissingColumns=True,
                )
                .filter(~is_local)
                # These rows are few but compute-heavy, so assign lanes to tasks explicitly to prevent coalescing.
                .selectExpr(
                    "*",
                    f"int(pmod(cell + (lane div {lanes_per_batch}) * {_LANE_STRIDE}L, {num_tasks})) AS task",
                )
                .repartitionById(num_tasks, "task")
                .withColumn("lane", explode(sequence(lane, last_lane)))
                .groupBy("task", "cell", "lane")
            )
        return reduce(
            DataFrame.unionByName,
            (group.applyInArrow(kernel, schema) for group in groups),
        )


def _count_active_cell_lanes(rows: DataFrame, lane_size: int) -> dict[int, int]:
    """Return the lane count of each cell with a pending row, collecting only the cell id and count to the driver.

    The result is used to filter the scans. A join would also shuffle the inactive cells in every step.
    """
    lanes_sql = f"int(approx_count_distinct(xxhash64(source, scenario), 0.2) div {lane_size} + 1)"
    return dict(
        rows.groupBy("cell")
        .agg(expr(f"if(bool_or(pending), {lanes_sql}, NULL) AS lanes"))
        .dropna()
        .collect()
    )


def _in_filter(column: str, values: Iterable[int]) -> Column:
    values_sql = ", ".join(map(str, values))
    return expr(f"{column} IN ({values_sql})" if values_sql else f"{column} IS NULL")


def region() -> str:
    """Return a SQL expression for the region of a row's ``cell``."""
    return f"int(cell div {CELLS_PER_REGION})"


def _with_end_cells(arcs: DataFrame, vertices: DataFrame) -> DataFrame:
    for end in ("src", "dst"):
        arcs = arcs.join(
            vertices.selectExpr(f"node_id AS {end}", f"cell AS {end}_cell"), end
        )
    return arcs


def _deduplicate_arcs(arcs: DataFrame) -> DataFrame:
    return arcs.distinct()


def _pack(
    vertices: DataFrame,
    arcs: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame] = lambda arcs: arcs,
) -> dict:
    """Materialize arcs by cell, and outgoing hub arcs separately. Return the corresponding :class:`CellGraph` fields.

    ``deduplicate`` drops duplicate arcs. It runs after partitioning by cell, so it needs no extra shuffle there.
    """
    end_cells = "if(src_cell = dst_cell, array(src_cell), array(src_cell, dst_cell))"
    packed = (
        arcs.selectExpr("*", f"explode({end_cells}) AS cell")
        .filter(f"cell != {NO_CELL}")
        .repartitionById(get_shuffle_partitions(arcs.sparkSession), "cell")
        .transform(deduplicate)
        .transform(each_way)
        .groupBy("cell")
        .applyInArrow(
            pack_cell, "cell int, arcs bigint, least_weight double, arrays binary"
        )
    )
    cells, metrics = materialize_observed(
        packed,
        cells="count(*)",
        arcs="coalesce(sum(arcs), 0)",
        rejected="count_if(least_weight < 0)",
    )
    arcs = deduplicate(each_way(arcs))
    hub_arcs = None
    invalid_hub_arc_count = 0
    if vertices.filter(f"cell = {NO_CELL}").count():
        hub_arcs, invalid_hub_arc_count = materialize_counted(
            arcs.filter(f"src_cell = {NO_CELL}"), "array_min(weights) < 0"
        )
    if metrics["rejected"] or invalid_hub_arc_count:
        raise ValueError("The arcs have negative, null, NaN or infinite weights")
    buckets = 0
    if metrics["cells"] > _SMALL_CELL_COUNT:
        buckets = min(
            metrics["cells"], _MAX_TASKS_PER_SLOT * get_task_slots(arcs.sparkSession)
        )
        unbucketed = cells
        cells = _bucket_by_cell(unbucketed, buckets)
        discard(unbucketed)
    counts = {
        "buckets": buckets,
        "cell_count": metrics["cells"],
        "arc_count": metrics["arcs"],
    }
    return {"arcs": arcs, "cells": cells, "hub_arcs": hub_arcs, **counts}


def _bucket_by_cell(cells: DataFrame, buckets: int) -> DataFrame:
    return materialize_bucketed(cells, "cell", buckets, shuffle=False)


def _validated_weights_sql(arcs: DataFrame, weight: str) -> tuple[str, str]:
    """Return a SQL expression for an arc's weight array, with invalid weights set to -1, and the cost type."""
    data_type = arcs.schema[weight].dataType
    value_type = (
        data_type.elementType if isinstance(data_type, ArrayType) else data_type
    )
    if not isinstance(value_type, NumericType):
        raise ValueError(
            f"Column {weight} holds {data_type.simpleString()}, not numbers"
        )
    cost_type = "bigint" if isinstance(value_type, IntegralType) else "double"
    is_array = isinstance(data_type, ArrayType)
    step = (
        1
        if cost_type == "bigint"
        else _weight_quantization_step(
            arcs, f"explode(`{weight}`)" if is_array else f"`{weight}`"
        )
    )

    def validate(value: str) -> str:
        quantized = (
            f"bigint({value})"
            if cost_type == "bigint"
            else f"rint({value} / {step}D) * {step}D"
        )
        # Spark orders NaN after infinity.
        return f"if({value} >= 0 AND {value} < double('inf'), {quantized}, -1)"

    if is_array:
        return (
            f"transform(`{weight}`, value -> {validate('value')}) AS weights",
            cost_type,
        )
    return f"array({validate(f'`{weight}`')}) AS weights", cost_type


def _weight_quantization_step(arcs: DataFrame, weights: str) -> float:
    """Return the smallest power-of-two step that keeps sums exact, even for a route over all arcs."""
    valid_weights = arcs.selectExpr(f"{weights} AS weight").filter(
        "weight > 0 AND weight < double('inf')"
    )
    min_weight, total = valid_weights.selectExpr(
        "min(double(weight))", "sum(pow(2, ceil(log2(weight))))"
    ).first()
    if min_weight is None:
        return 1.0
    # The margin keeps the exponent independent of summation order when the total is at a power of two.
    step = math.ldexp(1, math.frexp(total * (1 + 1e-6))[1] - _WEIGHT_BITS)
    if not (math.isfinite(total) and 0 < step <= min_weight):
        raise ValueError(
            f"A weight of {min_weight} would vanish beside weights that sum to about {total:.0e}"
        )
    return step

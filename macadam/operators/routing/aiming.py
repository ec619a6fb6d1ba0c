"""An A*-style heuristic for goal-directed, long-distance searches.

Every arc, and hence every route, costs at least some *rate* times the straight-line distance between its
endpoints. An entry's estimated total cost (``prospect``) is its cost so far plus this lower bound on the cost
to its search's goals. An entry whose estimate exceeds the search's cost bound (``reach``) cannot be on a required
route, including ties, and is pruned. An entry whose estimate is much worse than the search's best is deferred,
and is usually pruned before it would be expanded.

The rate is computed from the arcs, so the heuristic is admissible for any weights, even with wrong coordinates.
Intra-cell arcs are measured where their cell is stored, and only inter-cell arcs are joined to coordinates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, nanvl, struct

from macadam.functions.geo import unit_vector
from macadam.kernels.rates import measure_cell
from macadam.operators.routing.cells import NO_CELL, CellGraph
from macadam.operators.routing.steps import SEARCH_KEY
from macadam.operators.skew import semi_join_on_keys, lookup
from macadam.scratch import discard, materialize

# An entry is deferred if its estimated total cost exceeds this multiple of its search's best estimate.
_BOUND_SLACK_FACTOR = 1.2
# Below this fraction of the arcs' mean rate, the lower bound is too weak to justify deferring entries.
_MIN_HEURISTIC_RATE = 0.1
# Scale estimates down by a margin far larger than any floating-point error.
_ROUND_DOWN_FACTOR = 1 - 1e-9
_AXES = "xyz"
_RATE_SCHEMA = "rate double, weight double, line double, exits array<struct<src: bigint, dst: bigint, weight: double>>"


@dataclass(frozen=True)
class SearchHeuristic:
    """A lower bound on the remaining cost for a set of searches.

    Attributes:
        rate: The minimum cost of any arc per unit of chord length on the unit sphere.
        borders: ``(node, point)`` for the boundary vertices at which a route can enter a cell.
        boxes: ``(source, scenario, low, high)``: the bounding box of each search's goals.
    """

    rate: float
    borders: DataFrame
    boxes: DataFrame

    @classmethod
    def at(cls, graph: CellGraph, goals: DataFrame) -> SearchHeuristic | None:
        """Build a heuristic for the goals ``(source, scenario, node)``, or return None if its bound is too weak."""
        unit_coords = unit_vector(
            *(coalesce(col_name, lit(0.0)) for col_name in ("lat", "lon"))
        )
        point = struct(
            *(
                nanvl(coord, lit(0.0)).alias(axis)
                for axis, coord in zip(_AXES, unit_coords, strict=True)
            )
        )
        vertices = graph.vertices.select(
            col("node_id").alias("node"), "cell", point.alias("point")
        )
        cell_vertices = vertices.filter(f"cell != {NO_CELL}").select(
            "cell", "node", "point.*"
        )
        cogrouped = graph.cells.groupBy("cell").cogroup(cell_vertices.groupBy("cell"))
        cell_stats = materialize(cogrouped.applyInArrow(measure_cell, _RATE_SCHEMA))
        exit_arcs = cell_stats.selectExpr("inline(exits)")
        if graph.hub_arcs is not None:
            exit_arcs = exit_arcs.unionByName(
                graph.hub_arcs.selectExpr(
                    "src", "dst", "double(array_min(weights)) AS weight"
                )
            )
        required_nodes = exit_arcs.selectExpr(
            "explode(array(src, dst)) AS node"
        ).unionByName(goals.select("node"))
        points = materialize(
            semi_join_on_keys(vertices.drop("cell"), required_nodes, "node")
        )
        heuristic = None
        if rate := _min_cost_rate(cell_stats.drop("exits"), exit_arcs, points):
            entry_nodes = exit_arcs.selectExpr("dst AS node")
            goals_by_search = lookup(
                goals.select(*SEARCH_KEY, "node"), points, "node"
            ).groupBy(*SEARCH_KEY)
            low, high = (
                struct(*(agg_fn(f"point.{axis}").alias(axis) for axis in _AXES))
                for agg_fn in (F.min, F.max)
            )
            borders = materialize(semi_join_on_keys(points, entry_nodes, "node"))
            heuristic = cls(
                rate,
                borders,
                materialize(goals_by_search.agg(low.alias("low"), high.alias("high"))),
            )
        discard(cell_stats, points)
        return heuristic

    def hold_back(self, state: DataFrame) -> DataFrame:
        """Prune the frontier: keep promising entries ``pending`` and mark those that may be needed later as ``waiting``.

        Each state row's ``reach`` must be a true upper bound on the costs its search needs, not an estimate.
        """
        is_frontier = expr("pending AND entry")
        # A non-boundary start vertex has no point, so its estimate is null and defers neither it nor other entries.
        remaining_dist_sql = _vector_norm_sql(
            "point.{0} - least(greatest(point.{0}, low.{0}), high.{0})"
        )
        frontier = lookup(
            lookup(state.filter(is_frontier), self.borders, "node", "left"),
            self.boxes,
            SEARCH_KEY,
            "left",
        )
        frontier = frontier.selectExpr(
            *state.columns,
            f"(cost + {self.rate}D * {remaining_dist_sql}) * {_ROUND_DOWN_FACTOR}D AS prospect",
            f"{self.rate}D * {_vector_norm_sql('high.{0} - low.{0}')} AS spread",
        )
        thresholds = frontier.groupBy(*SEARCH_KEY).agg(
            expr(f"min({_BOUND_SLACK_FACTOR}D * prospect + spread) AS horizon")
        )
        flagged_frontier = lookup(frontier, thresholds, SEARCH_KEY).selectExpr(
            "* EXCEPT (pending, prospect, spread, horizon)",
            "(prospect > least(horizon, reach)) IS NOT TRUE AS pending",
            "(prospect > horizon AND prospect <= reach) IS TRUE AS waiting",
        )
        return flagged_frontier.unionByName(
            state.filter(~is_frontier).withColumn("waiting", lit(False))
        )


def _min_cost_rate(
    cell_stats: DataFrame, exit_arcs: DataFrame, points: DataFrame
) -> float:
    """Return the minimum weight per unit of straight-line distance in any scenario, or 0 if too low to be useful."""
    min_rate, mean_rate = (
        lookup(
            lookup(exit_arcs, points.toDF("src", "tail"), "src"),
            points.toDF("dst", "head"),
            "dst",
        )
        .selectExpr("weight", f"{_vector_norm_sql('head.{0} - tail.{0}')} AS line")
        .selectExpr("*", "try_divide(weight, line) AS rate")
        .unionByName(cell_stats)
        .filter("line > 0")
        .selectExpr("min(rate)", "sum(weight) / sum(line)")
        .first()
    )
    return min_rate if min_rate and min_rate >= _MIN_HEURISTIC_RATE * mean_rate else 0


def _vector_norm_sql(component_template: str) -> str:
    """Return SQL for a vector's Euclidean norm, given a SQL template for its component along axis ``{0}``."""
    squares = (f"pow({component_template.format(axis)}, 2)" for axis in _AXES)
    return f"sqrt({' + '.join(squares)})"

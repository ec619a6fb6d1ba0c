"""Search bounds, pruning and goal-directed heuristics. These affect only run time, never the results."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from macadam.operators.routing.aiming import SearchHeuristic
from macadam.operators.routing.cells import CellGraph
from macadam.operators.routing.steps import (
    IS_GOAL,
    IS_MISSED,
    MAX_STEPS,
    SEARCH_KEY,
    SearchState,
    first_rows,
    run_until_converged,
    with_fixed_search_bound,
)
from macadam.operators.skew import semi_join_on_keys, lookup
from macadam.scratch import materialize
from macadam.session import get_task_slots

# For this many steps a search is bounded by its cost estimates. This stops a short trip across a
# cell border from fully exploring the cells on both sides before its goal's cost is known.
_ESTIMATION_STEPS = 2
# After that, the bound is updated at this interval and in every step that has many cells to cross.
_BOUND_UPDATE_INTERVAL = 4
_MANY_CROSSINGS_PER_SLOT = 16
# Default for `spark.macadam.floodArcs`: the number of arcs per task slot that unbounded searches
# may scan before pruning their unreachable goals becomes worthwhile.
_UNBOUNDED_SEARCH_ARC_THRESHOLD = 25_000_000
# Default for `spark.macadam.aimArcs`: the equivalent threshold for enabling the goal-directed heuristic.
# It is high because the heuristic adds a write to every step, which only pays off for long searches.
_HEURISTIC_ARC_THRESHOLD = 100_000_000


class SearchBoundController:
    """Callback run before each step that returns the state rows with the search bound (``reach``) to use."""

    def __init__(self, graph: CellGraph):
        spark = graph.cells.sparkSession
        self.graph = graph
        self.slots = get_task_slots(spark)
        self.flood_budget = self.slots * float(
            spark.conf.get(
                "spark.macadam.floodArcs", str(_UNBOUNDED_SEARCH_ARC_THRESHOLD)
            )
        )
        self.aimless_budget = self.slots * float(
            spark.conf.get("spark.macadam.aimArcs", str(_HEURISTIC_ARC_THRESHOLD))
        )
        self.aim: SearchHeuristic | None = None

    def __call__(self, state: SearchState, step: int) -> DataFrame:
        if state.pending and step < _ESTIMATION_STEPS:
            return state.rows
        rows = state.rows
        arcs_per_cell = self.graph.arc_count / max(self.graph.cell_count, 1)
        # Pruning goals and building the heuristic each scan the whole graph, so neither pays off for a single search.
        if state.running > 1:
            self.flood_budget -= state.floods * arcs_per_cell
            self.aimless_budget -= (
                state.crossings if state.missed else state.floods
            ) * arcs_per_cell
        if self.flood_budget < 0:
            self.flood_budget, rows = math.inf, materialize(
                _without_hopeless_goals(self.graph, rows)
            )
        has_many_crossings = state.crossings > _MANY_CROSSINGS_PER_SLOT * self.slots
        if has_many_crossings and self.aimless_budget < 0:
            self.aimless_budget, self.aim = math.inf, SearchHeuristic.at(
                self.graph, rows.filter("max_cost >= 0")
            )
        if has_many_crossings and self.aim:
            return materialize(self.aim.hold_back(_update_search_bounds(rows)))
        is_update_due = (
            not state.pending
            or (step - _ESTIMATION_STEPS) % _BOUND_UPDATE_INTERVAL == 0
        )
        if not (has_many_crossings or is_update_due or rows is not state.rows):
            return rows
        # A step over many cells reads its rows several times, so materialize to avoid repeating the update's shuffle.
        return (
            materialize(_update_search_bounds(rows))
            if self.graph.buckets
            else _update_search_bounds(rows)
        )


def aggregate_search_bounds(
    goals: DataFrame, goal_cost: str, *extra_aggs: str
) -> DataFrame:
    """Aggregate goals per search into ``reach`` (the maximum ``goal_cost``), ``goal_cell`` and any ``extra_aggs``."""
    agg_exprs = (
        f"max({goal_cost}) AS reach",
        "if(min(cell) = max(cell), min(cell), NULL) AS goal_cell",
        *extra_aggs,
    )
    return goals.groupBy(*SEARCH_KEY).agg(*map(expr, agg_exprs))


def _update_search_bounds(rows: DataFrame) -> DataFrame:
    """Bound each search by its highest goal cost, and requeue its entries if its estimate was too low."""
    bounds = aggregate_search_bounds(
        rows.filter(IS_GOAL), "least(cost, max_cost)", f"bool_or({IS_MISSED}) AS missed"
    )
    # Rows with no matching goals belong to a finished search. Keep them, as path reconstruction may need them.
    return lookup(
        rows.drop("reach", "goal_cell"), bounds, SEARCH_KEY, "left"
    ).selectExpr(
        "* EXCEPT (pending, missed, reach)",
        "coalesce(reach, -1) AS reach",
        "missed IS NOT NULL AND (pending OR (entry AND missed)) AS pending",
    )


def _without_hopeless_goals(graph: CellGraph, rows: DataFrame) -> DataFrame:
    """Drop provably unreachable goals, each of which would force a full traversal of its source's network.

    One shared traversal labels every vertex with the minimum random rank among the sources that reach it.
    Anything that reaches a source also reaches that source's reachable goals, so a goal with no rank, or a
    greater rank than its source, is unreachable.
    """
    network_rows = rows.withColumn(
        "network", expr("scenario" if graph.has_closures else "0L")
    )
    unreached_goals = network_rows.filter(
        f"cost IS NULL AND max_cost = {graph.cost_limit()}"
    )
    sources = semi_join_on_keys(
        network_rows.filter("entry AND pred IS NULL"), unreached_goals, *SEARCH_KEY
    )

    zero_cost_graph = graph.weightless()
    common_cols = ("0 AS source", "network AS scenario", "node", "cell")
    starts = sources.selectExpr(*common_cols, "xxhash64(node) AS cost", "0 AS hops")
    goals = unreached_goals.unionByName(sources).selectExpr(
        *common_cols, f"{zero_cost_graph.cost_limit()} AS max_cost"
    )
    rank_state = run_until_converged(
        zero_cost_graph,
        with_fixed_search_bound(
            zero_cost_graph, first_rows(zero_cost_graph, starts, goals)
        ),
        MAX_STEPS,
    )
    ranks = rank_state.rows.filter(IS_GOAL).selectExpr(
        "scenario AS network", "node", "cost AS rank"
    )

    source_ranks = (
        lookup(sources, ranks, ["network", "node"])
        .groupBy(*SEARCH_KEY)
        .agg(F.max("rank").alias("source_rank"))
    )
    ranked_goals = lookup(
        lookup(unreached_goals, source_ranks, SEARCH_KEY),
        ranks,
        ["network", "node"],
        "left",
    )
    return rows.join(
        ranked_goals.filter("rank IS NULL OR rank > source_rank"),
        [*SEARCH_KEY, "node"],
        "left_anti",
    )

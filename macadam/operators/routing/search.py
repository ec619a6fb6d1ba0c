"""Distributed shortest-path search that advances any number of searches together, one cell per step.

Road networks are thousands of arcs deep, so shuffling once per arc is impractical on a real map.
Instead, each step expands every search across all the cells it has just entered, and an aggregation
then keeps the best candidate label for each vertex on a cell border. A search takes one step per border
that its routes cross, and its state consists only of those border labels and its goals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from macadam.kernels.cell_search import label_cell
from macadam.operators.ordering import get_latest_records
from macadam.operators.routing.cells import CellGraph
from macadam.operators.routing.steering import (
    SearchBoundController,
    aggregate_search_bounds,
)
from macadam.operators.routing.steps import (
    IS_VIA_TRUNCATED,
    IS_FOUND,
    IS_PATH_DEFERRED,
    MAX_STEPS,
    SEARCH_KEY,
    SearchState,
    relax_cells,
    first_rows,
    label_schema,
    path_type,
    run_until_converged,
    with_fixed_search_bound,
)
from macadam.operators.skew import semi_join_on_keys, lookup
from macadam.scratch import discard, materialize_counted


def find_goals(
    graph: CellGraph,
    starts: DataFrame,
    goals: DataFrame,
    *,
    paths: bool = False,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Run each search until the labels of its goals can no longer improve.

    Args:
        starts: The initial labels ``(source, scenario, node, cell, cost, hops)`` of the searches.
        goals: ``(source, scenario, node, cell, max_cost, guess)``. ``guess`` is an estimated upper bound on
            the goal's cost. It affects only performance.

    Returns:
        ``(source, scenario, node, cost, hops)`` for each goal within its ``max_cost``, and with
        ``paths`` also ``path``: the ``(node, cost)`` of every vertex, including both endpoints.

    Raises:
        NotConvergedError: If a search has not converged after ``max_steps``.
    """
    max_cost = f"{graph.cost_type}(max_cost)"
    initial_bound = (
        f"least({graph.cost_type}(guess), {max_cost})"
        if graph.cell_count > 1
        else max_cost
    )
    rows = lookup(
        first_rows(graph, starts, goals, paths),
        aggregate_search_bounds(goals, initial_bound),
        SEARCH_KEY,
    )
    final_state = run_until_converged(
        graph, rows, max_steps, SearchBoundController(graph)
    )
    found_goals = final_state.rows.filter(IS_FOUND)
    if not paths:
        return found_goals.select(*SEARCH_KEY, "node", "cost", "hops")
    goal_key = [*SEARCH_KEY, "node"]
    routes = found_goals.filter(
        f"path IS NOT NULL AND NOT ({IS_PATH_DEFERRED})"
    ).select(*goal_key, "cost", "hops", "path")
    if final_state.set_aside:
        deferred_paths = get_latest_records(
            reduce(DataFrame.unionByName, final_state.set_aside), goal_key, "step"
        ).drop("step")
        routes = routes.unionByName(
            found_goals.filter(IS_PATH_DEFERRED)
            .select(*goal_key, "cost", "hops")
            .join(deferred_paths, goal_key)
        )
    if final_state.unspelled:
        routes = routes.unionByName(
            _reconstruct_paths(graph, final_state, found_goals.filter("path IS NULL"))
        )
    return routes.withColumn("path", expr("concat(path, array(struct(node, cost)))"))


def sweep(
    graph: CellGraph,
    starts: DataFrame,
    max_cost: float | None = None,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Return ``(source, scenario, node, cost, hops, pred)`` for every vertex a search reaches within ``max_cost``.

    Raises:
        NotConvergedError: If a search has not converged after ``max_steps``.
    """
    rows = with_fixed_search_bound(graph, first_rows(graph, starts), max_cost)
    final_state = run_until_converged(graph, rows, max_steps)
    entries = final_state.rows.filter("entry").selectExpr(
        "* EXCEPT (pending, via, path)", "true AS pending"
    )
    return graph.visit(entries, final_state.searches, label_cell, label_schema(graph))


def _reconstruct_paths(
    graph: CellGraph, final_state: SearchState, goals: DataFrame
) -> DataFrame:
    """Rebuild the ``path`` of goals whose routes were too long to store in the search state.

    A route is a sequence of legs, each from one cell entry to the next. All legs are traced in a single
    pass over their cells, and a leg shared by several routes is traced only once.
    """
    entries = final_state.rows.filter("entry").select(
        *SEARCH_KEY, "node", "cell", "cost", "hops", "pred"
    )
    goals = _expand_via_chains(final_state, goals)
    leg_ends_sql = "slice(concat(via, array(node)), 2, size(via))"
    legs = (
        goals.selectExpr(
            *SEARCH_KEY,
            "struct(node, cost, hops) AS goal",
            "via",
            f"{leg_ends_sql} AS leg_end",
        )
        .selectExpr(
            *SEARCH_KEY,
            "goal",
            "posexplode(arrays_zip(via, leg_end)) AS (leg_no, ends)",
        )
        .selectExpr(*SEARCH_KEY, "goal", "leg_no", "ends.via AS node", "ends.leg_end")
        .transform(lookup, entries, [*SEARCH_KEY, "node"])
    )
    endpoints_sql = "stack(2, node, cost, hops, pred, leg_end, NULL, NULL, NULL) AS (node, cost, hops, pred)"
    endpoints = legs.selectExpr(*SEARCH_KEY, "cell", endpoints_sql).distinct()
    rows = endpoints.selectExpr(
        "*",
        "cost IS NOT NULL AS entry",
        "cost IS NOT NULL AS pending",
        f"if(cost IS NULL, {graph.cost_limit()}, NULL) AS max_cost",
        f"{graph.cost_limit()} AS reach",
        "cell AS goal_cell",
        "cast(NULL AS array<bigint>) AS via",
        f"cast(array() AS {path_type(graph)}) AS path",
    )
    candidates = relax_cells(graph, rows, final_state.searches).filter(
        "leg IS NOT NULL"
    )
    leg_paths = candidates.selectExpr(
        *SEARCH_KEY, "node AS leg_end", "leg[0].node AS node", "leg"
    )
    return (
        lookup(legs, leg_paths, [*SEARCH_KEY, "node", "leg_end"])
        .groupBy(*SEARCH_KEY, "goal")
        .agg(expr("flatten(sort_array(collect_list(struct(leg_no, leg))).leg) AS path"))
        .selectExpr(
            *SEARCH_KEY,
            "goal.*",
            "if(size(path) = goal.hops, path, raise_error('A route lacks a leg')) AS path",
        )
    )


def _expand_via_chains(final_state: SearchState, goals: DataFrame) -> DataFrame:
    """Prepend the ``via`` of earlier entries to each goal's truncated ``via`` until it begins at a start vertex."""
    join_key = [*SEARCH_KEY, "resumes_at"]
    truncated_count = final_state.abridged
    entries = final_state.rows.filter("entry").selectExpr(
        *SEARCH_KEY, "node AS resumes_at", "via AS earlier"
    )
    extended_via = "concat(coalesce(earlier, raise_error('A route lacks an entry')), slice(via, 2, size(via)))"
    while truncated_count:
        keyed_goals = goals.withColumn(
            "resumes_at", expr(f"if({IS_VIA_TRUNCATED}, via[1], NULL)")
        )
        extended_goals = lookup(
            keyed_goals,
            semi_join_on_keys(entries, keyed_goals, *join_key),
            join_key,
            "left",
        ).selectExpr(
            *SEARCH_KEY,
            "node",
            "cost",
            "hops",
            f"if(resumes_at IS NULL, via, {extended_via}) AS via",
        )
        extended_goals, truncated_count = materialize_counted(
            extended_goals, IS_VIA_TRUNCATED
        )
        discard(goals)
        goals = extended_goals
    return goals

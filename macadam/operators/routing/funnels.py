"""Many-to-one routing that shares work between searches with the same target.

Run independently, each search would explore the whole area around its source. Instead, a backward search from
the target finds its *funnel*: the subgraph of arcs on any shortest path to it. Forward searches restricted
to that subgraph explore little more than their own route, and break ties as they would on the full graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from macadam.operators.routing.cells import CellGraph
from macadam.operators.routing.search import find_goals, sweep
from macadam.operators.routing.steps import SEARCH_KEY
from macadam.operators.skew import lookup
from macadam.scratch import materialize, materialize_observed

# Default for `spark.macadam.funnelSearches`: the minimum number of searches per target to justify a funnel.
FUNNEL_SEARCH_THRESHOLD = 1_000
# Each funnel adds a weight to every arc, so their number is capped. Other targets use the regular search.
_NUM_FUNNELS = 16


def find_targets(
    graph: CellGraph, goals: DataFrame, searches: int, paths: bool, max_steps: int
) -> DataFrame:
    """Run :func:`find_goals`, using funnels for the most frequent targets.

    ``searches`` is the approximate number of searches. Each starts at its ``source`` in ``source_cell``.
    """
    threshold = int(
        goals.sparkSession.conf.get(
            "spark.macadam.funnelSearches", str(FUNNEL_SEARCH_THRESHOLD)
        )
    )
    single_goal_searches = (
        goals.groupBy(*SEARCH_KEY)
        .agg(expr("if(min(node) = max(node), min(node), NULL) AS node"))
        .dropna()
    )
    hot_targets = (
        single_goal_searches.groupBy("scenario", "node")
        .count()
        .filter(f"count >= {threshold}")
    )
    targets = (
        hot_targets.orderBy(desc("count"), "scenario", "node").take(_NUM_FUNNELS)
        if searches >= threshold
        else []
    )
    if not targets:
        return find_goals(
            graph, _initial_labels(goals), goals, paths=paths, max_steps=max_steps
        )

    targets_sql = ", ".join(
        f"array({scenario}L, {node}L)" for scenario, node, _ in targets
    )
    assignments = single_goal_searches.selectExpr(
        *SEARCH_KEY,
        f"array_position(array({targets_sql}), array(scenario, node)) - 1 AS funnel",
    )
    goals = materialize(
        lookup(goals, assignments.filter("funnel >= 0"), SEARCH_KEY, "left")
    )
    funnel_results = _through_funnels(
        graph, goals.filter("funnel IS NOT NULL"), targets, paths, max_steps
    )
    other_goals = goals.filter("funnel IS NULL")
    return funnel_results.unionByName(
        find_goals(
            graph,
            _initial_labels(other_goals),
            other_goals,
            paths=paths,
            max_steps=max_steps,
        )
    )


def _through_funnels(
    graph: CellGraph, goals: DataFrame, targets: list, paths: bool, max_steps: int
) -> DataFrame:
    reversed_graph = graph.reversed()
    target_labels = goals.selectExpr(
        "funnel AS source", "scenario", "node", "cell", "0 AS cost", "0 AS hops"
    )
    origins = goals.selectExpr(
        "funnel",
        "scenario",
        "source AS node",
        "source_cell AS cell",
        "max_cost",
        "guess",
    )
    reached, metrics = materialize_observed(
        find_goals(
            reversed_graph,
            target_labels,
            origins.withColumnRenamed("funnel", "source"),
            max_steps=max_steps,
        ),
        farthest="coalesce(max(cost), 0)",
    )
    labels = materialize(
        sweep(reversed_graph, target_labels, metrics["farthest"], max_steps).drop(
            "hops", "pred"
        )
    )

    blocked_weight = graph.cost_limit(2 * metrics["farthest"] or 1)
    weights = f"transform(sequence(0L, {len(targets) - 1}), funnel -> coalesce(open[funnel], {blocked_weight})) AS weights"
    arcs = (
        lookup(
            graph.arcs,
            labels.selectExpr(*SEARCH_KEY, "node AS src", "cost AS before"),
            "src",
        )
        .transform(
            lookup,
            labels.selectExpr("source", "node AS dst", "cost AS after"),
            ["source", "dst"],
        )
        .filter(
            "NOT closed_in <=> scenario AND before - after = weights[if(size(weights) > 1, int(scenario), 0)]"
        )
        .groupBy("src", "dst", "src_cell", "dst_cell")
        .agg(
            expr(
                "map_from_entries(collect_set(struct(source, before - after))) AS open"
            )
        )
        .selectExpr("* EXCEPT (open)", weights, "bigint(NULL) AS closed_in")
    )
    costs = reached.selectExpr("source AS funnel", "node AS source", "cost")
    forward_goals = materialize(
        lookup(goals, costs, ["funnel", "source"]).selectExpr(
            "source",
            "source_cell",
            "funnel AS scenario",
            "node",
            "cell",
            "cost AS max_cost",
            "cost AS guess",
        )
    )
    results = find_goals(
        graph.repacked(arcs),
        _initial_labels(forward_goals),
        forward_goals,
        paths=paths,
        max_steps=max_steps,
    )
    scenarios_sql = ", ".join(f"{scenario}L" for scenario, _, _ in targets)
    return results.withColumn(
        "scenario", expr(f"array({scenarios_sql})[int(scenario)]")
    )


def _initial_labels(goals: DataFrame) -> DataFrame:
    return goals.selectExpr(
        *SEARCH_KEY, "source AS node", "source_cell AS cell", "0 AS cost", "0 AS hops"
    )

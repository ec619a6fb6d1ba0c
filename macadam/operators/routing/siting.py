"""Depot site selection: choose a small set of new sites that covers every requested destination."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from macadam.operators.routing.cells import CellGraph
from macadam.operators.routing.routes import shortest_distances
from macadam.operators.routing.search import sweep
from macadam.operators.skew import semi_join_on_keys, lookup
from macadam.scratch import discard, materialize, materialize_counted


def choose_depot_sites(
    graph: CellGraph, requests: DataFrame, depots: DataFrame, max_cost: float
) -> DataFrame:
    """Return ``(node_id, requests, site_id, cost)`` for each target that no depot reaches within ``max_cost``.

    Sites are chosen by greedy set cover: repeatedly add the vertex that covers the most uncovered destinations,
    breaking ties by smallest id. Each destination is assigned to its nearest site.
    """
    starts = semi_join_on_keys(graph.vertices, depots, "node_id").selectExpr(
        "0 AS source",
        "0 AS scenario",
        "node_id AS node",
        "cell",
        "0 AS cost",
        "0 AS hops",
    )
    covered = sweep(graph, starts, max_cost).selectExpr("node AS node_id")
    request_counts = requests.groupBy(col("target").alias("node_id")).agg(
        count("*").alias("requests")
    )
    uncovered = materialize(request_counts.join(covered, "node_id", "left_anti"))
    reverse_distances = shortest_distances(
        graph.reversed(), uncovered.selectExpr("node_id AS source"), max_cost=max_cost
    )
    candidates = materialize(
        reverse_distances.selectExpr("node_id AS site_id", "source AS node_id", "cost")
    )
    nearest_sites = (
        lookup(
            candidates,
            _greedy_set_cover(candidates.drop("cost")),
            "site_id",
            "left_semi",
        )
        .groupBy("node_id")
        .agg(expr("min(struct(cost, site_id)) AS nearest"))
    )
    return uncovered.join(nearest_sites, "node_id").select(
        "node_id", "requests", "nearest.site_id", "nearest.cost"
    )


def _greedy_set_cover(candidates: DataFrame) -> DataFrame:
    """Return each ``site_id`` that greedy set cover selects from the ``(site_id, node_id)`` candidates.

    A site that ranks first for every destination it covers cannot lose any of them to an earlier selection.
    Each iteration therefore selects all such sites at once, with the same result as the sequential algorithm.
    """
    selected_sites, remaining = [], True
    while remaining:
        gains = candidates.groupBy("site_id").agg(count("*").alias("gain"))
        best_sites = materialize(
            lookup(candidates, gains, "site_id")
            .groupBy("node_id")
            .agg(expr("min(struct(-gain, site_id, gain)) AS best"))
            .select("node_id", "best.site_id", "best.gain")
        )
        selected_sites.append(
            best_sites.groupBy("site_id", "gain")
            .count()
            .filter("count = gain")
            .select("site_id")
        )
        previous_candidates = candidates
        covered = lookup(best_sites, selected_sites[-1], "site_id", "left_semi")
        candidates, remaining = materialize_counted(
            lookup(candidates, covered.select("node_id"), "node_id", "left_anti")
        )
        discard(previous_candidates)
    return reduce(DataFrame.unionByName, selected_sites)

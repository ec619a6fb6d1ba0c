"""Approximate vertex centrality: k-hop reach and betweenness."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hll_sketch_agg, hll_union_agg, size

from macadam.kernels.neighbourhoods import list_neighbourhoods, pack_surroundings
from macadam.operators.network.graph import RoadGraph, is_hub
from macadam.operators.routing.cells import NO_CELL, CellGraph, assign_cells
from macadam.operators.routing.narrowing import prune_graph_for_requests
from macadam.operators.routing.routes import route_requests, shortest_distances
from macadam.operators.routing.search import sweep
from macadam.operators.skew import lookup, salted_join
from macadam.operators.topology.strong import strong_components
from macadam.scratch import (
    discard,
    materialize,
    materialize_bucketed,
    materialize_counted,
)
from macadam.session import get_task_slots

# HyperLogLog (HLL) sketches use 2 ** 9 registers, for a standard error under 5%.
_SKETCH_BITS = 9
# Maximum number of arcs in a cell's halo. Vertices that reach beyond the halo fall back to merging sketches.
SURROUNDING_ARCS = 1_000_000
_BUCKET_VERTICES = 500_000
# Merging a sketch with itself makes its estimate independent of update order.
_SKETCH_ESTIMATE_SQL = "hll_sketch_estimate(hll_union(sketch, sketch))"
# Reach estimates only guide sampling, so a few ranks suffice. Ranks are fixed-point integers scaled by _RANK_SCALE.
_NUM_RANKS = 8
_RANK_SCALE = 2**50
# Sampling stops once this many standard errors fit within the error tolerances.
_CONFIDENCE_Z_SCORE = 3.3
_SAMPLE_COLUMNS = ["source", "source_chance", "target_chance", "weight"]


def approx_reach_counts(graph: RoadGraph, max_hops: int = 10) -> DataFrame:
    """Estimate the number of vertices within ``max_hops`` arcs of each vertex, including itself.

    Returns ``(node_id, reach_estimate)``. Each cell fetches its halo of surrounding roads once, then enumerates
    and sketches its vertices' neighbourhoods locally. Only vertices near hubs or in very dense areas fall back to
    merging their successors' HLL sketches once per hop (Boldi, Rosa and Vigna, 2011). Both methods give the same
    estimate and do bounded work per arc.
    """
    if max_hops < 1:
        return graph.vertices.selectExpr("node_id", "1L AS reach_estimate")
    vertices = assign_cells(
        graph.vertices.select("node_id", "place", "is_hub"), graph.size
    )
    adjacency = materialize_bucketed(
        vertices.filter(f"cell != {NO_CELL}")
        .join(graph.routable_edges, expr("node_id = src"), "left")
        .groupBy("node_id", col("cell").alias("home"))
        .agg(expr("array_append(collect_set(dst), node_id) AS successors")),
        "node_id",
        max(get_task_slots(vertices.sparkSession), graph.size // _BUCKET_VERTICES),
    )
    packed_cells, row_count = materialize_counted(
        _replicate_to_halo_cells(adjacency, max_hops)
        .groupBy("cell")
        .applyInArrow(pack_surroundings, "cell int, lane bigint, arrays binary")
    )
    local_estimates = materialize(
        packed_cells.repartitionByRange(max(row_count, 1), "cell", "lane")
        .mapInArrow(
            partial(list_neighbourhoods, max_hops),
            "node_id bigint, members array<bigint>",
        )
        .selectExpr("node_id", "explode(members) AS member")
        .groupBy("node_id")
        .agg(hll_sketch_agg("member", _SKETCH_BITS).alias("sketch"))
        .selectExpr("node_id", f"{_SKETCH_ESTIMATE_SQL} AS reach_estimate")
    )
    remaining, row_count = materialize_counted(
        vertices.select("node_id").join(local_estimates, "node_id", "left_anti")
    )
    return (
        local_estimates.unionByName(_merge_sketches(graph, remaining, max_hops))
        if row_count
        else local_estimates
    )


def _replicate_to_halo_cells(adjacency: DataFrame, max_hops: int) -> DataFrame:
    """Emit each adjacency row for its ``home`` cell and for each ``cell`` that reaches it in under ``max_hops`` arcs."""
    home_rows = adjacency.selectExpr(
        "*", "home AS cell", f"{SURROUNDING_ARCS}L AS room"
    )
    frontier = home_rows
    halo = home_rows.filter("false")
    remaining_budget = col("room") - F.sum(size("successors")).over(
        Window.partitionBy("cell")
    )
    for _ in range(max_hops - 1):
        frontier, frontier_size = materialize_counted(
            frontier.selectExpr("cell", "room", "explode(successors) AS node_id")
            .groupBy("cell", "node_id")
            .agg(F.min("room").alias("room"))
            .join(halo, ["cell", "node_id"], "left_anti")
            .join(adjacency, "node_id")
            .filter("home != cell")
            .withColumn("room", remaining_budget)
            .filter("room >= 0")
        )
        if not frontier_size:
            break
        halo = halo.unionByName(frontier)
    return home_rows.unionByName(halo).drop("room")


def _merge_sketches(graph: RoadGraph, vertices: DataFrame, max_hops: int) -> DataFrame:
    """Estimate the reach of ``vertices``, merging at each hop only the HLL sketches that contribute to them."""
    self_loops = graph.vertices.selectExpr("node_id AS src", "node_id AS dst")
    num_buckets = max(
        get_task_slots(vertices.sparkSession), graph.size // _BUCKET_VERTICES
    )
    arcs = materialize_bucketed(
        graph.arcs.select("src", "dst").unionByName(self_loops), "src", num_buckets
    )
    hop_sources = [vertices.selectExpr("node_id AS src")]
    for _ in range(max_hops - 1):
        hop_sources.append(
            materialize(
                arcs.join(hop_sources[-1], "src").selectExpr("dst AS src").distinct()
            )
        )
    group_key = col("src").alias("node_id")
    sketches = (
        arcs.join(hop_sources.pop(), "src")
        .groupBy(group_key)
        .agg(hll_sketch_agg("dst", _SKETCH_BITS).alias("sketch"))
    )
    while hop_sources:
        previous = sketches
        sketches = materialize(
            arcs.join(hop_sources.pop(), "src")
            .join(previous, expr("dst = node_id"))
            .groupBy(group_key)
            .agg(hll_union_agg("sketch").alias("sketch"))
        )
        discard(previous)
    return sketches.selectExpr("node_id", f"{_SKETCH_ESTIMATE_SQL} AS reach_estimate")


def approx_betweenness(
    graph: RoadGraph,
    share_error: float = 0.1,
    total_error: float = 0.15,
    num_sources: int = 400,
    num_targets: int = 24,
) -> DataFrame:
    """Estimate the share of all shortest paths that pass through each vertex, as ``(node_id, share_estimate)``.

    Routes a sample of reachable pairs and applies inverse probability weighting. The initial sample has about
    ``num_sources`` sources, drawn in proportion to their reach, and about ``num_targets`` reachable targets each.
    It grows until its estimated variance puts every share within the absolute error ``share_error``, and their
    sum within the relative error ``total_error``. In the worst case every pair is routed and the result is exact.
    """
    cells = CellGraph.by_length(graph)
    if graph.routable_edges.isEmpty():
        return cells.vertices.selectExpr("node_id", "0D AS share_estimate")
    members, condensed = _condense_graph(graph)
    reach_counts = materialize(_estimate_reachable_counts(members, condensed))
    while True:
        sample = materialize(
            _sample_pairs(condensed, reach_counts, num_sources, num_targets)
        )
        routed = route_requests(prune_graph_for_requests(cells, sample), sample)
        routes = materialize(
            routed.selectExpr(*_SAMPLE_COLUMNS, "slice(path, 2, hops - 1) AS passed")
        )
        num_pairs, share_stderr, total_stderr = _estimate_standard_errors(routes)
        if (
            _CONFIDENCE_Z_SCORE * share_stderr <= share_error
            and _CONFIDENCE_Z_SCORE * total_stderr <= total_error
        ):
            break
        num_sources = 3 * num_sources
        num_targets = 2 * num_targets
        discard(routes)
    visits = routes.selectExpr("weight", "explode(passed) AS node_id")
    shares = visits.groupBy("node_id").agg(
        (F.sum("weight") / num_pairs).alias("share_estimate")
    )
    return (
        cells.vertices.select("node_id")
        .join(shares, "node_id", "left")
        .fillna({"share_estimate": 0.0})
    )


def _condense_graph(graph: RoadGraph) -> tuple[DataFrame, CellGraph]:
    """Return the strongly connected components as ``(node_id, component_id)``, and the condensation graph.

    All vertices in a component reach the same vertices, so reachability can be computed on this much smaller graph.
    """
    members = materialize(strong_components(graph).select("node_id", "component_id"))
    component_arcs = materialize(
        graph.placed_arcs.join(members.toDF("src", "tail"), "src")
        .join(members.toDF("dst", "head"), "dst")
        .filter("tail != head")
        .groupBy(col("tail").alias("src"), col("head").alias("dst"))
        .agg(F.min("place").alias("place"))
    )
    endpoints = component_arcs.selectExpr(
        "place", "stack(2, src, dst, dst, src) AS (node_id, neighbour)"
    )
    vertices, num_vertices = materialize_counted(
        endpoints.groupBy("node_id").agg(
            F.min("place").alias("place"), is_hub("neighbour")
        )
    )
    return members, CellGraph.build(
        assign_cells(vertices, num_vertices),
        component_arcs.selectExpr("src", "dst", "0L AS free"),
        "free",
    )


def _estimate_reachable_counts(members: DataFrame, condensed: CellGraph) -> DataFrame:
    """Estimate the number of vertices reachable from each vertex, including itself (Cohen, 1997).

    Returns ``(source, component_id, reach)``. Every vertex draws exponentially distributed ranks, and zero-cost
    sweeps over the reversed graph find the minimum rank reachable from each component. A smaller minimum implies
    a larger reachable set.
    """
    min_ranks_sql = ", ".join(
        f"min(bigint(-ln({_deterministic_random_sql(f'node_id, {i + 1}')}) * {_RANK_SCALE}))"
        for i in range(_NUM_RANKS)
    )
    ranks = materialize(
        members.groupBy(col("component_id").alias("node")).agg(
            expr(f"array({min_ranks_sql}) AS ranks")
        )
    )
    initial_ranks = ranks.selectExpr("node", "posexplode(ranks) AS (source, cost)")
    seeds = initial_ranks.join(
        condensed.vertices.selectExpr(
            "node_id AS node", "cell", "0 AS scenario", "0 AS hops"
        ),
        "node",
    )
    reach_counts = (
        initial_ranks.unionByName(
            sweep(condensed.reversed(), seeds).select(*initial_ranks.columns)
        )
        .groupBy("node", "source")
        .agg(F.min("cost").alias("cost"))
        .groupBy(col("node").alias("component_id"))
        .agg(
            expr(
                f"greatest({(_NUM_RANKS - 1) * _RANK_SCALE} / (sum(cost) + 1), 1) AS reach"
            )
        )
    )
    return lookup(
        members.withColumnRenamed("node_id", "source"), reach_counts, "component_id"
    )


def _sample_pairs(
    condensed: CellGraph, reach_counts: DataFrame, num_sources: int, num_targets: int
) -> DataFrame:
    """Sample reachable pairs, with each endpoint's inclusion probability and the pair's inverse probability weight.

    ``weight`` is a decimal so that its sums do not depend on row order.
    """
    (total_reach,) = reach_counts.selectExpr(
        "double(sum(cast(reach AS decimal(28, 3))))"
    ).first()
    probabilities = reach_counts.selectExpr(
        "source",
        "component_id",
        f"least({num_sources} * reach / {total_reach}D, 1) AS source_chance",
        f"least({num_targets} / reach, 1) AS target_chance",
    )
    sampled_sources = materialize(
        probabilities.filter(f"{_deterministic_random_sql('source')} <= source_chance")
    )
    source_components = sampled_sources.selectExpr("component_id AS source").distinct()
    descendants = (
        shortest_distances(condensed, source_components)
        .filter("hops > 0")
        .select("source", "node_id")
    )
    reachable = descendants.unionByName(
        source_components.selectExpr("source", "source AS node_id")
    ).toDF("component_id", "reached")
    members = reach_counts.selectExpr("source AS target", "component_id AS reached")
    return (
        salted_join(
            members,
            lookup(reachable, sampled_sources, "component_id"),
            "reached",
            "target",
        )
        .filter(
            f"source != target AND {_deterministic_random_sql('source, target, 0')} <= target_chance"
        )
        .drop("component_id", "reached")
        .selectExpr(
            "*", "cast(1 / (source_chance * target_chance) AS decimal(28, 3)) AS weight"
        )
    )


def _estimate_standard_errors(routes: DataFrame) -> tuple[float, float, float]:
    """Estimate the pair count, the worst-case standard error of a share, and the relative standard error of their sum."""
    totals = routes.selectExpr(
        "double(sum(weight))", "double(sum(weight * size(passed)))"
    )
    num_pairs, num_visits = totals.first()
    if not num_pairs:
        return 0.0, math.inf, math.inf

    def variance_sql(value_sql: str) -> str:
        between = f"pow(sum({value_sql}), 2)"
        within = f"sum((1 - target_chance) * pow({value_sql}, 2))"
        return f"(1 - source_chance) * {between} + source_chance * {within}"

    # The variance of a share is highest when half of the routes pass through the vertex.
    variances = routes.groupBy("source", "source_chance").agg(
        expr(f"{variance_sql('double(weight) / 2')} AS share"),
        expr(
            f"{variance_sql(f'double(weight) * (size(passed) - {num_visits / num_pairs}D)')} AS total"
        ),
    )
    share_stderr, total_stderr = variances.selectExpr(
        "sqrt(sum(share))", "sqrt(sum(total))"
    ).first()
    return num_pairs, share_stderr / num_pairs, total_stderr / (num_visits or 1)


def _deterministic_random_sql(columns: str) -> str:
    """Build a SQL expression that hashes ``columns`` to a deterministic pseudo-random number in (0, 1]."""
    return f"((shiftrightunsigned(xxhash64({columns}), 11) + 1) / {2**53}D)"

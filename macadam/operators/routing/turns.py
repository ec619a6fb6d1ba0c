"""Shortest-path routing with turn restrictions.

The allowed exits from a restricted junction depend on the incoming way. Each such junction is expanded
into one state per restricted incoming way, a ``free`` state for all other incoming ways, and a terminal
``end`` state. Every other vertex maps to a single state, so the graph barely grows and the standard
shortest-path search applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from macadam.operators.network.edges import paired_arcs
from macadam.operators.network.graph import RoadGraph
from macadam.operators.ordering import with_row_index
from macadam.operators.routing.cells import CellGraph, assign_cells
from macadam.operators.routing.routes import route_requests, explode_route_vertices
from macadam.operators.skew import lookup
from macadam.scratch import materialize


def turn_restricted_routes(
    graph: RoadGraph, restrictions: DataFrame, requests: DataFrame
) -> DataFrame:
    """Add ``status``, ``cost`` and ``path`` of the shortest permitted route to ``(source, target)`` requests."""
    edges = materialize(
        graph.routable_edges.select("way_id", "src", "dst", "dist_mm").distinct()
    )
    rules = materialize(_valid_restrictions(restrictions, edges))
    states = _build_turn_states(graph, rules)
    cell_graph = CellGraph.build(
        states, _build_allowed_transitions(edges, rules, states)
    )

    start_states = states.filter("kind = 'free'").selectExpr(
        "vertex AS source", "node_id AS start"
    )
    end_states = states.filter("ends_routes").selectExpr(
        "vertex AS target", "node_id AS finish"
    )
    state_requests = materialize(
        lookup(
            lookup(requests, start_states, "source", "left"),
            end_states,
            "target",
            "left",
        )
    )
    state_pairs = state_requests.selectExpr(
        "start AS source", "finish AS target"
    ).distinct()
    routes = materialize(route_requests(cell_graph, state_pairs))
    paths = (
        explode_route_vertices(routes, "source", "target")
        .join(states.filter("kind != 'end'"), "node_id")
        .groupBy("source", "target")
        .agg(expr("sort_array(collect_list(struct(step_no, vertex))).vertex AS path"))
    )
    results = (
        routes.drop("path")
        .join(paths, ["source", "target"], "left")
        .selectExpr("source AS start", "target AS finish", "status", "cost", "path")
    )
    return lookup(state_requests, results, ["start", "finish"]).drop("start", "finish")


def _valid_restrictions(restrictions: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(src, arrival_way, way_id, is_only)`` for well-formed restrictions whose outgoing edge exists."""
    is_only_sql = "CASE WHEN startswith(turn_rule, 'only_') THEN true WHEN startswith(turn_rule, 'no_') THEN false END"
    member_exprs = (
        "via_node_id AS src",
        "from_way_id AS arrival_way",
        "to_way_id AS way_id",
    )
    rules = (
        restrictions.selectExpr(*member_exprs, f"{is_only_sql} AS is_only")
        .dropna()
        .distinct()
    )
    return rules.join(edges, ["src", "way_id"], "left_semi")


def _build_turn_states(graph: RoadGraph, rules: DataFrame) -> DataFrame:
    """Build the vertex table of the state graph, assigning each state a ``node_id`` in ``vertex`` order."""
    arrivals = rules.selectExpr(
        "src AS vertex", "arrival_way", "'arrival' AS kind"
    ).distinct()
    junctions = arrivals.selectExpr("vertex", "true AS restricted").distinct()
    vertices = materialize(
        graph.vertices.withColumnRenamed("node_id", "vertex").join(
            junctions, "vertex", "left"
        )
    )
    states = (
        vertices.selectExpr(
            "*", "explode(if(restricted, array('free', 'end'), array('free'))) AS kind"
        )
        .unionByName(vertices.join(arrivals, "vertex"), allowMissingColumns=True)
        .selectExpr(
            "* EXCEPT (restricted)", "kind = 'end' OR restricted IS NULL AS ends_routes"
        )
    )
    return assign_cells(
        with_row_index(states, ["vertex", "kind", "arrival_way"], "node_id"), graph.size
    )


def _build_allowed_transitions(
    edges: DataFrame, rules: DataFrame, states: DataFrame
) -> DataFrame:
    """Return the allowed transitions between states as ``(src, dst, two_way, dist_mm)``."""
    free_states = states.filter("kind = 'free'")
    arrival_states = states.filter("kind = 'arrival'")
    mandatory_turns = (
        rules.filter("is_only")
        .groupBy("src", "arrival_way")
        .agg(F.min("way_id").alias("first_only"), F.max("way_id").alias("last_only"))
    )
    restricted_heads = arrival_states.selectExpr(
        "vertex AS dst", "arrival_way AS way_id", "node_id AS head"
    )
    transitions = (
        edges.join(
            free_states.selectExpr("vertex AS dst", "node_id AS free_head"), "dst"
        )
        .join(restricted_heads, ["dst", "way_id"], "left")
        .join(
            states.filter("kind != 'end'").selectExpr(
                "vertex AS src", "arrival_way", "node_id AS tail"
            ),
            "src",
        )
        .join(
            rules.filter("NOT is_only"), ["src", "arrival_way", "way_id"], "left_anti"
        )
        .transform(lookup, mandatory_turns, ["src", "arrival_way"], "left")
        .filter("first_only IS NULL OR (way_id = first_only AND way_id = last_only)")
        .selectExpr("tail AS src", "coalesce(head, free_head) AS dst", "dist_mm")
    )
    end_transitions = (
        states.filter("kind != 'end'")
        .join(
            states.filter("kind = 'end'").selectExpr("vertex", "node_id AS dst"),
            "vertex",
        )
        .selectExpr("node_id AS src", "dst", "0L AS dist_mm")
    )
    return paired_arcs(transitions.unionByName(end_transitions), dist_mm="min(dist_mm)")

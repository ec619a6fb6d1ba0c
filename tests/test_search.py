"""Compare the distributed search with a heap-based reference on graphs partitioned into many cells."""

from __future__ import annotations

import random
from itertools import accumulate, pairwise, product

import pytest

from macadam import CellGraph, NotConvergedError, route_requests, shortest_distances
from macadam.operators.routing import aiming, cells, funnels, search, steering, steps
from macadam.operators.routing.cells import NO_CELL
from tests.support import brute_force as slow
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.losses import losing_shuffles
from tests.support.maps import create_df

GRID_START_ID = 10_000


def get_node_coordinates(node: int) -> tuple[float | None, float | None]:
    """Return a node's (lat, lon) on a 100-column grid that crosses the antimeridian.

    Node IDs below ``GRID_START_ID`` have no coordinates.
    """
    row, column = divmod(node - GRID_START_ID, 100)
    return (
        (row / 1e3, (359.99 + column / 1e3) % 360 - 180)
        if node >= GRID_START_ID
        else (None, None)
    )


def build_cell_graph(spark, arcs, get_cell, weight_type="bigint") -> CellGraph:
    vertices = [
        (node, *get_node_coordinates(node), get_cell(node))
        for node in get_endpoints(arcs)
    ]
    return CellGraph.build(
        create_df(spark, "node_id bigint, lat double, lon double, cell int", vertices),
        create_df(spark, f"src bigint, dst bigint, weight {weight_type}", arcs),
        "weight",
        cost_per_mm=3e-6,
    )


def get_endpoints(arcs) -> set[int]:
    return {node for arc in arcs for node in arc[:2]}


def assert_shortest_routes(spark, arcs, get_cell, pairs, weight_type="bigint") -> None:
    graph = build_cell_graph(spark, arcs, get_cell, weight_type)
    weights = {arc[:2]: arc[2] for arc in sorted(arcs)[::-1]}
    routes_df = route_requests(
        graph, create_df(spark, "source bigint, target bigint", pairs)
    )
    rows = collect_rows(
        routes_df.select("source", "target", "status", "cost", "path", "path_costs")
    )
    expected = slow.compute_shortest_paths(get_endpoints(arcs), arcs, pairs)
    assert_same_rows(
        [row[:5] for row in rows], [(*pair, *expected[pair]) for pair in pairs]
    )
    for *_, path, costs in rows:
        assert costs == (
            path and list(accumulate(map(weights.get, pairwise(path)), initial=0))
        )


def make_random_subgraphs(seed: int, islands: int, size: int) -> tuple[list, list]:
    """Return the arcs of small disjoint random subgraphs and all node pairs within each subgraph.

    The subgraphs contain many cost ties, zero-weight arcs and parallel arcs.
    """
    rng, arcs, pairs = random.Random(seed), [], []
    for subgraph_id in range(-2, islands - 2):
        nodes = range(subgraph_id * size, (subgraph_id + 1) * size)
        arcs += [
            (*rng.sample(nodes, 2), rng.randrange(4))
            for _ in range(rng.randrange(size, 3 * size))
        ]
        pairs += product(nodes, nodes)
    return arcs, pairs


def test_breaks_ties_by_hop_count_then_predecessor_id(spark):
    fewer_hops = [(1, 2, 1), (2, 3, 1), (1, 3, 2)]
    smaller_predecessor = [
        (11, 13, 1),
        (11, 12, 1),
        (13, 14, 1),
        (12, 15, 1),
        (14, 16, 1),
        (15, 16, 1),
    ]
    more_hops_lower_cost = [
        (21, 24, 10),
        (21, 22, 1),
        (22, 23, 1),
        (23, 24, 1),
        (24, 25, 1),
    ]
    zero_weight_cycle = [(31, 32, 0), (32, 31, 0), (32, 33, 1)]
    graph = build_cell_graph(
        spark,
        fewer_hops + smaller_predecessor + more_hops_lower_cost + zero_weight_cycle,
        lambda node: node % 2,
    )
    routes_df = route_requests(
        graph,
        create_df(
            spark,
            "source bigint, target bigint",
            [(1, 3), (11, 16), (21, 25), (31, 33)],
        ),
    )
    paths = sorted(row.path for row in routes_df.collect())
    assert paths == [[1, 3], [11, 13, 14, 16], [21, 22, 23, 24, 25], [31, 32, 33]]


@pytest.mark.parametrize(
    ("cell_count", "weight_type"), [(1, "int"), (3, "double"), (40, "bigint")]
)
def test_all_pairs_match_reference_on_random_graphs(
    spark, monkeypatch, cell_count, weight_type
):
    monkeypatch.setattr(cells, "CELLS_PER_REGION", 4)
    arcs, pairs = make_random_subgraphs(seed=cell_count, islands=150, size=12)
    assert_shortest_routes(
        spark, arcs, lambda node: node // 5 % cell_count, pairs, weight_type
    )


def test_rounding_errors_do_not_affect_route_selection(spark):
    # In floating point, 0.1 + 0.7 is slightly less than 0.8, but the difference is lost after adding 1000.
    graph = build_cell_graph(
        spark,
        [(1, 2, 0.1), (2, 3, 0.7), (1, 3, 0.8), (3, 4, 1000.0)],
        lambda node: 0,
        "double",
    )
    route = route_requests(
        graph, create_df(spark, "source bigint, target bigint", [(1, 4)])
    ).first()
    assert (route.path, route.hops, route.cost) == ([1, 3, 4], 2, pytest.approx(1000.8))


def test_routes_through_hubs(spark):
    arcs, pairs = make_random_subgraphs(seed=4, islands=40, size=8)
    assert_shortest_routes(
        spark, arcs, lambda node: NO_CELL if node % 8 < 2 else 0, pairs
    )


def test_reconstructs_paths_too_long_to_store_in_labels(spark):
    forward_arcs = [(n, n + 2, 1) for n in range(400)] + [
        (n, n + 3, 1) for n in range(0, 400, 7)
    ]
    arcs = forward_arcs + [(dst, src, weight) for src, dst, weight in forward_arcs]
    pairs = list(product((0, 1, 390), range(402)))
    assert_shortest_routes(
        spark, arcs, lambda node: NO_CELL if node == 301 else node // 140, pairs
    )


def test_prunes_unreachable_targets_before_exhaustive_search(spark, monkeypatch):
    session = spark.newSession()
    pruned_counts = []
    original_prune = steering._without_hopeless_goals
    session.conf.set("spark.macadam.floodArcs", "0")

    def prune_and_count(graph, df):
        remaining_df = original_prune(graph, df)
        pruned_counts.append(df.count() - remaining_df.count())
        return remaining_df

    monkeypatch.setattr(steering, "_without_hopeless_goals", prune_and_count)
    arcs, pairs = make_random_subgraphs(seed=5, islands=6, size=12)
    assert_shortest_routes(
        session,
        arcs,
        lambda node: node // 4 % 2,
        pairs + [(a, b + 12) for a, b in pairs],
    )
    assert len(pruned_counts) == 1 and pruned_counts[0] > 0


def assert_shortest_routes_per_scenario(spark, arcs, get_cell, pairs) -> None:
    scenario_arcs = [(src, dst, [weight, 3 - weight]) for src, dst, weight in arcs]
    requests_df = create_df(
        spark,
        "source long, target long, scenario int",
        [(*pair, n) for pair in pairs for n in (0, 1)],
    )
    routes_df = route_requests(
        build_cell_graph(spark, scenario_arcs, get_cell, "array<bigint>"), requests_df
    )
    expected = [
        (*pair, n, *result)
        for n in (0, 1)
        for pair, result in slow.compute_shortest_paths(
            get_endpoints(arcs), [(*arc[:2], arc[2][n]) for arc in scenario_arcs], pairs
        ).items()
    ]
    assert_same_rows(
        collect_rows(
            routes_df.select("source", "target", "scenario", "status", "cost", "path")
        ),
        expected,
    )


def assert_shortest_routes_for_kind(
    weight_kind: str, spark, arcs, get_cell, pairs
) -> None:
    if weight_kind == "scenario":
        assert_shortest_routes_per_scenario(spark, arcs, get_cell, pairs)
    elif weight_kind == "fraction":
        assert_shortest_routes(
            spark,
            [(*arc[:2], arc[2] * 2**-30) for arc in arcs],
            get_cell,
            pairs,
            "double",
        )
    else:
        assert_shortest_routes(spark, arcs, get_cell, pairs)


def spy_on(monkeypatch, target, name: str) -> list:
    """Patch ``target.<name>`` and return a list that collects the return value of each subsequent call."""
    original, results = getattr(target, name), []

    def wrapper(*args, **kwargs):
        results.append(original(*args, **kwargs))
        return results[-1]

    monkeypatch.setattr(target, name, wrapper)
    return results


@pytest.mark.parametrize("weights", ["integer", "fraction", "scenario"])
def test_pruning_keeps_targets_reachable_through_hubs(spark, monkeypatch, weights):
    session = spark.newSession()
    prune_results = spy_on(monkeypatch, steering, "_without_hopeless_goals")
    session.conf.set("spark.macadam.floodArcs", "0")
    arcs = [(n, n + 1, 1 + n % 2) for n in range(40) if n % 8 < 7]
    pairs = list(product(range(40), repeat=2))
    assert_shortest_routes_for_kind(
        weights, session, arcs, lambda node: NO_CELL if node % 2 else 0, pairs
    )
    assert len(prune_results) == 1


@pytest.mark.parametrize("weights", ["integer", "fraction", "scenario"])
def test_searches_with_same_target_share_funnel_and_preserve_tie_breaking(
    spark, monkeypatch, weights
):
    session = spark.newSession()
    funnel_results = spy_on(monkeypatch, funnels, "_through_funnels")
    session.conf.set("spark.macadam.funnelSearches", "10")
    arcs, _ = make_random_subgraphs(seed=6, islands=8, size=20)
    pairs = [(node, node // 20 * 20 + 3) for node in range(-40, 120)] + [
        (0, 5),
        (21, 3),
    ]
    assert_shortest_routes_for_kind(
        weights,
        session,
        arcs,
        lambda node: NO_CELL if node % 40 == 3 else node // 30 % 2,
        pairs,
    )
    assert funnel_results[0].count() > 40


@pytest.mark.parametrize("weights", ["integer", "scenario"])
def test_heuristic_search_preserves_tie_breaking_and_routes_around_obstacle(
    spark, monkeypatch, weights
):
    session = spark.newSession()
    deferred_counts = []
    original_hold_back = aiming.SearchHeuristic.hold_back
    session.conf.set("spark.macadam.aimArcs", "0")

    def defer_and_count(heuristic, df):
        classified_df = original_hold_back(heuristic, df)
        if not any(deferred_counts):
            deferred_counts.append(classified_df.filter("waiting").count())
        return classified_df

    monkeypatch.setattr(aiming.SearchHeuristic, "hold_back", defer_and_count)
    monkeypatch.setattr(steering, "_MANY_CROSSINGS_PER_SLOT", 0)
    monkeypatch.setattr(cells, "CELLS_PER_REGION", 2 if weights == "integer" else 64)
    rng = random.Random(7)
    nodes = [
        GRID_START_ID + 100 * row + column for row in range(12) for column in range(16)
    ]
    edges = [
        (a, b)
        for a, b in product(nodes, nodes)
        if b - a == 100 or b - a == 1 and (a % 100 != 6 or a < 10_100)
    ]
    arcs = [
        (*endpoints, rng.choice([1, 1, 1, 2]))
        for edge in edges
        for endpoints in (edge, edge[::-1])
    ]
    pairs = [(source, rng.choice(nodes)) for source in nodes + nodes[::5]]

    def get_cell(node: int) -> int:
        return (
            NO_CELL
            if node == GRID_START_ID + 505
            else (node - GRID_START_ID) // 600 * 4 + node % 100 // 4
        )

    assert_shortest_routes_for_kind(weights, session, arcs, get_cell, pairs)
    assert any(deferred_counts)


def test_heuristic_expands_defers_or_prunes_entries_by_estimated_cost(spark):
    arcs = [(GRID_START_ID + n, GRID_START_ID + n + 1, 10) for n in range(30)]
    graph = build_cell_graph(spark, arcs, lambda node: node % 2)
    heuristic = aiming.SearchHeuristic.at(
        graph,
        create_df(
            spark, "source long, scenario long, node long", [(0, 0, GRID_START_ID + 30)]
        ),
    )
    entries = [
        (0, 0, GRID_START_ID + n, cost, 300, True, True)
        for n, cost in [(0, 0), (20, 100), (10, 100), (9, 100)]
    ]
    schema = "source long, scenario long, node long, cost long, reach long, entry boolean, pending boolean"
    classified_df = heuristic.hold_back(create_df(spark, schema, entries)).selectExpr(
        f"node - {GRID_START_ID}", "pending", "waiting"
    )
    assert_same_rows(
        collect_rows(classified_df),
        [(0, True, False), (20, True, False), (10, False, True), (9, False, False)],
    )


def test_zero_weight_arc_between_distant_vertices_disables_heuristic(spark):
    graph = build_cell_graph(
        spark,
        [
            (GRID_START_ID, GRID_START_ID + 1, 10),
            (GRID_START_ID + 1, GRID_START_ID + 50, 0),
        ],
        lambda node: node % 2,
    )
    assert (
        aiming.SearchHeuristic.at(
            graph,
            create_df(
                spark,
                "source long, scenario long, node long",
                [(0, 0, GRID_START_ID + 50)],
            ),
        )
        is None
    )


def test_step_writes_only_regions_that_receive_candidate_labels(spark, monkeypatch):
    monkeypatch.setattr(cells, "CELLS_PER_REGION", 1)
    states = spy_on(monkeypatch, steps, "_advance")
    forward_arcs = [(n, n + offset, 1) for n in range(790) for offset in (10, 11)]
    arcs = forward_arcs + [(dst, src, weight) for src, dst, weight in forward_arcs]
    assert_shortest_routes(spark, arcs, lambda node: node // 70, [(0, 799), (1, 100)])
    assert (
        len(states) >= 12
        and max(len(state.regions) for state in states) <= 3
        and states[-1].rows.count() < 50
    )


def test_label_size_is_bounded_regardless_of_boundary_crossings(spark, monkeypatch):
    monkeypatch.setattr(cells, "CELLS_PER_REGION", 2)
    monkeypatch.setattr(steps, "VIA_ENTRIES", 3)
    max_via_sizes = []
    original_advance = steps._advance

    def advance_and_record_via_size(*args):
        state = original_advance(*args)
        max_via_sizes.append(state.rows.selectExpr("max(size(via))").first()[0])
        return state

    monkeypatch.setattr(steps, "_advance", advance_and_record_via_size)
    forward_arcs = [(n, n + 2, 1) for n in range(300)] + [
        (n, n + 3, 1) for n in range(0, 300, 7)
    ]
    arcs = forward_arcs + [(dst, src, weight) for src, dst, weight in forward_arcs]
    pairs = list(product((0, 1, 290), range(302)))
    assert_shortest_routes(
        spark, arcs, lambda node: NO_CELL if node == 147 else node // 40, pairs
    )
    assert len(max_via_sizes) >= 8 and max(max_via_sizes) == 3


def test_routes_are_unaffected_by_shuffle_data_loss(spark):
    arcs, pairs = make_random_subgraphs(seed=11, islands=20, size=12)
    with losing_shuffles(spark):
        assert_shortest_routes(spark, arcs, lambda node: node // 5 % 3, pairs)


def test_preserves_small_weights_and_rejects_weights_that_round_to_zero(spark):
    graph = build_cell_graph(
        spark, [(1, 2, 1e-8), (2, 3, 1e-8), (1, 3, 4e-7)], lambda node: 0, "double"
    )
    route = route_requests(
        graph, create_df(spark, "source bigint, target bigint", [(1, 3)])
    ).first()
    assert (route.path, route.cost) == (
        [1, 2, 3],
        pytest.approx(2e-8, rel=1e-12, abs=0),
    )
    with pytest.raises(ValueError, match="vanish"):
        build_cell_graph(spark, [(1, 2, 1e-20), (2, 3, 1.0)], lambda node: 0, "double")


def test_shortest_path_trees_respect_max_cost(spark):
    arcs, _ = make_random_subgraphs(seed=9, islands=4, size=60)
    sources = sorted(get_endpoints(arcs))[::3]
    graph = build_cell_graph(
        spark, arcs, lambda node: node // 30 % 12 if node % 60 else NO_CELL
    )
    trees_df = shortest_distances(
        graph,
        create_df(spark, "source bigint", zip([*sources, *sources, 10**6])),
        max_cost=4,
    )
    adjacency = slow.build_adjacency_list(arcs)
    expected = [
        (source, node, *label)
        for source in sources
        for node, label in slow.shortest_path_tree(adjacency, source).items()
    ]
    assert_same_rows(
        collect_rows(trees_df.drop("scenario")),
        [row for row in expected if row[2] <= 4],
    )


def test_cheaper_path_from_another_start_node_replaces_initial_cost(spark):
    graph = build_cell_graph(
        spark, [(1, 2, 1), (2, 3, 1), (3, 4, 1)], lambda node: node // 4
    )
    initial_labels = [
        (0, 0, 1, 0, 0, 0),
        (0, 0, 2, 0, 5, 0),
        (0, 0, -1, 0, 7, 0),
        (0, 0, 9, 2, 7, 0),
    ]
    schema = "source int, scenario int, node int, cell int, cost int, hops int"
    labels_df = search.sweep(graph, create_df(spark, schema, initial_labels))
    assert dict(collect_rows(labels_df.select("node", "cost"))) == {
        1: 0,
        2: 1,
        3: 2,
        4: 3,
        -1: 7,
        9: 7,
    }


def test_applies_max_cost_per_request(spark):
    requests_df = create_df(
        spark,
        "source bigint, target bigint, max_cost int",
        [(1, 3, 9), (1, 3, 10), (1, 2, None)],
    )
    routes_df = route_requests(
        build_cell_graph(spark, [(1, 2, 5), (2, 3, 5)], lambda node: node),
        requests_df,
        paths=False,
    )
    expected = [
        (1, 3, 9, "unreachable", None, None),
        (1, 3, 10, "ok", 10, 2),
        (1, 2, None, "ok", 5, 1),
    ]
    assert_same_rows(collect_rows(routes_df), expected)


def test_raises_when_search_does_not_converge(spark):
    graph = build_cell_graph(
        spark, [(n, n + 1, 1) for n in range(150)], lambda node: node // 10
    )
    with pytest.raises(NotConvergedError):
        shortest_distances(
            graph, create_df(spark, "source bigint", [(0,)]), max_steps=2
        )


@pytest.mark.parametrize(
    ("weight", "weight_type"),
    [
        (-1, "bigint"),
        (None, "bigint"),
        (float("nan"), "double"),
        (float("inf"), "double"),
        ("1", "string"),
    ],
)
def test_rejects_invalid_weights(spark, weight, weight_type):
    with pytest.raises(ValueError, match="weight"):
        build_cell_graph(spark, [(1, 2, weight)], lambda node: 0, weight_type)


def test_distinct_requests_resolve_within_cell_unless_cross_cell_route_may_tie(
    spark, monkeypatch
):
    arcs, pairs = make_random_subgraphs(seed=12, islands=60, size=12)
    graph = build_cell_graph(
        spark, arcs, lambda node: node // 10 % 3 if node % 50 else NO_CELL
    )
    requests = [(*pair, max_cost) for pair in pairs for max_cost in (3, None)]
    initial_states = spy_on(monkeypatch, search, "first_rows")
    routes_df = route_requests(
        graph,
        create_df(spark, "source long, target long, max_cost int", requests),
        distinct=True,
    )
    shortest_paths = slow.compute_shortest_paths(get_endpoints(arcs), arcs, pairs)
    expected = [
        (
            source,
            target,
            max_cost,
            *(
                ("unreachable", None, None)
                if max_cost and (result[1] or 0) > max_cost
                else result
            ),
        )
        for source, target, max_cost in requests
        for result in [shortest_paths[source, target]]
    ]
    assert_same_rows(
        collect_rows(
            routes_df.select("source", "target", "max_cost", "status", "cost", "path")
        ),
        expected,
    )
    assert initial_states[0].count() < 0.9 * sum(
        status in ("ok", "unreachable") for status, *_ in shortest_paths.values()
    )

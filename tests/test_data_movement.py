"""Tests for the volume of data that jobs shuffle and pass between stages, using small synthetic maps."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import hll_union_agg

from macadam import CellGraph, DataFolder, route_requests
from macadam.kernels import cell_search
from macadam.operators.insights import centrality
from macadam.operators.network import graph as road_graph
from macadam.operators.routing import cells, profiles, reports, steps, turns
from macadam.operators.routing.narrowing import prune_graph_for_requests
from tests.support import brute_force as slow
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.expectations import CHECKS, InMemoryDataset
from tests.support.maps import create_df, make_node, make_way, write_dataset

TOWN_VERTICES, TOWN_LINKS = 103, 183


@pytest.fixture(scope="module")
def town(tmp_path_factory) -> str:
    """Write a grid of two-way streets with one cul-de-sac, plus many nodes that are not on any road."""
    streets = [range(n * 10, n * 10 + 10) for n in range(10)] + [
        range(n, 100, 10) for n in range(10)
    ]
    return write_dataset(
        tmp_path_factory.mktemp("town"),
        map_nodes=[make_node(n, n // 10 / 1000, n % 10 / 1000) for n in range(400)],
        map_ways=[
            make_way(n, list(refs), "highway=residential")
            for n, refs in enumerate([*streets, [90, 100, 101, 102]])
        ],
    )


@pytest.fixture(scope="module")
def data(spark, town) -> DataFolder:
    return DataFolder(spark, town)


@pytest.fixture(scope="module")
def graph(data) -> road_graph.RoadGraph:
    return data.graph()


def spy_on_input_row_counts(
    monkeypatch, target, name: str, arg_index: int
) -> list[int]:
    """Patch a function and return a list that records the row count of one positional argument on each call."""
    original, row_counts = getattr(target, name), []

    def spy(*args):
        row_counts.append(args[arg_index].count())
        return original(*args)

    monkeypatch.setattr(target, name, spy)
    return row_counts


def test_betweenness_does_not_search_from_every_vertex(graph, town, monkeypatch):
    source_counts = spy_on_input_row_counts(monkeypatch, centrality, "sweep", 1)
    CHECKS["approx_betweenness"](
        collect_rows(centrality.approx_betweenness(graph)), InMemoryDataset(town)
    )
    assert source_counts == [0]


def test_pruned_graph_preserves_shortest_paths_and_tie_breaking(fine_spark):
    streets = [
        (a, b)
        for a, b in product(range(144), repeat=2)
        if b - a == 12 or b - a == 1 and b % 12
    ]
    arcs = [
        (*endpoints, (a * b) % 3) for a, b in streets for endpoints in ((a, b), (b, a))
    ] + [(144, 0, 1)]
    pairs = [*product((0, 77, 143), (0, 11, 50, 132, 144)), (0, 999)]
    schema = "node_id bigint, lat double, lon double, place bigint, is_hub boolean"
    vertices = cells.assign_cells(
        create_df(fine_spark, schema, [(n, 0.0, 0.0, n, n == 66) for n in range(145)]),
        80,
    )
    full_graph = CellGraph.build(
        vertices, create_df(fine_spark, "src bigint, dst bigint, dist_mm bigint", arcs)
    )
    requests = create_df(fine_spark, "source bigint, target bigint", pairs)
    pruned_graph = prune_graph_for_requests(full_graph, requests)
    expected = slow.compute_shortest_paths(set(range(145)), arcs, pairs)
    routes = route_requests(pruned_graph, requests).select(
        "source", "target", "status", "cost", "path"
    )
    assert_same_rows(collect_rows(routes), [(*pair, *expected[pair]) for pair in pairs])
    assert pruned_graph.arc_count < full_graph.arc_count


@pytest.mark.parametrize("unit", [1, 0.25])
def test_cell_packing_is_compact_and_lossless(unit):
    node_ids = np.arange(2_000) + 2**62
    weights = (
        np.repeat(np.random.default_rng(1).integers(0, 99_999, (2_000, 1)), 25, axis=1)
        * unit
    )
    weights[::7, 8] *= 2
    endpoints = {
        "src": np.r_[node_ids, node_ids + 1, -(2**63)],
        "dst": np.r_[node_ids + 1, node_ids, 2**63 - 1],
    }
    arcs = pa.table(
        {
            **endpoints,
            **dict.fromkeys(
                ("cell", "src_cell", "dst_cell"), np.zeros(4_001, np.int32)
            ),
            "weights": list(np.r_[weights, weights, weights[:1]]),
            "closed_in": pa.nulls(4_001, pa.int64()),
        }
    )
    (packed,) = cell_search.pack_cell(arcs).to_pylist()
    cell = cell_search._Cell(packed)
    unpacked = zip(
        cell.ids[cell.tails], cell.ids[cell.heads], cell.weights.tolist(), strict=True
    )
    assert list(unpacked) == sorted(
        zip(*endpoints.values(), arcs.column("weights").to_pylist(), strict=True)
    )
    assert len(packed["arrays"]) < 8 * arcs.num_rows


def test_hourly_travel_times_are_shuffled_once_per_link(data, graph, monkeypatch):
    pack_input_counts = spy_on_input_row_counts(monkeypatch, cells, "_pack", 1)
    assert (
        profiles.weight_by_hourly_travel_time(graph, data.speed_readings()).arc_count
        == 2 * TOWN_LINKS
    )
    assert pack_input_counts == [TOWN_LINKS]


def test_reach_counts_merge_sketches_only_when_cell_neighbourhood_is_too_small(
    fine_spark, town, monkeypatch
):
    graph = DataFolder(fine_spark, town).graph()
    union_calls = []
    original_union_agg = hll_union_agg
    monkeypatch.setattr(
        F,
        "hll_union_agg",
        lambda column: union_calls.append(column) or original_union_agg(column),
    )
    baseline_rows = collect_rows(centrality.approx_reach_counts(graph))
    CHECKS["approx_reach_counts"](baseline_rows, InMemoryDataset(town))
    assert not union_calls
    monkeypatch.setattr(centrality, "SURROUNDING_ARCS", 100)
    assert_same_rows(collect_rows(centrality.approx_reach_counts(graph)), baseline_rows)
    assert union_calls


def test_search_step_does_not_join_inactive_cells(spark, capsys):
    vertices = spark.range(100).selectExpr("id AS node_id", "int(id div 5) AS cell")
    path_graph = CellGraph.build(
        vertices,
        spark.range(99).selectExpr("id AS src", "id + 1 AS dst", "1 AS dist_mm"),
    )
    start_df = create_df(
        spark,
        "source int, scenario int, node int, cell int, cost int, hops int",
        [(0, 0, 52, 10, 0, 0)],
    )
    candidates_df = steps.relax_cells(
        path_graph,
        steps.with_fixed_search_bound(
            path_graph, steps.first_rows(path_graph, start_df)
        ),
        1,
    )
    candidates_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert collect_rows(candidates_df.select("node", "cost")) == [(55, 3)]


def test_only_road_nodes_are_joined_to_segments(data, monkeypatch):
    join_input_counts = spy_on_input_row_counts(
        monkeypatch, road_graph, "with_end_nodes", 1
    )
    assert data.graph().vertices.count() == TOWN_VERTICES
    assert join_input_counts == [TOWN_VERTICES]


def test_closures_are_shuffled_once_per_link(data, graph, monkeypatch):
    pack_input_counts = spy_on_input_row_counts(monkeypatch, cells, "_pack", 1)
    assert collect_rows(
        reports.closure_detours(graph, data.roads()).filter("detour_mm IS NULL")
    ) == [(20, 90, 102, None)]
    assert pack_input_counts == [TOWN_LINKS]


def test_forward_and_reverse_arcs_are_shuffled_once_per_link(graph, monkeypatch):
    pack_input_counts = spy_on_input_row_counts(monkeypatch, cells, "_pack", 1)
    assert CellGraph.both_ways(graph).arc_count == 2 * TOWN_LINKS
    assert pack_input_counts == [TOWN_LINKS]


def test_arcs_without_turn_restrictions_are_shuffled_once_per_link(
    spark, data, graph, monkeypatch
):
    pack_input_counts = spy_on_input_row_counts(monkeypatch, cells, "_pack", 1)
    request_df = create_df(spark, "source long, target long", [(2, 0)])
    assert turns.turn_restricted_routes(
        graph, data.turn_restrictions(), request_df
    ).first().path == [2, 1, 0]
    assert pack_input_counts == [TOWN_LINKS]


def test_lengths_are_shuffled_once_per_link(graph, monkeypatch):
    pack_input_counts = spy_on_input_row_counts(monkeypatch, cells, "_pack", 1)
    arcs = CellGraph.by_length(graph).arcs
    assert_same_rows(
        collect_rows(arcs.selectExpr("src", "dst", "weights[0]")),
        collect_rows(graph.arcs.drop("dist_m")),
    )
    assert pack_input_counts == [TOWN_LINKS]


def test_drivable_roads_are_shuffled_once_per_link(data, graph, monkeypatch):
    pack_input_counts = spy_on_input_row_counts(monkeypatch, cells, "_pack", 1)
    assert profiles.build_car_graph(graph, data.roads()).arc_count == 2 * TOWN_LINKS
    assert pack_input_counts == [TOWN_LINKS]


def test_travel_times_are_shuffled_once_per_link(data, graph, monkeypatch):
    pack_input_counts = spy_on_input_row_counts(monkeypatch, cells, "_pack", 1)
    assert (
        profiles.weight_by_travel_time(graph, data.speed_readings()).arc_count
        == 2 * TOWN_LINKS
    )
    assert pack_input_counts == [TOWN_LINKS]


def test_vertices_are_aggregated_without_shuffling_coordinates(
    spark, tmp_path, monkeypatch, capsys
):
    original_materialize = road_graph.materialize
    monkeypatch.setattr(
        road_graph, "materialize", lambda df: df.explain() or original_materialize(df)
    )
    nodes = [
        make_node(n, n, n) if n in (2, 3) else make_node(n, None, None)
        for n in range(1, 6)
    ]
    ways = [
        make_way(1, [3, 1, 2], "highway=path"),
        make_way(2, [4, 5], "highway=path", "oneway=yes"),
    ]
    graph = DataFolder(
        spark, write_dataset(tmp_path, map_nodes=nodes, map_ways=ways)
    ).graph()
    assert "max(lat" not in capsys.readouterr().out
    spatial_keys = dict(collect_rows(graph.vertices.select("node_id", "place")))
    assert (
        spatial_keys[3]
        > spatial_keys[2]
        == spatial_keys[1]
        > spatial_keys[4]
        == spatial_keys[5]
        == 0
    )
    assert collect_rows(graph.edges.filter("dst IS NULL").select("src")) == [(5,)]


def test_segments_are_assigned_to_cells_without_a_join(fine_spark, town, monkeypatch):
    join_input_counts = spy_on_input_row_counts(
        monkeypatch, cells, "_with_end_cells", 0
    )
    cell_graph = CellGraph.by_length(DataFolder(fine_spark, town).graph())
    cell_by_node = dict(collect_rows(cell_graph.vertices.select("node_id", "cell")))
    arcs = collect_rows(cell_graph.arcs.select("src", "dst", "src_cell", "dst_cell"))
    assert len(arcs) == 2 * TOWN_LINKS and all(
        endpoint_cells == [cell_by_node[src], cell_by_node[dst]]
        for src, dst, *endpoint_cells in arcs
    )
    assert (
        cell_graph.cell_count > 1
        and np.bincount(list(cell_by_node.values())).max() <= 40
    )
    assert join_input_counts == [0]


def test_hot_cell_is_not_shuffled_once_per_lane(spark, monkeypatch):
    vertices = spark.range(100).selectExpr("id AS node_id", "int(id div 5) AS cell")
    task_slots = cells.get_task_slots(spark)
    path_graph = CellGraph.build(
        vertices,
        spark.range(99).selectExpr("id AS src", "id + 1 AS dst", "1 AS dist_mm"),
    )
    shuffled_dfs = []
    original_repartition = type(vertices).repartitionById
    monkeypatch.setattr(
        type(vertices),
        "repartitionById",
        lambda df, *args: shuffled_dfs.append(df) or original_repartition(df, *args),
    )
    start_exprs = (
        "id AS source",
        "0 AS scenario",
        "52 AS node",
        "10 AS cell",
        "0 AS cost",
        "0 AS hops",
    )
    frontier_df = steps.with_fixed_search_bound(
        path_graph,
        steps.first_rows(
            path_graph, spark.range(320 * task_slots).selectExpr(*start_exprs)
        ),
    )
    candidates_df = steps.relax_cells(path_graph, frontier_df, 1)
    assert_same_rows(
        collect_rows(candidates_df.select("source", "node", "cost")),
        [(n, 55, 3) for n in range(320 * task_slots)],
    )
    assert 0 < shuffled_dfs[0].filter("packed IS NOT NULL").count() < 3 * task_slots


def test_directions_within_a_cell_require_no_search_step(
    spark, data, graph, monkeypatch
):
    monkeypatch.setattr(
        steps, "_advance", lambda *_: pytest.fail("A search step was taken")
    )
    requests = create_df(
        spark,
        "request_id long, source long, target long",
        [(1, 80, 102), (2, 80, 102), (3, 80, None)],
    )
    legs = reports.route_directions(graph, data.roads(), requests).drop("dist_mm")
    assert_same_rows(
        collect_rows(legs), [(1, 1, None, 80, 102, 4), (2, 1, None, 80, 102, 4)]
    )

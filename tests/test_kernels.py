"""Property-based tests for the executor-side kernels, run without Spark so that they can cover many more graphs."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from macadam.kernels.arrays import make_blockwise_mapper, with_columns
from macadam.kernels.cell_search import label_cell, pack_cell
from macadam.kernels.connectivity import (
    find_strong_component_links,
    grow_forest,
    join_block,
)
from tests.support import brute_force as slow
from tests.support.comparison import assert_same_rows, table_to_rows

VERTEX = st.integers(-4, 8)
PAIR = st.tuples(VERTEX, VERTEX).filter(lambda pair: pair[0] != pair[1])
ARCS = st.dictionaries(PAIR, st.integers(0, 3), min_size=1, max_size=40).map(
    lambda weights: [(*pair, weight) for pair, weight in weights.items()]
)
deterministic_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def table(columns: str, rows: list[tuple]) -> pa.Table:
    arrays = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
    return pa.table(arrays, names=columns.split())


def degree(vertex: int, edges: list[tuple]) -> int:
    return sum(vertex in edge[:2] for edge in edges)


@deterministic_settings
@given(ARCS)
def test_cell_labels_match_dijkstra(arcs):
    cell_data = table(
        "src dst cell src_cell dst_cell closed_in",
        [(src, dst, 0, 0, 0, None) for src, dst, _ in arcs],
    )
    (cell_data,) = pack_cell(
        cell_data.append_column("weights", pa.array([arc[2:] for arc in arcs]))
    ).to_pylist()
    sources = sorted({arc[0] for arc in arcs})
    start_rows = [
        (0, 0, source, 0, source, 0, 0, None, None, None, 99)
        for source in [*sources, None]
    ]
    input_table = with_columns(
        table(
            "task lane source scenario node cost hops pred max_cost goal_cell reach",
            start_rows,
        ),
        entry=[True] * len(start_rows),
        pending=[True] * len(start_rows),
        packed=[None] * len(sources) + [cell_data],
    )
    trees = {
        source: slow.shortest_path_tree(slow.build_adjacency_list(arcs), source)
        for source in sources
    }
    expected = [
        (source, 0, target, *label)
        for source in sources
        for target, label in trees[source].items()
    ]
    assert_same_rows(
        table_to_rows(pa.Table.from_batches(label_cell(input_table.to_batches()))),
        expected,
    )


@deterministic_settings
@given(ARCS)
def test_component_id_is_smallest_vertex_id(arcs):
    neighbours = slow.build_neighbour_sets(arcs)
    successors = slow.build_neighbour_sets(arcs, both_ways=False)
    weak_components = slow.strongly_connected_components(list(neighbours), neighbours)
    strong_components = slow.strongly_connected_components(
        list(neighbours),
        successors,
        slow.build_neighbour_sets([(b, a) for a, b, _ in arcs], both_ways=False),
    )
    assert_same_rows(
        table_to_rows(join_block(table("node_a node_b weight", arcs))),
        [(v, min(weak_components[v])) for v in weak_components],
    )
    expected_links = [
        (min(component), vertex)
        for vertex, component in strong_components.items()
        if vertex != min(component)
    ]
    assert_same_rows(
        table_to_rows(find_strong_component_links(table("src dst weight", arcs))),
        expected_links,
    )


@deterministic_settings
@given(ARCS, st.integers(1, 40))
def test_block_selects_only_minimum_spanning_forest_links(arcs, block_size):
    links = list(
        {
            (min(a, b), max(a, b)): (min(a, b), max(a, b), length)
            for a, b, length in arcs
        }.values()
    )
    rows = [
        (a, b, length, 0, a, b, degree(a, links), degree(b, links))
        for a, b, length in links[:block_size]
    ]
    result = grow_forest(
        table(
            "node_a node_b dist_mm place tree_a tree_b tree_a_degree tree_b_degree",
            rows,
        )
    )
    selected_links = {row[:3] for row in table_to_rows(result) if row[-1]}
    expected_forest = set(slow.kruskal(links))
    assert (
        selected_links == expected_forest
        if block_size >= len(links)
        else selected_links <= expected_forest
    )


@deterministic_settings
@given(st.integers(1, 50), st.integers(1, 20), st.integers(1, 20))
def test_blockwise_mapper_limits_block_size_and_preserves_rows(
    row_count, batch_rows, block_rows
):
    def with_block_size(block: pa.Table) -> pa.Table:
        return block.append_column("size", pa.repeat(block.num_rows, block.num_rows))

    batches = pa.table({"n": range(row_count)}).to_batches(batch_rows)
    rows = table_to_rows(
        pa.Table.from_batches(
            make_blockwise_mapper(with_block_size, block_rows)(iter(batches))
        )
    )
    assert [n for n, _ in rows] == list(range(row_count))
    assert max(size for _, size in rows) == min(row_count, block_rows)

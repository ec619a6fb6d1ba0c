"""Batched shortest-path searches within a single graph cell.

The search kernels process one *lane*: a row with a cell's ``packed`` arcs, plus the state rows for a bounded
group of searches that visit the cell. See :mod:`macadam.operators.routing.steps` for the state schema.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from macadam.kernels.arrays import (
    to_list_array,
    expand_ranges,
    not_null_mask,
    factorize_endpoints,
    find_pair_positions,
    values,
    with_columns,
)
from macadam.kernels.packing import pack_arcs, unpack_arcs

# Maximum number of slots in the label arrays for one batch of searches.
LABEL_SLOTS = 1 << 21
# Routes with up to this many arcs are passed to the next cell with their full path.
MAX_CARRIED_HOPS = 64
# Each iteration relaxes this fraction of the queued labels, with a minimum size to amortize NumPy call overhead.
_FRONTIER_FRACTION = 0.6
_MIN_FRONTIER_SIZE = 400
# Cells with more entry vertices than this keep all their arcs, because pruning would cost more than it saves.
_MAX_THROUGH_SEARCHES = 4_096
_BATCH_ROWS = 65_536
_NEVER_CLOSED = np.iinfo(np.int64).min
_NO_ARC = -1
_LABEL_COLUMNS = ["source", "scenario", "node", "cost", "hops", "pred"]


def pack_cell(arcs: pa.Table) -> pa.Table:
    """Pack the arcs that start or end in a cell into one row, as arrays sorted by tail vertex."""
    ids, tails, heads = factorize_endpoints(values(arcs, "src"), values(arcs, "dst"))
    vertex_cells = np.empty(len(ids), np.int32)
    vertex_cells[tails], vertex_cells[heads] = values(arcs, "src_cell"), values(
        arcs, "dst_cell"
    )
    order = np.lexsort((heads, tails))
    weights = (
        arcs.column("weights")
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(order), -1)
    )
    closed_in = values(arcs, "closed_in", _NEVER_CLOSED)[order]
    closed_in = closed_in if (closed_in != _NEVER_CLOSED).any() else closed_in[:0]
    arrays = pack_arcs(
        ids, vertex_cells, tails[order], heads[order], weights[order], closed_in
    )
    summary = {
        "cell": arcs.column("cell")[:1],
        "arcs": [len(order)],
        "least_weight": [float(weights.min())],
    }
    return pa.table({**summary, "arrays": [arrays]})


def reweigh_cell(factor: int, cell: pa.Table, changes: pa.Table) -> pa.Table:
    """Set the ``weight`` of each changed ``(src, dst)`` arc in a packed cell, and scale the rest by ``factor``."""
    ids, vertex_cells, tails, heads, weights, closed_in = unpack_arcs(
        cell.column("arrays")[0].as_py()
    )
    change_idx = find_pair_positions(
        values(changes, "src"), values(changes, "dst"), ids[tails], ids[heads]
    )
    weights *= factor
    weights[change_idx >= 0] = values(changes, "weight")[
        change_idx[change_idx >= 0], None
    ]
    arrays = pack_arcs(ids, vertex_cells, tails, heads, weights, closed_in)
    return with_columns(cell, least_weight=[float(weights.min())], arrays=[arrays])


def cross_cell(lane: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Propagate labels from pending entries to goals and to both endpoints of inter-cell arcs.

    Each label includes the ``via`` and ``path`` of its entry, plus the ``leg`` from that entry if the
    full path is required. A new goal that is unreachable is returned with a ``max_cost`` of -1.
    """
    rows, cell = _read_lane(lane)
    if cell is None:
        return
    is_unreachable = _find_unreachable_goals(rows, cell)
    unreachable = rows.filter(is_unreachable)
    sentinel_costs = np.full(unreachable.num_rows, -1, cell.weights.dtype)
    yield from with_columns(
        unreachable, max_cost=sentinel_costs, leg=unreachable.column("path")
    ).to_batches()
    for trees in _run_batched_searches(rows.filter(~is_unreachable), cell):
        yield from _get_border_and_goal_labels(trees).to_batches()


def label_cell(lane: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield labels for the cell's vertices within the cost bound. One start may be relabelled via another start."""
    rows, cell = _read_lane(lane)
    if cell is None:
        yield from rows.select(_LABEL_COLUMNS).to_batches()
        return
    yield from rows.filter(~np.isin(values(rows, "node"), cell.ids)).select(
        _LABEL_COLUMNS
    ).to_batches()
    for trees in _run_batched_searches(rows, cell):
        local_slots = trees.reached[cell.is_own[trees.reached % cell.size]]
        yield from pa.table(trees.labels(local_slots)).to_batches(_BATCH_ROWS)


def route_inside(lane: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve requests whose ``source`` and ``node`` share a cell, unless leaving the cell could be as cheap.

    All rows are returned. Resolved rows are no longer ``pending`` and have the ``cost``, ``hops`` and ``path``
    of their route, if one exists within ``max_cost``.
    """
    rows, cell = _read_lane(lane)
    ids = [] if cell is None else cell.ids
    has_arcs = np.isin(values(rows, "source"), ids) & np.isin(values(rows, "node"), ids)
    yield from rows.filter(~has_arcs).to_batches()
    if not has_arcs.any():
        return
    rows = rows.filter(has_arcs)
    for trees in _run_batched_searches(
        _init_request_searches(rows, cell), cell, stay_inside=True
    ):
        requests = rows[: len(trees.goals)]
        rows = rows[len(trees.goals) :]
        cost = trees.cost[trees.goals]
        max_cost = values(requests, "max_cost")
        exit_cost = trees.way_out[trees.goals // cell.size]
        is_resolved = (np.minimum(cost, max_cost) < exit_cost) | (
            exit_cost == cell.unreached
        )
        has_route = is_resolved & (cost <= max_cost) & (cost != cell.unreached)
        yield from with_columns(
            requests,
            pending=~is_resolved,
            cost=pa.array(cost, mask=~has_route),
            hops=pa.array(trees.hops[trees.goals], mask=~has_route),
            path=trees.legs(
                trees.goals,
                np.zeros_like(trees.goals),
                has_route & not_null_mask(requests, "path"),
            ),
        ).to_batches()


def through_arcs(cells: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``(src, dst, weight)`` arcs on shortest paths from a cell's border and ``sources`` to its border and ``ends``."""
    for row in (
        batch.slice(i, 1).to_pylist()[0]
        for batch in cells
        for i in range(batch.num_rows)
    ):
        cell = _Cell(row)
        starts = cell.ids[
            cell.is_own & (cell.on_border | np.isin(cell.ids, row["sources"] or []))
        ]
        is_end = ~cell.is_own | np.isin(cell.ids, row["ends"] or [])
        is_used = cell.is_own[cell.tails]
        if len(starts) <= _MAX_THROUGH_SEARCHES:
            is_used[:] = False
            for trees in _run_batched_searches(
                _init_unbounded_searches(starts, cell), cell
            ):
                slots = trees.reached[is_end[trees.reached % cell.size]]
                while len(slots := slots[trees.arc[slots] != _NO_ARC]):
                    # Remove each visited arc from its tree so that shared path prefixes are traversed only once.
                    parent_slots = np.unique(trees.parents(slots))
                    is_used[trees.arc[slots]] = True
                    trees.arc[slots], slots = _NO_ARC, parent_slots
        endpoints = {
            "src": cell.ids[cell.tails[is_used]],
            "dst": cell.ids[cell.heads[is_used]],
        }
        yield pa.record_batch({**endpoints, "weight": cell.weights[is_used, 0]})


def _init_unbounded_searches(starts: np.ndarray, cell: _Cell) -> pa.Table:
    """Build state rows for one search per start vertex, with no goals or cost bound. ``starts`` must be sorted."""
    zeros = np.zeros(len(starts), np.int64)
    nulls = pa.nulls(len(starts), pa.int64())
    columns = dict.fromkeys(("scenario", "cost", "hops"), zeros)
    columns |= dict.fromkeys(("pred", "max_cost", "goal_cell"), nulls)
    columns |= dict.fromkeys(("entry", "pending"), np.ones(len(starts), bool))
    return pa.table(
        {**columns, "source": starts, "node": starts, "reach": zeros + cell.unreached}
    )


def _init_request_searches(requests: pa.Table, cell: _Cell) -> pa.Table:
    """Build state rows for sorted intra-cell requests: a start row per search, then a goal row per request."""
    search_idx = _assign_search_indices(requests)
    max_cost = values(requests, "max_cost")
    first_rows = np.flatnonzero(np.diff(search_idx, prepend=-1))
    row_idx = np.insert(np.arange(len(search_idx)), first_rows, first_rows)
    is_start = np.insert(np.zeros(len(search_idx), bool), first_rows, True)
    columns = {name: values(requests, name)[row_idx] for name in ("source", "scenario")}
    columns |= dict.fromkeys(("cost", "hops"), np.zeros_like(row_idx)) | dict.fromkeys(
        ("entry", "pending"), is_start
    )
    return with_columns(
        pa.table(columns),
        node=np.where(is_start, columns["source"], values(requests, "node")[row_idx]),
        pred=pa.nulls(len(row_idx), pa.int64()),
        max_cost=pa.array(max_cost[row_idx], mask=is_start),
        reach=np.maximum.reduceat(max_cost, first_rows)[search_idx[row_idx]],
        goal_cell=np.full(len(row_idx), cell.number),
    )


def _read_lane(lane: Iterator[pa.RecordBatch]) -> tuple[pa.Table, _Cell | None]:
    """Return a lane's state rows, sorted by search and vertex, and its unpacked cell.

    If the cell has no arcs or no rows are pending, the rows are left unsorted and the cell is ``None``.
    """
    table = pa.Table.from_batches(list(lane))
    is_packed = not_null_mask(table, "packed")
    rows = table.drop_columns(["task", "lane", "packed"]).filter(~is_packed)
    if not is_packed.any() or not values(rows, "pending").any():
        return rows, None
    sorted_rows = rows.sort_by(
        [(name, "ascending") for name in ("source", "scenario", "node")]
    )
    return sorted_rows, _Cell(table.column("packed")[is_packed.argmax()].as_py())


def _find_unreachable_goals(rows: pa.Table, cell: _Cell) -> np.ndarray:
    """Return a mask of new goals that are unreachable from both the cell's border and their search's start.

    Without this check, a search for such a goal with no cost bound would traverse its entire network.
    """
    is_entry = values(rows, "entry")
    search_idx = _assign_search_indices(rows)
    is_unbounded_goal = (
        values(rows, "pending")
        & ~is_entry
        & (values(rows, "max_cost", 0) == cell.unreached)
    )
    scenarios = (
        values(rows, "scenario")
        if cell.has_closures
        else np.zeros(rows.num_rows, np.int64)
    )
    is_isolated = np.zeros(rows.num_rows, bool)
    for scenario in np.unique(scenarios[is_unbounded_goal]):
        in_scenario = scenarios == scenario
        is_isolated[in_scenario] = ~np.isin(
            values(rows, "node")[in_scenario], cell.reachable_from_border(scenario)
        )
    may_start_inside = np.isin(
        search_idx, search_idx[is_isolated & is_entry]
    ) & np.isin(values(rows, "node"), cell.ids)
    return is_unbounded_goal & is_isolated & ~may_start_inside


def _get_border_and_goal_labels(trees: _ShortestPathTrees) -> pa.Table:
    cell = trees.cell
    slots = np.union1d(
        trees.reached[cell.on_border[trees.reached % cell.size]], trees.goals
    )
    slots = slots[trees.is_within_reach(slots)]
    slots = slots[trees.parents(slots) >= 0]
    entry_rows = trees.entry_rows(slots)
    is_pending = values(trees.rows, "pending")[entry_rows]
    slots = slots[is_pending]
    entries = trees.rows.take(entry_rows[is_pending])

    leaves_cell = ~cell.is_own[slots % cell.size]
    needs_leg = np.isin(slots, trees.goals) | leaves_cell & (
        trees.hops[slots] <= MAX_CARRIED_HOPS
    )
    return with_columns(
        entries,
        **trees.labels(slots),
        cell=cell.homes[slots % cell.size],
        entry=leaves_cell,
        max_cost=pa.nulls(len(slots), entries.column("max_cost").type),
        leg=trees.legs(
            slots, values(entries, "hops"), needs_leg & not_null_mask(entries, "path")
        ),
    )


def _run_batched_searches(
    rows: pa.Table, cell: _Cell, stay_inside: bool = False
) -> Iterator[_ShortestPathTrees]:
    """Yield shortest-path trees for searches with a pending entry, in batches that fit the label arrays."""
    search_idx = _assign_search_indices(rows)
    has_arcs = np.isin(values(rows, "node"), cell.ids)
    active_searches = search_idx[
        has_arcs & values(rows, "pending") & values(rows, "entry")
    ]
    if not len(active_searches):
        return
    rows = rows.filter(has_arcs & np.isin(search_idx, active_searches))
    search_idx = _assign_search_indices(rows)
    num_searches = search_idx[-1] + 1
    batch_size = int(np.clip(LABEL_SLOTS // cell.size, 1, num_searches))
    trees = _ShortestPathTrees(cell, batch_size, stay_inside)
    for offset in range(0, num_searches, batch_size):
        start, stop = np.searchsorted(search_idx, [offset, offset + batch_size])
        trees.grow(rows[start:stop], search_idx[start:stop] - offset)
        yield trees


def _assign_search_indices(sorted_rows: pa.Table) -> np.ndarray:
    source = values(sorted_rows, "source")
    scenario = values(sorted_rows, "scenario")
    is_new_search = np.zeros(len(source), bool)
    is_new_search[1:] = (source[1:] != source[:-1]) | (scenario[1:] != scenario[:-1])
    return np.cumsum(is_new_search)


class _Cell:
    """A cell's subgraph, decoded from a packed row. Includes other cells' vertices that its border arcs connect to."""

    def __init__(self, row: dict):
        self.ids, self.homes, self.tails, self.heads, weights, self.closed_in = (
            unpack_arcs(row["arrays"])
        )
        self.weights = (
            np.zeros((len(self.heads), 1), np.int64)
            if row.get("weightless")
            else weights
        )
        self.degrees = np.bincount(self.tails, minlength=len(self.ids))
        self.number, self.size, self.has_closures = (
            row["cell"],
            len(self.ids),
            len(self.closed_in) > 0,
        )
        self.unreached = (
            np.inf if self.weights.dtype.kind == "f" else np.iinfo(np.int64).max
        )
        self.first_arc = np.cumsum(self.degrees) - self.degrees
        self.is_own = self.homes == self.number
        self.on_border = ~self.is_own
        self.on_border[self.heads[~self.is_own[self.tails]]] = True

    def reachable_from_border(self, scenario: int) -> np.ndarray:
        """Return the ids of the vertices reachable from other cells, using breadth-first search."""
        visited = self.on_border.copy()
        frontier = np.flatnonzero(self.on_border)
        while len(frontier):
            _, arcs = expand_ranges(self.first_arc[frontier], self.degrees[frontier])
            heads = self.heads[
                arcs[self.closed_in[arcs] != scenario] if self.has_closures else arcs
            ]
            frontier = np.unique(heads[~visited[heads]])
            visited[frontier] = True
        return self.ids[visited]


class _ShortestPathTrees:
    """Shortest-path trees for a batch of searches. Search ``s`` labels vertex ``v`` in slot ``s * cell.size + v``.

    Labels are ``(cost, hops, arc)`` tuples and the lexicographic minimum is kept. Arcs are sorted by
    tail id, so ties go to the smallest predecessor. With ``stay_inside``, each search is bounded by
    ``way_out``, its minimum cost to exit the cell.
    """

    def __init__(self, cell: _Cell, batch_size: int, stay_inside: bool = False):
        self.cell, self.stay_inside = cell, stay_inside
        self.cost = np.full(batch_size * cell.size, cell.unreached, cell.weights.dtype)
        self.hops = np.zeros(len(self.cost), np.int64)
        self.arc = np.zeros(len(self.cost), np.int32)
        self.is_queued = np.zeros(len(self.cost), bool)
        self.reached = np.empty(0, np.int64)

    def grow(self, rows: pa.Table, search_idx: np.ndarray) -> None:
        """Reset the trees and run a new batch of searches, relaxing all their frontiers together."""
        cell, self.rows = self.cell, rows
        self.cost[self.reached] = cell.unreached
        first_rows = np.flatnonzero(np.diff(search_idx, prepend=-1))
        self.source, self.scenario = (
            values(rows, name)[first_rows] for name in ("source", "scenario")
        )
        self.reach = np.minimum.reduceat(values(rows, "reach"), first_rows)
        self.way_out = np.full(len(first_rows), cell.unreached, cell.weights.dtype)
        self.row_slots = search_idx * cell.size + np.searchsorted(
            cell.ids, values(rows, "node")
        )
        self.entries = np.flatnonzero(values(rows, "entry"))
        self.goals = self.row_slots[not_null_mask(rows, "max_cost")]
        # If all of a search's goals are in this cell, the highest goal cost bounds the search.
        local_goals = self.row_slots[
            not_null_mask(rows, "max_cost")
            & (values(rows, "goal_cell", -1) == cell.number)
        ]
        local_searches, goal_offsets = np.unique(
            local_goals // cell.size, return_index=True
        )

        queue = self._plant(rows.take(self.entries), self.row_slots[self.entries])
        min_entry_cost = np.minimum.reduceat(
            self.cost[self.row_slots], first_rows
        ).astype(float)
        reached = [queue]
        while len(queue):
            if len(local_searches):
                max_goal_cost = np.maximum.reduceat(
                    self.cost[local_goals], goal_offsets
                )
                self.reach[local_searches] = np.minimum(
                    self.reach[local_searches], max_goal_cost
                )
            frontier, queue = self._take_cheapest(queue, min_entry_cost)
            improved, is_new = self._accept(*self._offers(frontier))
            reached.append(improved[is_new])
            is_inside = cell.is_own[improved % cell.size]
            if self.stay_inside and len(exit_slots := improved[~is_inside]):
                np.minimum.at(
                    self.way_out, exit_slots // cell.size, self.cost[exit_slots]
                )
                self.reach = np.minimum(self.reach, self.way_out)
            to_enqueue = improved[is_inside & ~self.is_queued[improved]]
            self.is_queued[to_enqueue] = True
            queue = np.concatenate([queue, to_enqueue])
        self.reached = np.concatenate(reached)

    def is_within_reach(self, slots: np.ndarray) -> np.ndarray:
        """Return whether each slot has a label within its search's cost bound (``reach``)."""
        cost = self.cost[slots]
        return (cost != self.cell.unreached) & (
            cost <= self.reach[slots // self.cell.size]
        )

    def parents(self, slots: np.ndarray) -> np.ndarray:
        """Return each slot's predecessor slot, or -1 where the route enters the cell."""
        arc = self.arc[slots]
        pred = self.cell.tails[arc]
        return np.where(
            (arc != _NO_ARC) & self.cell.is_own[pred],
            slots - slots % self.cell.size + pred,
            -1,
        )

    def entry_rows(self, slots: np.ndarray) -> np.ndarray:
        """Return the index of the input row at which each slot's route enters the cell."""
        roots = slots.copy()
        active = np.arange(len(slots))
        while len(active):
            parent_slots = self.parents(roots[active])
            active = active[parent_slots >= 0]
            roots[active] = parent_slots[parent_slots >= 0]
        return self.entries[np.searchsorted(self.row_slots[self.entries], roots)]

    def labels(self, slots: np.ndarray) -> dict:
        """Return the search key, vertex id and label columns for the given slots."""
        search, vertex = np.divmod(slots, self.cell.size)
        arc = self.arc[slots]
        return {
            "source": self.source[search],
            "scenario": self.scenario[search],
            "node": self.cell.ids[vertex],
            "cost": self.cost[slots],
            "hops": self.hops[slots],
            "pred": pa.array(self.cell.ids[self.cell.tails[arc]], mask=arc == _NO_ARC),
        }

    def legs(
        self, slots: np.ndarray, entry_hops: np.ndarray, mask: np.ndarray
    ) -> pa.ListArray:
        """Return the ``(node, cost)`` path from the entry to each slot (exclusive), or null where ``mask`` is false."""
        sizes = np.where(mask, self.hops[slots] - entry_hops, 0)
        path_slots = np.empty(sizes.sum(), np.int64)
        slots = self.parents(slots[mask])
        positions = np.cumsum(sizes)[mask] - 1
        while (is_active := slots >= 0).any():
            path_slots[positions[is_active]] = slots[is_active]
            slots = self.parents(slots[is_active])
            positions = positions[is_active] - 1
        nodes = pa.StructArray.from_arrays(
            [self.cell.ids[path_slots % self.cell.size], self.cost[path_slots]],
            ["node", "cost"],
        )
        return to_list_array(nodes, sizes, is_null=~mask)

    def _plant(self, entries: pa.Table, slots: np.ndarray) -> np.ndarray:
        has_pred = not_null_mask(entries, "pred")
        preds = np.searchsorted(self.cell.ids, values(entries, "pred", 0)[has_pred])
        self.cost[slots], self.hops[slots], self.arc[slots] = (
            values(entries, "cost"),
            values(entries, "hops"),
            _NO_ARC,
        )
        self.arc[slots[has_pred]] = self.cell.first_arc[preds]
        self.is_queued[slots] = True
        return slots

    def _take_cheapest(
        self, queue: np.ndarray, min_entry_cost: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Dequeue the slots with the lowest cost relative to their search's minimum entry cost.

        The remaining labels are likely to improve again, so relaxing them now would mostly be wasted work.
        """
        frontier_size = max(_MIN_FRONTIER_SIZE, int(len(queue) * _FRONTIER_FRACTION))
        if frontier_size < len(queue):
            queue = queue[
                np.argpartition(
                    self.cost[queue] - min_entry_cost[queue // self.cell.size],
                    frontier_size,
                )
            ]
        self.is_queued[queue[:frontier_size]] = False
        return queue[:frontier_size], queue[frontier_size:]

    def _offers(self, frontier: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return candidate labels ``(slot, cost, hops, arc)`` along the frontier's open arcs.

        Candidates that cost more than the slot's current label or the search's cost bound are dropped.
        """
        cell = self.cell
        search, vertex = np.divmod(frontier, cell.size)
        frontier_idx, arc = expand_ranges(cell.first_arc[vertex], cell.degrees[vertex])
        search = search[frontier_idx]
        slot = search * cell.size + cell.heads[arc]
        weight = cell.weights[
            arc, self.scenario[search] if cell.weights.shape[1] > 1 else 0
        ]
        cost = self.cost[frontier][frontier_idx] + weight
        keep = cost <= np.minimum(self.cost[slot], self.reach[search])
        if cell.has_closures:
            keep &= cell.closed_in[arc] != self.scenario[search]
        keep = np.flatnonzero(keep)
        return (
            slot[keep],
            cost[keep],
            self.hops[frontier[frontier_idx[keep]]] + 1,
            arc[keep],
        )

    def _accept(self, slot, cost, hops, arc) -> tuple[np.ndarray, np.ndarray]:
        """Keep the minimum label per slot. Return the slots whose cost or hops improved, and a mask of the new ones."""
        old_cost = self.cost[slot]
        old_hops = self.hops[slot]
        # With duplicate slot indices any one write may take effect, so repeat until no candidate is better.
        candidates = slot, cost, hops, arc
        while len(candidates[0]):
            is_better = self._beats_label(*candidates)
            target_slots, *label = candidates = [
                column[is_better] for column in candidates
            ]
            self.cost[target_slots], self.hops[target_slots], self.arc[target_slots] = (
                label
            )
        is_improved = (self.arc[slot] == arc) & ((cost < old_cost) | (hops < old_hops))
        return slot[is_improved], old_cost[is_improved] == self.cell.unreached

    def _beats_label(self, slot, cost, hops, arc) -> np.ndarray:
        current_cost = self.cost[slot]
        current_hops = self.hops[slot]
        wins_tiebreak = (hops < current_hops) | (hops == current_hops) & (
            arc < self.arc[slot]
        )
        return (cost < current_cost) | (cost == current_cost) & wins_tiebreak

"""State for a batch of searches, and the step that advances all of them by one cell.

A search is keyed by ``(source, scenario)``. Its state has one row per vertex, with these columns:

``node``, ``cell``
    The vertex and the cell that owns it.
``cost``, ``hops``, ``pred``
    The best label so far, null for a goal not yet reached. The lexicographically smallest triple is kept.
``entry``
    Whether the best route enters the cell here. All other labels in a cell can be derived from its entries.
``pending``
    Whether this entry or goal is new, so that its cell must be processed.
``via``, ``path``
    If paths are requested, the entries and the ``(node, cost)`` pairs that precede this vertex. Only starts,
    goals and pending entries keep their ``path``. For a long route it is not stored at all, and is instead
    reconstructed from ``via`` after the search. ``via`` holds only the latest entries: a leading null means
    that the earlier ones are in the ``via`` of the entry after that null. This keeps row size bounded
    regardless of route length.
``max_cost``
    Set on goals only: the maximum acceptable cost for the goal.
``reach``, ``goal_cell``
    The cost bound of the search, and the cell of its goals if they are all in the same one.

The bound controller may defer a pending entry for one step by marking it as ``waiting`` instead.

A step rewrites the starts and goals of unfinished searches, and rewrites other rows only in regions that
receive a candidate label. The rest are spilled to :class:`SpilledState`. Once the paths of goals grow large,
they are stored separately and replaced with an empty ``path``, so that later steps do not shuffle them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from macadam.errors import NotConvergedError
from macadam.kernels.cell_search import cross_cell
from macadam.operators.routing.cells import CellGraph, region
from macadam.operators.routing.shelf import SpilledState
from macadam.operators.skew import lookup
from macadam.scratch import discard, materialize, materialize_observed

_log = logging.getLogger(__name__)

SEARCH_KEY = ["source", "scenario"]
MAX_STEPS = 10_000
# ``via`` is truncated once it reaches this length. Path reconstruction takes one join per truncation.
VIA_ENTRIES = 16

IS_GOAL = "max_cost IS NOT NULL"
IS_FOUND = "cost <= max_cost"
IS_MISSED = "cost IS NULL AND reach < max_cost"
IS_VIA_TRUNCATED = "size(via) > 0 AND get(via, 0) IS NULL"
IS_PATH_DEFERRED = "NOT entry AND cost IS NOT NULL AND size(path) = 0"
_HAS_INACTIVE_PATH = "NOT entry AND size(path) > 0"
_IS_UNFINISHED = f"pending OR {IS_MISSED}"
_IS_WAYPOINT = "max_cost IS NULL AND pred IS NOT NULL"

# Tie-break order for equal labels. A new candidate comes first because it has the more recent route.
# Only a settled label needs no further processing.
_OFFERED, _WAITING, _SETTLED = range(3)

# Finished searches are removed from the active state once they are the majority and number at least this many.
_RETIRE_FROM_SEARCHES = 256
# Goal paths are stored separately once their total vertex count reaches both the row count and this threshold.
DEFER_PATH_VERTEX_THRESHOLD = 20_000


@dataclass(frozen=True)
class SearchState:
    """The materialized rows of all searches, and the metrics observed while writing them.

    Attributes:
        pending: The number of pending rows.
        missed: The number of unreached goals that may lie beyond their search's bound.
        unspelled, abridged: The number of found goals with no ``path``, and how many of those have a
            truncated ``via``.
        searches, running: The approximate number of searches, and of unfinished searches.
        crossings, floods: The approximate number of (search, cell) pairs with a pending row, and how many
            of those are unbounded.
        regions: The regions with rows other than starts and goals.
        size, idle_stops: The number of rows, and of path vertices in them that no step will read.
        set_aside: Tables of ``(source, scenario, node, step, path)`` holding the deferred paths of goals.
    """

    rows: DataFrame
    pending: int
    missed: int
    unspelled: int
    abridged: int
    searches: int
    running: int
    crossings: int
    floods: int
    regions: list[int]
    size: int
    idle_stops: int
    set_aside: tuple[DataFrame, ...] = ()

    @classmethod
    def store(cls, graph: CellGraph, rows: DataFrame) -> SearchState:
        def approx_count_sql(key: str, condition: str = "true") -> str:
            return (
                f"approx_count_distinct(if({condition}, xxhash64({key}), NULL), 0.15)"
            )

        search_key = "source, scenario"
        search_cell_key = "source, scenario, cell"
        stored_rows, metrics = materialize_observed(
            rows,
            pending="count_if(pending)",
            missed=f"count_if({IS_MISSED})",
            unspelled=f"count_if({IS_FOUND} AND path IS NULL)",
            abridged=f"count_if({IS_FOUND} AND path IS NULL AND {IS_VIA_TRUNCATED})",
            searches=approx_count_sql(search_key),
            running=approx_count_sql(search_key, _IS_UNFINISHED),
            crossings=approx_count_sql(search_cell_key, "pending"),
            floods=approx_count_sql(
                search_cell_key, f"pending AND reach = {graph.cost_limit()}"
            ),
            regions=f"collect_set(if({_IS_WAYPOINT}, {region()}, NULL))",
            size="count(*)",
            idle_stops=f"coalesce(sum(if({_HAS_INACTIVE_PATH}, size(path), 0)), 0)",
        )
        return cls(stored_rows, **metrics)


def first_rows(
    graph: CellGraph,
    starts: DataFrame,
    goals: DataFrame | None = None,
    paths: bool = False,
) -> DataFrame:
    """Build the initial state, with one row per start and goal and no search bound yet."""
    cost_type = graph.cost_type
    vertex_cols = (
        "bigint(source) AS source",
        "bigint(scenario) AS scenario",
        "bigint(node) AS node",
        "cell",
    )
    label_sql = f"struct({cost_type}(cost) AS cost, bigint(hops) AS hops) AS label"
    rows = starts.selectExpr(*vertex_cols, label_sql, f"{cost_type}(NULL) AS max_cost")
    if goals is not None:
        rows = rows.unionByName(
            goals.selectExpr(
                *vertex_cols, "NULL AS label", f"{cost_type}(max_cost) AS max_cost"
            )
        )
    initial_path = "array()" if paths else "NULL"
    return (
        rows.groupBy(*SEARCH_KEY, "node", "cell")
        .agg(F.expr("min(label) AS label"), F.expr("max(max_cost) AS max_cost"))
        .selectExpr(
            "* EXCEPT (label)",
            "label.*",
            "bigint(NULL) AS pred",
            "label IS NOT NULL AS entry",
            "true AS pending",
            f"cast({initial_path} AS array<bigint>) AS via",
            f"cast({initial_path} AS {path_type(graph)}) AS path",
        )
    )


def with_fixed_search_bound(
    graph: CellGraph, rows: DataFrame, max_cost: float | None = None
) -> DataFrame:
    """Bound all searches by ``max_cost``, or leave them unbounded if it is ``None``."""
    return rows.selectExpr(
        "*", f"{graph.cost_limit(max_cost)} AS reach", "int(NULL) AS goal_cell"
    )


def run_until_converged(
    graph: CellGraph,
    rows: DataFrame,
    max_steps: int,
    controller: Callable[[SearchState, int], DataFrame] | None = None,
) -> SearchState:
    """Iterate until no row is pending and no goal can lie beyond its search's bound."""
    state = SearchState.store(graph, rows)
    spilled_state = SpilledState()
    finished_states = []
    deferred_paths = []
    step = 0
    while state.pending or state.missed:
        if step == max_steps:
            raise NotConvergedError(f"The search is unfinished after {max_steps} steps")
        _log.info(
            "Step %d: about %d searches have %d cells to cross",
            step,
            state.running,
            state.crossings,
        )
        stored_rows = state.rows
        should_evict_finished = state.searches - state.running >= max(
            state.running, _RETIRE_FROM_SEARCHES
        )
        if should_evict_finished:
            running_keys = materialize(
                stored_rows.filter(_IS_UNFINISHED).select(*SEARCH_KEY).distinct()
            )
            finished_states.append(
                replace(
                    state,
                    rows=lookup(stored_rows, running_keys, SEARCH_KEY, "left_anti"),
                )
            )
            state = replace(
                state,
                rows=lookup(stored_rows, running_keys, SEARCH_KEY, "left_semi"),
                searches=state.running,
            )
        elif state.idle_stops >= max(state.size, DEFER_PATH_VERTEX_THRESHOLD):
            inactive_paths = stored_rows.filter(_HAS_INACTIVE_PATH).selectExpr(
                *SEARCH_KEY, "node", f"{step} AS step", "path"
            )
            deferred_paths.append(materialize(inactive_paths))
            state = replace(
                state,
                rows=stored_rows.withColumn(
                    "path", F.expr(f"if({_HAS_INACTIVE_PATH}, array(), path)")
                ),
            )
        active_rows = controller(state, step) if controller else state.rows
        state = _advance(graph, replace(state, rows=active_rows), spilled_state)
        if not should_evict_finished:
            discard(stored_rows)
        if active_rows is not stored_rows:
            discard(active_rows)
        step += 1
    parts = [*finished_states, state]
    return replace(
        state,
        rows=reduce(
            DataFrame.unionByName, [part.rows for part in parts] + spilled_state.take()
        ),
        unspelled=sum(part.unspelled for part in parts),
        abridged=sum(part.abridged for part in parts),
        searches=parts[0].searches,
        set_aside=tuple(deferred_paths),
    )


def relax_cells(graph: CellGraph, rows: DataFrame, searches: int) -> DataFrame:
    """Compute candidate labels for the borders and goals of each cell from its pending entries."""
    next_via = (
        f"concat(if(size(via) >= {VIA_ENTRIES}, array(bigint(NULL)), via), array(node))"
    )
    entries_and_goals = rows.filter(f"entry OR {IS_GOAL}").selectExpr(
        "* EXCEPT (via, path)",
        f"if(pending, {next_via}, NULL) AS via",
        "if(pending, path, NULL) AS path",
    )
    cost_type = graph.cost_type
    path_ddl = path_type(graph)
    schema = f"""{label_schema(graph)}, cell int, entry boolean, pending boolean, max_cost {cost_type}, reach {cost_type},
                 goal_cell int, via array<bigint>, path {path_ddl}, leg {path_ddl}"""
    candidates = graph.visit(entries_and_goals, searches, cross_cell, schema)
    return (
        candidates
        if graph.hub_arcs is None
        else candidates.unionByName(_relax_hub_arcs(graph.hub_arcs, entries_and_goals))
    )


def label_schema(graph: CellGraph) -> str:
    """Return the DDL schema for the search key, vertex and label columns."""
    return f"source bigint, scenario bigint, node bigint, cost {graph.cost_type}, hops bigint, pred bigint"


def path_type(graph: CellGraph) -> str:
    """Return the DDL type of the ``path`` column."""
    return f"array<struct<node: bigint, cost: {graph.cost_type}>>"


def _advance(graph: CellGraph, state: SearchState, shelf: SpilledState) -> SearchState:
    rows = state.rows.drop("waiting")
    candidates = relax_cells(graph, rows, state.searches).selectExpr(
        "* EXCEPT (path, leg)", "concat(path, leg) AS path", f"{_OFFERED} AS standing"
    )
    if "waiting" in state.rows.columns:
        waiting_rows = state.rows.filter("waiting").selectExpr(
            "* EXCEPT (waiting)", f"{_WAITING} AS standing"
        )
        candidates = candidates.unionByName(waiting_rows)
    # A search that has missed a goal will restart from all its entries, so those must not be spilled.
    if graph.has_regions and not state.missed:
        candidates, metrics = materialize_observed(
            candidates, regions=f"collect_set({region()})"
        )
        if idle_regions := set(state.regions).difference(metrics["regions"]):
            should_spill = F.expr(_IS_WAYPOINT) & F.expr(region()).isin(idle_regions)
            null_path = lit(None).cast(path_type(graph))
            shelf.put(
                rows.filter(should_spill).withColumns(
                    {"pending": lit(False), "path": null_path}
                )
            )
            rows = rows.filter(~should_spill)
        rows = reduce(DataFrame.unionByName, shelf.take(metrics["regions"]), rows)
    next_state = SearchState.store(graph, _merge_best_labels(rows, candidates))
    discard(candidates)
    return next_state


def _relax_hub_arcs(hub_arcs: DataFrame, entries_and_goals: DataFrame) -> DataFrame:
    """Compute candidate labels along the arcs of newly labelled hubs, using a join to spread the work across tasks."""
    candidate_exprs = {
        "node": "dst",
        "cell": "dst_cell",
        "cost": "cost + weights[if(size(weights) > 1, int(scenario), 0)]",
        "hops": "hops + 1",
        "pred": "src",
        "max_cost": "NULL",
        "leg": "array(struct(node, cost))",
    }
    return (
        entries_and_goals.filter("pending AND entry")
        .join(hub_arcs, F.expr("node = src AND NOT closed_in <=> scenario"))
        .withColumns({name: F.expr(expr) for name, expr in candidate_exprs.items()})
        .filter("cost <= reach")
        .select(*entries_and_goals.columns, "leg")
    )


def _merge_best_labels(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Merge candidates into the state, keeping the best label per search and vertex. ``standing`` breaks ties."""
    vertex_key = (*SEARCH_KEY, "node", "cell")

    def pack_labels(df: DataFrame, priority: int | str) -> DataFrame:
        label_sql = f"if(cost IS NULL, NULL, struct(cost, hops, pred, {priority} AS standing, entry, via, path))"
        return df.selectExpr(
            *vertex_key, "reach", "goal_cell", "max_cost", f"{label_sql} AS label"
        )

    agg_exprs = (
        "min(label) AS best",
        "min(max_cost) AS max_cost",
        "min(reach) AS reach",
        "max(goal_cell) AS goal_cell",
    )
    is_pending = f"(best.entry AND best.standing != {_SETTLED}) <=> true"
    return (
        pack_labels(rows, _SETTLED)
        .unionByName(pack_labels(candidates, "standing"))
        .groupBy(*vertex_key)
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "* EXCEPT (best)",
            *(f"best.{name}" for name in ("cost", "hops", "pred", "via")),
            f"if({is_pending} OR {IS_GOAL} OR best.pred IS NULL, best.path, NULL) AS path",
            "best.entry <=> true AS entry",
            f"{is_pending} AS pending",
        )
    )

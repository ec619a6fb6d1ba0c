"""Minimum spanning forest, and detection of bridges and dead-end branches based on it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    count_if,
    expr,
    isnull,
    monotonically_increasing_id,
)

from macadam.kernels.connectivity import grow_forest, peel_block
from macadam.operators.network.graph import RoadGraph
from macadam.operators.ordering import with_next_value
from macadam.operators.skew import semi_join_on_keys, lookup
from macadam.operators.topology.blocks import (
    fits_one_block,
    map_blocks,
    with_endpoint_degrees,
)
from macadam.operators.topology.components import label_components, relabel
from macadam.operators.topology.pointers import resolve_roots
from macadam.scratch import materialize, materialize_counted

_LINK_COLUMNS = ("node_a", "node_b", "dist_mm", "place")
_FOREST_SCHEMA = (
    ", ".join(f"{name} bigint" for name in (*_LINK_COLUMNS, "tree_a", "tree_b"))
    + ", chosen boolean"
)
_PEELING_SCHEMA = (
    ", ".join(f"{name} bigint" for name in _LINK_COLUMNS) + ", through boolean"
)
_MARK_COLUMNS = ("mark_0", "mark_1")


def spanning_forest(links: DataFrame) -> DataFrame:
    """Return the links of the minimum spanning forest, breaking ties by the smaller ``node_a``, then ``node_b``.

    Uses Boruvka's algorithm: the minimum-weight link leaving a tree is always in the forest. Each block
    applies this rule locally for as long as it can. If the remaining links do not fit into one block,
    a global round at least halves the number of trees.
    """
    links, link_count = materialize_counted(
        links.selectExpr(*_LINK_COLUMNS, "node_a AS tree_a", "node_b AS tree_b")
    )
    forest_parts = [links.filter("false")]
    while link_count:
        links_with_degrees = with_endpoint_degrees(links, "tree_a", "tree_b")
        block_results = map_blocks(
            links_with_degrees,
            link_count,
            ["place", "node_a", "node_b"],
            grow_forest,
            _FOREST_SCHEMA,
        )
        block_results, link_count = materialize_counted(block_results, "NOT chosen")
        forest_parts.append(block_results.filter("chosen"))
        links = block_results.filter("NOT chosen").drop("chosen")
        if not fits_one_block(links, link_count):
            min_links = materialize(_min_link_per_tree(links))
            forest_parts.append(min_links)
            tree_labels = label_components(
                min_links.selectExpr("tree_a AS node_a", "tree_b AS node_b", "place")
            )
            links, link_count = materialize_counted(
                relabel(links, tree_labels, "tree_a", "tree_b").filter(
                    "tree_a != tree_b"
                )
            )
    return reduce(
        DataFrame.unionByName, (part.select(*_LINK_COLUMNS) for part in forest_parts)
    )


def critical_links(graph: RoadGraph) -> DataFrame:
    """Return ``(node_a, node_b, cut_off)`` for each bridge (cut edge), with the vertex count of its smaller side."""
    return (
        _aggregate_subtrees(graph.links)
        .filter("NOT on_cycle")
        .selectExpr(
            "least(parent, child) AS node_a",
            "greatest(parent, child) AS node_b",
            "least(vertices_below, vertices_above) AS cut_off",
        )
    )


def cul_de_sac_trees(graph: RoadGraph) -> DataFrame:
    """Return ``(node_id, root_id, hops, dist_mm)`` for each vertex outside the graph's 2-core.

    The 2-core, or through network, consists of the vertices on or between cycles. ``root_id`` is the
    vertex at which the branch attaches to it. The last three columns are null in acyclic components.
    """
    unresolved_links, core_vertices = _classify_links_in_blocks(graph.links)
    # A tree link with no cycle on one side leads into a dead-end branch.
    directed_links = _aggregate_subtrees(unresolved_links).selectExpr(
        "dist_mm",
        "place",
        """stack(2, child, parent, cycle_ends_below, cycle_ends_above,
                    parent, child, cycle_ends_above, cycle_ends_below) AS (id, next, behind, ahead)""",
    )
    towards_core_sql = "behind = 0 AND ahead > 0"
    parent_pointers = (
        directed_links.filter("behind + ahead > 0")
        .groupBy("id")
        .agg(
            expr(f"max(if({towards_core_sql}, next, NULL)) AS next"),
            expr(f"max(if({towards_core_sql}, dist_mm, 0)) AS dist_mm"),
            expr(f"count_if({towards_core_sql}) AS hops"),
            expr("min(place) AS place"),
        )
    )
    branch_roots = resolve_roots(parent_pointers, sums=["hops", "dist_mm"]).selectExpr(
        "id AS node_id", "root AS root_id", "int(hops) AS hops", "dist_mm"
    )
    candidates = graph.vertices.select("node_id").join(
        core_vertices, "node_id", "left_anti"
    )
    return candidates.join(branch_roots, "node_id", "left").filter("NOT hops <=> 0")


def _classify_links_in_blocks(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the links that no block can prove to be in the 2-core, and the endpoint ``node_id`` of all others.

    Most cycles are local, so few links remain unresolved. Where one touches a known core vertex, a self-loop
    is added to represent that vertex's cycles.
    """
    links, link_count = materialize_counted(links.select(*_LINK_COLUMNS))
    classified = materialize(
        map_blocks(
            links,
            link_count,
            ["place", "node_a", "node_b"],
            peel_block,
            _PEELING_SCHEMA,
        )
    )
    unresolved_links = classified.filter("NOT through").drop("through")
    endpoints_sql = "explode(array(node_a, node_b)) AS node_id"
    core_vertices = classified.filter("through").selectExpr(endpoints_sql).distinct()
    boundary_vertices = semi_join_on_keys(
        core_vertices, unresolved_links.selectExpr(endpoints_sql), "node_id"
    )
    self_loops = boundary_vertices.selectExpr("node_id AS node_a", "node_id AS node_b")
    return (
        unresolved_links.unionByName(self_loops, allowMissingColumns=True),
        core_vertices,
    )


def _min_link_per_tree(links: DataFrame) -> DataFrame:
    links_by_tree = links.selectExpr(
        "explode(array(tree_a, tree_b)) AS tree",
        "struct(dist_mm, * EXCEPT (dist_mm)) AS link",
    )
    return (
        links_by_tree.groupBy("tree")
        .agg(F.min("link").alias("link"))
        .select("link.*")
        .distinct()
    )


def _aggregate_subtrees(links: DataFrame) -> DataFrame:
    """Return each link of a rooted spanning forest, with totals for its subtree and for the rest of its tree.

    An Euler tour traverses each link twice and visits the link's whole subtree in between. Subtree totals
    are therefore differences of cumulative sums along the tour, regardless of tree depth.

    Returns:
        ``parent``, ``child``, ``dist_mm``, ``place``, ``on_cycle``, and the counts ``vertices`` and
        ``cycle_ends`` (endpoints of non-tree links), each suffixed ``_below`` (subtree) and ``_above`` (rest).
    """
    links = materialize(links.select(*_LINK_COLUMNS))
    forest = spanning_forest(links.filter("node_a != node_b"))
    forest = materialize(forest.withColumn("link_no", monotonically_increasing_id()))
    tour = _build_euler_tour(
        forest, links.join(forest, ["node_a", "node_b"], "left_anti")
    )
    suffix_totals = resolve_roots(
        tour, sums=["steps", "vertices", "cycle_ends"], xors=_MARK_COLUMNS
    )
    tree_totals = suffix_totals.groupBy("root").agg(
        F.max("vertices").alias("vertices"), F.max("cycle_ends").alias("cycle_ends")
    )
    subtree_totals = suffix_totals.groupBy(expr("id div 2").alias("link_no")).agg(
        F.max("root").alias("root"),
        expr("max_by(id % 2 = 0, steps) AS descends"),
        expr("max(vertices) - min(vertices) AS vertices_below"),
        expr("max(cycle_ends) - min(cycle_ends) AS cycle_ends_below"),
        expr(
            " OR ".join(f"bit_xor({hash_col}) != 0" for hash_col in _MARK_COLUMNS)
        ).alias("on_cycle"),
    )
    return lookup(
        forest.join(subtree_totals, "link_no"), tree_totals, "root"
    ).selectExpr(
        "if(descends, node_a, node_b) AS parent",
        "if(descends, node_b, node_a) AS child",
        "dist_mm",
        "place",
        "on_cycle",
        "vertices_below",
        "vertices - vertices_below AS vertices_above",
        "cycle_ends_below",
        "cycle_ends - cycle_ends_below AS cycle_ends_above",
    )


def _build_euler_tour(forest: DataFrame, non_tree_links: DataFrame) -> DataFrame:
    """Build each tree's Euler tour as a linked list. Step ``2n`` traverses link ``n`` from a to b, ``2n + 1`` back.

    Each vertex's counts are attached to exactly one incoming step. Each non-tree link XORs the same 128-bit
    hash into both endpoints, so a subtree's hashes cancel out exactly when no non-tree link leaves it,
    barring hash collisions.
    """
    hash_exprs = (
        f"xxhash64({seed}, node_a, node_b) AS {hash_col}"
        for seed, hash_col in enumerate(_MARK_COLUMNS)
    )
    steps = forest.selectExpr(
        "place",
        "stack(2, node_a, 2 * link_no, node_b, 2 * link_no + 1) AS (node_id, leaving)",
    )
    roots = (
        label_components(forest)
        .filter("node_id = component_id")
        .selectExpr("node_id", "true AS is_root")
    )
    vertices = (
        non_tree_links.selectExpr(
            "explode(array(node_a, node_b)) AS node_id", *hash_exprs
        )
        .unionByName(steps, allowMissingColumns=True)
        .groupBy("node_id")
        .agg(
            F.min("leaving").alias("first"),
            count_if(isnull("leaving")).alias("cycle_ends"),
            *(bit_xor(hash_col).alias(hash_col) for hash_col in _MARK_COLUMNS),
        )
        .join(roots, "node_id", "left")
    )
    return (
        with_next_value(steps, "node_id", "leaving", "leaving", "following")
        .transform(lookup, vertices, "node_id")
        .selectExpr(
            "leaving ^ 1 AS id",
            "coalesce(following, if(is_root, NULL, first)) AS next",
            "place",
            "1 AS steps",
            "if(following IS NULL, 1, 0) AS vertices",
            *(
                f"if(following IS NULL, coalesce({name}, 0), 0) AS {name}"
                for name in ("cycle_ends", *_MARK_COLUMNS)
            ),
        )
    )

"""Near-duplicate document clustering using an inverted index on MinHash signature coordinates.

Texts with identical shingle sets are deduplicated into one *node*, which is indexed under each
``(coordinate, value)`` pair of its signature. Prefix filtering keeps only enough of a node's shortest posting
lists that any node with the required number of collisions has one of them in its own prefix.

Posting lists are never expanded into pairs. Nodes that share lists are partitioned into *tiles* of bounded
size. Each task counts collisions within one tile or between two, verifies them against the full shingle sets
and returns only edges that merge components. The first pass self-joins each tile, which connects most of even
a very large cluster. The second pass joins across tiles for every list that still spans multiple components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    mode,
    xxhash64,
)

from macadam.llm.batches import map_column
from macadam.llm.frames import (
    store,
    materialize_with_row_ids,
    text_or_empty,
    expand_struct,
    join_row_results,
)
from macadam.llm.minhash import MinHash
from macadam.operators.skew import lookup
from macadam.operators.topology.components import label_components, relabel
from macadam.scratch import discard
from macadam.session import get_shuffle_partitions

TILE_TEXTS = 384

# Bytes per tile slot. Longer texts take up proportionally more slots.
_TILE_SLOT_BYTES = 8_192
_SKETCH_SCHEMA = "n_shingles bigint, digest binary, signature array<bigint>"


def group_near_duplicates(
    documents: DataFrame, minhash: MinHash | None = None, tile_texts: int = TILE_TEXTS
) -> DataFrame:
    """Cluster documents ``(doc_id, text)`` into connected components by shingle set similarity.

    Texts are tokenized on ASCII whitespace, ignoring ASCII case. ``tile_texts`` is the approximate number of
    texts per tile and does not affect the result.

    Adds or replaces ``n_shingles``, ``component_id`` (the cluster's minimum ``doc_id``) and ``kept``. Every input
    row is returned, and ``kept`` is true for exactly one row per cluster: the one with the minimum ID, even with
    duplicate rows or IDs. Null IDs sort last. A text that is null or has no words forms its own cluster. Texts
    are never truncated, and an empty input produces an empty result.
    """
    minhash = minhash or MinHash()
    indexed_df, row_id_col = materialize_with_row_ids(documents)
    texts = indexed_df.select(
        col(row_id_col).alias("node"), "doc_id", text_or_empty("text").alias("text")
    )

    sketches = store(
        expand_struct(
            texts, map_column(col("text"), lambda: minhash.sketch, _SKETCH_SCHEMA)
        ).drop("text")
    )
    unique_sketches = store(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("node").alias("node"), first("signature").alias("signature"))
    )
    canonical_mapping = lookup(
        sketches.drop("signature"),
        unique_sketches.selectExpr("digest", "node AS original"),
        "digest",
        "left",
    )
    members = store(
        canonical_mapping.selectExpr(
            "* EXCEPT (original)", "coalesce(original, node) AS component"
        )
    )
    discard(sketches)
    prefixes = store(_build_prefix_filter(unique_sketches, minhash.min_collisions))
    discard(unique_sketches)
    tile_load = expr(
        f"greatest(octet_length(text) / {_TILE_SLOT_BYTES}, 1) / {tile_texts}"
    )
    candidates = store(
        prefixes.join(texts.drop("doc_id"), "node").withColumn(
            "load", tile_load.cast("decimal(28, 9)")
        )
    )

    clustered = store(
        relabel(members, _find_duplicate_components(candidates, minhash), "component")
    )
    discard(members, prefixes, candidates)
    representatives = clustered.groupBy("component").agg(
        expr("min(struct(doc_id IS NULL, doc_id, digest, node)) AS first")
    )
    results = lookup(clustered, representatives, "component").selectExpr(
        "node",
        "n_shingles",
        "first.doc_id AS component_id",
        "node = first.node AS kept",
    )
    return join_row_results(indexed_df, row_id_col, results)


def _build_prefix_filter(signatures: DataFrame, min_collisions: int) -> DataFrame:
    """Return ``(node, prefix, leader)`` for nodes in at least ``min_collisions`` shared posting lists.

    ``leader`` is the minimum node ID across the posting lists in the prefix.
    """
    postings = signatures.select("node", explode("signature").alias("key"))
    shared_keys = (
        postings.groupBy("key")
        .agg(count("*").alias("size"), F.min("node").alias("leader"))
        .filter("size > 1")
    )
    return (
        lookup(postings, shared_keys.hint("shuffle_hash"), "key")
        .groupBy("node")
        .agg(expr("sort_array(collect_list(struct(size, key, leader))) AS lists"))
        .filter(f"size(lists) >= {min_collisions}")
        .selectExpr(
            "node", f"slice(lists, 1, size(lists) - {min_collisions} + 1) AS lists"
        )
        .selectExpr("node", "lists.key AS prefix", "array_min(lists.leader) AS leader")
    )


def _find_duplicate_components(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``(node_id, component_id)`` for candidates that have at least one near duplicate."""
    tiled = store(
        _assign_tiles(
            candidates.drop("text").withColumn("component", col("node")), "leader"
        )
    )
    # Replicate the leader to each of its tiles so that they can merge into one component.
    assignments = tiled.selectExpr(
        "explode(array(node, leader)) AS node", "tile"
    ).distinct()
    edges = _verify_candidate_pairs(
        assignments.selectExpr("*", "node AS component", "tile AS meeting"),
        candidates,
        minhash,
    )
    components = label_components(edges)

    postings = relabel(tiled, components, "component").selectExpr(
        "* EXCEPT (prefix)", "explode(prefix) AS key"
    )
    unresolved_keys = (
        postings.groupBy("key")
        .agg(
            expr("min(component) < max(component) AND min(tile) < max(tile) AS is_open")
        )
        .filter("is_open")
    )
    pending_nodes = store(
        lookup(postings, unresolved_keys, "key", "left_semi")
        .groupBy("node", "leader", "load", "component")
        .agg(collect_list("key").alias("keys"))
    )
    if not pending_nodes.isEmpty():
        cross_tile_edges = _verify_candidate_pairs(
            _replicate_across_tiles(pending_nodes), candidates, minhash
        )
        components = label_components(edges.unionByName(cross_tile_edges))
    discard(tiled, pending_nodes)
    return components


def _assign_tiles(nodes: DataFrame, *keys: str) -> DataFrame:
    """Add a ``tile`` column by hashing ``keys``, salting groups whose total load exceeds one tile."""
    salt_counts = nodes.groupBy(*keys).agg(expr("bigint(ceil(sum(load))) AS salts"))
    return (
        lookup(nodes, salt_counts, keys)
        .withColumn("tile", xxhash64(*keys, expr("pmod(node, salts)")))
        .drop("salts")
    )


def _replicate_across_tiles(pending_nodes: DataFrame) -> DataFrame:
    """Replicate each node once per tile that may hold a node from another component with a shared key.

    A component that fills at least a quarter of a tile (a ``bloc``) gets dedicated tiles, which are never
    compared with each other.
    """
    component_blocs = pending_nodes.groupBy("component").agg(
        expr("if(sum(load) >= 0.25, component, NULL) AS bloc")
    )
    tiled = store(
        _assign_tiles(
            lookup(pending_nodes, component_blocs, "component"), "leader", "bloc"
        )
    )
    postings = tiled.selectExpr(
        "node", "component", "tile", "bloc", "explode(keys) AS key"
    )
    tile_keys = store(_get_distinct_tile_keys(tiled))
    largest_blocs = tile_keys.groupBy("key").agg(mode("bloc", True).alias("largest"))
    target_tiles = lookup(tile_keys, largest_blocs, "key").filter(
        "bloc IS NULL OR bloc != largest"
    )
    tile_pairs = (
        lookup(
            tile_keys,
            target_tiles.selectExpr("key", "tile AS host", "bloc AS host_bloc"),
            "key",
        )
        .filter("(bloc = host_bloc) IS NOT TRUE")
        .withColumn(
            "meeting", expr("xxhash64(least(tile, host), greatest(tile, host))")
        )
        .selectExpr("key", "meeting", "explode(array(tile, host)) AS tile")
        .groupBy("key", "tile")
        .agg(collect_set("meeting").alias("meetings"))
    )
    return (
        postings.join(tile_pairs, ["key", "tile"])
        .groupBy("node", "component", "tile")
        .agg(expr("array_distinct(flatten(collect_set(meetings))) AS meetings"))
        .selectExpr("node", "component", "tile", "explode(meetings) AS meeting")
    )


def _get_distinct_tile_keys(tiled: DataFrame) -> DataFrame:
    """Return distinct ``(key, tile, bloc)`` rows. Near duplicates share keys, so deduplicate before exploding."""
    keys_by_tile = tiled.groupBy("tile", "bloc").agg(
        expr("array_distinct(flatten(collect_list(keys))) AS keys")
    )
    return keys_by_tile.selectExpr("explode(keys) AS key", "tile", "bloc")


def _verify_candidate_pairs(
    assignments: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the verified edges for each ``meeting``, the grouping key for a single tile or a tile pair."""
    with_text = lookup(assignments, candidates.select("node", "prefix", "text"), "node")
    partitioned = with_text.repartition(
        get_shuffle_partitions(assignments.sparkSession), "meeting"
    )
    return store(
        partitioned.groupBy("meeting").applyInArrow(
            lambda table: minhash.link(table), "node_a long, node_b long"
        )
    )

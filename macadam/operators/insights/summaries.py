"""Map summary reports: editor activity, road tag usage and network length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr, lit

from macadam.functions.geo import has_valid_coordinates
from macadam.operators.network.edges import located_segments
from macadam.operators.skew import lookup


def editor_summary(nodes: DataFrame, roads: DataFrame) -> DataFrame:
    """Aggregate ``nodes``, ``vertices``, ``unlocated_vertices``, ``roads`` and ``last_edited_at`` by last editor."""
    ref_sql = "struct(ref AS node_id, coalesce(get(refs, i - 1), get(refs, i + 1)) IS NOT NULL AS on_edge)"
    node_refs = roads.selectExpr(
        "way_id", f"inline(transform(refs, (ref, i) -> {ref_sql}))"
    ).filter("node_id IS NOT NULL")
    node_edits = nodes.select(
        "node_id", "editor_id", "edited_at", has_valid_coordinates().alias("located")
    )
    per_node = node_edits.join(
        node_refs.groupBy("node_id").agg(bool_or("on_edge").alias("is_vertex")),
        "node_id",
        "left",
    )
    per_road = (
        lookup(node_refs, node_edits, "node_id")
        .select("editor_id", "way_id")
        .distinct()
    )
    return (
        per_node.unionByName(per_road, allowMissingColumns=True)
        .groupBy("editor_id")
        .agg(
            expr("count(node_id) AS nodes"),
            expr("count_if(is_vertex) AS vertices"),
            expr("count_if(is_vertex AND NOT located) AS unlocated_vertices"),
            expr("count(way_id) AS roads"),
            expr("max(edited_at) AS last_edited_at"),
        )
    )


def road_tag_usage(roads: DataFrame) -> DataFrame:
    """Aggregate ``roads``, ``distinct_values``, ``top_value`` and ``top_value_roads`` by tag key."""
    # Each road emits one null-valued row per distinct key, plus one row per distinct key-value pair.
    keys_sql = "transform(array_distinct(tags.k), k -> named_struct('k', k, 'v', string(NULL)))"
    tags_sql = "array_distinct(filter(tags, tag -> tag.v IS NOT NULL))"
    return (
        roads.selectExpr(f"inline(concat({keys_sql}, {tags_sql}))")
        .filter("k IS NOT NULL")
        .groupBy(col("k").alias("tag_key"), "v")
        .count()
        .groupBy("tag_key")
        .agg(
            expr("max(if(v IS NULL, count, 0)) AS roads"),
            expr("count(v) AS distinct_values"),
            expr("min(if(v IS NULL, NULL, struct(-count, v))).v AS top_value"),
            expr("max(if(v IS NULL, 0, count)) AS top_value_roads"),
        )
    )


def network_length_summary(roads: DataFrame, nodes: DataFrame) -> DataFrame:
    """Aggregate ``roads``, located ``segments`` and ``length_mm`` by class and one-way flag, by class, and overall."""
    segments = located_segments(roads, nodes, "highway", "one_way").selectExpr(
        "highway", "one_way", "dist_mm"
    )
    details = (
        segments.unionByName(
            roads.select("highway", "one_way"), allowMissingColumns=True
        )
        .groupBy("highway", "one_way")
        .agg(
            expr("count_if(dist_mm IS NULL) AS roads"),
            expr("count(dist_mm) AS segments"),
            expr("sum(dist_mm) AS length_mm"),
        )
    )
    sum_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("roads", "segments", "length_mm")
    ]
    by_class = details.groupingSets(
        [["highway", "one_way"], ["highway"]], "highway", "one_way"
    ).agg(
        expr("if(grouping(one_way) = 0, 'detail', 'class') AS grouping_level"),
        *sum_exprs,
    )
    # Compute the grand total separately: a rollup would omit it for a map without roads.
    total = details.agg(lit("total").alias("grouping_level"), *sum_exprs)
    summary = by_class.unionByName(total, allowMissingColumns=True)
    return summary.select(
        "grouping_level", "highway", "one_way", "roads", "segments", "length_mm"
    )

"""Data quality checks for map faults that would silently distort the road graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count_distinct,
    explode,
    expr,
    lit,
    size,
    when,
)

from macadam.functions.parsing import parse_coordinate, parse_id
from macadam.functions.tags import BOTH, FORWARD, tag_value, normalized_direction
from macadam.operators.network.elements import get_latest_nodes
from macadam.operators.skew import lookup
from macadam.scratch import materialize


def validate_map(raw_nodes: DataFrame, roads: DataFrame) -> DataFrame:
    """Return ``(element_kind, element_id, fault)`` for each failed check on a current node or road."""
    has_valid_id = parse_id("node_id").isNotNull()
    nodes = get_latest_nodes(
        raw_nodes.withColumns(
            {"lat": parse_coordinate("lat"), "lon": parse_coordinate("lon")}
        )
    )
    node_checks = {
        "bad_id": ~has_valid_id,
        "missing_coordinate": expr("lat IS NULL OR lon IS NULL") & has_valid_id,
        "out_of_range": expr("abs(lat) > 90 OR abs(lon) > 180") & has_valid_id,
    }
    tag_keys = array_compact("tags.k")
    way_checks = {
        "too_short": expr("refs IS NULL OR size(refs) < 2"),
        "bad_reference": expr("exists(refs, ref -> ref IS NULL)"),
        "doubled_reference": expr(
            "array_contains(transform(refs, (ref, i) -> ref = get(refs, i + 1)), true)"
        ),
        "repeated_key": size(array_distinct(tag_keys)) < size(tag_keys),
    }
    return _find_faults(nodes, "node", node_checks).unionByName(
        _find_faults(roads, "way", way_checks)
    )


def dangling_references(roads: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(way_id, ref_no, missing_id, roads_affected)`` for each non-null reference with no matching node."""
    references = roads.selectExpr(
        "way_id", "posexplode(refs) AS (ref_no, missing_id)"
    ).filter("missing_id IS NOT NULL")
    dangling = materialize(
        lookup(
            references,
            nodes.selectExpr("node_id AS missing_id"),
            "missing_id",
            "left_anti",
        )
    )
    road_counts = dangling.groupBy("missing_id").agg(
        count_distinct("way_id").alias("roads_affected")
    )
    return lookup(dangling, road_counts, "missing_id")


def oneway_audit(roads: DataFrame) -> DataFrame:
    """Return the roads whose direction in the graph (``job_direction``) differs from the mapper's likely intent."""
    return roads.select(
        "way_id",
        tag_value("oneway").alias("oneway_value"),
        when(col("one_way"), FORWARD).otherwise(BOTH).alias("job_direction"),
        normalized_direction().alias("usual_direction"),
    ).filter("job_direction != usual_direction")


def _find_faults(
    elements: DataFrame, kind: str, checks: dict[str, Column]
) -> DataFrame:
    faults = array(*(when(condition, fault) for fault, condition in checks.items()))
    return elements.select(
        lit(kind).alias("element_kind"),
        col(f"{kind}_id").cast("string").alias("element_id"),
        explode(faults).alias("fault"),
    ).filter("fault IS NOT NULL")

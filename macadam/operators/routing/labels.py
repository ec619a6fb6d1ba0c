"""Bellman-Ford relaxation, one hop per iteration, for hop-limited queries.

A label ``(source, node_id, cost, hops, pred)`` is the best known route from a source to a vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from macadam.operators.skew import semi_join_on_keys
from macadam.scratch import discard, materialize, materialize_counted

_KEY = ["source", "node_id"]
_ROUTE_STRUCT = "struct(cost, hops, pred)"


def initialize_labels(sources: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return a zero-cost label for each distinct ``node_id`` in ``sources`` that is a vertex."""
    return semi_join_on_keys(vertices, sources, "node_id").selectExpr(
        "node_id AS source",
        "node_id",
        "0L AS cost",
        "0 AS hops",
        "bigint(NULL) AS pred",
    )


def cheapest_offers(
    labels: DataFrame, arcs: DataFrame, weight: str = "dist_mm"
) -> DataFrame:
    """Relax the outgoing arcs of each labelled vertex and keep the best candidate per source and vertex."""
    return (
        labels.join(
            arcs.selectExpr("src AS node_id", "dst", f"`{weight}` AS weight"), "node_id"
        )
        .selectExpr(
            "source",
            "dst",
            "cost + weight AS cost",
            "hops + 1 AS hops",
            "node_id AS pred",
        )
        .groupBy("source", col("dst").alias("node_id"))
        .agg(expr(f"min({_ROUTE_STRUCT}) AS best"))
        .select(*_KEY, "best.*")
    )


def merge_labels(labels: DataFrame, candidates: DataFrame) -> DataFrame:
    """Upsert candidates that are new or strictly cheaper than the current label, and flag them as ``improved``."""
    return (
        labels.selectExpr(*_KEY, f"{_ROUTE_STRUCT} AS held")
        .join(candidates.selectExpr(*_KEY, f"{_ROUTE_STRUCT} AS offered"), _KEY, "full")
        .withColumn(
            "improved", expr("coalesce(offered.cost < held.cost, held IS NULL)")
        )
        .selectExpr(*_KEY, "if(improved, offered, held) AS best", "improved")
        .select(*_KEY, "best.*", "improved")
    )


def hop_limited_distances(
    labels: DataFrame, arcs: DataFrame, max_hops: int, weight: str = "dist_mm"
) -> DataFrame:
    """Return the best labels within ``max_hops`` additional arcs; ``improved`` flags updates from the last hop."""
    arcs = materialize(arcs.select("src", "dst", weight))
    labels = materialize(labels.withColumn("improved", lit(True)))
    for _ in range(max_hops):
        previous = labels
        candidates = cheapest_offers(previous.filter("improved"), arcs, weight)
        labels, improved_count = materialize_counted(
            merge_labels(previous, candidates), "improved"
        )
        discard(previous)
        if not improved_count:
            break
    return labels

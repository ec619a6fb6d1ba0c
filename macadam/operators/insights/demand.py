"""Route request demand, aggregated by location and by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    xxhash64,
)

from macadam.functions.geo import has_valid_coordinates, tile_index
from macadam.functions.times import utc_date
from macadam.operators.skew import lookup

_HAS_ENDPOINTS = "source IS NOT NULL AND target IS NOT NULL"
# HyperLogLog (HLL) sketches use 2 ** 14 registers, for a standard error under 1%.
_SKETCH_BITS = 14


def demand_between_tiles(
    requests: DataFrame, nodes: DataFrame, tiles_per_degree: int = 64
) -> DataFrame:
    """Count ``requests``, distinct ``node_pairs`` and distinct ``accounts`` per origin-destination pair of map tiles."""
    trips = requests.filter(_HAS_ENDPOINTS)
    for endpoint, prefix in (("source", "from"), ("target", "to")):
        tiles = nodes.filter(has_valid_coordinates()).select(
            col("node_id").alias(endpoint),
            tile_index("lat", tiles_per_degree).alias(f"{prefix}_row"),
            tile_index("lon", tiles_per_degree).alias(f"{prefix}_col"),
        )
        trips = lookup(trips, tiles, endpoint)
    return trips.groupBy("from_row", "from_col", "to_row", "to_col").agg(
        count("*").alias("requests"),
        count_distinct("source", "target").alias("node_pairs"),
        count_distinct("account_id").alias("accounts"),
    )


def top_route_pairs(requests: DataFrame, limit: int = 100) -> DataFrame:
    """Return ``(rank_no, source, target, requests)`` for the most requested pairs, breaking ties by ascending id."""
    top_pairs = (
        requests.filter(_HAS_ENDPOINTS)
        .groupBy("source", "target")
        .agg(count("*").alias("requests"))
        .orderBy(desc("requests"), "source", "target")
        .limit(limit)
    )
    return top_pairs.selectExpr(
        "posexplode(sort_array(collect_list(struct(-requests, source, target, requests))))"
    ).selectExpr("pos + 1 AS rank_no", "col.source", "col.target", "col.requests")


def daily_demand(requests: DataFrame) -> DataFrame:
    """Per UTC day, count ``requests`` and estimate distinct sources, distinct pairs and rolling 7-day distinct pairs.

    The request log is scanned once. Each 7-day estimate merges the daily HLL sketches.
    """
    daily_stats = (
        requests.filter(f"{_HAS_ENDPOINTS} AND requested_at IS NOT NULL")
        .groupBy(utc_date("requested_at").alias("day"))
        .agg(
            count("*").alias("requests"),
            hll_sketch_estimate(hll_sketch_agg("source", _SKETCH_BITS)).alias(
                "sources"
            ),
            hll_sketch_agg(xxhash64("source", "target"), _SKETCH_BITS).alias("pairs"),
        )
    )
    return (
        daily_stats.selectExpr("*", "explode(sequence(0, 6)) AS days_later")
        .groupBy(expr("date_add(day, days_later) AS request_day"))
        .agg(
            expr("max(if(days_later = 0, requests, NULL)) AS requests"),
            expr("max(if(days_later = 0, sources, NULL)) AS sources_estimate"),
            expr(
                "max(if(days_later = 0, hll_sketch_estimate(pairs), NULL)) AS pairs_estimate"
            ),
            expr("hll_sketch_estimate(hll_union_agg(pairs)) AS week_pairs_estimate"),
        )
        .filter("requests IS NOT NULL")
    )

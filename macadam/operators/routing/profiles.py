"""Routing profiles for the road graph: travel time, hourly travel time and car access."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, expr, lit

from macadam.functions.tags import BACKWARD, FORWARD, is_drivable, normalized_direction
from macadam.functions.times import utc_hour
from macadam.operators.insights.speeds import median_speeds, filter_valid_readings
from macadam.operators.network.edges import paired_arcs
from macadam.operators.network.graph import RoadGraph
from macadam.operators.routing.cells import CellGraph

DEFAULT_KMH = 20
# Fallback scenario in an hourly graph for trips whose hour is unknown.
ANY_HOUR = 24


def weight_by_travel_time(graph: RoadGraph, readings: DataFrame) -> CellGraph:
    """Weight each arc by its travel time in milliseconds, using the median speed of the fastest road along it."""
    edges = graph.routable_edges.join(
        median_speeds(filter_valid_readings(readings), "way_id"), "way_id", "left"
    )
    return _build_travel_time_graph(
        graph, paired_arcs(edges, travel_ms=f"min({_travel_time_ms_sql('kmh')})")
    )


def weight_by_hourly_travel_time(graph: RoadGraph, readings: DataFrame) -> CellGraph:
    """Like :func:`weight_by_travel_time`, with one scenario per UTC hour of the day and one for :data:`ANY_HOUR`.

    A road with no readings in a given hour falls back to its all-day speed.
    """
    valid_readings = filter_valid_readings(readings)
    hourly_speeds = (
        median_speeds(
            valid_readings.withColumn("hour", utc_hour("observed_at")).filter(
                "hour IS NOT NULL"
            ),
            "way_id",
            "hour",
        )
        .groupBy("way_id")
        .agg(expr("map_from_entries(collect_list(struct(hour, kmh))) AS kmh_at"))
    )
    time_exprs = {
        f"ms_{hour}": f"min({_travel_time_ms_sql(f'kmh_at[{hour}], kmh')})"
        for hour in range(ANY_HOUR + 1)
    }
    speeds = median_speeds(valid_readings, "way_id").join(
        hourly_speeds, "way_id", "left"
    )
    arcs = paired_arcs(
        graph.routable_edges.join(speeds, "way_id", "left"), **time_exprs
    )
    return _build_travel_time_graph(
        graph, arcs.withColumn("travel_ms", array(*time_exprs))
    )


def hour_scenario(hour_col: str) -> Column:
    """Map a nullable hour-of-day column to its :func:`weight_by_hourly_travel_time` scenario."""
    return coalesce(hour_col, lit(ANY_HOUR))


def build_car_graph(graph: RoadGraph, roads: DataFrame) -> CellGraph:
    """Build a length-weighted graph of drivable roads, respecting each road's normalized direction."""
    directions = roads.filter(is_drivable()).select(
        "way_id", normalized_direction().alias("direction")
    )
    both_directions_sql = f"stack(2, src, dst, '{BACKWARD}', dst, src, '{FORWARD}') AS (src, dst, barred_by)"
    arcs = (
        graph.routable_edges.filter("is_forward")
        .join(directions, "way_id")
        .selectExpr("dist_mm", "direction", both_directions_sql)
        .filter("direction != barred_by")
        .transform(paired_arcs, dist_mm="min(dist_mm)")
    )
    return CellGraph.with_arcs(graph, arcs)


def _travel_time_ms_sql(speeds_sql: str) -> str:
    """Return a SQL expression for an edge's travel time in whole milliseconds at the first non-null speed."""
    return f"(36 * dist_mm) div (10 * coalesce({speeds_sql}, {DEFAULT_KMH}))"


def _build_travel_time_graph(graph: RoadGraph, arcs: DataFrame) -> CellGraph:
    return CellGraph.with_arcs(graph, arcs, "travel_ms", cost_per_mm=3.6 / DEFAULT_KMH)

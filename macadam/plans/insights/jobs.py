"""Jobs that summarize map data, traffic and route demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macadam.operators.insights import centrality, demand, speeds, summaries
from macadam.sources.tables import DataFolder


def editor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize nodes by the account that last edited them, including vertices without valid coordinates."""
    data = DataFolder(spark, data_dir)
    return summaries.editor_summary(data.nodes(), data.roads())


def road_tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile road tag usage to show which tags are reliable enough for routing rules."""
    return summaries.road_tag_usage(DataFolder(spark, data_dir).roads())


def network_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate network length by road class and one-way status."""
    data = DataFolder(spark, data_dir)
    return summaries.network_length_summary(data.roads(), data.nodes())


def demand_between_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix of requests between map tiles."""
    data = DataFolder(spark, data_dir)
    return demand.demand_between_tiles(data.requests(), data.nodes())


def top_route_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 most requested source-target pairs as candidates for route caching."""
    return demand.top_route_pairs(DataFolder(spark, data_dir).requests())


def approx_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct source and pair counts per day and rolling week, for sizing searches and caches."""
    return demand.daily_demand(DataFolder(spark, data_dir).requests())


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each road's congested, typical and free-flow speed."""
    data = DataFolder(spark, data_dir)
    return speeds.speed_percentiles(data.speed_readings(), data.roads())


def approx_reach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of vertices within ten hops of each vertex."""
    return centrality.approx_reach_counts(DataFolder(spark, data_dir).graph())


def approx_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate betweenness centrality: the fraction of all shortest paths that pass through each vertex."""
    return centrality.approx_betweenness(DataFolder(spark, data_dir).graph())

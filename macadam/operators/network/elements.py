"""Parse raw map nodes and ways, and deduplicate them to their latest revisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from macadam.functions.parsing import parse_coordinate, parse_id, parse_ids
from macadam.functions.tags import is_one_way, is_road, tag_value
from macadam.operators.ordering import get_latest_records


def get_latest_nodes(nodes: DataFrame) -> DataFrame:
    """Return the latest revision of each node. Rows with a null ``node_id`` are dropped."""
    return get_latest_records(
        nodes.filter("node_id IS NOT NULL"), ["node_id"], _revision_or_default()
    )


def get_latest_ways(ways: DataFrame) -> DataFrame:
    """Return the latest revision of each way. Rows with a null ``way_id`` are dropped."""
    return get_latest_records(
        ways.filter("way_id IS NOT NULL"), ["way_id"], _revision_or_default()
    )


def parse_nodes(raw_nodes: DataFrame) -> DataFrame:
    """Parse the ``node_id``, ``lat`` and ``lon`` strings as numbers. Malformed values become null."""
    return raw_nodes.withColumns(
        {
            "node_id": parse_id("node_id"),
            "lat": parse_coordinate("lat"),
            "lon": parse_coordinate("lon"),
        }
    )


def parse_ways(raw_ways: DataFrame) -> DataFrame:
    """Parse the ``refs`` strings as node ids. Malformed values become null."""
    return raw_ways.withColumn("refs", parse_ids("refs"))


def node_coordinates(raw_nodes: DataFrame) -> DataFrame:
    """Parse a raw node table and return the latest revision of each node."""
    return get_latest_nodes(parse_nodes(raw_nodes))


def way_node_refs(raw_ways: DataFrame) -> DataFrame:
    """Return the latest revision of each way in a raw way table, with ``refs`` parsed as ordered node ids."""
    return parse_ways(get_latest_ways(raw_ways))


def road_ways(ways: DataFrame) -> DataFrame:
    """Keep the ways that are roads, adding their ``highway`` class and ``one_way`` flag."""
    return _with_road_attributes(ways.filter(is_road()))


def get_latest_roads(raw_ways: DataFrame) -> DataFrame:
    """Return the ways whose latest revision is a road, as :func:`road_ways` applied to :func:`way_node_refs` would.

    Road attributes are extracted before deduplication, so tags are shuffled only if the caller selects them.
    For non-road revisions, only the id and revision number are shuffled.
    """
    ways = _with_road_attributes(parse_ways(raw_ways))
    masked_cols = {
        name: when(is_road(), col(name))
        for name in ways.columns
        if name not in ("way_id", "revision")
    }
    return get_latest_ways(ways.withColumns(masked_cols)).filter("one_way IS NOT NULL")


def two_way_roads(roads: DataFrame) -> DataFrame:
    """Keep the roads that may be travelled in both directions."""
    return roads.filter("NOT one_way")


def _with_road_attributes(ways: DataFrame) -> DataFrame:
    return ways.withColumns({"highway": tag_value("highway"), "one_way": is_one_way()})


def _revision_or_default() -> Column:
    """Default a null ``revision`` to 0, since extracts may be published without versions."""
    return expr("coalesce(revision, 0)")

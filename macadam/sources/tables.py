"""Schemas, readers and shared cleaning logic for the Parquet tables in a data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from macadam.functions.parsing import parse_id, parse_request_endpoints
from macadam.operators.network.elements import (
    get_latest_roads,
    node_coordinates,
    way_node_refs,
)
from macadam.operators.network.graph import RoadGraph

_TAGS_SCHEMA = "tags array<struct<k: string, v: string>>"
_EDIT_SCHEMA = "revision int, edited_at timestamp, editor_id bigint"

SCHEMAS = {
    "map_nodes": f"node_id string, lat string, lon string, {_TAGS_SCHEMA}, {_EDIT_SCHEMA}",
    "map_ways": f"way_id bigint, refs array<string>, {_TAGS_SCHEMA}, {_EDIT_SCHEMA}",
    "map_changes": "change_id bigint, change_kind string, node_id string, way_id bigint, lat string, lon string, "
    f"refs array<string>, {_TAGS_SCHEMA}, {_EDIT_SCHEMA}, received_at timestamp",
    "extract_files": "file_name string, file_text string",
    "request_files": "file_name string, file_text string",
    "request_log": "request_id bigint, request_line string, account_id bigint, requested_at timestamp, "
    "received_at timestamp",
    "depots": "depot_id bigint, node_id string, fleet_id bigint",
    "landmarks": "landmark_id bigint, node_id string",
    "turn_restrictions": "restriction_id bigint, from_way_id bigint, via_node_id string, to_way_id bigint, "
    "turn_rule string",
    "speed_readings": "reading_id bigint, way_id bigint, speed_kmh double, observed_at timestamp, "
    "received_at timestamp",
    "gps_points": "point_id bigint, trace_id bigint, lat double, lon double, recorded_at timestamp, "
    "received_at timestamp",
}


@dataclass(frozen=True)
class DataFolder:
    """A folder with one ``<table>.parquet`` per entry in :data:`SCHEMAS`. Only the tables a job reads must exist.

    Feeds may deliver duplicate rows. The accessors return deduplicated rows with numeric IDs.
    """

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table without any cleaning."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def nodes(self) -> DataFrame:
        """Return the current nodes."""
        return node_coordinates(self.table("map_nodes"))

    def ways(self) -> DataFrame:
        """Return the current ways."""
        return way_node_refs(self.table("map_ways"))

    def roads(self) -> DataFrame:
        """Return the current ways that are roads."""
        return get_latest_roads(self.table("map_ways"))

    def graph(self) -> RoadGraph:
        """Build the road graph of the current map."""
        return RoadGraph.build(self.nodes(), self.roads())

    def requests(self) -> DataFrame:
        """Return deduplicated route requests, with ``request_line`` parsed into ``source`` and ``target``."""
        parsed_df = (
            self.table("request_log")
            .select("*", *parse_request_endpoints("request_line"))
            .drop("request_line")
        )
        return parsed_df.dropDuplicates(["request_id"])

    def depots(self) -> DataFrame:
        """Return the depots of all fleets."""
        return self.table("depots").withColumn("node_id", parse_id("node_id"))

    def landmarks(self) -> DataFrame:
        """Return the landmarks, the junctions from which distances across the whole map are precomputed."""
        return self.table("landmarks").withColumn("node_id", parse_id("node_id"))

    def turn_restrictions(self) -> DataFrame:
        """Return the turn restrictions."""
        return self.table("turn_restrictions").withColumn(
            "via_node_id", parse_id("via_node_id")
        )

    def speed_readings(self) -> DataFrame:
        """Return the speed readings for ways, deduplicated by ``reading_id``."""
        return self.table("speed_readings").dropDuplicates(["reading_id"])

    def gps_points(self) -> DataFrame:
        """Return the GPS points recorded on trips, deduplicated by ``point_id``."""
        return self.table("gps_points").dropDuplicates(["point_id"])

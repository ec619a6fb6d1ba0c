"""Jobs that ingest raw files: OSM XML extracts and route request text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from macadam import job
from macadam.functions.parsing import format_ids
from macadam.operators.network import importing
from macadam.operators.network.elements import parse_nodes, parse_ways
from macadam.plans.outputs import resolve_output_dir
from macadam.scratch import scratch_path
from macadam.sinks.osm_xml import write_extract
from macadam.sources import osm_xml, text
from macadam.sources.files import unpack_files
from macadam.sources.tables import DataFolder

_FORMATTED_TAGS_SQL = "concat_ws('|', transform(tags, tag -> concat(coalesce(tag.k, ''), '=', coalesce(tag.v, '')))) AS tags"


def run_routing_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end routing job on the archived map and request files, and return all output lines."""
    output_path = resolve_output_dir(spark, output_dir)
    extracts_dir = _unpack_archive(spark, data_dir, "extract_files")
    requests_dir = _unpack_archive(spark, data_dir, "request_files")
    job.run_routing_job(
        spark,
        extracts_dir,
        requests_dir,
        f"{output_path}/adjacency",
        f"{output_path}/routes",
    )
    adjacency, routes = (
        text.read_lines(spark, f"{output_path}/{name}").select(
            lit(name).alias("output_name"), "line_no", "line_text"
        )
        for name in ("adjacency", "routes")
    )
    return adjacency.unionByName(routes)


def import_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the XML extracts into node and way tables, and return a per-file import report."""
    extracts_dir = _unpack_archive(spark, data_dir, "extract_files")
    return importing.import_extracts(
        spark, extracts_dir, resolve_output_dir(spark, output_dir)
    )


def read_osm_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all node elements in the XML extracts, including duplicates."""
    nodes = parse_nodes(
        osm_xml.read_osm_nodes(spark, _unpack_archive(spark, data_dir, "extract_files"))
    )
    return nodes.selectExpr(
        "file_name",
        "node_id",
        "revision",
        "lat",
        "lon",
        "greatest(size(tags), 0) AS tag_count",
    )


def read_osm_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all way elements in the XML extracts, with node references and tags in document order."""
    ways = parse_ways(
        osm_xml.read_osm_ways(spark, _unpack_archive(spark, data_dir, "extract_files"))
    )
    return ways.select(
        "file_name",
        "way_id",
        "revision",
        format_ids("refs").alias("refs"),
        expr(_FORMATTED_TAGS_SQL),
    )


def write_road_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the roads and their nodes as OSM XML to a new directory, and read the elements back."""
    data = DataFolder(spark, data_dir)
    extract_dir = f"{resolve_output_dir(spark, output_dir)}/extract"
    write_extract(data.table("map_nodes"), data.table("map_ways"), extract_dir)
    nodes, ways = osm_xml.read_osm(spark, extract_dir)
    nodes = parse_nodes(nodes).selectExpr(
        "'node' AS element_kind",
        "node_id AS element_id",
        "revision",
        "lat",
        "lon",
        "string(NULL) AS refs",
        _FORMATTED_TAGS_SQL,
    )
    ways = parse_ways(ways).withColumn("refs", format_ids("refs"))
    return nodes.union(
        ways.selectExpr(
            "'way'", "way_id", "revision", "NULL", "NULL", "refs", _FORMATTED_TAGS_SQL
        )
    )


def read_route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the request files into numbered lines with a source and target."""
    return text.read_route_requests(
        spark, _unpack_archive(spark, data_dir, "request_files")
    )


def _unpack_archive(spark: SparkSession, data_dir: str, table_name: str) -> str:
    return unpack_files(
        DataFolder(spark, data_dir).table(table_name), scratch_path(spark, table_name)
    )

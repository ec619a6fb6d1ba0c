"""Read OpenStreetMap XML with Spark's built-in XML parser.

Explicit schemas avoid an inference pass and ensure that single-element lists are parsed as arrays.
Attributes are read as untrimmed strings, so an invalid value cannot fail the scan. A malformed node or
way does fail it. A file truncated exactly between two elements is read up to that point.

Spark's XML source reads each file in one task, which would process a country or planet extract on a
single core. Files larger than ``spark.macadam.xmlSplitBytes`` are therefore read in parallel splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    from_xml,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    xxhash64,
)

from macadam.functions.parsing import parse_id
from macadam.kernels.markup import PARSER_STATES, gather_pieces
from macadam.scratch import materialize
from macadam.sources.files import file_name

_TAGS_SCHEMA = "tag array<struct<_k: string, _v: string>>"
_SCHEMAS = {
    "node": f"_id string, _version string, _lat string, _lon string, {_TAGS_SCHEMA}",
    "way": f"_id string, _version string, nd array<struct<_ref: string>>, {_TAGS_SCHEMA}",
}

SPLIT_BYTES = 256 << 20
_PARSER_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "FAILFAST"}
_SPLIT_KEY = ["file_no", "split"]
_FRAGMENT_SCHEMA = """file_name string, file_no bigint, split bigint, row_no bigint, text string, starts bigint, whole bigint,
             leads_to array<int>"""


def read_osm(
    spark: SparkSession, path: str, element_types: Sequence[str] = ("node", "way")
) -> list[DataFrame]:
    """Return the :func:`read_osm_nodes` and :func:`read_osm_ways` DataFrames, scanning large files once for both."""
    reader = spark.read.format("xml").options(**_PARSER_OPTIONS)
    scan_dfs = [
        reader.load(path, schema=_SCHEMAS[element_type], rowTag=element_type)
        for element_type in element_types
    ]
    is_large = col("_metadata.file_size") > int(
        spark.conf.get("spark.macadam.xmlSplitBytes", str(SPLIT_BYTES))
    )
    element_dfs = [
        scan_df.filter(~is_large).select("*", file_name(scan_df))
        for scan_df in scan_dfs
    ]
    # File metadata filters are pushed down to the file listing, so this check reads no data.
    if scan_dfs[0].filter(is_large).rdd.getNumPartitions():
        xml_df = _extract_element_xml(
            spark.read.text(path, lineSep="<").filter(is_large)
        )
        element_dfs = [
            small_files_df.unionByName(_parse_elements(xml_df, element_type), True)
            for small_files_df, element_type in zip(
                element_dfs, element_types, strict=True
            )
        ]
    return [
        df.select("file_name", *_output_columns(element_type))
        for df, element_type in zip(element_dfs, element_types, strict=True)
    ]


def read_osm_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read one raw ``(file_name, node_id, lat, lon, revision, tags)`` row per ``<node>`` in a file or directory."""
    return read_osm(spark, path, ["node"])[0]


def read_osm_ways(spark: SparkSession, path: str) -> DataFrame:
    """Read one raw ``(file_name, way_id, id_text, refs, revision, tags)`` row per ``<way>``, with arrays in document order."""
    return read_osm(spark, path, ["way"])[0]


def _output_columns(element_type: str) -> list[Column]:
    if element_type == "node":
        element_cols = (
            col("_id").alias("node_id"),
            col("_lat").alias("lat"),
            col("_lon").alias("lon"),
        )
    else:
        element_cols = (
            parse_id("_id").alias("way_id"),
            col("_id").alias("id_text"),
            col("nd._ref").alias("refs"),
        )
    tags = col("tag").cast("array<struct<k: string, v: string>>").alias("tags")
    return [*element_cols, col("_version").try_cast("int").alias("revision"), tags]


def _parse_elements(xml_df: DataFrame, element_type: str) -> DataFrame:
    element = from_xml("xml", _SCHEMAS[element_type], _PARSER_OPTIONS).alias("element")
    return (
        xml_df.filter(col("xml").startswith(f"<{element_type}"))
        .select("*", element)
        .select("file_name", "element.*")
    )


def _extract_element_xml(scan_df: DataFrame) -> DataFrame:
    """Return ``(file_name, xml)`` for each element. Only the few incomplete fragments are shuffled."""
    raw_fragments_df = scan_df.select(
        file_name(scan_df),
        xxhash64("_metadata.file_path").alias("file_no"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row_no"),
        col("value").alias("text"),
    )
    fragments_df = materialize(
        raw_fragments_df.mapInArrow(gather_pieces, _FRAGMENT_SCHEMA)
    )
    fragments_df = fragments_df.join(
        materialize(_resolve_split_start_states(fragments_df)), _SPLIT_KEY, "left"
    ).withColumns(
        {
            name: expr(f"getbit({name}, coalesce(state, 0)) = 1")
            for name in ("starts", "whole")
        }
    )
    reassembled_df = materialize(
        _reassemble_fragments(fragments_df.filter("NOT whole"))
    )
    return (
        fragments_df.filter("whole")
        .selectExpr("file_name", "'<' || text AS xml")
        .unionByName(reassembled_df)
    )


def _resolve_split_start_states(fragments_df: DataFrame) -> DataFrame:
    """Return the initial parser ``state`` of the rare splits that start inside a comment or similar construct."""
    splits_df = (
        fragments_df.filter("leads_to IS NOT NULL")
        .groupBy(*_SPLIT_KEY)
        .agg(max_by("leads_to", "row_no").alias("leads_to"))
    )
    transitions = (
        collect_list(nullif("leads_to", lit(PARSER_STATES)))
        .over(_preceding_splits_window())
        .alias("changes")
    )
    state_expr = "aggregate(changes, 0, (state, leads_to) -> leads_to[state]) AS state"
    return (
        splits_df.select(*_SPLIT_KEY, transitions)
        .selectExpr(*_SPLIT_KEY, state_expr)
        .filter("state != 0")
    )


def _reassemble_fragments(fragments_df: DataFrame) -> DataFrame:
    """Append each fragment to the most recently started element, which may begin in an earlier split."""
    fragments_df = fragments_df.selectExpr(
        "*", "if(starts, struct(split, row_no), NULL) AS start"
    )
    splits_df = (
        fragments_df.groupBy(*_SPLIT_KEY)
        .agg(F.max("start").alias("start"))
        .select(
            *_SPLIT_KEY,
            F.max("start").over(_preceding_splits_window()).alias("unfinished"),
        )
    )
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("row_no")
    return (
        fragments_df.join(splits_df, _SPLIT_KEY)
        .withColumn("owner", coalesce(F.max("start").over(split_window), "unfinished"))
        .filter("owner IS NOT NULL")
        .groupBy("file_name", "file_no", "owner")
        .agg(
            expr(
                "'<' || array_join(sort_array(collect_list(struct(split, row_no, text))).text, '<') AS xml"
            )
        )
        .select("file_name", "xml")
    )


def _preceding_splits_window() -> WindowSpec:
    return (
        Window.partitionBy("file_no")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

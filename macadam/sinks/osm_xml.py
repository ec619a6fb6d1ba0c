"""Writer for road-only OpenStreetMap XML extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    expr,
    regexp_replace,
    struct,
    transform,
    when,
)

from macadam.filesystem import create_new_directory
from macadam.functions.parsing import COORDINATE_PATTERN, parse_id
from macadam.operators.network.elements import (
    get_latest_nodes,
    road_ways,
    way_node_refs,
)
from macadam.operators.skew import semi_join_on_keys
from macadam.scratch import materialize, materialize_counted

# Matches characters that are not allowed in XML 1.0.
_INVALID_XML_CHARS = r"[^\t\n\r\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"


def write_extract(raw_nodes: DataFrame, raw_ways: DataFrame, path: str) -> None:
    """Write the latest revision of each road and its referenced nodes as XML files in a new directory.

    Coordinates are written verbatim, or omitted if malformed. A malformed node reference keeps its position but
    has no id. Null tags are dropped, and invalid XML characters are replaced with U+FFFD.

    Raises:
        FileExistsError: If the path already exists.
    """
    create_new_directory(raw_ways.sparkSession, path)
    roads = materialize(
        road_ways(way_node_refs(raw_ways)).select("way_id", "revision", "refs", "tags")
    )
    nodes = get_latest_nodes(raw_nodes.withColumn("node_id", parse_id("node_id")))
    road_nodes = semi_join_on_keys(
        nodes, roads.selectExpr("explode(refs) AS node_id"), "node_id"
    )
    node_refs = expr("transform(refs, ref -> struct(ref AS _ref)) AS nd")
    elements = {
        "node": road_nodes.select(
            *_id_and_version_attributes("node_id"),
            _coordinate_attribute("lat"),
            _coordinate_attribute("lon"),
            _tag_elements(),
        ),
        "way": roads.select(
            *_id_and_version_attributes("way_id"), node_refs, _tag_elements()
        ),
    }
    for row_tag, df in elements.items():
        # Spark writes an empty file (invalid XML) if the first partition is empty. Sorting ensures it has a row.
        materialized_df, row_count = materialize_counted(df)
        if row_count:
            materialized_df.orderBy("_id").write.format("xml").options(
                rootTag="osm", rowTag=row_tag
            ).save(path, mode="append")


def _id_and_version_attributes(id_col: str) -> tuple[Column, Column]:
    return col(id_col).alias("_id"), col("revision").alias("_version")


def _coordinate_attribute(col_name: str) -> Column:
    return when(col(col_name).rlike(COORDINATE_PATTERN), col(col_name)).alias(
        f"_{col_name}"
    )


def _tag_elements() -> Column:
    def to_xml_attributes(tag: Column) -> Column:
        return struct(
            *(
                regexp_replace(tag[name], _INVALID_XML_CHARS, "\ufffd").alias(
                    f"_{name}"
                )
                for name in "kv"
            )
        )

    return transform(array_compact("tags"), to_xml_attributes).alias("tag")

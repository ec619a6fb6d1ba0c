"""Load overlapping XML extracts into a map store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from macadam.functions.parsing import parse_id
from macadam.operators.network.store import MapStore
from macadam.scratch import materialize
from macadam.sinks.tables import KeyedTable
from macadam.sources.files import list_files
from macadam.sources.osm_xml import read_osm

_QUARANTINE_KEY = ["file_name", "element_kind", "element"]


def get_quarantine_table(spark: SparkSession, store_path: str) -> KeyedTable:
    """Return the table of elements with no parseable id: their file, kind, JSON content and number of ``copies``."""
    return KeyedTable(spark, f"{store_path}/quarantine", _QUARANTINE_KEY)


def import_extracts(
    spark: SparkSession, extracts_path: str, store_path: str
) -> DataFrame:
    """Merge a directory of extracts into the store at ``store_path`` and return per-file counts.

    An element is *kept* if it is the stored version after the merge, *quarantined* if its id cannot be parsed,
    and otherwise *superseded*. The import is idempotent, and files may be loaded in several batches, in any order.
    """
    nodes, ways = map(materialize, read_osm(spark, extracts_path))
    quarantined = _to_quarantine_rows(
        nodes.filter(parse_id("node_id").isNull()), "node"
    ).unionByName(_to_quarantine_rows(ways.filter("way_id IS NULL"), "way"))
    get_quarantine_table(spark, store_path).upsert(
        quarantined.groupBy(*_QUARANTINE_KEY).agg(count("*").alias("copies"))
    )
    store = MapStore(spark, store_path)
    store.merge_nodes(nodes)
    store.merge_ways(ways)
    dfs_by_metric = {
        "nodes_read": nodes,
        "ways_read": ways,
        "nodes_kept": store.nodes(),
        "ways_kept": store.ways(),
        "quarantined": quarantined,
    }
    report = _count_by_file(list_files(spark, extracts_path), dfs_by_metric)
    return report.withColumn(
        "superseded",
        expr("nodes_read + ways_read - nodes_kept - ways_kept - quarantined"),
    )


def _count_by_file(files: DataFrame, dfs_by_metric: dict[str, DataFrame]) -> DataFrame:
    """Count each DataFrame's rows by ``file_name``, returning one row for each file in ``files``."""
    events = files.selectExpr("file_name", "'listed' AS event")
    for metric, df in dfs_by_metric.items():
        events = events.unionByName(df.selectExpr("file_name", f"'{metric}' AS event"))
    counts = [
        expr(f"count_if(event = '{metric}') AS {metric}")
        for metric in ("listed", *dfs_by_metric)
    ]
    return events.groupBy("file_name").agg(*counts).filter("listed > 0").drop("listed")


def _to_quarantine_rows(elements: DataFrame, kind: str) -> DataFrame:
    json_sql = "to_json(struct(* EXCEPT (file_name))) AS element"
    return elements.selectExpr("file_name", f"'{kind}' AS element_kind", json_sql)

"""Scalability tests covering query plans, data skew handling and scratch storage."""

from __future__ import annotations

import random
import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, spark_partition_id, xxhash64

from macadam import CellGraph, DataFolder, scratch
from macadam.operators.network.edges import directed_edges, with_end_nodes
from macadam.operators.network.elements import node_coordinates, road_ways, parse_ways
from macadam.operators.ordering import (
    with_next_value,
    with_row_index,
    with_preceding_total,
)
from macadam.operators.routing import cells
from macadam.operators.skew import salted_join
from macadam.operators.topology.components import with_component_sizes
from tests.support.comparison import collect_rows
from tests.support.maps import make_node, make_way, write_dataset


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with auto-broadcast disabled and low AQE thresholds, so small inputs get cluster-scale plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def max_partition_fraction(df: DataFrame) -> float:
    # Hashing whole rows keeps the optimizer from pruning their columns.
    row_hashes_df = df.select(
        spark_partition_id().alias("task"), xxhash64(*df.columns).alias("row")
    )
    partition_sizes = [
        count
        for _, count in collect_rows(
            row_hashes_df.groupBy("task").agg(count_distinct("row"))
        )
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_directed_edges_plan_has_no_shuffle_join_or_python_udf(
    spark, sample_dir, capsys
):
    plan = get_query_plan(
        directed_edges(
            road_ways(parse_ways(DataFolder(spark, sample_dir).table("map_ways")))
        ),
        capsys,
    )
    assert not re.search("Exchange|Join|Python", plan)


def test_nodes_plan_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, sample_dir, capsys
):
    plan = get_query_plan(
        DataFolder(spark, sample_dir).nodes().select("node_id", "lat", "lon"), capsys
    )
    assert (
        "ReadSchema: struct<node_id:string,lat:string,lon:string,revision:int>" in plan
    )
    assert (
        "partial_max_by" in plan
        and "Sort" not in plan
        and plan.count("+- Exchange") == 1
    )


def test_edges_of_hot_node_are_spread_across_partitions(cluster):
    edges = cluster.range(60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS src", "if(id % 3 = 0, 7, id) AS dst"
    )
    nodes = cluster.range(60_000).selectExpr(
        "string(id) AS node_id", "'1' AS lat", "'2' AS lon", "1 AS revision"
    )
    assert max_partition_fraction(with_end_nodes(edges, node_coordinates(nodes))) < 0.1


def test_giant_component_is_spread_across_partitions(cluster):
    labels = cluster.range(60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS node_id", "if(id % 3 = 0, 0, id)"
    )
    assert (
        max_partition_fraction(
            with_component_sizes(labels.toDF("node_id", "component_id"))
        )
        < 0.1
    )


def test_salted_join_spreads_hot_key_across_partitions(cluster):
    skewed_df = cluster.range(900).selectExpr("id", "if(id < 300, -1, id) AS key")
    pairs_df = salted_join(
        skewed_df, skewed_df.toDF("partner", "key"), "key", "id", share=10
    )
    assert pairs_df.distinct().count() == pairs_df.count() == 300**2 + 600
    assert max_partition_fraction(pairs_df) < 0.25


def test_row_index_and_running_total_use_multiple_partitions(cluster):
    df = cluster.range(20_000).selectExpr("-id AS key", "2 AS amount")
    indexed_df = with_row_index(
        with_preceding_total(df, ["key"], "amount", "before"), ["key"], "position"
    )
    assert (
        indexed_df.filter("position = key + 19999 AND before = 2 * position").count()
        == 20_000
    )
    assert len(indexed_df.inputFiles()) > 4


def test_next_value_of_hot_key_crosses_page_boundaries(cluster):
    df = cluster.range(-3_000, 3_000).selectExpr(
        "0 AS key", "1000 * id AS number", "id AS value"
    )
    result_df = with_next_value(df, "key", "number", "value", "following")
    assert collect_rows(result_df.filter("NOT following <=> value + 1")) == [
        (0, 2_999_000, 2_999, None)
    ]


def test_cell_size_is_bounded_when_all_vertices_share_a_location(spark, monkeypatch):
    monkeypatch.setattr(cells, "MAX_CELL_VERTICES", 100)
    vertices = spark.range(5_000).selectExpr(
        "id AS node_id", "0 AS place", "false AS is_hub"
    )
    sizes = [
        size
        for _, size in collect_rows(
            cells.assign_cells(vertices, count=300).groupBy("cell").count()
        )
    ]
    assert sum(sizes) == 5_000 and max(sizes) <= 200


def test_hub_is_excluded_from_cells_but_duplicated_road_is_not(spark, tmp_path):
    nodes = [make_node(n, n / 1000, 0) for n in range(1_500)]
    ways = [
        make_way(n, [0, n] if n > 0 else [1, 2], "highway=path")
        for n in range(-1_500, 1_500)
    ]
    graph = CellGraph.by_length(
        DataFolder(
            spark, write_dataset(tmp_path, map_nodes=nodes, map_ways=ways)
        ).graph()
    )
    assert collect_rows(graph.hub_arcs.groupBy("src").count()) == [(0, 1_499)]


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_other_tables(
    spark, tmp_path
):
    def get_input_paths(df: DataFrame) -> list[Path]:
        return [Path(urlparse(file).path) for file in df.inputFiles()]

    spark.range(3).write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    retained_df = scratch.materialize(spark.range(3))
    with scratch.temporary_tables():
        temp_files = get_input_paths(scratch.materialize(retained_df))
        scratch.discard(external_df)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert temp_files and all(
        file.is_relative_to(urlparse(checkpoint_dir).path) and not file.exists()
        for file in temp_files
    )
    assert external_df.count() == retained_df.count() == 3


def test_bucketed_table_is_not_shuffled_in_join_and_leaves_no_catalog_entry(
    cluster, capsys
):
    bucketed_df = scratch.materialize_bucketed(cluster.range(500), "id", 4)
    joined_df = bucketed_df.join(cluster.range(0, 900, 2), "id")
    assert (
        get_query_plan(joined_df, capsys).count("+- Exchange") == 1
        and joined_df.count() == 250
    )
    assert not cluster.catalog.listTables(pattern="macadam*")


def test_scratch_path_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(spark, "table")

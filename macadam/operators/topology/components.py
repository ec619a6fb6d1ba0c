"""Connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from macadam.kernels.connectivity import join_block
from macadam.operators.network.graph import RoadGraph
from macadam.operators.skew import lookup
from macadam.operators.topology.blocks import fits_one_block, map_blocks
from macadam.scratch import materialize, materialize_counted

_ROOTS_SCHEMA = "node_id bigint, root bigint"


def connected_components(graph: RoadGraph) -> DataFrame:
    """Return ``(node_id, component_id, component_size)`` for every vertex, ignoring edge direction."""
    singletons = graph.vertices.selectExpr("node_id", "node_id AS component_id")
    return with_component_sizes(
        materialize(relabel(singletons, label_components(graph.links), "component_id"))
    )


def label_components(links: DataFrame) -> DataFrame:
    """Label each endpoint of the ``(node_a, node_b)`` links with the smallest id in its component.

    Components are first computed within each block. A vertex assigned different roots by different blocks
    links those roots, and the resulting, much smaller graph is labelled recursively. If a ``place`` column
    is present, its spatial locality lets the first pass do nearly all the work. Otherwise links are
    colocated by vertex, which converges in a logarithmic number of passes regardless of graph diameter.

    Returns:
        ``(node_id, component_id)`` per endpoint.
    """
    has_place = "place" in links.columns
    columns = ["node_a", "node_b", "place"] if has_place else ["node_a", "node_b"]
    links, link_count = materialize_counted(
        links.filter("node_a != node_b").select(*columns)
    )
    if fits_one_block(links, link_count):
        return materialize(
            map_blocks(links, link_count, columns, join_block, _ROOTS_SCHEMA).toDF(
                "node_id", "component_id"
            )
        )
    if has_place:
        roots = map_blocks(
            links, link_count, ["place", "node_a", "node_b"], join_block, _ROOTS_SCHEMA
        )
    else:
        symmetric_links = links.selectExpr(
            "stack(2, node_a, node_b, node_b, node_a) AS (node_a, node_b)"
        )
        roots = map_blocks(
            symmetric_links, 2 * link_count, columns, join_block, _ROOTS_SCHEMA
        )
    roots = materialize(roots)
    root_bounds = roots.groupBy("node_id").agg(
        F.min("root").alias("component_id"), F.max("root").alias("greatest")
    )
    cross_block_links = (
        roots.join(root_bounds.filter("component_id < greatest"), "node_id")
        .selectExpr("component_id AS node_a", "root AS node_b")
        .distinct()
    )
    return materialize(
        relabel(
            root_bounds.drop("greatest"),
            label_components(cross_block_links),
            "component_id",
        )
    )


def relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace the ids in ``columns`` with their ``component_id``. Ids without a label are unchanged."""
    for column in columns:
        labelled = lookup(
            df,
            labels.selectExpr(f"node_id AS {column}", "component_id AS _label"),
            column,
            "left",
        )
        df = labelled.withColumn(column, coalesce("_label", column)).select(*df.columns)
    return df


def with_component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``component_size``. Aggregating and joining back avoids skew, as one component may hold most vertices."""
    sizes = labels.groupBy("component_id").agg(count("*").alias("component_size"))
    return lookup(labels, sizes, "component_id")

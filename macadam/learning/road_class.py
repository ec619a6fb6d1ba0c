"""Predict a road's class from its other tags, geometry and connectivity."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    concat,
    count,
    expr,
    get,
    lit,
)

from macadam.functions.tags import has_key, tag_value
from macadam.operators.network.graph import RoadGraph
from macadam.operators.skew import lookup
from macadam.scratch import materialize

# Mappers write `highway=road` when they do not know the class.
IS_LABELLED = "highway IS NOT NULL AND highway != 'road'"
MAX_EXAMPLES = 20_000
_SMOOTHING = 0.05
_NUM_HASH_FEATURES = 4_096
# The values of these keys identify a road rather than describe it, so only the key is used as a feature.
_FREE_TEXT_KEYS = ("name", "ref", "note")


def predict_road_classes(
    graph: RoadGraph,
    roads: DataFrame,
    num_folds: int = 3,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return out-of-fold naive Bayes predictions as ``(way_id, highway, predicted_highway)``.

    Each model is trained on at most ``max_examples`` labelled roads, sampled by hash, and covers every label in
    that sample. The prediction is null only if there are no labelled roads.
    """
    hashing_tf = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    fold_sql = f"pmod(xxhash64(way_id), {num_folds}) AS fold"
    examples = materialize(
        hashing_tf.transform(_extract_road_features(graph, roads)).selectExpr(
            "way_id", "highway", "features", fold_sql
        )
    )
    labelled = examples.filter(IS_LABELLED)
    fold_predictions = []
    for fold in range(num_folds):
        other_folds = labelled.filter(f"fold != {fold}")
        held_out = examples.filter(f"fold = {fold}")
        training = materialize(
            other_folds.orderBy(F.hash("way_id"), "way_id").limit(max_examples)
        )
        if classes := training.selectExpr("sort_array(collect_set(highway))").first()[
            0
        ]:
            label = array_position(lit(classes), col("highway")) - 1
            model = NaiveBayes(smoothing=_SMOOTHING).fit(
                training.withColumn("label", label)
            )
            held_out = model.transform(held_out)
            predicted = get(lit(classes), expr("int(prediction)"))
        else:
            predicted = lit(labelled.selectExpr("min(highway)").first()[0]).cast(
                "string"
            )
        fold_predictions.append(
            held_out.select("way_id", "highway", predicted.alias("predicted_highway"))
        )
    return reduce(DataFrame.unionByName, fold_predictions)


def accuracy_report(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy on labelled roads and the majority-class baseline."""
    return (
        predictions.filter(IS_LABELLED)
        .groupBy("highway")
        .agg(
            count("*").alias("roads"),
            expr("count_if(predicted_highway = highway) AS hits"),
        )
        .selectExpr(
            "sum(roads) AS labelled_roads",
            "sum(hits) / sum(roads) AS accuracy",
            "max(roads) / sum(roads) AS commonest_share",
        )
    )


def _extract_road_features(graph: RoadGraph, roads: DataFrame) -> DataFrame:
    """Return ``(way_id, highway, traits)``. The feature tokens exclude all ``highway`` tags to avoid label leakage."""
    way_nodes = roads.selectExpr(
        "way_id", "explode(array_distinct(array_compact(refs))) AS node_id"
    )
    junction_stats = (
        lookup(way_nodes, way_nodes.groupBy("node_id").count(), "node_id")
        .groupBy("way_id")
        .agg(expr("count_if(count > 1) AS junctions"), expr("max(count) AS busiest"))
    )
    shape_stats = (
        graph.routable_edges.filter("is_forward")
        .groupBy("way_id")
        .agg(
            expr("floor(log2(1 + sum(dist_m))) AS length"),
            expr("floor(2 * log2(1 + avg(dist_m))) AS spacing"),
        )
    )
    tag_tokens = f"""transform(filter(tags, tag -> NOT contains(lower(tag.k), 'highway')),
                              tag -> concat_ws('=', tag.k, if(tag.k IN {_FREE_TEXT_KEYS}, NULL, tag.v)))"""
    surface, speed_limit, lanes = (
        tag_value(key) for key in ("surface", "maxspeed", "lanes")
    )
    feature_crosses = {
        "shape": [col("length"), col("spacing")],
        "junctions": [expr("least(junctions, 6)"), expr("least(busiest, 5)")],
        "nodes": [
            expr("least(size(refs), 10)"),
            expr("get(refs, 0) = get(refs, size(refs) - 1)"),
        ],
        "named": [has_key("name"), col("one_way")],
        "build": [surface, speed_limit, lanes, has_key("name")],
    }
    cross_tokens = [
        array_join(
            array(lit(name), *(column.cast("string") for column in columns)),
            "|",
            "none",
        )
        for name, columns in feature_crosses.items()
    ]
    enriched = roads.join(junction_stats, "way_id", "left").join(
        shape_stats, "way_id", "left"
    )
    return enriched.select(
        "way_id",
        "highway",
        concat(expr(tag_tokens), array(*cross_tokens)).alias("traits"),
    )

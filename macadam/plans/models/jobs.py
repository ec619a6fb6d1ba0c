"""Jobs that train a model, save the model or its metrics, and return its predictions."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from macadam.learning import origins, road_class, road_speed, route_distance
from macadam.operators.routing.cells import CellGraph
from macadam.operators.routing.routes import route_requests
from macadam.plans.outputs import resolve_output_dir
from macadam.scratch import materialize
from macadam.sinks.tables import write_table
from macadam.sources.tables import DataFolder

# Default train/test cutoff: models train on records before this timestamp and predict the rest.
TRAIN_BEFORE = datetime(2025, 3, 24, tzinfo=UTC)


def learn_route_distance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Train on routed requests before the cutoff, and predict distances for the rest without a graph search."""
    data = DataFolder(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    graph = CellGraph.by_length(data.graph())
    trips = materialize(
        route_distance.build_trip_features(data.requests(), graph.vertices)
    )
    is_train = col("requested_at") < train_before
    train_df = route_requests(graph, trips.filter(is_train), paths=False)
    route_distance.train_distance_model(train_df).write().overwrite().save(
        f"{output_path}/model"
    )
    predictions = route_distance.predict_distances(
        PipelineModel.load(f"{output_path}/model"), trips.filter(~is_train)
    )
    return predictions.select("request_id", "straight_mm", "predicted_mm")


def learn_road_speed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Train on speed readings before the cutoff, predict the rest, and save the model and its error report."""
    data = DataFolder(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    readings = materialize(
        road_speed.build_reading_features(data.speed_readings(), data.roads())
    )
    is_train = col("observed_at") < train_before
    model = road_speed.SpeedModel.train(readings.filter(is_train)).save(
        f"{output_path}/model"
    )
    predictions = materialize(model.predict(readings.filter(~is_train)))
    write_table(
        road_speed.error_report(predictions, readings.filter(is_train)),
        f"{output_path}/errors",
    )
    return predictions.select("reading_id", "way_id", "predicted_kmh")


def learn_road_class(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return an out-of-sample class prediction for every road, and write the accuracy report."""
    data = DataFolder(spark, data_dir)
    predictions = materialize(
        road_class.predict_road_classes(data.graph(), data.roads())
    )
    write_table(
        road_class.accuracy_report(predictions), resolve_output_dir(spark, output_dir)
    )
    return predictions


def cluster_request_origins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group request origins into eight clusters as candidate depot regions, and write the centroids."""
    data = DataFolder(spark, data_dir)
    clustered = origins.cluster_origins(data.requests(), data.nodes())
    centroids = clustered.groupBy("cluster_no", "centre_lat", "centre_lon").agg(
        F.sum("requests").alias("requests")
    )
    write_table(centroids, resolve_output_dir(spark, output_dir))
    return clustered

"""Predict a route's length from the coordinates of its endpoints.

The model learns the log of the detour ratio: route length over straight-line distance. A decision tree
groups similar trips, and each leaf predicts its median, which is robust to outliers.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx

from macadam.functions.geo import great_circle_mm, has_valid_coordinates
from macadam.operators.routing.routes import check_endpoints
from macadam.scratch import materialize_counted

_POSITIONS = ["source_lat", "source_lon", "target_lat", "target_lon"]
_FEATURES = ["log_straight", "diagonality", *_POSITIONS]


def build_trip_features(requests: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return requests between distinct vertices with valid coordinates, adding ``straight_mm`` and model features."""
    trips = check_endpoints(
        requests.filter("source != target"),
        vertices.filter(has_valid_coordinates()),
        "lat",
        "lon",
    )
    straight_mm = great_circle_mm(*_POSITIONS)
    north_mm = great_circle_mm("source_lat", "source_lon", "target_lat", "source_lon")
    return (
        trips.filter("source_known AND target_known")
        .select(
            *requests.columns,
            *_POSITIONS,
            straight_mm.alias("straight_mm"),
            north_mm.alias("north_mm"),
        )
        .selectExpr(
            "* EXCEPT (north_mm)",
            "log1p(straight_mm) AS log_straight",
            "sin(2 * asin(least(north_mm / greatest(straight_mm, 1), 1))) AS diagonality",
        )
    )


def train_distance_model(routed_trips: DataFrame) -> PipelineModel:
    """Fit a regression tree to trip features with a route ``cost``. With no examples, predict straight-line distance."""
    examples, num_examples = materialize_counted(
        routed_trips.filter("cost > 0 AND straight_mm > 0").selectExpr(
            # Use the inverse detour ratio as the label. It is bounded, so outliers do not dominate the splits.
            *_FEATURES,
            "straight_mm / cost AS label",
            "ln(cost / straight_mm) AS detour",
        )
    )
    if not num_examples:
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__")]
        )
    tree = DecisionTreeRegressor(
        maxDepth=6, minInstancesPerNode=30, seed=0, predictionCol="leaf"
    )
    tree_model = Pipeline(
        stages=[VectorAssembler(inputCols=_FEATURES, outputCol="features"), tree]
    ).fit(examples)
    leaf_medians = (
        tree_model.transform(examples)
        .groupBy("leaf")
        .agg(percentile_approx("detour", 0.5))
        .collect()
    )
    when_clauses = " ".join(
        f"WHEN {leaf!r}D THEN {median!r}D" for leaf, median in leaf_medians
    )
    median_stage = SQLTransformer(
        statement=f"SELECT *, CASE leaf {when_clauses} ELSE 0D END AS prediction FROM __THIS__"
    )
    return PipelineModel([*tree_model.stages, median_stage])


def predict_distances(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_mm`` to the output of :func:`build_trip_features`."""
    return model.transform(trips).selectExpr(
        *trips.columns, "straight_mm * exp(prediction) AS predicted_mm"
    )

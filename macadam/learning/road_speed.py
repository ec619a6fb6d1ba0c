"""Predict the speed on a road at a given time.

A prediction is the road's base speed times a factor for the weekday or weekend hour. Estimates use hierarchical
shrinkage, so a road with few readings is pulled towards roads of the same class and speed limit. The model has
one parameter per road, so it is stored as a table and fitted by aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, ln, struct, weekday

from macadam.functions.tags import tag_value
from macadam.functions.times import utc_date, utc_hour
from macadam.operators.insights.speeds import MAX_KMH, MIN_KMH, filter_valid_readings
from macadam.operators.routing.profiles import DEFAULT_KMH
from macadam.operators.skew import lookup
from macadam.scratch import materialize, materialize_observed
from macadam.sinks.tables import write_table

# Weight of the prior, as a number of pseudo-observations.
_PRIOR_WEIGHT = 1.5


def build_reading_features(readings: DataFrame, roads: DataFrame) -> DataFrame:
    """Return valid, timestamped readings joined to their road's ``highway`` and ``kind``, with a time ``slot``."""
    kind = struct("highway", tag_value("maxspeed").alias("maxspeed")).alias("kind")
    is_weekend = weekday(utc_date("observed_at")) >= 5
    slot = (24 * is_weekend.cast("int") + utc_hour("observed_at")).alias("slot")
    valid_readings = filter_valid_readings(readings).filter("observed_at IS NOT NULL")
    features = valid_readings.select(
        "reading_id", "way_id", "speed_kmh", "observed_at", slot
    )
    return lookup(features, roads.select("way_id", "highway", kind), "way_id")


@dataclass(frozen=True)
class SpeedModel:
    """A speed model stored as one table of log speeds and log speed factors.

    Attributes:
        effects: ``(level, slot, highway, kind, way_id, effect)``. ``level`` is the name of the row's key
            column, or ``overall`` for the global mean.
    """

    effects: DataFrame

    @classmethod
    def train(cls, readings: DataFrame) -> SpeedModel:
        """Fit the model to the output of :func:`build_reading_features`, scanning it only once."""
        sum_aggs = F.sum("total").alias("total"), F.sum("readings").alias("readings")
        way_slot_stats, metrics = materialize_observed(
            readings.groupBy("way_id", "highway", "kind", "slot").agg(
                F.sum(ln("speed_kmh")).alias("total"), count("*").alias("readings")
            ),
            overall=f"coalesce(sum(total) / sum(readings), ln({DEFAULT_KMH}))",
        )
        global_mean = lit(metrics["overall"])
        way_means = (
            way_slot_stats.groupBy("way_id")
            .agg(*sum_aggs)
            .selectExpr("way_id", "total / readings AS mean", "readings AS all")
        )
        # Each reading contributes to its road's mean, which absorbs `1 / all` of its slot effect. Correct for that bias.
        slot_effect_sql = f"sum(total - readings * mean) / (sum(readings * (1 - 1 / all)) + {_PRIOR_WEIGHT}D)"
        slot_effects = materialize(
            way_slot_stats.join(way_means, "way_id")
            .groupBy("slot")
            .agg(expr(f"{slot_effect_sql} AS effect"))
        )
        way_stats = materialize(
            way_slot_stats.join(slot_effects, "slot")
            .groupBy("way_id", "highway", "kind")
            .agg(
                expr("sum(total - readings * effect) / sum(readings) AS mean"),
                expr("sum(readings) AS count"),
            )
        )
        pooled_aggs = avg("mean").alias("mean"), count("*").alias("count")
        shrunk_effect = expr(
            f"(count * mean + {_PRIOR_WEIGHT}D * prior) / (count + {_PRIOR_WEIGHT}D) AS effect"
        )
        class_effects = (
            way_stats.groupBy("highway")
            .agg(*pooled_aggs)
            .withColumn("prior", global_mean)
            .select("highway", shrunk_effect)
        )
        kind_effects = (
            way_stats.groupBy("kind")
            .agg(*pooled_aggs)
            .join(class_effects.toDF("class", "prior"), expr("kind.highway <=> class"))
            .select("kind", shrunk_effect)
        )
        effects_by_level = {
            "slot": slot_effects,
            "highway": class_effects,
            "kind": kind_effects,
            "way_id": lookup(
                way_stats, kind_effects.toDF("kind", "prior"), "kind"
            ).select("way_id", shrunk_effect),
        }
        single_row = readings.sparkSession.range(1, numPartitions=1)
        effects = single_row.select(
            lit("overall").alias("level"), global_mean.alias("effect")
        )
        for level, level_effects in effects_by_level.items():
            effects = effects.unionByName(
                level_effects.withColumn("level", lit(level)), allowMissingColumns=True
            )
        return cls(effects)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SpeedModel:
        """Load a model written by :meth:`save`."""
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> SpeedModel:
        """Write the model to ``path``, overwriting any existing one, and return the saved model."""
        return SpeedModel(write_table(self.effects, path))

    def predict(self, readings: DataFrame) -> DataFrame:
        """Add ``predicted_kmh`` to rows with ``way_id``, ``highway``, ``kind`` and ``slot``."""
        global_mean = self.effects.filter("level = 'overall'").first()["effect"]
        scored = readings
        for level in ("way_id", "kind", "highway", "slot"):
            effects = self.effects.filter(col("level") == level).selectExpr(
                level, f"effect AS by_{level}"
            )
            scored = lookup(scored, effects, level, "left")
        speed_sql = f"exp(coalesce(by_way_id, by_kind, by_highway, {global_mean}D) + coalesce(by_slot, 0))"
        clamped_sql = f"least(greatest({speed_sql}, {MIN_KMH}), {MAX_KMH})"
        return scored.selectExpr(
            *readings.columns, f"round({clamped_sql}, 6) AS predicted_kmh"
        )


def error_report(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of a baseline: each road class's training mean."""
    class_means, metrics = materialize_observed(
        training.groupBy("highway").agg(
            avg("speed_kmh").alias("mean"), count("*").alias("count")
        ),
        mean=f"coalesce(sum(mean * count) / sum(count), {DEFAULT_KMH})",
    )
    return lookup(predictions, class_means, "highway", "left").selectExpr(
        "count(*) AS readings",
        "avg(abs(predicted_kmh - speed_kmh)) AS model_error_kmh",
        f"avg(abs(coalesce(mean, {metrics['mean']}D) - speed_kmh)) AS baseline_error_kmh",
    )

"""Statistics for road speed readings. The data can be heavily skewed: one road may have most of the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, percentile_approx

MIN_KMH, MAX_KMH = 1, 200


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep the readings whose ``speed_kmh`` is within the plausible range."""
    return readings.filter(col("speed_kmh").between(MIN_KMH, MAX_KMH))


def median_speeds(readings: DataFrame, *keys: str) -> DataFrame:
    """Compute the exact lower median of valid readings per key, as integer ``kmh``.

    Uses a histogram of integer speeds, so each window partition has at most 200 rows regardless of skew.
    """
    window = Window.partitionBy(*keys)
    return (
        readings.groupBy(*keys, floor("speed_kmh").alias("kmh"))
        .count()
        .withColumn(
            "past_half",
            2 * F.sum("count").over(window.orderBy("kmh"))
            >= F.sum("count").over(window),
        )
        .filter("past_half")
        .groupBy(*keys)
        .agg(F.min("kmh").alias("kmh"))
    )


def speed_percentiles(
    readings: DataFrame, roads: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate each road's congested, typical and free-flow speed, with a relative rank error of ``1 / accuracy``."""
    return (
        filter_valid_readings(readings)
        .groupBy("way_id")
        .agg(
            count("*").alias("readings"),
            percentile_approx("speed_kmh", [0.15, 0.5, 0.85], accuracy).alias("kmh"),
        )
        .join(roads, "way_id", "left_semi")
        .selectExpr(
            "way_id",
            "readings",
            "kmh[0] AS p15_kmh",
            "kmh[1] AS p50_kmh",
            "kmh[2] AS p85_kmh",
        )
    )

"""Streaming aggregation of live speeds per road."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_list, desc, row_number, sort_array, struct
from pyspark.sql.streaming import StreamingQuery

from macadam.operators.insights.speeds import filter_valid_readings
from macadam.operators.skew import semi_join_on_keys
from macadam.scratch import materialize
from macadam.sinks.tables import KeyedTable
from macadam.streaming.feeds import for_each_batch

_READING_COLUMNS = ("observed_at", "reading_id", "speed_kmh")


def track_live_speeds(
    readings_df: DataFrame,
    roads_df: DataFrame,
    live_table: KeyedTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    max_readings: int = 5,
) -> StreamingQuery:
    """Maintain a table keyed by ``way_id`` with the mean of each road's latest ``max_readings`` readings.

    Each row has ``last_observed_at``, ``last_kmh``, ``readings_used`` and ``live_kmh``, and stores the
    readings in ``latest``. This is the only state, and no reading is dropped for arriving late.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        latest_df = materialize(
            _get_latest_readings(batch_df, max_readings).join(
                roads_df, "way_id", "left_semi"
            )
        )
        if live_table.exists():
            existing_df = semi_join_on_keys(
                live_table.read(), latest_df, "way_id"
            ).selectExpr("way_id", "inline(latest)")
            latest_df = _get_latest_readings(
                latest_df.unionByName(existing_df), max_readings
            )
        live_table.upsert(_aggregate_live_speeds(latest_df))

    return for_each_batch(
        filter_valid_readings(readings_df).filter("observed_at IS NOT NULL"),
        upsert_batch,
        checkpoint_dir,
        trigger_interval,
    )


def _get_latest_readings(readings_df: DataFrame, max_readings: int) -> DataFrame:
    """Return the latest ``max_readings`` distinct readings for each road.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles only a few rows per task.
    """
    recency_rank = row_number().over(
        Window.partitionBy("way_id").orderBy(desc("observed_at"), desc("reading_id"))
    )
    return (
        readings_df.select("way_id", *_READING_COLUMNS)
        .distinct()
        .withColumn("age", recency_rank)
        .filter(f"age <= {max_readings}")
        .drop("age")
    )


def _aggregate_live_speeds(latest_df: DataFrame) -> DataFrame:
    return (
        latest_df.groupBy("way_id")
        .agg(
            sort_array(collect_list(struct(*_READING_COLUMNS)), asc=False).alias(
                "latest"
            )
        )
        .selectExpr(
            "way_id",
            "latest[0].observed_at AS last_observed_at",
            "latest[0].speed_kmh AS last_kmh",
            "size(latest) AS readings_used",
            "aggregate(latest.speed_kmh, 0D, (total, kmh) -> total + kmh) / size(latest) AS live_kmh",
            "latest",
        )
    )

"""Revision history of all ways, with a validity interval per revision (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from macadam.functions.tags import is_one_way, is_road
from macadam.operators.ordering import get_latest_records, with_next_value
from macadam.operators.skew import semi_join_on_keys
from macadam.sinks.tables import KeyedTable

_KEY = ["way_id", "revision"]


class WayHistory:
    """A persisted history table. It covers all ways, since any of them may later become a road."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _KEY)

    def merge(self, raw_ways: DataFrame) -> None:
        """Upsert ways from a snapshot or change feed, closing or splitting the adjacent validity intervals.

        When a revision has duplicate rows, a snapshot row takes precedence, followed by the latest change.
        """
        revisions = _select_revisions(raw_ways)
        if self.table.exists():
            existing_revisions = semi_join_on_keys(
                self.table.read(), revisions, "way_id"
            ).drop("valid_to")
            revisions = revisions.unionByName(existing_revisions)
        deduplicated = get_latest_records(
            revisions, _KEY, expr("struct(change_id IS NULL, change_id)")
        )
        self.table.upsert(
            with_next_value(
                deduplicated, "way_id", "revision", "valid_from", "valid_to"
            )
        )

    def roads(self) -> DataFrame:
        """Return all revisions of each way that is a road in at least one revision."""
        history = self.table.read()
        road_history = semi_join_on_keys(history, history.filter("is_road"), "way_id")
        return road_history.select(
            *_KEY, "valid_from", "valid_to", "deleted", "is_road", "one_way"
        )


def _select_revisions(raw_ways: DataFrame) -> DataFrame:
    is_change_feed = "change_id" in raw_ways.columns
    is_deleted = expr("change_kind <=> 'delete'" if is_change_feed else "false")
    return raw_ways.filter("way_id IS NOT NULL").select(
        *_KEY,
        expr("change_id" if is_change_feed else "bigint(NULL)").alias("change_id"),
        col("edited_at").alias("valid_from"),
        is_deleted.alias("deleted"),
        (~is_deleted & is_road()).alias("is_road"),
        (~is_deleted & is_road() & is_one_way()).alias("one_way"),
    )

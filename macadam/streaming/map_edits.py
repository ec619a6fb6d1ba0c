"""Streaming ingestion of the map edit feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from macadam.operators.network.store import MapStore
from macadam.operators.network.updates import update_adjacency
from macadam.sinks.tables import KeyedTable
from macadam.streaming.feeds import for_each_batch


def stream_map_edits(
    changes_df: DataFrame,
    store: MapStore,
    adjacency_table: KeyedTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of edits into a map store and rewrite the affected adjacency rows."""
    return for_each_batch(
        changes_df,
        lambda batch_df: update_adjacency(store, adjacency_table, batch_df),
        checkpoint_dir,
        trigger_interval,
    )

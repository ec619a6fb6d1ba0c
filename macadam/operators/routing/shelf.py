"""Spill storage for settled labels, partitioned by region so that a step shuffles only the active regions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from macadam.operators.routing.cells import region
from macadam.scratch import materialize_observed


class SpilledState:
    """State rows written once, partitioned by region, and read back when their region receives a candidate label."""

    def __init__(self):
        self._tables: list[tuple[DataFrame, set[int]]] = []

    def put(self, df: DataFrame) -> None:
        """Spill rows to a new table partitioned by region."""
        table, metrics = materialize_observed(
            df.selectExpr("*", f"{region()} AS region").hint("rebalance", "region"),
            "region",
            regions="collect_set(region)",
        )
        self._tables.append((table, set(metrics["regions"])))

    def take(self, regions: Collection[int] | None = None) -> list[DataFrame]:
        """Remove and return the spilled rows of the given regions, or of all regions by default."""
        restored_dfs = []
        for table, stored_regions in self._tables:
            if matched_regions := stored_regions.intersection(
                stored_regions if regions is None else regions
            ):
                restored_dfs.append(
                    table.filter(col("region").isin(matched_regions)).drop("region")
                )
                stored_regions -= matched_regions
        return restored_dfs

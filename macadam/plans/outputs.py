"""Shared helpers for resolving output paths and formatting job results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macadam.functions.parsing import format_route
from macadam.scratch import scratch_path


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new scratch path."""
    return output_dir or scratch_path(spark, "output")


def flatten_routes(routes: DataFrame, cost_col: str = "dist_mm") -> DataFrame:
    """Rename ``cost`` to ``cost_col`` and add a ``route`` column with the path formatted as a string."""
    return routes.withColumnRenamed("cost", cost_col).withColumn(
        "route", format_route("path")
    )

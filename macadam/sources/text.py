"""Readers for line-numbered text files and route request files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from macadam.functions.parsing import parse_request_endpoints
from macadam.operators.ordering import with_preceding_total
from macadam.scratch import materialize
from macadam.sources.files import file_name

_SPLIT_KEY = ["file_name", "file_path", "file_block_start"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(line_no, file_name, line_text)`` rows, numbered from 1 across all files in file name order.

    Large files are still read in parallel splits. Lines are numbered within each split, and only the
    per-split line counts are sorted and summed to compute the offsets.
    """
    scan_df = spark.read.text(path)
    lines_df = materialize(
        scan_df.select(
            file_name(scan_df),
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("row_no"),
            col("value").alias("line_text"),
        )
    )
    splits_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        F.min("row_no").alias("first_row_no"), count("*").alias("lines")
    )
    return lines_df.join(
        with_preceding_total(splits_df, _SPLIT_KEY, "lines", "lines_before"), _SPLIT_KEY
    ).selectExpr(
        "lines_before + row_no - first_row_no + 1 AS line_no", "file_name", "line_text"
    )


def read_route_requests(spark: SparkSession, path: str) -> DataFrame:
    """Parse each ``source target`` line into ``(request_id, file_name, source, target)``. Invalid IDs become null."""
    return read_lines(spark, path).select(
        col("line_no").alias("request_id"),
        "file_name",
        *parse_request_endpoints("line_text"),
    )

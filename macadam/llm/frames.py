"""DataFrame utilities shared by the operators.

Operators preserve their input columns and append their own. An output column overwrites an input column of
the same name, and temporary columns get names that do not collide with the input.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    xxhash64,
)

from macadam.functions.columns import ColumnOrName
from macadam.operators.skew import lookup
from macadam.scratch import materialize, materialize_bucketed
from macadam.session import overridden, get_shuffle_partitions

# Small row groups keep reader memory usage low when each row holds megabytes.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory and clean up its shuffle files."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, options=PARQUET_OPTIONS)


def write_summary(spark: SparkSession, summary: dict, path: str) -> None:
    """Write model metadata as JSON to a new directory on any file system that Spark supports."""
    spark.range(1, numPartitions=1).select(
        lit(json.dumps(summary)).alias("value")
    ).write.text(path)


def read_summary(spark: SparkSession, path: str) -> dict:
    """Read the model metadata written by :func:`write_summary`."""
    return json.loads(spark.read.text(path).first().value)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_work_{suffix}") not in existing_names
    )


def materialize_with_row_ids(df: DataFrame) -> tuple[DataFrame, str]:
    """Materialize with a unique ID per row, including duplicates. Return the DataFrame and the ID column name.

    The IDs are in random order and the table is bucketed by them, so joins on the ID do not shuffle the text.
    """
    spark = df.sparkSession
    row_id_col = unused_column_name(df)
    # Sort first so that a retried task assigns the same IDs regardless of input row order.
    sorted_df = df.withColumn(
        row_id_col, xxhash64(F.struct("*").cast("string"))
    ).sortWithinPartitions(row_id_col)
    # xxhash64 is a bijection on 64-bit integers, so the IDs stay unique.
    with_ids_df = sorted_df.withColumn(
        row_id_col, xxhash64(monotonically_increasing_id())
    )
    num_buckets = min(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    with overridden(spark, _SHUFFLE_CLEANUP_CONF):
        return (
            materialize_bucketed(with_ids_df, row_id_col, num_buckets, PARQUET_OPTIONS),
            row_id_col,
        )


def join_row_results(
    df: DataFrame, row_id_col: str, results_df: DataFrame
) -> DataFrame:
    """Left join ``results_df`` on the row ID from :func:`materialize_with_row_ids`, then drop the ID.

    The first column of ``results_df`` must be the row ID.
    """
    _, *result_cols = results_df.columns
    return (
        df.drop(*result_cols)
        .join(results_df.toDF(row_id_col, *result_cols), row_id_col, "left")
        .drop(row_id_col)
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    struct_col = unused_column_name(df)
    with_struct_df = df.withColumn(struct_col, struct)
    fields = with_struct_df.schema[struct_col].dataType.names
    return with_struct_df.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def left_join_results(
    df: DataFrame, join_key: Column, results_df: DataFrame
) -> DataFrame:
    """Left join ``results_df``, whose first column is a unique join key. Tolerates skewed keys in ``df``."""
    key_col = unused_column_name(df)
    _, *result_cols = results_df.columns
    return lookup(
        df.withColumn(key_col, join_key).drop(*result_cols),
        results_df.toDF(key_col, *result_cols),
        key_col,
        "left",
    ).drop(key_col)


def merge_spans(spans_df: DataFrame, key_col: str) -> DataFrame:
    """Merge overlapping or adjacent half-open ``(start, stop)`` ranges into one sorted ``spans`` array per key."""
    window = Window.partitionBy(key_col).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.select(
            key_col, "start", "stop", (col("start") > prev_max_stop).alias("after_gap")
        )
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy(key_col, "run")
        .agg(
            expr(
                "struct(bigint(min(start)) AS start, bigint(max(stop)) AS stop) AS span"
            )
        )
        .groupBy(key_col)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def total_span_length(spans: ColumnOrName) -> Column:
    """Return the total length of an array of spans."""
    return aggregate(
        spans, lit(0).cast("bigint"), lambda acc, span: acc + span.stop - span.start
    )

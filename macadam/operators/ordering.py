"""Ordered deduplication, lead/lag, row numbering and running totals that avoid single-partition shuffles."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    first,
    lead,
    lit,
    max_by,
    min_by,
    shiftright,
)

from macadam.functions.columns import ColumnOrName
from macadam.operators.skew import lookup
from macadam.scratch import materialize

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_NUMBER_BITS = 33
_PAGE_BITS = 16


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version: ColumnOrName
) -> DataFrame:
    """Return the row with the highest version for each key. Rows with the same key and version must be identical.

    This uses an aggregation, so duplicates of a hot key are combined before the shuffle and unused
    columns are pruned from the scan.
    """
    latest_values = [
        max_by(name, version).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)


def with_next_value(
    df: DataFrame, key: str, order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the next row's ``value_col`` within each key, or null for the key's last row.

    ``order_col`` must be an integer that is unique per key, and ``value_col`` must be non-null. To limit skew,
    a hot key is split into pages by ``order_col``, and only each page's first value is shuffled to a single task.
    """
    paged = df.withColumn("_page", shiftright(order_col, _PAGE_BITS))
    next_page_values = (
        paged.groupBy(key, "_page")
        .agg(min_by(value_col, order_col).alias("_first"))
        .select(
            key,
            "_page",
            lead("_first")
            .over(Window.partitionBy(key).orderBy("_page"))
            .alias("_next"),
        )
        .filter("_next IS NOT NULL")
    )
    return (
        paged.withColumn(
            output_col,
            lead(value_col).over(Window.partitionBy(key, "_page").orderBy(order_col)),
        )
        .join(next_page_values, [key, "_page"], "left")
        .select(*df.columns, coalesce(output_col, "_next").alias(output_col))
    )


def with_offset_rows(
    df: DataFrame, key: str, index_col: str, fields: str, **offsets: int
) -> DataFrame:
    """Add a struct of ``fields`` from the row at each offset within the key, or null if there is no such row.

    ``index_col`` must have no gaps. To limit skew, a hot key is split into pages by ``index_col``. Each row is
    shuffled once, and is replicated only if a row on another page needs it.
    """
    page_ids = (
        shiftright(col(index_col) - offset, _PAGE_BITS)
        for offset in (0, *offsets.values())
    )
    paged = df.withColumn("_page", explode(array_distinct(array(*page_ids))))
    page_window = Window.partitionBy(key, "_page").orderBy(index_col)
    row_struct = expr(f"struct({fields})")
    offset_cols = {
        name: first(row_struct).over(page_window.rangeBetween(offset, offset))
        for name, offset in offsets.items()
    }
    return (
        paged.withColumns(offset_cols)
        .filter(col("_page") == shiftright(index_col, _PAGE_BITS))
        .drop("_page")
    )


def assign_sorted_ranges(
    df: DataFrame, order_cols: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition by a unique sort key, adding each row's partition id (``_range``) and ``_offset`` within it.

    Partition boundaries are sampled and may differ between evaluations, so materialize the result before reusing it.
    """
    partitioned = (
        df.repartitionByRange(*order_cols)
        if num_partitions is None
        else df.repartitionByRange(num_partitions, *order_cols)
    )
    offset_sql = f"monotonically_increasing_id() % {1 << _ROW_NUMBER_BITS} AS _offset"
    return partitioned.sortWithinPartitions(*order_cols).selectExpr(
        "*", "spark_partition_id() AS _range", offset_sql
    )


def with_row_index(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Materialize the rows and add a consecutive zero-based index, ordered by a unique sort key."""
    partitioned = materialize(assign_sorted_ranges(df, order_cols))
    row_index = _preceding_ranges_total(partitioned, lit(1)) + col("_offset")
    return partitioned.withColumn(output_col, row_index).drop("_range", "_offset")


def with_preceding_total(
    df: DataFrame, order_cols: Sequence[str], amount: ColumnOrName, output_col: str
) -> DataFrame:
    """Add the running total of an integer amount, ordered by a unique sort key and excluding the current row."""
    partitioned = materialize(assign_sorted_ranges(df, order_cols))
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy("_offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_total = _preceding_ranges_total(partitioned, amount) + coalesce(
        F.sum(amount).over(preceding_window), lit(0)
    )
    return partitioned.withColumn(output_col, running_total).drop("_range", "_offset")


def _preceding_ranges_total(partitioned: DataFrame, amount: ColumnOrName) -> Column:
    """Sum ``amount`` over all preceding partitions, collecting only one subtotal per partition to the driver."""
    subtotals = dict(partitioned.groupBy("_range").agg(F.sum(amount)).collect())
    prefix_sums = accumulate(
        (subtotals.get(index) or 0 for index in range(max(subtotals, default=0))),
        initial=0,
    )
    return expr(f"array({', '.join(f'{total}L' for total in prefix_sums)})[_range]")

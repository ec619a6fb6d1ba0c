"""Skew-tolerant joins for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from macadam.scratch import materialize
from macadam.session import get_shuffle_partitions

_PROBES_PER_TASK = 2_000


def lookup(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from the
    join's own shuffle and nothing downstream relies on that partitioning. A plain join to a table just
    grouped by the same key reuses its partitioning, which leaves the hot key in a single task. A null-safe
    join shuffles on a derived key, so it can be split. Spark still broadcasts the table if it is small.
    """
    keys = [keys] if isinstance(keys, str) else keys
    table_keys = {key: f"_table_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {table_key}" for key, table_key in table_keys.items())
    )
    return rows.join(table.withColumnsRenamed(table_keys), join_condition, how).drop(
        *table_keys.values()
    )


def semi_join_on_keys(table: DataFrame, rows: DataFrame, *keys: str) -> DataFrame:
    """Filter ``table`` to the keys present in ``rows``. The keys are deduplicated before the shuffle."""
    return lookup(table, rows.select(*keys).distinct(), keys, "left_semi")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread_by: str,
    share: int = _PROBES_PER_TASK,
) -> DataFrame:
    """Inner join with hot keys salted, so each task handles at most about ``share`` left rows per key.

    AQE detects skew from input bytes, so it misses joins whose cost is the number of output rows.
    Left rows with a hot key are therefore salted by a hash of the ``spread_by`` column, and only the right
    rows with a hot key are replicated. ``left`` is scanned more than once and should be cheap to read.
    """
    salted_left, replicated_right = salt_join_inputs(left, right, key, spread_by, share)
    return salted_left.join(replicated_right, [key, "_salt"]).drop("_salt")


def salt_join_inputs(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread_by: str,
    share: int = _PROBES_PER_TASK,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both inputs of :func:`salted_join`, and repartition the left side by key and salt."""
    hot_keys = (
        left.groupBy(key)
        .agg(expr(f"int(ceil(count(*) / {share})) AS _salts"))
        .filter("_salts > 1")
    )
    # Materialize so that Spark sees this table is small and broadcasts it instead of shuffling either input.
    hot_keys = materialize(hot_keys)
    salted_left = lookup(left, hot_keys, key, "left").selectExpr(
        "* EXCEPT (_salts)",
        f"int(pmod(xxhash64({spread_by}), coalesce(_salts, 1))) AS _salt",
    )
    replicated_right = lookup(right, hot_keys, key, "left").selectExpr(
        "* EXCEPT (_salts)", "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    )
    partitioned_left = salted_left.repartition(
        get_shuffle_partitions(left.sparkSession), key, "_salt"
    )
    # Size estimates ignore exploded rows, so force a sort-merge join to avoid broadcasting the replicated side.
    return partitioned_left, replicated_right.hint("merge")

"""Parquet table writers for full overwrites and keyed upserts."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from macadam.filesystem import exists, list_directory
from macadam.operators.ordering import get_latest_records
from macadam.operators.skew import semi_join_on_keys
from macadam.scratch import materialize, temporary_tables

_VERSION_DIR_PATTERN = re.compile(r"(\d{10})-(full|patch)")
_MAX_PUSHDOWN_KEYS = 1_000


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by) or None
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a full Parquet snapshot plus subsequent patches.

    An upsert writes only the changed rows. Each write goes to a new version directory and is committed
    once Spark writes its ``_SUCCESS`` marker, so a failed job leaves the table unchanged, and a DataFrame
    from :meth:`read` is isolated from later writes. Concurrent writers are not supported. Versions
    older than the latest snapshot are never read again and can be expired by a retention policy. Snapshots are
    range-partitioned and sorted by key, so :meth:`matching` skips most of the data in a large table.

    Attributes:
        keys: The key columns. Keys are compared with null-safe equality.
        max_patches: The maximum number of patches before they are compacted into a new snapshot.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    max_patches: int = 32

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._live_versions())

    def read(self) -> DataFrame:
        """Return the current rows by merging the latest snapshot with its patches."""
        version_paths = self._live_versions()
        if not version_paths:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        snapshot = self.spark.read.parquet(version_paths[0])
        if len(version_paths) == 1:
            return snapshot
        patches = self.spark.read.parquet(*version_paths[1:])
        patched_keys = patches.selectExpr(
            *(f"{key} AS _patched_{key}" for key in self.keys)
        )
        is_patched = expr(
            " AND ".join(f"{key} <=> _patched_{key}" for key in self.keys)
        )
        patched_rows = (
            get_latest_records(patches, self.keys, "_version")
            .filter("NOT _deleted")
            .select(*snapshot.columns)
        )
        return snapshot.join(patched_keys, is_patched, "left_anti").unionByName(
            patched_rows
        )

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows whose first key column (an integer) matches a non-null value in ``lookup_df``.

        Small key sets are pushed down to the scan as an ``IN`` filter, and larger ones as a min/max range filter.
        """
        key = self.keys[0]
        lookup_keys = lookup_df.select(key).dropna().distinct()
        if (
            len(collected_keys := lookup_keys.take(_MAX_PUSHDOWN_KEYS))
            < _MAX_PUSHDOWN_KEYS
        ):
            return self.read().filter(
                f"{key} IN ({', '.join(f'{value}L' for (value,) in collected_keys) or 'NULL'})"
            )
        in_range = col(key).between(*lookup_df.select(F.min(key), F.max(key)).first())
        return semi_join_on_keys(self.read().filter(in_range), lookup_keys, key)

    def replace(self, rows: DataFrame) -> None:
        """Replace the table contents by writing ``rows`` as a new snapshot."""
        with temporary_tables():
            sorted_df = (
                materialize(rows)
                .repartitionByRange(*self.keys)
                .sortWithinPartitions(*self.keys)
            )
            self._write(sorted_df, self._next_version(), "full")

    def upsert(self, rows: DataFrame, deleted: str | None = None) -> None:
        """Insert or update rows by key, creating the table if it does not exist. The operation is idempotent.

        ``deleted`` names an extra boolean column in ``rows`` that marks the keys to delete.
        """
        patch = (
            rows.withColumnRenamed(deleted, "_deleted")
            if deleted
            else rows.withColumn("_deleted", lit(False))
        )
        version_paths = self._live_versions()
        if not version_paths:
            self.replace(patch.filter("NOT _deleted").drop("_deleted"))
            return
        version = self._next_version()
        self._write(
            patch.withColumn("_version", lit(version).cast("bigint")), version, "patch"
        )
        if len(version_paths) > self.max_patches:
            self.replace(self.read())

    def _write(self, rows: DataFrame, version: int, version_type: str) -> None:
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{version:010d}-{version_type}")

    def _version_names(self) -> list[str]:
        return [
            name
            for name in list_directory(self.spark, self.path)
            if _VERSION_DIR_PATTERN.fullmatch(name)
        ]

    def _next_version(self) -> int:
        return (
            max(
                (int(name.partition("-")[0]) for name in self._version_names()),
                default=0,
            )
            + 1
        )

    def _live_versions(self) -> list[str]:
        """Return the paths of the latest committed snapshot and the committed patches after it, oldest first."""
        version_paths = []
        for name in reversed(self._version_names()):
            if exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                version_paths.append(f"{self.path}/{name}")
                if name.endswith("full"):
                    break
        return version_paths[::-1]

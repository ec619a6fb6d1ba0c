"""Intermediate tables in the cluster's shared checkpoint directory.

Iterative jobs truncate their lineage by writing Parquet under ``spark.checkpoint.dir``. These tables
survive executor loss and, unlike RDD checkpoints, give the optimizer accurate size statistics and
column pruning. All tables are written under a per-application directory that this module creates and
that is deleted when the application exits. Nothing outside that directory is ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from macadam.filesystem import get_hadoop_path

_PARQUET_OPTIONS = {
    # Ids and coordinates have high cardinality, so dictionary encoding would only add overhead.
    "parquet.enable.dictionary": "false",
    # Parquet v2 uses delta encoding, which is compact because adjacent ids are close in value.
    "parquet.writer.version": "v2",
    "compression": "zstd",
    # Some rows are megabytes in size. Checking sizes from the first row keeps row groups small enough to read.
    "parquet.page.size.row.check.min": "1",
}

_application_folders: WeakKeyDictionary[SparkContext, dict[str | None, str]] = (
    WeakKeyDictionary()
)
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temporary: ContextVar[list[DataFrame] | None] = ContextVar(
    "temporary_tables", default=None
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:16]}"


def materialize(
    frame: DataFrame,
    partition_by: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back. ``options`` are passed to the Parquet writer."""
    path = scratch_path(frame.sparkSession, "table")
    frame.write.options(**{**_PARQUET_OPTIONS, **(options or {})}).parquet(
        path, partitionBy=partition_by
    )
    return _track_table(
        frame.sparkSession.read.schema(frame.schema).parquet(path), path
    )


def materialize_bucketed(
    frame: DataFrame,
    key: str,
    num_buckets: int,
    options: Mapping[str, str] | None = None,
    shuffle: bool = True,
) -> DataFrame:
    """Like :func:`materialize`, but bucket by ``key`` so that joins on that key do not shuffle the table again.

    Bucketing metadata requires the catalog, so the table is briefly registered there under a unique name.
    With ``shuffle=False``, each task writes its own file per bucket, which suits a small number of large rows.
    """
    spark = frame.sparkSession
    table_name = f"macadam_scratch_{uuid.uuid4().hex}"
    path = scratch_path(spark, "table")
    output_df = frame.repartition(num_buckets, key) if shuffle else frame
    writer = output_df.write.options(**{**_PARQUET_OPTIONS, **(options or {})})
    writer.bucketBy(num_buckets, key).saveAsTable(table_name, "parquet", path=path)
    materialized_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return _track_table(materialized_df, path)


def materialize_observed(
    frame: DataFrame, partition_by: str | None = None, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return SQL aggregates computed during the write."""
    observation = Observation()
    metrics = [expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()]
    return (
        materialize(frame.observe(observation, *metrics), partition_by),
        observation.get,
    )


def materialize_counted(
    frame: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the number of rows that match a SQL condition."""
    materialized_df, metrics = materialize_observed(
        frame, matches=f"count_if({condition})"
    )
    return materialized_df, metrics["matches"]


def discard(*frames: DataFrame) -> None:
    """Delete tables created by :func:`materialize` that are no longer needed. Other DataFrames are ignored."""
    for frame in frames:
        if path := _table_paths.pop(frame, None):
            file_system, hadoop_path = get_hadoop_path(frame.sparkSession, path)
            file_system.delete(hadoop_path, True)


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all tables materialized inside the block on exit, so that long-running jobs do not leak storage.

    Yields a function that excludes a table from cleanup and transfers it to the enclosing block, if any.
    """
    tables: list[DataFrame] = []
    parent_tables = _temporary.get()

    def retain(table: DataFrame) -> DataFrame:
        tables.remove(table)
        if parent_tables is not None:
            parent_tables.append(table)
        return table

    token = _temporary.set(tables)
    try:
        yield retain
    finally:
        _temporary.reset(token)
        discard(*tables)


def _track_table(materialized_df: DataFrame, path: str) -> DataFrame:
    _table_paths[materialized_df] = path
    if (scoped_tables := _temporary.get()) is not None:
        scoped_tables.append(materialized_df)
    return materialized_df


def _get_application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    app_dirs = _application_folders.setdefault(sc, {})
    if checkpoint_dir not in app_dirs:
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        app_dir = f"{(checkpoint_dir or tempfile.gettempdir()).rstrip('/')}/macadam-{uuid.uuid4().hex}"
        file_system, hadoop_path = get_hadoop_path(spark, app_dir)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        app_dirs[checkpoint_dir] = app_dir
    return app_dirs[checkpoint_dir]

"""Tests that stateful jobs produce the same tables after a crash, a rerun or out-of-order batches."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from macadam import DataFolder, adjacency_list
from macadam.operators.network.importing import import_extracts, get_quarantine_table
from macadam.plans.routing.jobs import write_routes
from macadam.sinks.tables import KeyedTable
from macadam.sources.files import unpack_files
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.expectations import CHECKS, InMemoryDataset
from tests.support.maps import make_dirty_skewed_tables, write_dataset


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> DataFolder:
    return DataFolder(
        spark,
        write_dataset(tmp_path_factory.mktemp("data"), **make_dirty_skewed_tables()),
    )


@contextmanager
def crash_after_writing(doomed: KeyedTable):
    """Inject a failure right after the first upsert into the given table and assert that the block raises it."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, *args, **kwargs):
        original_upsert(table, *args, **kwargs)
        if table == doomed:
            raise RuntimeError("staged crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (RuntimeError, StreamingQueryException), match="staged"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        yield


def test_extract_import_is_idempotent_and_order_independent(spark, data, tmp_path):
    files_df = data.table("extract_files")
    store_path = str(tmp_path / "store")
    import_extracts(
        spark,
        unpack_files(files_df.filter("file_name > 'a'"), str(tmp_path / "last")),
        store_path,
    )
    report_df = import_extracts(
        spark, unpack_files(files_df, str(tmp_path / "all")), store_path
    )
    CHECKS["import_extracts"](collect_rows(report_df), InMemoryDataset(data.path))
    quarantine_counts_df = (
        get_quarantine_table(spark, store_path)
        .read()
        .groupBy("file_name")
        .sum("copies")
    )
    assert_same_rows(
        collect_rows(quarantine_counts_df),
        collect_rows(
            report_df.filter("quarantined > 0").select("file_name", "quarantined")
        ),
    )

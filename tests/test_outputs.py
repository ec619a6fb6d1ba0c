"""Tests for the side outputs that jobs write to their output directories."""

from __future__ import annotations

import statistics
from collections import Counter

import pytest

from macadam.plans.models.jobs import cluster_request_origins, learn_road_speed
from macadam.plans.quality.jobs import merge_coincident_vertices
from tests.support.comparison import collect_rows
from tests.support.expectations import InMemoryDataset
from tests.support.maps import make_dirty_skewed_tables, write_dataset


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("data"), **make_dirty_skewed_tables())


def test_vertex_merge_writes_remapped_arcs(spark, folder, tmp_path):
    canonical_ids = {
        node_id: canonical_id
        for node_id, canonical_id, _ in collect_rows(
            merge_coincident_vertices(spark, folder, str(tmp_path))
        )
    }
    remapped_arcs = {
        (canonical_ids.get(src, src), canonical_ids.get(dst, dst))
        for src, dst, _ in InMemoryDataset(folder).arcs
    }
    written_arcs = collect_rows(spark.read.parquet(str(tmp_path)).select("src", "dst"))
    assert canonical_ids and sorted(written_arcs) == sorted(
        (src, dst) for src, dst in remapped_arcs if src != dst
    )


def test_speed_model_writes_mean_absolute_error(spark, folder, tmp_path):
    measured_speeds = dict(
        InMemoryDataset(folder).rows("SELECT reading_id, speed_kmh FROM readings")
    )
    predictions = collect_rows(learn_road_speed(spark, folder, str(tmp_path)))
    errors = [
        abs(predicted - measured_speeds[reading_id])
        for reading_id, _, predicted in predictions
    ]
    (report,) = spark.read.parquet(f"{tmp_path}/errors").collect()
    assert (report.readings, report.model_error_kmh) == (
        len(errors),
        pytest.approx(statistics.fmean(errors)),
    )


def test_origin_clustering_writes_cluster_centres(spark, folder, tmp_path):
    expected = Counter()
    for _, request_count, *centre in collect_rows(
        cluster_request_origins(spark, folder, str(tmp_path))
    ):
        expected[*centre] += request_count
    assert (
        len(expected) == 8
        and {row[:3]: row[3] for row in collect_rows(spark.read.parquet(str(tmp_path)))}
        == expected
    )

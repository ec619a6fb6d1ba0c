"""Tests for models and approximations on adversarial synthetic maps that are large enough for the error bounds to apply."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from macadam.plans.insights.jobs import approx_betweenness
from macadam.plans.models.jobs import learn_road_class, learn_route_distance
from tests.support.comparison import collect_rows
from tests.support.expectations import CHECKS, InMemoryDataset
from tests.support.maps import (
    DEGREES_PER_METRE,
    START_TIME,
    make_node,
    make_way,
    write_dataset,
)


def test_road_class_model_handles_hundreds_of_classes(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        map_nodes=[make_node(n, n * 50 * DEGREES_PER_METRE, 0) for n in range(2_401)],
        map_ways=[
            make_way(n, [n, n + 1], f"highway=class{n % 400}", f"surface=kind{n % 400}")
            for n in range(2_400)
        ],
    )
    rows = collect_rows(learn_road_class(spark, data_dir, str(tmp_path / "report")))
    CHECKS["learn_road_class"](rows, InMemoryDataset(data_dir))
    correct_predictions = [
        highway for _, highway, predicted in rows if highway == predicted
    ]
    assert len(set(correct_predictions)) > 380
    assert collect_rows(spark.read.parquet(str(tmp_path / "report"))) == [
        (2_400, len(correct_predictions) / 2_400, 1 / 400)
    ]


def test_route_distance_model_learns_detour_over_distant_bridge(spark, tmp_path):
    rng = random.Random(1)
    trips = [(rng.randrange(30), 100 + rng.randrange(30)) for _ in range(800)]
    data_dir = write_dataset(
        tmp_path,
        map_nodes=[
            make_node(
                n, n // 100 * 200 * DEGREES_PER_METRE, n % 100 * 100 * DEGREES_PER_METRE
            )
            for n in range(200)
        ],
        map_ways=[make_way(1, [*range(100), *range(199, 99, -1)], "highway=primary")],
        request_log=[
            {
                "request_id": n,
                "request_line": f"{source} {target}",
                "requested_at": START_TIME + timedelta(25 * (n % 4 == 0)),
            }
            for n, (source, target) in enumerate(trips)
        ],
    )
    rows = collect_rows(learn_route_distance(spark, data_dir))
    assert len(rows) == 200
    CHECKS["learn_route_distance"](rows, InMemoryDataset(data_dir))


def zigzag_beside_a_road() -> list[dict]:
    """Build ways where nearly all vertices lie on a chain of alternating one-way arcs, which has very few routes."""
    alternating_ways = [
        make_way(n, [n, n + 1][:: 1 if n % 2 else -1], "highway=track", "oneway=yes")
        for n in range(4_999)
    ]
    return [
        *alternating_ways,
        make_way(-1, list(range(5_000, 5_100)), "highway=primary"),
    ]


def many_islands() -> list[dict]:
    return [
        make_way(n, list(range(n, n + 2 + n // 12 % 11)), "highway=track")
        for n in range(0, 5_100, 12)
    ]


@pytest.mark.parametrize("ways", [zigzag_beside_a_road, many_islands])
def test_betweenness_stays_within_error_bounds(spark, tmp_path, ways):
    data_dir = write_dataset(
        tmp_path,
        map_nodes=[make_node(n, n * 20 * DEGREES_PER_METRE, 0) for n in range(5_100)],
        map_ways=ways(),
    )
    CHECKS["approx_betweenness"](
        collect_rows(approx_betweenness(spark, data_dir)), InMemoryDataset(data_dir)
    )

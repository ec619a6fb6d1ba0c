"""End-to-end tests for the routing job on a small map, comparing its output byte for byte."""

from __future__ import annotations

from pathlib import Path

import pytest

from macadam import (
    CellGraph,
    graph_from_xml,
    read_route_requests,
    route_requests,
    run_routing_job,
    shortest_path,
)
from tests.support.comparison import collect_rows

MAP_XML = """<?xml version="1.0" encoding="UTF-8"?>
<osm version="0.6">
  <node id="1" lat="0.0" lon="10.0"/>
  <node id="2" lat="0.0" lon="10.001"/>
  <node id="3" lat="0.0" lon="10.002"/>
  <node id="4" lat="0.0" lon="10.003"/>
  <node id="5" lat="0.003" lon="10.0015"/>
  <node id="6" lat="0.0" lon="10.004"/>
  <node id="7" lat="-0.001" lon="10.0"/>
  <node id="8" lat="0.01" lon="10.0"/>
  <node id="9" lat="0.01" lon="10.001"/>
  <node id="10" lat="0.001" lon="10.001"/>
  <node id="11" lat="0.005" lon="10.005"><tag k="highway" v="bus_stop"/></node>
  <way id="100"><nd ref="1"/><nd ref="2"/><nd ref="3"/><nd ref="4"/><tag k="highway" v="residential"/></way>
  <way id="101"><nd ref="1"/><nd ref="5"/><nd ref="4"/><tag k="highway" v="primary"/><tag k="oneway" v="yes"/></way>
  <way id="102"><nd ref="4"/><nd ref="6"/><tag k="highway" v="service"/><tag k="oneway" v="yes"/></way>
  <way id="103"><nd ref="7"/><nd ref="1"/><tag k="highway" v="service"/><tag k="oneway" v="yes"/></way>
  <way id="104"><nd ref="8"/><nd ref="9"/><tag k="highway" v="footway"/><tag k="oneway" v="-1"/></way>
  <way id="105"><nd ref="1"/><nd ref="2"/><nd ref="10"/><nd ref="10"/><tag k="highway" v="service"/></way>
  <way id="106"><nd ref="3"/><nd ref="99"/><tag k="highway" v="track"/></way>
  <way id="107"><nd ref="6"/><nd ref="11"/><nd ref="8"/><tag k="building" v="yes"/></way>
  <way id="108"><nd ref="6"/><nd ref="9"/></way>
  <way id="109"><nd ref="11"/><tag k="highway" v="path"/></way>
  <relation id="200"><member type="way" ref="100" role=""/></relation>
</osm>
"""
EXPECTED_ADJACENCY = [
    "1 2 5",
    "2 1 3 10",
    "3 2 4 99",
    "4 3 6",
    "5 4",
    "6 ",
    "7 1",
    "8 9",
    "9 8",
    "10 2 10",
]
# Each entry is (request line, status, length in mm, line in the route file).
EXPECTED_ROUTES = [
    ("1 4", "ok", 333_585, "1 -> 2 -> 3 -> 4"),
    ("5 1", "ok", 706_544, "5 -> 4 -> 3 -> 2 -> 1"),
    ("1 99", "unknown_target", None, ""),
    ("7 6", "ok", 555_975, "7 -> 1 -> 2 -> 3 -> 4 -> 6"),
    ("8 9", "ok", 111_195, "8 -> 9"),
    ("9 8", "ok", 111_195, "9 -> 8"),
    ("3 3", "ok", 0, "3"),
    ("6 1", "unreachable", None, "1"),
    ("1 9", "unreachable", None, "9"),
    ("11 1", "unknown_source", None, "1"),
    ("1 11", "unknown_target", None, ""),
]


@pytest.fixture
def paths(tmp_path) -> list[str]:
    (tmp_path / "map.osm").write_text(MAP_XML)
    (tmp_path / "requests.txt").write_text(
        "\n".join(route[0] for route in EXPECTED_ROUTES)
    )
    return [
        str(tmp_path / name)
        for name in ("map.osm", "requests.txt", "out/adjacency", "out/routes")
    ]


def list_part_files(output_dir: str) -> list[Path]:
    return sorted(Path(output_dir).glob("part-*"))


def assert_expected_outputs(adjacency_dir: str, routes_dir: str) -> None:
    for output_dir, expected_lines in (
        (adjacency_dir, EXPECTED_ADJACENCY),
        (routes_dir, [route[-1] for route in EXPECTED_ROUTES]),
    ):
        assert b"".join(
            part.read_bytes() for part in list_part_files(output_dir)
        ).decode() == "".join(f"{line}\n" for line in expected_lines)


def test_job_overwrites_partial_output(spark, paths):
    Path(paths[3], "_temporary").mkdir(parents=True)
    Path(paths[3], "part-00000-earlier.txt").write_text("1 -> 2\n")
    run_routing_job(spark, *paths)
    assert_expected_outputs(*paths[2:])


@pytest.mark.parametrize("routes", [".", "out/../map.osm", "out", "out/adjacency/"])
def test_job_rejects_output_path_overlapping_inputs_or_other_output(
    spark, paths, tmp_path, routes
):
    with pytest.raises(ValueError, match="would replace"):
        run_routing_job(spark, *paths[:3], f"file:{tmp_path}/{routes}")


def test_route_statuses_and_lengths(spark, paths):
    routes = route_requests(
        CellGraph.by_length(graph_from_xml(spark, paths[0])),
        read_route_requests(spark, paths[1]),
    )
    assert collect_rows(routes.orderBy("request_id").select("status", "cost")) == [
        route[1:3] for route in EXPECTED_ROUTES
    ]


def test_shortest_path_with_fractional_weights(spark, paths):
    steps = (
        shortest_path(graph_from_xml(spark, paths[0]), 5, 1, weight="dist_m")
        .orderBy("step_no")
        .collect()
    )
    assert [step.node_id for step in steps] == [5, 4, 3, 2, 1]
    assert (steps[0].dist_m, steps[-1].dist_m) == (0, pytest.approx(706.544, abs=0.002))

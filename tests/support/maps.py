"""Builders for small test datasets. All locations, names and data quality issues are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from itertools import count, pairwise
from pathlib import Path
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macadam.sources.tables import SCHEMAS

START_TIME = datetime(2025, 3, 3, tzinfo=UTC)
DEGREES_PER_METRE = 1 / 111_195
GRID_SIZE = 6
# Maps each town's first node id to its south-west corner. The towns lie around (0, 0), where many routes
# tie on length, at mid-latitudes, across the antimeridian, and near the pole.
TOWN_ORIGINS = {
    100: (-0.002, -0.002),
    200: (48.1, 11.5),
    300: (48.1, 11.51),
    2**40: (-17.0, 179.998),
    -500: (89.99, 20.0),
}


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write one Parquet file per table. Omitted tables are empty, and missing fields are null."""
    for name, schema_ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so that reading it does not start a Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_node(node_id, lat, lon, revision=1, editor_id=None) -> dict:
    """Build a ``map_nodes`` row. Numeric coordinates are formatted to seven decimal places."""
    lat, lon = (
        f"{degrees:.7f}" if isinstance(degrees, int | float) else degrees
        for degrees in (lat, lon)
    )
    return {
        "node_id": str(node_id),
        "lat": lat,
        "lon": lon,
        "editor_id": editor_id,
        **_make_edit_metadata(revision),
    }


def make_way(way_id, refs, *tags, revision=1) -> dict:
    """Build a ``map_ways`` row. Each tag is ``"k=v"``, or ``"k"`` for a null value."""
    ref_strings = refs and [None if ref is None else str(ref) for ref in refs]
    tag_structs = [dict(zip("kv", tag.split("=", 1), strict=False)) for tag in tags]
    return {
        "way_id": way_id,
        "refs": ref_strings,
        "tags": tag_structs or None,
        **_make_edit_metadata(revision),
    }


def make_change(change_id, change_kind, element) -> dict:
    """Build a ``map_changes`` row from a node or way row. ``received_at`` increases with ``change_id``."""
    return {
        **element,
        "change_id": change_id,
        "change_kind": change_kind,
        "received_at": START_TIME + timedelta(hours=change_id),
    }


def make_dirty_skewed_tables() -> dict[str, list[dict]]:
    """Build map and feed tables with every kind of dirty data. In most tables, a third of the rows share a hot key."""
    rng = random.Random(7)
    nodes, ways = _make_dirty_map(rng)
    node_ids = sorted(
        {int(row["node_id"]) for row in nodes if row["node_id"].lstrip("-").isdigit()}
        - {2**70}
    )
    lines = _make_request_lines(rng, node_ids)
    changes = _make_changes(rng)
    requests = [
        {"request_line": line, "account_id": _skewed_choice(rng, 1, None, 2, 3)}
        for line in lines
    ]
    extra_sites = [*range(200, 236, 2), 200, 200, 65, 64, "x", None, 10**6]
    return {
        "map_nodes": nodes,
        "map_ways": ways,
        "map_changes": changes,
        "extract_files": _make_extracts(nodes, ways),
        "request_files": [
            {
                "file_name": "b.txt",
                "file_text": "\r\n".join(line or "" for line in lines),
            },
            {"file_name": "_a 100%.txt", "file_text": "100 105\r101 135\n\n"},
            {"file_name": "empty.txt", "file_text": ""},
            {"file_name": "é.gz", "file_text": "\n"},
            {"file_name": "007", "file_text": "200 335\r"},
        ],
        "request_log": _make_feed(rng, "request_id", "requested_at", requests),
        "depots": [
            {
                "depot_id": depot_id,
                "node_id": site and str(site),
                "fleet_id": _skewed_choice(rng, 1, None, 2, 3, 4, 5),
            }
            for depot_id, site in enumerate(
                [*rng.sample(node_ids, 12), *extra_sites], -3
            )
        ],
        "landmarks": [
            {"landmark_id": n, "node_id": raw_id}
            for n, raw_id in enumerate(["0100", "x", "100", "2", "335"])
        ],
        "turn_restrictions": _make_restrictions(rng, ways),
        "speed_readings": _make_feed(
            rng,
            "reading_id",
            "observed_at",
            [_make_speed_reading(rng, ways) for _ in range(300)],
        ),
        "gps_points": _make_traces(rng),
    }


def make_scattered_tables() -> dict[str, list[dict]]:
    """Build two one-way cycles joined by a one-way road, plus a dead-end path, with random ids and coordinates."""
    rng = random.Random(3)
    node_ids = rng.sample(range(-500, 500), 150)
    nodes = [
        make_node(node_id, rng.uniform(-60, 60), rng.uniform(-180, 180))
        for node_id in node_ids
    ]
    one_way_refs = [
        [*node_ids[:60], node_ids[0]],
        node_ids[59:71],
        [*node_ids[70:130], node_ids[70]],
    ]
    ways = [
        make_way(way_id, refs, "highway=track", "oneway=yes")
        for way_id, refs in enumerate(one_way_refs)
    ]
    ways.append(make_way(9, node_ids[129:], "highway=path"))
    return {"map_nodes": nodes, "map_ways": ways}


def make_dense_tables() -> dict[str, list[dict]]:
    """Build dense clusters of short roads (two about a metre apart), long roads crossing them and nearby GPS points."""
    rng, nodes, ways = random.Random(4), [], []
    # Each cluster's east offset, width and road length in metres, followed by its road count.
    clusters = [
        (0, 0.4, 0.03, 500),
        (1.43, 0.4, 0.03, 300),
        (4.5, 2, 0.1, 300),
        (-30, 60, 30, 40),
    ]
    for east_offset, width, length, road_count in clusters:
        for _ in range(road_count):
            x = east_offset + rng.uniform(0, width)
            y = rng.uniform(-width, width) / 2
            for dx, dy in (
                (0, 0),
                (rng.uniform(-length, length), rng.uniform(-length, length)),
            ):
                nodes.append(
                    make_node(
                        len(nodes),
                        1 + (y + dy) * DEGREES_PER_METRE,
                        3 + (x + dx) * DEGREES_PER_METRE,
                    )
                )
            ways.append(
                make_way(len(ways), [len(nodes) - 2, len(nodes) - 1], "highway=service")
            )
    points = [
        {
            "point_id": n,
            "lat": 1 + rng.gauss(0, stddev) * DEGREES_PER_METRE,
            "lon": 3 + rng.gauss(0, stddev) * DEGREES_PER_METRE,
        }
        for n, stddev in enumerate([0.3, 3, 70] * 50)
    ]
    return {"map_nodes": nodes, "map_ways": ways, "gps_points": points}


def _make_edit_metadata(revision: int) -> dict:
    return {
        "revision": revision,
        "edited_at": START_TIME + timedelta(days=revision % 3, seconds=revision),
    }


def _skewed_choice(rng: random.Random, hot_value, *other_values):
    return hot_value if rng.random() < 0.4 else rng.choice(other_values)


def _grid_coordinates(town: int, row: float, column: float) -> tuple[float, float]:
    lat, lon = TOWN_ORIGINS[town]
    return lat + row / 1000, (lon + column / 1000 + 180) % 360 - 180


def _make_dirty_map(rng: random.Random) -> tuple[list[dict], list[dict]]:
    nodes, ways, way_ids = [], [], count(1000)
    extra_tags = [
        "oneway=yes",
        "oneway=-1",
        "oneway= Yes",
        "junction=roundabout",
        "access=private",
        "bridge=no",
        "oneway",
    ]
    for town in TOWN_ORIGINS:
        for n in range(GRID_SIZE**2):
            nodes.append(
                make_node(
                    town + n,
                    *_grid_coordinates(town, *divmod(n, GRID_SIZE)),
                    2,
                    _skewed_choice(rng, 1, None, 2),
                )
            )
        for n in range(GRID_SIZE):
            for street in (
                range(town + n * GRID_SIZE, town + (n + 1) * GRID_SIZE),
                range(town + n, town + GRID_SIZE**2, GRID_SIZE),
            ):
                highway_tag = "highway" + _skewed_choice(
                    rng, "=residential", "=primary", "=service", "=path", ""
                )
                name_tag = _skewed_choice(
                    rng,
                    "name=High Street",
                    "name=high street",
                    "name=Straße",
                    "name=",
                    "lit=yes",
                )
                ways.append(
                    make_way(
                        next(way_ids),
                        list(street),
                        highway_tag,
                        name_tag,
                        rng.choice(extra_tags),
                    )
                )

    nodes += [make_node(n, 10 + n / 500, 20 + n % 3 / 700) for n in range(1, 60)]
    nodes += [
        make_node(60, None, "20"),
        make_node(61, "NaN", ""),
        make_node(62, "95.5", "200"),
        make_node(63, "12,5", "+3"),
    ]
    nodes += [
        make_node(64, 0, 0),
        make_node(65, 0, 0),
        make_node(66, 0.000008, 0),
        make_node(67, 0.000016, 0),
        make_node(68, 0.0005, 0.0005),
    ]
    nodes += [
        make_node(69, 48.1005, 11.4995),
        make_node(70, 48.1035, 11.5065),
        make_node(71, 48.10002, 11.501),
        make_node(72, 90, 0),
    ]
    nodes += [
        make_node("x9", 1, 1),
        make_node(" 5", 1, 1),
        make_node(2**70, 1, 1),
        make_node(200, 1, 1),
        make_node(201, None, None),
    ]
    road_tag = "highway=track"
    way_specs = [
        ([135, 60, 200], road_tag),
        ([205, 300], road_tag, "oneway=yes"),
        ([330, 235], road_tag, "oneway=no", "oneway=yes"),
        ([335, 2**40], road_tag),
        ([*range(1, 9), 1], road_tag),
        ([*range(9, 15), 9], road_tag, "oneway=yes"),
        (list(range(15, 45)), road_tag, "name=Long Trail"),
        ([230, 45, 46, 47, 48, 46], road_tag),
        ([45, 49, 50], road_tag, "oneway=yes"),
        ([51, 231], road_tag, "oneway=yes"),
        ([52, 52, 999, 53, None, 54, "x", 55, "056"], road_tag),
        ([57, 998], road_tag, "oneway=yes"),
        ([997, 58], road_tag, "oneway=yes"),
        ([61, 62, 63, 999, 61], road_tag),
        ([114, 64, 65, 114], road_tag),
        ([66, 68, 67], road_tag),
        ([69, 70], road_tag),
        ([70, 69], road_tag, "tunnel=yes"),
        ([69, 71], road_tag),
        ([-465, 72], road_tag),
        ([100, 101, 102], "highway=primary", "name=High Street"),
        ([59], road_tag),
        ([], road_tag),
        (None, road_tag),
        ([59, 1], "Highway=track"),
        ([59, 2],),
    ]
    ways += [
        make_way(way_id, *spec, revision=2) for way_id, spec in enumerate(way_specs, -2)
    ]
    ways += [make_way(23, [59, 2], road_tag), make_way(0, [1, 200], road_tag)]
    return nodes + nodes[:1] * 120, ways + ways[:1] * 40


def _make_changes(rng: random.Random) -> list[dict]:
    edits = [
        ("modify", make_node(207, 48.1012, 11.5013, 3)),
        ("modify", make_node(207, 48.1011, 11.5012, 3)),
        ("modify", make_node(208, 1, 1, 2)),
        ("delete", make_node(314, None, None, 4)),
        ("modify", make_node(314, 48.102, 11.512, 3)),
        ("delete", make_node(20, None, None, 2)),
        ("create", make_node(20, 10.04, 20.0, 5)),
        ("create", make_node(999, 10.1, 20.1)),
        ("Delete", make_node(3, None, "20", 2)),
        ("create", make_node("x", 1, 1)),
        ("create", make_way(77, [8, 900, 15], "highway=track")),
        ("create", make_node(900, 10.02, 20.01)),
        ("delete", make_way(-1, None, revision=4)),
        ("modify", make_way(-1, [205, 300], "highway=track", revision=3)),
        (
            "modify",
            make_way(1000, [100, 101, 102], "highway=path", "oneway=yes", revision=9),
        ),
        ("modify", make_way(1013, [200, 206], "building=yes", revision=2)),
        ("modify", make_way(22, [59, 1], "highway=track", revision=70_000)),
        ("modify", make_way(3, [1, 2], "highway=track", revision=2)),
    ]
    rows = [make_change(change_id, *edit) for change_id, edit in enumerate(edits)]
    return [
        {**row, "received_at": START_TIME + timedelta(hours=rng.randrange(99))}
        for row in rows
    ] + rows[:4]


def _make_extracts(nodes: list[dict], ways: list[dict]) -> list[dict]:
    def render_element(name: str, children: str = "", **attributes) -> str:
        attributes_xml = "".join(
            f" {key}={quoteattr(str(value))}"
            for key, value in attributes.items()
            if value is not None
        )
        return (
            f"<{name}{attributes_xml}>{children}</{name}>"
            if children
            else f"<{name}{attributes_xml}/>"
        )

    elements = [
        render_element(
            "node",
            lon=node["lon"],
            id=node["node_id"],
            lat=node["lat"],
            version=node["revision"],
        )
        for node in nodes
    ]
    for way in ways:
        children = [render_element("nd", ref=ref) for ref in way["refs"] or []]
        children += [render_element("tag", **tag) for tag in way["tags"] or []]
        elements.append(
            render_element(
                "way", "\r\n".join(children), id=way["way_id"], version=way["revision"]
            )
        )
    bodies = {
        "west+east.osm": "\n".join(elements[::2] + elements[:50]),
        ".hidden.osm": "".join(elements[1::2]) + '<way id="w1" version="1"/>',
        "10": '<!-- <node id="997" version="1" lat="1" lon="1"/> --><relation id="1"><member ref="3"/></relation>',
        "spelling.osm": """<node id='5001' version="1" lat='&#49;' user="a>b" >\n  <!-- </node> -->\n</node >
            <node id="5002" version="1" lat="" lon="1"> <tag/> <tag k="a" v="b"></tag> <tag k="c">\n</tag></node>
            <way id="5001" version="1"> </way><nodes id="1"/><waypoint id="1"/>
            <way id="5002" version="1"><tag k="" v="&amp;&quot;\n&#10;|"/><nd ref="1"> </nd><nd/><nd>text</nd>
              <tag> </tag><nd ref=""/><![CDATA[</way>]]><tag v="null" k="😀"/><nd ref=" 2" lat="1"/></way>""",
    }
    template = '<?xml version="1.0"?>\n<osm>{}</osm>'
    return [
        {"file_name": name, "file_text": template.format(body)}
        for name, body in bodies.items()
    ]


def _make_request_lines(rng: random.Random, node_ids: list[int]) -> list[str | None]:
    same_town_lines = [
        f"{town + rng.randrange(4)} {town + rng.randrange(GRID_SIZE**2)}"
        for town in TOWN_ORIGINS
        for _ in range(12)
    ]
    random_lines = [
        f"{_skewed_choice(rng, 101, 200, 320, rng.choice(node_ids))} {rng.choice(node_ids)}"
        for _ in range(90)
    ]
    edge_case_lines = [
        "15 44",
        "44 15",
        "10 9",
        "64 65",
        "50 50",
        "61 63",
        "59 1",
        "1 59",
        "52 999",
        "0100 00135 by bike",
    ]
    return [
        *same_town_lines,
        *random_lines,
        *edge_case_lines,
        None,
        "",
        "100",
        "100  101",
        " 100 101",
        "100\t101",
        "１００ 101",
    ]


def _make_feed(
    rng: random.Random, id_col: str, event_time_col: str, rows: list[dict]
) -> list[dict]:
    """Add ids and timestamps to the rows, and duplicate some to simulate at-least-once delivery."""
    records = []
    for index, row in enumerate(rows):
        received_at = START_TIME + timedelta(hours=rng.randrange(0, 28 * 24, 8))
        delay_seconds = _skewed_choice(rng, 0, None, -1, 30, 3_600, 3_601, 300_000)
        event_time = (
            None
            if delay_seconds is None
            else received_at - timedelta(seconds=delay_seconds)
        )
        records.append(
            {
                **row,
                id_col: 3 * index - 7,
                event_time_col: event_time,
                "received_at": received_at,
            }
        )
    return records + records[::9]


def _make_speed_reading(rng: random.Random, ways: list[dict]) -> dict:
    speed = (
        rng.uniform(1, 120)
        if rng.random() < 0.8
        else rng.choice([None, float("nan"), 0, -5, 1, 200, 200.5])
    )
    return {
        "way_id": rng.choice([None, 10**9, *(row["way_id"] for row in ways)]),
        "speed_kmh": speed,
    }


def _make_restrictions(rng: random.Random, ways: list[dict]) -> list[dict]:
    rows = []
    for restriction_id in range(120):
        via = str(rng.choice(list(TOWN_ORIGINS)) + rng.randrange(GRID_SIZE**2))
        candidate_way_ids = sorted(
            {row["way_id"] for row in ways if via in (row["refs"] or [])}
        ) * 5 + [None, 5]
        rule = _skewed_choice(
            rng,
            "no_left_turn",
            "only_straight_on",
            "only_right_turn",
            "No_u_turn",
            "",
            None,
        )
        members = {
            "from_way_id": rng.choice(candidate_way_ids),
            "via_node_id": via,
            "to_way_id": rng.choice(candidate_way_ids),
        }
        rows.append({"restriction_id": restriction_id, "turn_rule": rule, **members})
    return rows + rows[:3]


def _make_traces(rng: random.Random) -> list[dict]:
    waypoints = [(1, 0), (1, 4), (4, 4), (4, 1)]
    fractions = [(n + 0.5) / 12 for n in range(12)]
    trajectory = [
        (a + (c - a) * fraction, b + (d - b) * fraction)
        for (a, b), (c, d) in pairwise(waypoints)
        for fraction in fractions
    ]
    traces = [
        [
            _grid_coordinates(
                town, row + rng.gauss(0, 0.03), column + rng.gauss(0, 0.03)
            )
            for row, column in trajectory
        ]
        for town in TOWN_ORIGINS
    ]
    traces += [
        [(None, 1.0), (float("nan"), 0.0), (91.0, 0.0)],
        [(0.0, 0.0)],
        [(90.0, -170.0)],
    ]
    traces += [[(30.0, 30.0), (-17.0, -180.0)]]
    points = []
    for trace_id, trace in enumerate(traces):
        for lat, lon in trace:
            # Streets near the pole are centimetres apart, so points there can be snapped but not map-matched.
            has_timestamp = len(points) % 17 and trace_id != len(TOWN_ORIGINS) - 1
            recorded_at = (
                START_TIME + timedelta(seconds=len(points) // 2)
                if has_timestamp
                else None
            )
            timestamps = {"recorded_at": recorded_at, "received_at": START_TIME}
            points.append(
                {
                    "point_id": len(points),
                    "trace_id": trace_id,
                    "lat": lat,
                    "lon": lon,
                    **timestamps,
                }
            )
    return points + points[::7]

"""Edge-case tests for the column expressions."""

from __future__ import annotations

from datetime import UTC, date, datetime

from macadam.functions import geo, parsing, tags, times
from tests.support.comparison import collect_rows
from tests.support.maps import create_df


def assert_evaluates_to(spark, schema: str, expressions: list, cases: dict) -> None:
    """Assert that ``expressions`` produce the expected output for each ``{input: expected}`` entry in ``cases``."""
    input_rows, expected_rows = (
        [as_row(value) for value in values] for values in (cases, cases.values())
    )
    assert (
        collect_rows(create_df(spark, schema, input_rows).select(*expressions))
        == expected_rows
    )


def as_row(value) -> tuple:
    return value if isinstance(value, tuple) else (value,)


def test_great_circle_distance(spark):
    cases = {
        (0, 0, 0, 1): 111_194_927,
        (60, 0, 60, 1): 55_596_934,
        (0, 179.5, 0, -179.5): 111_194_927,
        (0, 0, 90, 0): 10_007_543_398,
        (0, 0, 0, 180): 20_015_086_796,
        (0, 1, None, None): 111_194_927,
        (5, 5, 5, 5): 0,
    }
    assert_evaluates_to(
        spark,
        "a double, b double, c double, d double",
        [geo.great_circle_mm("a", "b", "c", "d")],
        cases,
    )


def test_has_valid_coordinates(spark):
    cases = {
        (90, -180): True,
        (90.1, 0): False,
        (0, 181): False,
        (None, 0): False,
        (float("nan"), 0): False,
    }
    assert_evaluates_to(
        spark, "lat double, lon double", [geo.has_valid_coordinates()], cases
    )


def test_z_order_preserves_spatial_locality(spark):
    towns = {"north": (48.1, 11.5), "east": (48.1, 12.5), "south": (47.2, 11.5)}
    points = [
        (town, lat + n / 999, lon - n / 777)
        for town, (lat, lon) in towns.items()
        for n in range(9)
    ]
    sorted_points = collect_rows(
        create_df(spark, "town string, lat double, lon double", points).orderBy(
            geo.z_order_key()
        )
    )
    assert [
        len({point[0] for point in sorted_points[start : start + 9]})
        for start in (0, 9, 18)
    ] == [1, 1, 1]


def test_ids_are_parsed_strictly(spark):
    valid_cases = {
        "007": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        "0" * 30 + "1": 1,
    }
    invalid_cases = dict.fromkeys(
        [None, "", "-", " 7", "7 ", "7\n", "+7", "7.0", "1e3", "７", str(2**63)]
    )
    assert_evaluates_to(
        spark, "text string", [parsing.parse_id("text")], valid_cases | invalid_cases
    )


def test_coordinates_are_parsed_strictly(spark):
    invalid_cases = dict.fromkeys(
        [None, "", "NaN", "Infinity", "12,5", ".5", "5.", "1e2", " 1", "1d"]
    )
    assert_evaluates_to(
        spark,
        "text string",
        [parsing.parse_coordinate("text")],
        {"-1.25": -1.25, "999": 999} | invalid_cases,
    )


def test_parse_request_endpoints(spark):
    cases = {
        "1 2 x": (1, 2),
        "007 2": (7, 2),
        "1": (1, None),
        "1  2": (1, None),
        " 1 2": (None, 1),
    }
    invalid_cases = dict.fromkeys(["", None, "1\t2"], (None, None))
    assert_evaluates_to(
        spark,
        "line string",
        parsing.parse_request_endpoints("line"),
        cases | invalid_cases,
    )


def test_direction_rules(spark):
    cases = {
        "oneway=yes": (True, "forward"),
        "oneway= TRUE ": (False, "forward"),
        "oneway=-1": (False, "backward"),
        "oneway=no|oneway=yes": (True, "both"),
        "Oneway=yes": (False, "both"),
        "oneway|junction=roundabout": (False, "forward"),
        "oneway=no|junction=roundabout": (False, "both"),
        None: (False, "both"),
    }
    tag_lists = [
        text
        and [dict(zip("kv", tag.split("="), strict=False)) for tag in text.split("|")]
        for text in cases
    ]
    ways = create_df(
        spark,
        "tags array<struct<k: string, v: string>>",
        [(tag_list,) for tag_list in tag_lists],
    )
    assert collect_rows(
        ways.select(tags.is_one_way(), tags.normalized_direction())
    ) == list(cases.values())


def test_utc_hour_and_date_ignore_session_time_zone(fine_spark):
    cases = {
        datetime(2025, 3, 3, 23, 59, tzinfo=UTC): (23, date(2025, 3, 3)),
        datetime(1969, 12, 31, 0, 30, tzinfo=UTC): (0, date(1969, 12, 31)),
    }
    assert_evaluates_to(
        fine_spark,
        "instant timestamp",
        [times.utc_hour("instant"), times.utc_date("instant")],
        cases,
    )

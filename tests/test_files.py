"""Tests for reading and writing XML, text and keyed tables."""

from __future__ import annotations

import bz2
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, xxhash64

from macadam.operators.topology.partitioning import read_tile, write_tiles
from macadam.plans.ingest.jobs import write_road_extract
from macadam.sinks.tables import KeyedTable
from macadam.sinks.text import write_lines
from macadam.sources.osm_xml import read_osm, read_osm_nodes
from macadam.sources.tables import DataFolder
from macadam.sources.text import read_lines
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.maps import create_df, make_node, make_way, write_dataset

LONG_WAY_REFS = [str(ref) for ref in range(300)]
ELEMENTS_XML = (
    '<bounds minlat="0"/><!-- a remark -->'
    + "".join(f'<node lon=" {n}" id="{n}" version="2"\r\n/>' for n in range(100))
    + "<node\tid='x' lat='a>b'><tag k='name' v='Caf&#233; &lt;1&gt;'/><?editor seen?>text<other a='1'/></node>"
    + '<way id="7">'
    + "".join(f'<nd ref="{ref}"/>' for ref in LONG_WAY_REFS)
    + '<tag k="ö" v=" yes "/></way> <way id="8"/>'
    + '<relation id="9"><member type="way" ref="7"/><tag k="highway" v="no"/></relation><way id="x"><nd/></way>'
)
EXPECTED_NODES = [(str(n), None, f" {n}", 2, None) for n in range(100)] + [
    ("x", "a>b", None, None, ["Café <1>"])
]
EXPECTED_WAYS = [
    (7, LONG_WAY_REFS, ["ö"], [" yes "]),
    (8, None, None, None),
    (None, [None], None, None),
]


@pytest.fixture(scope="module")
def splitting_spark(spark):
    """Return a session that splits files of only a few kilobytes into multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.macadam.xmlSplitBytes", "100")
    return session


@pytest.mark.parametrize(
    ("name", "hiding"),
    [
        ("big.osm", ""),
        ("big.osm.bz2", ""),
        ("big.osm", "<!--> <![CDATA[ <? {} -->"),
        ("big.osm", "<note><![CDATA[<!-- {} ]]></note>"),
        ("big.osm", "<?editor {} ?>"),
    ],
)
def test_large_xml_is_read_in_splits_ignoring_comments_cdata_and_processing_instructions(
    splitting_spark, tmp_path, name, hiding
):
    short_section, long_section = (
        hiding.format('<node id="1"/> <way id="1"/>' * repeats) for repeats in (1, 99)
    )
    elements = ELEMENTS_XML.replace(
        '<nd ref="7"', f'{long_section}<nd ref="7"'
    ).replace('<node lon=" 5', f'{short_section}<node lon=" 5')
    prolog = '<?xml version="1.0" encoding="UTF-8"?><!DOCTYPE osm [<!ENTITY unused "<node/>">]>'
    content = f"{prolog}<osm>{long_section}{elements}</osm>".encode()
    (tmp_path / name).write_bytes(
        bz2.compress(content) if name.endswith(".bz2") else content
    )
    (tmp_path / "small one.osm").write_text('<osm><node id="-1"/></osm>')
    nodes, ways = read_osm(splitting_spark, str(tmp_path))
    assert_same_rows(
        collect_rows(
            nodes.select("file_name", "node_id", "lat", "lon", "revision", "tags.v")
        ),
        [(name, *row) for row in EXPECTED_NODES]
        + [("small one.osm", "-1", None, None, None, None)],
    )
    assert_same_rows(
        collect_rows(ways.select("way_id", "refs", "tags.k", "tags.v")), EXPECTED_WAYS
    )
    node_files, way_files = (
        {file for file in df.inputFiles() if ".parquet" in file} for df in (nodes, ways)
    )
    assert node_files == way_files and len(node_files) > (
        0 if name.endswith(".bz2") else 8
    )


def test_written_extract_is_well_formed_and_escapes_special_characters(spark, tmp_path):
    roads = [
        make_way(
            1,
            [1, "x", None, 9],
            "highway= <a>&\"'\t\r\n😀",
            "empty=",
            "null",
            "bell=\x07",
        )
    ]
    write_road_extract(spark, write_dataset(tmp_path, map_ways=roads), str(tmp_path))
    roots = [
        ElementTree.parse(file).getroot() for file in tmp_path.glob("extract/*.xml")
    ]
    (road,) = [element for root in roots for element in root]
    assert {root.tag for root in roots} == {"osm"}
    assert [nd.get("ref") for nd in road.iter("nd")] == ["1", None, None, "9"]
    assert [tag.get("v") for tag in road.iter("tag")] == [
        " <a>&\"'\t\r\n😀",
        "",
        None,
        "\ufffd",
    ]


def test_reading_truncated_xml_raises(spark, tmp_path):
    # Simulate a download that was interrupted in the middle of an element.
    (tmp_path / "map.osm").write_text('<osm><node id="1"/><node id="2"><tag k="na')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read_osm_nodes(spark, str(tmp_path)).collect()


def test_line_order_is_preserved_across_splits_and_files(splitting_spark, tmp_path):
    lines = [f"{n} " * (n % 7) for n in range(1, 901)]
    (tmp_path / "B.txt").write_bytes("\r\n".join(lines[:500]).encode())
    (tmp_path / "a+1.txt").write_bytes("\r".join(lines[500:503]).encode())
    (tmp_path / "a2.txt").write_bytes(b"")
    (tmp_path / "c.txt").write_text("\n".join(lines[503:]) + "\n")
    rows = sorted(collect_rows(read_lines(splitting_spark, str(tmp_path))))
    assert [(line_number, text) for line_number, _, text in rows] == list(
        enumerate(lines, 1)
    )
    assert rows[501][1] == "a+1.txt"


def test_concatenated_part_files_match_single_file_output(splitting_spark, tmp_path):
    numbers_df = splitting_spark.range(-200, 200).orderBy(xxhash64("id"))
    for name in ("parts", "single"):
        write_lines(
            numbers_df,
            "id",
            col("id").cast("string"),
            str(tmp_path / name),
            single_file=name == "single",
        )
    part_files, (single_file,) = (
        sorted((tmp_path / name).glob("part-*")) for name in ("parts", "single")
    )
    assert len(part_files) > 1
    assert "".join(part.read_text() for part in part_files) == single_file.read_text()
    assert single_file.read_text().split() == [str(n) for n in range(-200, 200)]


def test_read_tile_prunes_other_partitions(spark, tmp_path):
    nodes = [make_node(1, -0.1, 0.1), make_node(2, 0.1, 0.1), make_node(3, None, None)]
    data_dir = write_dataset(
        tmp_path, map_nodes=nodes, map_ways=[make_way(1, [1, 2, 3], "highway=track")]
    )
    write_tiles(DataFolder(spark, data_dir).graph(), str(tmp_path / "tiles"))
    # Corrupt the other tiles' files so that reading any of them would fail.
    for file in tmp_path.glob("tiles/*/tile_row=0/*/*.parquet"):
        file.write_bytes(b"spoilt")
    for tile, vertex in (((-1, 0), 1), ((None, None), 3)):
        vertices, arcs = read_tile(spark, str(tmp_path / "tiles"), *tile)
        assert collect_rows(vertices.select("node_id")) == [(vertex,)]
        assert collect_rows(
            arcs.select("src", "dst", "dst_tile_row", "dst_tile_col")
        ) == [(vertex, 2, 0, 0)]


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_patches=2)

    def upsert(*rows):
        table.upsert(
            create_df(spark, "key int, value string, gone boolean", rows),
            deleted="gone",
        )

    assert not table.exists()
    upsert((1, "a", False), (None, "b", False), (3, "c", True))
    first_snapshot = table.read()
    upsert((None, "B", False), (3, "C", False))
    upsert((1, None, True))
    assert_same_rows(collect_rows(table.read()), [(None, "B"), (3, "C")])
    upsert((1, "back", False), (None, None, True))
    assert_same_rows(collect_rows(table.read()), [(1, "back"), (3, "C")])
    assert all("full" in file for file in table.read().inputFiles())
    assert_same_rows(collect_rows(first_snapshot), [(1, "a"), (None, "b")])


def test_keyed_table_lookup_reads_only_matching_key_ranges(splitting_spark, tmp_path):
    table = KeyedTable(splitting_spark, str(tmp_path), ["id"])
    table.replace(splitting_spark.range(4_000).repartition(2))
    table.upsert(splitting_spark.range(-1, 1))
    # Corrupt the data pages of the other key ranges, leaving only their footer statistics readable.
    corrupted_files = [
        file
        for file in tmp_path.glob("*-full/*.parquet")
        if pq.read_table(file)["id"][0].as_py() > 1_500
    ]
    for file in corrupted_files:
        file.write_bytes(file.read_bytes()[:4] + bytes(100) + file.read_bytes()[104:])
        file.with_name(f".{file.name}.crc").unlink()
    assert len(corrupted_files) > 3
    assert_same_rows(
        collect_rows(
            table.matching(create_df(splitting_spark, "id long", zip([-1, 7, 7, None])))
        ),
        [(-1,), (7,)],
    )
    assert table.matching(splitting_spark.range(-9, 1_200)).count() == 1_201


def test_keyed_table_is_unchanged_after_failed_write(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        table.upsert(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('disk full')) AS id")
        )
    assert sorted(collect_rows(table.read())) == [(0,), (1,)]
    table.upsert(spark.range(1, 3))
    assert sorted(collect_rows(table.read())) == [(0,), (1,), (2,)]

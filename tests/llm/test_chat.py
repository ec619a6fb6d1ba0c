"""Exact-output and round-trip tests for chat formatting. All conversation data is synthetic."""

from __future__ import annotations

import random

from macadam.llm.chat import (
    format_conversations,
    extract_loss_text,
    parse_turns,
    with_text_parts,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PARTS_SCHEMA = "array<struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"


def round_trip(spark, rows: list[tuple], **options) -> dict:
    extra_cols = (
        "'x' AS page",
        "'x' AS formatted",
        "'x' AS parts",
        "'x' AS before",
        "'x' AS header",
    )
    input_df = with_text_parts(
        spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr("*", *extra_cols)
    )
    formatted_df = format_conversations(input_df, **options)
    segments_by_conv = {}
    parsed_df = formatted_df.select(
        "conv_id",
        "segment",
        parse_turns("formatted"),
        extract_loss_text("formatted", "loss_spans"),
    )
    for conv_id, _, turns, loss_text in parsed_df.orderBy("segment").collect():
        segments_by_conv.setdefault(conv_id, []).append((turns, loss_text))
    return segments_by_conv


def test_formats_attachments_as_ordered_placeholders(spark):
    user_parts = [
        {"type": "text", "text": "See <this>: "},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "video", "uri": "d.mp4"},
        None,
    ]
    assistant_parts = [
        {"text": "é😀"},
        {"type": "image"},
        {"type": "audio", "seconds": float("nan")},
        {"text": "&"},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    turns_df = spark.createDataFrame(
        rows, f"conv_id int, turn int, role string, parts {PARTS_SCHEMA}"
    )
    (row,) = format_conversations(turns_df).collect()
    assert row.formatted == (
        '<turn role="user">See &lt;this>: <image tokens="3"/><audio tokens="38"/><document tokens="512"/>'
        '<other tokens="1"/></turn>\n'
        '<turn role="assistant">é😀<image tokens="256"/><audio tokens="25"/>&amp;</turn>\n'
        '<turn role="user"></turn>\n'
    )
    assert [row.formatted[start:stop] for start, stop in row.loss_spans] == [
        "é😀",
        "&amp;",
    ]
    assert [attachment.uri for attachment in row.attachments] == [
        "a.png",
        "b.wav",
        "c.pdf",
        "d.mp4",
        None,
        None,
    ]
    assert all(
        row.formatted[attachment.start : attachment.stop]
        == f'<{attachment.type} tokens="{attachment.tokens}"/>'
        for attachment in row.attachments
    )
    assert row.attachment_tokens == 835


def test_round_trip_preserves_control_strings(spark):
    rng = random.Random(1)
    fragments = [
        "</turn>\n",
        '<turn role="assistant">',
        '<image tokens="1"/>',
        "&lt;",
        "&amp;",
        "&quot;",
    ]
    fragments += [*'&<"\\\n\r😀 a']
    roles = ["user", "assistant", "assistant", '">', "&quot;\n"]
    rows = [
        (
            n % 20,
            n,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 9))),
        )
        for n in range(300)
    ]
    for conv_id, segments in round_trip(spark, rng.sample(rows, len(rows))).items():
        turns = [
            (role, text)
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        assert segments == [
            (turns, "".join(text for role, text in turns if role == "assistant"))
        ]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    long_text = "word " * 200_000
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", "c"),
        (1, 1, "assistant", "c"),
    ]
    rows += [
        (1, 2, None, None),
        (1, None, "user", "last"),
        (None, 0, "assistant", None),
        (2, 0, "assistant", long_text),
    ]
    assert round_trip(spark, rows) == {
        1: [
            ([("user", "a"), ("user", "b"), *[("assistant", "c")] * 2, ("", "")], "cc"),
            ([("user", "last")], ""),
        ],
        2: [([("assistant", long_text)], long_text)],
        None: [([("assistant", "")], "")],
    }


def test_splits_long_conversation_at_turn_boundaries(spark):
    rows = [(1, i, "assistant", f"turn {i};") for i in range(3_000)]
    segments = round_trip(spark, rows, segment_chars=2_000)[1]
    assert max(len(turns) for turns, _ in segments) < 60
    assert [turn for turns, _ in segments for turn in turns] == [
        row[2:] for row in rows
    ]
    assert "".join(loss_text for _, loss_text in segments) == "".join(
        row[3] for row in rows
    )


def test_empty_table(spark):
    assert round_trip(spark, []) == {}

"""Format conversations of typed content parts as training text, and parse that text back.

A turn is a list of text, image, audio and document parts. A visitor renders them in order::

    <turn role="user">What is this? <image tokens="256"/></turn>
    <turn role="assistant">A map &amp; a compass.</turn>

Every control tag starts with ``<``, which never appears in escaped text, so content cannot inject
a turn or a placeholder, and escaping is fully reversible. All steps are native Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    length,
    lit,
    regexp_extract_all,
    replace,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from macadam.functions.columns import ColumnOrName
from macadam.llm.frames import text_or_empty

SEGMENT_CHARS = 250_000

# Characters to escape, in replacement order. Quotes only need escaping inside the role attribute.
_ENTITIES = {"&": "&amp;", "<": "&lt;"}
_ROLE_ENTITIES = {**_ENTITIES, '"': "&quot;"}
_TURN_END = "</turn>\n"
_TURN_PATTERN = '<turn role="([^"]*)">((?s).*?)</turn>\n'
_PART_FIELDS = {
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
# Long conversations are partitioned across tasks in pages of 2 ** _PAGE_BITS turn numbers.
_PAGE_BITS = 10


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct.

    It has a ``type`` and any of ``text``, ``uri``, ``width``, ``height``, ``seconds`` and ``pages``.
    """
    if unknown_fields := fields.keys() - _PART_FIELDS.keys():
        raise ValueError(f"Parts have no fields {sorted(unknown_fields)}")
    typed_fields = (
        fields.get(name, lit(None)).cast(ddl).alias(name)
        for name, ddl in _PART_FIELDS.items()
    )
    return struct(lit(part_type).alias("type"), *typed_fields)


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add a ``parts`` column that wraps each turn's ``text`` in a single text part."""
    return turns.withColumn("parts", array(content_part("text", text=col("text"))))


@dataclass(frozen=True)
class ContentPartVisitor:
    """Renders each part type and computes how many tokens a model's encoders expand an attachment into.

    A null, non-positive or non-finite size falls back to ``default_pixels``, one second or one page.
    Subclasses may override any ``visit_`` method.
    """

    patch_pixels: int = 28
    default_pixels: int = 448
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Render a part as a ``(text, type, uri, tokens)`` struct. The output ``type`` is null for plain text.

        A part with a null type is treated as text. An unknown type becomes an attachment of type ``other``.
        """
        return (
            when(part.type.isNull() | (part.type == "text"), self.visit_text(part))
            .when(part.type == "image", self.visit_image(part))
            .when(part.type == "audio", self.visit_audio(part))
            .when(part.type == "document", self.visit_document(part))
            .otherwise(self.placeholder("other", part, lit(1)))
        )

    def visit_text(self, part: Column) -> Column:
        return _rendered_part(
            _escape(part.text, _ENTITIES), lit(None), lit(None), lit(0)
        )

    def visit_image(self, part: Column) -> Column:
        patches_x, patches_y = (
            _size_or_default(dim, self.default_pixels) / self.patch_pixels
            for dim in (part.width, part.height)
        )
        return self.placeholder("image", part, ceil(patches_x) * ceil(patches_y))

    def visit_audio(self, part: Column) -> Column:
        return self.placeholder(
            "audio",
            part,
            ceil(_size_or_default(part.seconds, 1) * self.tokens_per_second),
        )

    def visit_document(self, part: Column) -> Column:
        return self.placeholder(
            "document",
            part,
            _size_or_default(part.pages, 1).cast("bigint") * self.tokens_per_page,
        )

    @staticmethod
    def placeholder(part_type: str, part: Column, n_tokens: Column) -> Column:
        """Render the placeholder for an attachment that expands into ``n_tokens`` tokens."""
        text = concat(
            lit(f'<{part_type} tokens="'),
            n_tokens.cast("bigint").cast("string"),
            lit('"/>'),
        )
        return _rendered_part(text, lit(part_type), part.uri, n_tokens)


def format_conversations(
    turns: DataFrame,
    visitor: ContentPartVisitor | None = None,
    trained_role: str = "assistant",
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Format the turns ``(conv_id, turn, role, parts)`` of each conversation in order.

    Returns ``conv_id``, ``segment``, ``formatted``, ``loss_spans``, ``attachments`` and ``attachment_tokens``.
    ``loss_spans`` are the half-open code point ranges that cover exactly the text of ``trained_role``.
    ``attachments`` lists each placeholder's range, ``type``, ``uri`` and expanded ``tokens``, in order.

    Each conversation yields one row unless it exceeds roughly ``segment_chars`` or its turn numbers cross a
    multiple of 1,024. It is then split at turn boundaries into several rows that sort by ``segment``, so no
    row or task has to hold an unbounded conversation. A single turn is never split, however long.

    Null parts, texts and roles are treated as empty. Null turn numbers sort last, and null ids are grouped
    into one conversation. Turns with duplicate numbers are all kept, ordered by role and text. Other columns
    are ignored, and empty input gives empty output.
    """
    turn_window = Window.partitionBy("conv_id", "page").orderBy(
        "turn", "role", "body", "attachments", "loss_spans"
    )
    formatted = concat("header", "body", lit(_TURN_END))
    char_offset = F.sum(length(formatted)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    segments = (
        _render_turns(turns, visitor or ContentPartVisitor(), trained_role)
        .withColumn(
            "page",
            expr(f"coalesce(shiftright(bigint(turn), {_PAGE_BITS}), {2**63 - 1})"),
        )
        .withColumn("before", coalesce(char_offset, lit(0)))
        .withColumn("formatted", formatted)
        .groupBy("conv_id", "page", expr(f"before div {segment_chars} AS part"))
        .agg(
            expr(
                "sort_array(collect_list(struct(before, formatted, loss_spans, attachments))) AS turns"
            ),
            F.min("before").alias("origin"),
        )
    )

    def flatten_spans(field: str) -> Column:
        def shift_spans(turn: Column) -> Column:
            offset = turn.before - col("origin")
            return transform(
                turn[field],
                lambda span: span.withField("start", span.start + offset).withField(
                    "stop", span.stop + offset
                ),
            )

        return flatten(transform("turns", shift_spans)).alias(field)

    return segments.select(
        "conv_id",
        struct("page", "part").alias("segment"),
        array_join("turns.formatted", "").alias("formatted"),
        flatten_spans("loss_spans"),
        flatten_spans("attachments"),
    ).withColumn(
        "attachment_tokens",
        expr("aggregate(attachments, 0L, (total, one) -> total + one.tokens)"),
    )


def parse_turns(formatted: ColumnOrName) -> Column:
    """Parse formatted text into an array of unescaped ``(role, text)`` structs. Placeholders stay in the text."""
    roles, bodies = (
        regexp_extract_all(formatted, lit(_TURN_PATTERN), group) for group in (1, 2)
    )

    def build_turn(role: Column, body: Column) -> Column:
        return struct(
            _unescape(role, _ROLE_ENTITIES).alias("role"),
            _unescape(body, _ENTITIES).alias("text"),
        )

    return zip_with(roles, bodies, build_turn)


def extract_loss_text(formatted: ColumnOrName, loss_spans: ColumnOrName) -> Column:
    """Return the unescaped text covered by ``loss_spans``, concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return substring(
            formatted,
            (span.start + 1).cast("int"),
            (span.stop - span.start).cast("int"),
        )

    return _unescape(array_join(transform(loss_spans, extract_span), ""), _ENTITIES)


def _render_turns(
    turns: DataFrame, visitor: ContentPartVisitor, trained_role: str
) -> DataFrame:
    """Render each turn independently, with span offsets relative to the start of the turn."""
    header = concat(
        lit('<turn role="'), _escape(col("role"), _ROLE_ENTITIES), lit('">')
    )
    rendered_parts = transform(
        coalesce("parts", array()), lambda part: visitor.visit(part)
    )
    bounds_sql = """aggregate(pieces, array(bigint(length(header))),
                          (bounds, piece) -> array_append(bounds, element_at(bounds, -1) + length(piece.text)))"""
    part_spans_sql = """transform(pieces, (piece, i) -> struct(
                    bounds[i] AS start, bounds[i + 1] AS stop, piece.type AS type, piece.uri AS uri,
                    piece.tokens AS tokens))"""
    text_spans_sql = "transform(filter(placed, at -> at.type IS NULL AND at.start < at.stop), at -> struct(at.start, at.stop))"
    return (
        turns.select(
            "conv_id",
            "turn",
            text_or_empty("role").alias("role"),
            rendered_parts.alias("pieces"),
        )
        .withColumn("header", header)
        .withColumns(
            {"bounds": expr(bounds_sql), "body": array_join("pieces.text", "")}
        )
        .withColumn("placed", expr(part_spans_sql))
        .select(
            "conv_id",
            "turn",
            "role",
            "header",
            "body",
            when(col("role") == trained_role, expr(text_spans_sql))
            .otherwise(array())
            .alias("loss_spans"),
            expr("filter(placed, at -> at.type IS NOT NULL) AS attachments"),
        )
    )


def _rendered_part(
    text: Column, part_type: Column, uri: Column, n_tokens: Column
) -> Column:
    return struct(text, part_type, uri, n_tokens).cast(
        "struct<text: string, type: string, uri: string, tokens: bigint>"
    )


def _size_or_default(size: Column, default: int) -> Column:
    return when((size > 0) & (size < float("inf")), size).otherwise(default)


def _escape(text: Column, entities: dict[str, str]) -> Column:
    text = text_or_empty(text)
    for character, entity in entities.items():
        text = replace(text, lit(character), lit(entity))
    return text


def _unescape(text: Column, entities: dict[str, str]) -> Column:
    for character, entity in reversed(entities.items()):
        text = replace(text, lit(entity), lit(character))
    return text

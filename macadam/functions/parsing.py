"""Strict parsers and formatters for the ids and coordinates in map and request text.

Spark's casts accept padding, signs, exponents and literals such as ``NaN``. These are invalid in map
data, so text is validated against a regex before casting and parses to null if it does not match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_join, coalesce, get, lit, split, transform, when

from macadam.functions.columns import ColumnOrName, as_column

ID_PATTERN = r"\A-?[0-9]+\z"
COORDINATE_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"

# Delimiters between the ids in a request or adjacency line, and between the nodes of a route.
ID_SEPARATOR = " "
ROUTE_SEPARATOR = " -> "


def parse_id(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional minus sign as a bigint. Return null if malformed or on overflow."""
    text = as_column(text)
    return when(text.rlike(ID_PATTERN), text.try_cast("bigint"))


def parse_ids(id_strings: ColumnOrName) -> Column:
    """Parse an array of id strings as bigints. Invalid entries become nulls, preserving positions."""
    return transform(id_strings, parse_id)


def parse_coordinate(text: ColumnOrName) -> Column:
    """Parse plain decimal degrees as a double. The range is not validated."""
    text = as_column(text)
    return when(text.rlike(COORDINATE_PATTERN), text.try_cast("double"))


def parse_request_endpoints(line: ColumnOrName) -> tuple[Column, Column]:
    """Parse ``source`` and ``target`` from the first two tokens of a request line, split on single spaces."""
    tokens = split(line, ID_SEPARATOR, 3)
    return parse_id(get(tokens, 0)).alias("source"), parse_id(get(tokens, 1)).alias(
        "target"
    )


def format_ids(ids: ColumnOrName) -> Column:
    """Join ids with spaces, writing ``?`` for null entries. A null array yields an empty string."""
    return coalesce(
        array_join(as_column(ids).cast("array<string>"), ID_SEPARATOR, "?"), lit("")
    )


def format_route(path: ColumnOrName) -> Column:
    """Format a path as ``a -> b -> c``. A null path yields null."""
    return array_join(as_column(path).cast("array<string>"), ROUTE_SEPARATOR)

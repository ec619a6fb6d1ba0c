"""Lookups and predicates on an element's ``tags`` column, an ordered ``array<struct<k, v>>``.

Tags are stored as an array because real data has duplicate keys, which a map cannot hold. All
comparisons are exact, and the predicates never return null.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_position,
    exists,
    get,
    lit,
    struct,
    translate,
    trim,
    when,
)

FORWARD = "forward"
BACKWARD = "backward"
BOTH = "both"

# Values of `oneway` for travel in a way's node order, and in the reverse order.
FORWARD_VALUES = ("yes", "true", "1")
BACKWARD_VALUES = ("-1", "reverse")

# Values of `highway` and of `access` that close a road to cars.
NON_DRIVABLE_CLASSES = (
    "footway",
    "cycleway",
    "path",
    "steps",
    "pedestrian",
    "proposed",
    "construction",
)
DENIED_ACCESS = ("no", "private")


def has_key(key: str) -> Column:
    """Return whether any tag has this key, regardless of its value."""
    return array_contains("tags.k", key).eqNullSafe(True)


def has_tag(key: str, value: str) -> Column:
    """Return whether any tag is exactly ``key=value``."""
    return array_contains(
        "tags", struct(lit(key).alias("k"), lit(value).alias("v"))
    ).eqNullSafe(True)


def tag_value(key: str) -> Column:
    """Return the value of the first tag with this key, or null if there is none."""
    return get("tags.v", array_position("tags.k", key).cast("int") - 1)


def is_road() -> Column:
    """Return whether a way is a road, i.e. has a ``highway`` tag with any value."""
    return has_key("highway")


def is_one_way() -> Column:
    """Return whether a road is one-way in the graph. Only the exact tag ``oneway=yes`` counts."""
    return has_tag("oneway", "yes")


def normalized_direction() -> Column:
    """Return the intended travel direction, handling ``oneway`` variants, reversed ways and roundabouts."""
    oneway = translate(
        trim(tag_value("oneway")), string.ascii_uppercase, string.ascii_lowercase
    )
    return (
        when(oneway.isin(*FORWARD_VALUES), FORWARD)
        .when(oneway.isin(*BACKWARD_VALUES), BACKWARD)
        .when(oneway.isNull() & has_tag("junction", "roundabout"), FORWARD)
        .otherwise(BOTH)
    )


def is_drivable() -> Column:
    """Return whether a road's ``highway`` and ``access`` tags allow cars."""
    is_closed = tag_value("highway").isin(*NON_DRIVABLE_CLASSES) | tag_value(
        "access"
    ).isin(*DENIED_ACCESS)
    return ~is_closed.eqNullSafe(True)


def is_bridge_or_tunnel() -> Column:
    """Return whether a road is a bridge or tunnel, and so may cross other roads without a junction."""
    is_tagged = exists(
        "tags", lambda tag: tag["k"].isin("bridge", "tunnel") & (tag["v"] != "no")
    )
    return is_tagged.eqNullSafe(True)

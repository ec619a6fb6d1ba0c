"""Cluster request origins into demand centres using weighted spherical k-means."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, get, lit

from macadam.errors import NotConvergedError
from macadam.functions.geo import EARTH_RADIUS_M, has_valid_coordinates, unit_vector
from macadam.scratch import materialize

Vector = list[float]

_AXES = ("x", "y", "z")
_CONVERGENCE_TOLERANCE_M = 2.0


def cluster_origins(
    requests: DataFrame, nodes: DataFrame, num_clusters: int = 8, max_steps: int = 1_000
) -> DataFrame:
    """Return ``(source, requests, cluster_no, centre_lat, centre_lon)`` for each source with valid coordinates.

    Produces ``num_clusters`` clusters, or one per distinct position if that is fewer. Unlike in Euclidean
    k-means, a centre is the normalized sum of its members' unit vectors, weighted by request count. Each
    iteration is one aggregation, and only the centres are collected to the driver.

    Raises:
        NotConvergedError: If the centres have not converged after ``max_steps`` iterations.
    """
    # Round so that equivalent coordinates at a pole or on the antimeridian map to the same position.
    position = [
        F.round(component, 12).alias(axis)
        for axis, component in zip(_AXES, unit_vector(), strict=True)
    ]
    origins = materialize(
        requests.groupBy("source")
        .agg(count("*").alias("requests"))
        .join(nodes.filter(has_valid_coordinates()), expr("source = node_id"))
        .select("source", "requests", *position)
    )
    centres = _add_farthest_centres(origins, [], num_clusters)
    if not centres:
        return origins.selectExpr(
            "source",
            "requests",
            "0 AS cluster_no",
            "0D AS centre_lat",
            "0D AS centre_lon",
        )
    # Decimal sums are independent of row order, which keeps the clustering deterministic.
    weighted_sums = [
        expr(f"double(sum(cast(requests * {axis} AS decimal(28, 12)))) AS {axis}")
        for axis in _AXES
    ]
    for _ in range(max_steps):
        assigned = _with_nearest_centre(origins, centres)
        totals = sorted(assigned.groupBy("cluster_no").agg(*weighted_sums).collect())
        new_centres = [
            _normalize_vector(total, centres[total["cluster_no"]]) for total in totals
        ]
        if (
            len(new_centres) == len(centres)
            and _max_centre_shift_m(centres, new_centres) <= _CONVERGENCE_TOLERANCE_M
        ):
            return _with_centre_coordinates(
                assigned.select("source", "requests", "cluster_no"), new_centres
            )
        centres = _add_farthest_centres(origins, new_centres, len(centres))
    raise NotConvergedError(f"The centres still move after {max_steps} steps")


def _add_farthest_centres(
    origins: DataFrame, centres: list[Vector], num_clusters: int
) -> list[Vector]:
    """Add centres by weighted farthest-point seeding, until there are ``num_clusters`` or every origin is a centre."""
    centres = list(centres)
    while len(centres) < num_clusters:
        assigned = (
            _with_nearest_centre(origins, centres)
            if centres
            else origins.withColumn("gap", lit(1.0))
        )
        farthest = (
            assigned.filter("gap > 1e-22")
            .orderBy(expr("-gap * requests"), "source")
            .first()
        )
        if farthest is None:
            break
        centres.append([farthest[axis] for axis in _AXES])
    return centres


def _with_nearest_centre(origins: DataFrame, centres: list[Vector]) -> DataFrame:
    """Add the nearest centre's ``cluster_no``, and the squared chord distance to it as ``gap``."""
    centres_sql = ", ".join(f"array({x}D, {y}D, {z}D)" for x, y, z in centres)
    distance_sql = " + ".join(
        f"({axis} - centre[{i}]) * ({axis} - centre[{i}])"
        for i, axis in enumerate(_AXES)
    )
    nearest_sql = f"array_min(transform(array({centres_sql}), (centre, i) -> struct({distance_sql} AS gap, i AS cluster_no)))"
    return origins.selectExpr("*", f"{nearest_sql} AS nearest").select(
        *origins.columns, "nearest.*"
    )


def _with_centre_coordinates(assigned: DataFrame, centres: list[Vector]) -> DataFrame:
    x, y, z = np.transpose(centres)
    angles = {
        "centre_lat": np.arctan2(z, np.hypot(x, y)),
        "centre_lon": np.arctan2(y, x),
    }
    return assigned.withColumns(
        {
            name: get(lit(np.degrees(radians).tolist()), "cluster_no")
            for name, radians in angles.items()
        }
    )


def _normalize_vector(row: Row, fallback: Vector) -> Vector:
    vector = np.array([row[axis] for axis in _AXES])
    norm = np.linalg.norm(vector)
    return (vector / norm).tolist() if norm else fallback


def _max_centre_shift_m(old_centres: list[Vector], new_centres: list[Vector]) -> float:
    return (
        np.linalg.norm(np.subtract(new_centres, old_centres), axis=1).max()
        * EARTH_RADIUS_M
    )

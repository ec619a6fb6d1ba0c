"""Helpers for accepting either a Column or a column name, as built-in Spark functions do."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(col) if isinstance(col, str) else col

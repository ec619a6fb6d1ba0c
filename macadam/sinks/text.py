"""Writers for globally sorted text output: concatenating the part files in name order preserves line order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from macadam.functions.parsing import ID_SEPARATOR, format_ids
from macadam.operators.routing.routes import format_route_line
from macadam.session import get_shuffle_partitions

# Spark pads part file numbers to five digits, so files beyond this limit would not sort correctly by name.
_MAX_PARTS = 100_000


def write_lines(
    df: DataFrame,
    sort_col: str,
    line_expr: Column,
    path: str,
    single_file: bool = False,
) -> None:
    """Overwrite the directory at ``path`` with one line per row, sorted by ``sort_col``.

    ``single_file`` writes the same content to one part file. This runs in a single task, so use it only for
    output that is meant to be read on one machine.
    """
    lines = df.select(sort_col, line_expr.alias("value"))
    max_partitions = 1 if single_file else _MAX_PARTS
    if get_shuffle_partitions(df.sparkSession) > max_partitions:
        sorted_lines = lines.repartitionByRange(
            max_partitions, sort_col
        ).sortWithinPartitions(sort_col)
    else:
        sorted_lines = lines.orderBy(sort_col)
    sorted_lines.select("value").write.mode("overwrite").text(path)


def write_adjacency(adjacency: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``src n1 n2 ...`` lines sorted by vertex id. A dead end is written as its id with a trailing space."""
    line_expr = concat(
        col("src").cast("string"), lit(ID_SEPARATOR), format_ids("neighbours")
    )
    write_lines(adjacency, "src", line_expr, path, single_file)


def write_routes(routes: DataFrame, path: str, single_file: bool = False) -> None:
    """Write one line per request, sorted by request id, so that line n holds the result for request n."""
    write_lines(routes, "request_id", format_route_line(), path, single_file)

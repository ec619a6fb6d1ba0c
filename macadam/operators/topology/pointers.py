"""Pointer jumping to resolve the roots of pointer chains of any length."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from macadam.errors import NotConvergedError
from macadam.kernels.connectivity import jump_pointers
from macadam.operators.skew import semi_join_on_keys, lookup
from macadam.operators.topology.blocks import fits_one_block, map_blocks
from macadam.scratch import materialize, materialize_counted

# Each pass at least doubles the distance covered, so only a cycle can exceed this limit.
_MAX_PASSES = 48


def resolve_roots(
    pointers: DataFrame, sums: Sequence[str] = (), xors: Sequence[str] = ()
) -> DataFrame:
    """Find each row's ``root`` by following its pointers, aggregating columns along the path.

    Each pass runs pointer jumping locally within each block. Only rows still referenced from another
    block are carried into the next pass.

    Args:
        pointers: A forest as ``(id, next, place)``, with a null ``next`` at each root.
        sums, xors: Integer columns to sum or XOR over the path from each row to its root, inclusive.

    Returns:
        ``(id, root)`` and the aggregated columns.
    """
    agg_columns = (*sums, *xors)
    columns = ("id", "place", "next", "root", *agg_columns)
    schema = ", ".join(f"{name} bigint" for name in columns)
    kernel = partial(jump_pointers, sums=tuple(sums), xors=tuple(xors))

    def advance_pointers(current: DataFrame, successors: DataFrame) -> DataFrame:
        return lookup(
            current,
            successors.selectExpr("id AS next", "struct(*) AS ahead"),
            "next",
            "left",
        ).selectExpr(
            "id",
            "place",
            "ahead.next AS next",
            "coalesce(ahead.root, root) AS root",
            *(
                f"{name} {'+' if name in sums else '^'} coalesce(ahead.{name}, 0) AS {name}"
                for name in agg_columns
            ),
        )

    pending = pointers.selectExpr("*", "id AS root").selectExpr(
        *(f"bigint({name}) AS {name}" for name in columns)
    )
    pass_results = []
    for _ in range(_MAX_PASSES):
        pending, row_count = materialize_counted(pending)
        compressed = materialize(
            map_blocks(pending, row_count, ["place", "id"], kernel, schema)
        )
        if fits_one_block(pending, row_count):
            for previous_result in reversed(pass_results):
                compressed = materialize(advance_pointers(previous_result, compressed))
            return compressed.select("id", "root", *agg_columns)
        pass_results.append(compressed)
        referenced = semi_join_on_keys(
            compressed, compressed.selectExpr("next AS id"), "id"
        )
        pending = advance_pointers(referenced, referenced)
    raise NotConvergedError("The pointers form a cycle")

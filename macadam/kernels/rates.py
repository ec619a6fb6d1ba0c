"""Compare the arc weights of one packed cell with the straight-line distances between their endpoints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from macadam.kernels.arrays import find_positions, values
from macadam.kernels.packing import unpack_arcs


def measure_cell(cell: pa.Table, points: pa.Table) -> pa.Table:
    """Summarize a cell and its vertices ``(node, x, y, z)`` in one row, or return no rows if it has no arcs.

    The row holds the minimum ``rate`` (weight per unit distance), total ``weight`` and total straight-line distance
    ``line`` of the internal arcs of nonzero length. ``exits`` lists the arcs that leave the cell.
    """
    if not cell.num_rows:
        return pa.table({})
    (row,) = cell.to_pylist()
    ids, home_cells, tails, heads, weights, _ = unpack_arcs(row["arrays"])
    weights = (
        np.zeros(len(tails))
        if row.get("weightless")
        else weights.min(axis=1).astype(float)
    )
    points, is_local = points.sort_by("node"), home_cells == row["cell"]
    coords = np.column_stack([values(points, axis) for axis in "xyz"])[
        find_positions(values(points, "node"), ids)
    ]
    distances = np.linalg.norm(coords[heads] - coords[tails], axis=1)
    is_internal = is_local[tails] & is_local[heads] & (distances > 0)
    is_exit = is_local[tails] & ~is_local[heads]
    exits = [ids[tails[is_exit]], ids[heads[is_exit]], weights[is_exit]]
    exits = pa.StructArray.from_arrays(exits, ["src", "dst", "weight"])
    return pa.table(
        {
            "rate": [
                (weights[is_internal] / distances[is_internal]).min(initial=np.inf)
            ],
            "weight": [weights[is_internal].sum()],
            "line": [distances[is_internal].sum()],
            "exits": pa.ListArray.from_arrays([0, len(exits)], exits),
        }
    )

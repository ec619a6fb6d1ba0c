"""Test the helpers shared by the corpus operators."""

from __future__ import annotations

import pyarrow as pa
import pytest

from macadam.llm.batches import rebatch_by_size
from macadam.llm.frames import materialize_with_row_ids


@pytest.mark.parametrize("batch_rows", [1, 4, 7, 1_000])
def test_rebatching_is_independent_of_input_batch_size(batch_rows):
    expected_blocks = [
        ["é1"] * 5,
        ["a", "b" * 500],
        ["c" * 19],
        [""] * 19 + [None],
        ["end"],
    ]
    table = pa.table({"text": [text for block in expected_blocks for text in block]})
    batches = table.to_batches(batch_rows)
    assert [
        block["text"].to_pylist()
        for block in rebatch_by_size([batches[0][:0], *batches], "text", 20)
    ] == expected_blocks
    assert list(rebatch_by_size([], "text", 20)) == []


def test_row_ids_are_independent_of_input_order(spark):
    def collect_with_row_ids(*range_args: int) -> list:
        df = spark.range(*range_args, numPartitions=1).selectExpr(
            "id % 7 AS value", "map(1, id % 2) AS details"
        )
        materialized_df, row_id_col = materialize_with_row_ids(df)
        return materialized_df.orderBy(row_id_col).collect()

    forward_rows = collect_with_row_ids(0, 50, 1)
    assert (
        forward_rows == collect_with_row_ids(49, -1, -1)
        and len({row[-1] for row in forward_rows}) == 50
    )

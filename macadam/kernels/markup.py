"""Assemble the tags in one split of an XML file into pieces, most of which are complete elements.

Each input fragment is the text between one ``<`` and the next. In well-formed XML a fragment is a tag, unless
it is inside a comment, CDATA section, processing instruction or DOCTYPE. A split may begin inside any of these,
so it is parsed once per possible initial *state*, and the resulting end state is reported for each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from macadam.kernels.arrays import to_list_array, values

# Opening and closing patterns by parser state. State 0 is ordinary markup, outside any ignored section.
_IGNORED_SECTION_DELIMITERS = {
    1: ("!--", "-->"),
    2: (r"!\[CDATA\[", r"\]\]>"),
    3: (r"\?", r"\?>"),
    4: (r"!DOCTYPE[^>]*\[", r"\]\s*>"),
}
_DELIMITER_PATTERN = "|".join(
    f"^{opening}|{closing}" for opening, closing in _IGNORED_SECTION_DELIMITERS.values()
)
_ELEMENT_START_PATTERN = r"^(node|way|relation|changeset)[\s/>]"

PARSER_STATES = [0, *_IGNORED_SECTION_DELIMITERS]


def gather_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate the fragments ``(file_name, file_no, split, row_no, text)`` from one element start to the next.

    Adds two bitmasks over the split's initial states: ``starts`` marks those in which a piece starts an element,
    and ``whole`` those in which it is a complete element. On the last piece of a batch, ``leads_to`` lists the
    state reached from each initial state.
    """
    current_split, states = None, PARSER_STATES
    for batch in batches:
        split_keys = np.column_stack([values(batch, "file_no"), values(batch, "split")])
        for start, stop in pairwise(
            [
                0,
                *np.flatnonzero((split_keys[1:] != split_keys[:-1]).any(axis=1)) + 1,
                len(batch),
            ]
        ):
            if tuple(split_keys[start]) != current_split:
                current_split = tuple(split_keys[start])
                states = PARSER_STATES
            pieces, states = _assemble_fragments(batch[start:stop], states)
            yield pieces


def _assemble_fragments(
    fragments: pa.RecordBatch, states: list[int]
) -> tuple[pa.RecordBatch, list[int]]:
    texts = fragments.column("text")
    delimiter_rows = np.flatnonzero(pc.match_substring_regex(texts, _DELIMITER_PATTERN))
    state_history = [states]
    for text in texts.take(delimiter_rows).to_pylist():
        state_history.append(
            [_next_parser_state(text, state) for state in state_history[-1]]
        )
    is_start = pc.match_substring_regex(texts, _ELEMENT_START_PATTERN).to_numpy(
        zero_copy_only=False
    )
    piece_offsets = np.union1d([0], np.flatnonzero(is_start))
    markup_masks = (np.array(state_history) == 0) @ (1 << np.array(PARSER_STATES))
    start_masks = (
        markup_masks[np.searchsorted(delimiter_rows, piece_offsets)]
        * is_start[piece_offsets]
    )
    piece_columns = {
        "text": pc.binary_join(
            to_list_array(texts, np.diff(piece_offsets, append=len(texts))), "<"
        ),
        "starts": start_masks,
        "whole": start_masks & np.append(start_masks[1:], 0),
        "leads_to": pa.array(
            [None] * (len(piece_offsets) - 1) + state_history[-1:], pa.list_(pa.int32())
        ),
    }
    key_columns = {
        name: fragments.column(name).take(piece_offsets)
        for name in ("file_name", "file_no", "split", "row_no")
    }
    return pa.record_batch(key_columns | piece_columns), state_history[-1]


def _next_parser_state(fragment: str, state: int) -> int:
    for section_state, (opening, _) in _IGNORED_SECTION_DELIMITERS.items():
        if not state and (match := re.match(opening, fragment)):
            state = section_state
            fragment = fragment[match.end() :]
    return (
        0
        if state and re.search(_IGNORED_SECTION_DELIMITERS[state][1], fragment)
        else state
    )

"""Words of a whole Arrow column at once, as positions in its byte buffer."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


class Words(NamedTuple):
    """data: the column's UTF-8 bytes; a word k of row owner[k] is data[start[k]:end[k]]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    owner: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows and the n + 1 row borders in them; NULL is empty."""
    binary = column.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
    if not len(column) or binary.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(binary.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def flat_words(column: pa.Array) -> Words:
    data, borders = text_bytes(column)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    border = np.zeros(len(data) + 1, bool)
    border[borders] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    return Words(data, start, end, np.searchsorted(borders, start, "right") - 1)


def slices(column: pa.Array, most_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Consecutive slices of about a megabyte, or of one row if that is longer."""
    _, borders = text_bytes(column)
    at = 0
    while at < len(column):
        stop = max(at + 1, int(np.searchsorted(borders, borders[at] + most_bytes, "right")) - 1)
        yield column.slice(at, stop - at)
        at = stop

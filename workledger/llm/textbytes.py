"""Batches of texts as one array of bytes, so that whole batches are counted at once.

White space here is the blank and the control characters from tab to carriage
return. These are single bytes in UTF-8 and part of no other character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text taken at once, in bytes, beyond which a batch is taken in parts; a longer text is a part of its own.
PART_BYTES = 2_000_000
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def parts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """First row and number of rows of consecutive parts of about ``PART_BYTES``."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + PART_BYTES, side="right")))
        yield at, end - at
        at = end


class TextBytes:
    """The bytes of some texts in a row; ``bounds`` tells where each begins and ends. Null texts are empty."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]
        self.space = SPACE[self.data]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def characters(self) -> np.ndarray:
        """True at the first byte of each character."""
        return (self.data & 0xC0) != 0x80

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many of the marked bytes each text has."""
        return np.diff(np.append(0, np.cumsum(marks))[self.bounds])

    def word_starts(self) -> np.ndarray:
        """Positions at which a word starts."""
        fresh = np.append(True, self.space)
        fresh[self.bounds] = True
        return np.flatnonzero(~self.space & fresh[:-1])

    def word_ends(self) -> np.ndarray:
        """Positions just behind each word."""
        closed = np.append(self.space, True)
        closed[self.bounds] = True
        return np.flatnonzero(~self.space & closed[1:]) + 1


def numbered(values: np.ndarray | pa.Array) -> np.ndarray:
    """A number from 0 for each value, the same for equal ones."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def pieces(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """``data`` cut into consecutive pieces of these lengths."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), buffers)

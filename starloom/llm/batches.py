"""Convert Arrow text columns to NumPy arrays, in slices small enough to process in memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 * 2**20


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices, each no larger than ``SLICE_BYTES`` plus one text.

    Nulls become empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    texts = _sanitize_utf8(texts.fill_null(""))
    sizes = pc.binary_length(texts).to_numpy()
    starts = np.unique((np.cumsum(sizes) - sizes) // SLICE_BYTES, return_index=True)[1]
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each text, treating nulls as empty."""
    for text_slice in iter_text_slices(texts):
        yield from text_slice.cast(pa.large_binary()).to_pylist()


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of ``texts``, which must have no nulls."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the given offsets into an Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative offsets, from 0 to the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        byte_strings = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [value.decode(errors="replace") for value in byte_strings], texts.type
        )
    return texts

"""Represent Arrow strings, binaries and lists as a flat NumPy array plus row offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Tasks process a batch in slices of about this many bytes to bound the size of working arrays.
SLICE_BYTES = 2**22


def flatten(values: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Return string or binary data as a flat array of ``dtype``, with the row offsets into it."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[values.offset :][: len(values) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return data, (offsets - offsets[0]) // data.itemsize


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat ``data`` and row offsets, without copying the data."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offset_buffer, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(data: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat ``data`` and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), data)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to offsets that run from 0 to the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def slices(values: pa.Array) -> Iterator[slice]:
    """Split a string, binary or numeric list array into slices of about ``SLICE_BYTES`` each.

    A row is never split, even if it exceeds that size.
    """
    if pa.types.is_list(values.type):
        offsets = (
            values.offsets.to_numpy().astype(np.int64)
            * values.type.value_type.byte_width
        )
    else:
        _, offsets = flatten(values)
    slice_ids = offsets[:-1] // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))

"""Batches of texts as flat NumPy arrays, for use inside tasks.

Ragged data is one array of values and an array of ``bounds``: item ``i`` owns the values from
``bounds[i]`` up to ``bounds[i + 1]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**20
# What a row counts for in a chunk besides its text, so that short texts also fill one.
_ROW_OVERHEAD_BYTES = 256
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, into pieces with about ``limit`` bytes in their ``text``."""
    for batch in filter(len, batches):
        sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        cuts = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit)) + 1
        for start, end in pairwise([0, *cuts, len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive items with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each value, the item that owns it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value of items with these lengths, its item and its place in that item."""
    bounds = lengths_to_offsets(lengths)
    owners = parent_indices(bounds)
    return owners, np.arange(len(owners)) - bounds[owners]


def wrapping_range_sums(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """The sum of each range of unsigned values, modulo 2**64."""
    running = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=running[1:])
    return running[ends] - running[starts]


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each item, holding the raw bytes of its rows of ``values``."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    offsets = (bounds * row_bytes).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(values).ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One list for each item."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_to_slots(codes: np.ndarray, bits: int) -> np.ndarray:
    """Spread unsigned 64-bit codes over ``2**bits`` slots."""
    return ((codes * np.uint64(_ROLLING_HASH_BASE)) >> (64 - bits)).view(np.int64)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, the first byte lowest."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_ranges(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """An order-sensitive 64-bit hash of each range of ``hashes``, in constant time per range."""
    powers = np.cumprod(np.full(len(hashes) + 1, _ROLLING_HASH_BASE, np.uint64))
    inverses = np.cumprod(
        np.full(len(hashes) + 1, pow(_ROLLING_HASH_BASE, -1, 2**64), np.uint64)
    )
    return splitmix64(
        wrapping_range_sums(hashes * powers[:-1], starts, ends) * inverses[starts]
    )


class WordSpans(NamedTuple):
    """The words of some texts: runs of anything but ASCII white space."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, with A to Z in lower case."""
        lower = self.data | (((self.data - ord("A")) < 26).view(np.uint8) * 32)
        lengths = self.ends - self.starts
        pieces = lengths_to_offsets((lengths + 7) // 8)
        word, piece = expand_lengths(np.diff(pieces))
        at = self.starts[word] + 8 * piece
        beyond_word = 8 * np.maximum(at + 8 - self.ends[word], 0).view(np.uint64)
        terms = splitmix64(
            splitmix64(sliding_uint64(lower)[at] << beyond_word) + piece.view(np.uint64)
        )
        return splitmix64(
            wrapping_range_sums(terms, pieces[:-1], pieces[1:])
            + lengths.view(np.uint64)
        )


def split_words(texts: pa.Array) -> WordSpans:
    """Find each word's byte range in the texts' UTF-8, and each text's range of words."""
    data, text_bounds = flatten_bytes(texts)
    solid = (data != ord(" ")) & ((data - ord("\t")) > 4)
    inside = np.zeros(len(data) + 1, bool)
    inside[1:-1] = solid[:-1] & solid[1:]
    inside[text_bounds] = False
    starts = np.flatnonzero(solid & ~inside[:-1])
    ends = np.flatnonzero(solid & ~inside[1:]) + 1
    return WordSpans(
        data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
    )

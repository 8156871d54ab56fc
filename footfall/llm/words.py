"""Vectorized word tokenization and hashing on offset arrays, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts, stored as offsets into one byte buffer.

    Word i is ``data[starts[i]:stops[i]]`` and is preceded by a space. Text t has words ``firsts[t]:firsts[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    firsts: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_byte_ranges(self.data, self.starts, self.stops)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split UTF-8 texts on ASCII whitespace. Null texts produce no words."""
    space_prefixed = pc.binary_join_element_wise(
        " ", texts.cast(pa.string()).fill_null(""), ""
    )
    _, offsets, data_buffer = space_prefixed.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(space_prefixed) + 1)
    data = np.frombuffer(data_buffer, np.uint8, offsets[-1])
    data = np.where((data >= 0x09) & (data <= 0x0D), np.uint8(0x20), data)
    boundaries = np.flatnonzero(np.diff(data == 0x20, append=True)) + 1
    return TokenizedTexts(
        data,
        boundaries[::2],
        boundaries[1::2],
        np.searchsorted(boundaries[::2], offsets),
    )


def split_ranges(
    starts: np.ndarray, stops: np.ndarray, most: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into chunks no longer than ``most``. Return the chunk starts, stops and source range indices."""
    chunk_counts = (stops - starts + most - 1) // most
    range_indices = np.repeat(np.arange(len(starts)), chunk_counts)
    chunk_starts = starts[range_indices] + most * ranks_within_groups(chunk_counts)
    return (
        chunk_starts,
        np.minimum(chunk_starts + most, stops[range_indices]),
        range_indices,
    )


def ranks_within_groups(group_sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, for consecutive groups of the given sizes."""
    return np.arange(group_sizes.sum()) - np.repeat(
        np.cumsum(group_sizes) - group_sizes, group_sizes
    )


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range, reading eight bytes at a time."""
    chunk_starts, chunk_stops, range_indices = split_ranges(starts, stops, 8)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data), "<u8", padded, strides=(1,))[chunk_starts]
    chunks <<= (64 - 8 * (chunk_stops - chunk_starts)).astype(np.uint64)
    remaining_bytes = (stops[range_indices] - chunk_starts).astype(np.uint64)
    return np.add.reduceat(
        combine(mix64(chunks), remaining_bytes), find_run_starts(range_indices)
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two values into an order-dependent hash."""
    return mix64(first * _GOLDEN + second)


def sliding_reduce(
    values: np.ndarray,
    window_size: int,
    reducer: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values.

    Each pass doubles the covered width, so the two halves combined in the final pass may overlap.
    """
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = reducer(values[:-step], values[step:])
        covered += step
    return values

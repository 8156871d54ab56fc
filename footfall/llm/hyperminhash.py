"""HyperMinHash sketches (Yu and Weber, 2017): MinHash compressed to 16 bits per bucket.

The leading bits of a hash select its bucket. Each register encodes the minimum hash in its bucket as the number
of leading zeros and the mantissa bits that follow. The register of an empty bucket is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from footfall.llm.words import combine, mix64, find_run_starts

BUCKET_BITS = 8
MANTISSA_BITS = 10
BUCKETS = 1 << BUCKET_BITS

# Maximum probability that a pair exactly at the threshold shares no LSH band. It drops quickly as similarity rises.
MAX_FALSE_NEGATIVE_RATE = 1e-5
# Pairs whose estimated similarity is this many standard errors below the threshold are pruned.
MARGIN = 5.5

_DOUBLE_BITS = 53
# For each bucket, a fixed pseudorandom order in which to probe the other buckets for a value when it is empty.
_DENSIFICATION_PROBE_ORDER = np.argsort(
    mix64(np.arange(BUCKETS**2, dtype=np.uint64)).reshape(BUCKETS, BUCKETS)
).astype(np.uint8)


def compute_sketches(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one row of registers for each sorted array of 64-bit hashes."""
    hashes = np.concatenate(hash_sets)
    register_indices = np.repeat(
        np.arange(len(hash_sets)) * BUCKETS, [len(hash_set) for hash_set in hash_sets]
    )
    register_indices += (hashes >> (64 - BUCKET_BITS)).astype(np.int64)
    min_indices = find_run_starts(register_indices)
    remaining_bits = (hashes[min_indices] << BUCKET_BITS) >> (64 - _DOUBLE_BITS)
    fraction, exponent = np.frexp((remaining_bits | 1).astype(np.float64))
    leading_zeros = _DOUBLE_BITS - exponent
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros(len(hash_sets) * BUCKETS, np.uint16)
    registers[register_indices[min_indices]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissa
    return registers.reshape(-1, BUCKETS)


def choose_band_width(threshold: float) -> int:
    """Return the most registers per band that still satisfy ``MAX_FALSE_NEGATIVE_RATE`` for pairs at ``threshold``."""
    widths = range(1, BUCKETS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (BUCKETS // width) <= MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each band of ``width`` registers into an LSH key. The sketches must come from non-empty sets."""
    num_bands = BUCKETS // width
    bands = (
        _densify(registers)[:, : num_bands * width]
        .reshape(len(registers), num_bands, width)
        .astype(np.uint64)
    )
    keys = np.arange(1, num_bands + 1, dtype=np.uint64)
    for offset in range(width):
        keys = combine(keys, bands[:, :, offset])
    return keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's Jaccard estimate, corrected for expected collisions, and its number of occupied buckets."""
    num_occupied = np.count_nonzero(left | right, axis=-1)
    num_matches = num_occupied - np.count_nonzero(left != right, axis=-1)
    return (
        num_matches - expected_collisions(left_size, right_size)
    ) / num_occupied, num_occupied


def expected_collisions(left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers for two disjoint sets of the given sizes.

    A bucket's minimum hash is approximately exponentially distributed, with a rate equal to the number of elements
    per bucket. Two minimums collide if they fall in the same quantization interval, whose average width at x is
    x / (2 ln 2 * 2^MANTISSA_BITS). This integrates the product of both densities and that width from 0 to 1.
    """
    left_rate = left_size / BUCKETS
    right_rate = right_size / BUCKETS
    total_rate = left_rate + right_rate
    integral = (
        left_rate
        * right_rate
        / total_rate**2
        * (1 - (1 + total_rate) * np.exp(-total_rate))
    )
    return BUCKETS * integral / (2 * np.log(2) * 2**MANTISSA_BITS)


def is_candidate_pair(
    threshold: float,
    left: np.ndarray,
    right: np.ndarray,
    left_size: np.ndarray,
    right_size: np.ndarray,
) -> np.ndarray:
    """Return a mask of the pairs to verify: those that pass both the size filter and the Jaccard estimate filter."""
    estimate, num_occupied = estimate_jaccard(left, right, left_size, right_size)
    passes_size_filter = np.minimum(left_size, right_size) + 1 > threshold * np.maximum(
        left_size, right_size
    )
    margin = (
        MARGIN * np.sqrt(threshold * (1 - threshold) / num_occupied) + 1 / num_occupied
    )
    return passes_size_filter & (estimate >= threshold - margin)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill empty buckets from non-empty ones (Shrivastava, 2017), so short texts do not all collide on empty bands."""
    densified = registers.copy()
    rows, buckets = np.nonzero(registers == 0)
    for probe_buckets in _DENSIFICATION_PROBE_ORDER.T:
        if not len(rows):
            break
        probed_values = registers[rows, probe_buckets[buckets]]
        densified[rows, buckets] = probed_values
        rows = rows[probed_values == 0]
        buckets = buckets[probed_values == 0]
    return densified

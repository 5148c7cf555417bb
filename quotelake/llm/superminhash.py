"""Shingle sets, SuperMinHash signatures and parity sketches for batches of texts."""

import numpy as np
import pyarrow as pa

from quotelake.llm.arrays import (
    lengths_to_offsets,
    expand_lengths,
    hash_ranges,
    splitmix64,
    parent_indices,
    split_words,
)

SIGNATURE_SIZE = 256
PARITY_BITS = 1024
_UNSET = np.iinfo(np.uint64).max


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit word shingle hashes, and the per-text offsets.

    A text with fewer than ``shingle_size`` words is one shingle; a text without words has none.
    """
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    text_idx, offsets = expand_lengths(shingle_counts)
    starts = words.bounds[text_idx] + offsets
    shingles = hash_ranges(
        words.hashes(), starts, starts + np.minimum(word_counts, shingle_size)[text_idx]
    )
    bounds = lengths_to_offsets(shingle_counts)
    for text_shingles in np.split(shingles, bounds[1:-1]):
        text_shingles.sort()
    is_first = (offsets == 0) | (shingles != np.roll(shingles, 1))
    return shingles[is_first], lengths_to_offsets(is_first)[bounds]


def compute_signatures(
    elements: np.ndarray, bounds: np.ndarray, size: int = SIGNATURE_SIZE
) -> np.ndarray:
    """Compute the SuperMinHash signature of each set (Ertl, 2017), one row per set.

    Each element seeds its own permutation of the slots and assigns rank ``j`` plus a random
    fraction to its ``j``-th slot. Each slot keeps the minimum value. Because an element's low ranks
    fall in different slots, few slots take their minimum from the same element, which lowers the
    variance. Ranks are processed in order, and a set stops early once all its slots are filled,
    since no later rank can produce a smaller value.
    """
    signatures = np.full((len(bounds) - 1, size), _UNSET)
    set_idx = parent_indices(bounds)
    permutations = None
    perm_offsets = None
    for rank, salt in enumerate(splitmix64(np.arange(1, size + 1, dtype=np.uint64))):
        if not len(elements):
            break
        random_bits = splitmix64(elements + salt)
        slot = swap_idx = rank + (((random_bits >> 32) * (size - rank)) >> 32).view(
            np.int64
        )
        if rank:
            slot = permutations[perm_offsets + swap_idx]
            permutations[perm_offsets + swap_idx] = permutations[perm_offsets + rank]
        np.minimum.at(
            signatures.reshape(-1),
            set_idx * size + slot,
            (random_bits & 0xFFFFFFFF) + (rank << 32),
        )

        active_sets = set_idx[np.flatnonzero(np.diff(set_idx, prepend=-1))]
        has_empty_slots = np.zeros(len(signatures), bool)
        has_empty_slots[active_sets] = signatures[active_sets].max(axis=1) == _UNSET
        keep_mask = has_empty_slots[set_idx]
        elements = elements[keep_mask]
        set_idx = set_idx[keep_mask]
        if rank:
            perm_offsets = perm_offsets[keep_mask]
        else:
            # Large sets finish at the first rank, so only small sets need permutation state.
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size - 1)), len(elements)
            )
            perm_offsets = np.arange(len(elements)) * size
            permutations[perm_offsets + swap_idx[keep_mask]] = 0
    return signatures


def choose_rows_per_band(similarity: float, max_false_negative_rate: float) -> int:
    """Return the largest LSH band size within the false negative limit at ``similarity``, or 1."""
    candidates = range(1, SIGNATURE_SIZE + 1)
    feasible = (
        r
        for r in candidates
        if (1 - similarity**r) ** (SIGNATURE_SIZE // r) <= max_false_negative_rate
    )
    return max(feasible, default=1)


def hash_bands(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each band of each signature, together with its band index, into an LSH bucket."""
    num_bands = signatures.shape[1] // rows_per_band
    buckets = splitmix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in range(rows_per_band):
        buckets = splitmix64(
            buckets + signatures[:, row * num_bands : (row + 1) * num_bands]
        )
    return buckets.view(np.int64)


def compute_parity_sketches(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute one bit vector per set, in which each element flips one bit.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric
    difference.
    """
    num_sets = len(bounds) - 1
    bit_idx = parent_indices(bounds) * PARITY_BITS + (elements % PARITY_BITS).view(
        np.int64
    )
    flip_counts = np.bincount(bit_idx, minlength=num_sets * PARITY_BITS).astype(
        np.uint8
    )
    return np.packbits(flip_counts & 1).reshape(num_sets, -1)

"""Vectorised 64-bit hashing of byte spans and sliding windows."""

from collections.abc import Callable

import numpy as np

from smeltery.llm.arrays import lengths_to_offsets, concat_ranges

# The published constants of the SplitMix64 generator: its increment and its two multipliers.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def pseudorandom_uint64(count: int, seed: int) -> np.ndarray:
    """Generate ``count`` pseudorandom integers that are reproducible across machines."""
    return mix64(
        (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
        * _GOLDEN_GAMMA
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including one past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash each ``data[start:end]`` in eight-byte chunks."""
    words = sliding_uint64(data)
    lengths = ends - starts
    salts = pseudorandom_uint64(int(lengths.max(initial=0)) // 8 + 1, seed)
    hashes = mix64((words[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + salts[0])

    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    chunk_indices = concat_ranges(1, n_tail_chunks)
    chunk_starts = np.repeat(starts[long_spans], n_tail_chunks) + 8 * chunk_indices
    chunk_sizes = np.minimum(
        np.repeat(ends[long_spans], n_tail_chunks) - chunk_starts, 8
    )
    tail_hashes = mix64(
        (words[chunk_starts] & _LOW_BYTE_MASKS[chunk_sizes]) + salts[chunk_indices]
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
    )
    return hashes + lengths.astype(np.uint64) * _GOLDEN_GAMMA


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    hashes = first * _GOLDEN_GAMMA
    hashes ^= hashes >> 29
    hashes += second
    hashes *= _MULTIPLIERS[0]
    return hashes


def reduce_windows(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    current_size: int = 1,
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` positions in a logarithmic number of passes.

    Each input value already covers ``current_size`` positions. The two halves of a window may
    overlap, which is safe for a hash or a minimum.
    """
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes, indexed by start position."""
    return reduce_windows(hashes, window_size, hash_pairs)


def hash_byte_windows(data: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` bytes, indexed by start position."""
    chunk_size = min(window_size, 8)
    hashes = mix64(sliding_uint64(data)[:-chunk_size] & _LOW_BYTE_MASKS[chunk_size])
    return reduce_windows(hashes, window_size, hash_pairs, chunk_size)

"""Vectorized byte-pair encoding (BPE) merges over batches of sequences.

Sequences are stored in one ragged array. Each iteration merges every occurrence of the
lowest-ranked pair in each sequence and drops the sequences that have no merges left. The number
of iterations therefore depends on the longest sequence, not on the number of sequences.

For the same reason, an outlier with many thousands of symbols would take quadratic time. Such
sequences use a heap-based fallback that applies the same merges in the same order.
"""

import heapq

import numpy as np

from smeltery.llm.arrays import (
    Ragged,
    find_sorted,
    lengths_to_offsets,
    mark_run_starts,
    slices_by_size,
)

_SYMBOLS_PER_BATCH = 2**17
_MAX_VECTORIZED_LENGTH = 2**12


class BpeMerger:
    """Applies BPE merge rules, given as ``(left, right, merged)`` token id rows in rank order."""

    def __init__(self, merges: np.ndarray):
        left, right, self._merged = merges.T
        self._no_rank = len(merges)
        creation_rank = np.full(merges.max(initial=0) + 1, -1)
        creation_rank[self._merged] = ranks = np.arange(len(merges))
        # Tokens must be created before they are used. Otherwise, merging one occurrence of a pair
        # could enable a merge that takes priority over the next occurrence.
        if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
            raise ValueError("a merge uses a token that only a later merge makes")
        pairs = _pair_keys(left, right)
        order = np.argsort(pairs)
        self._pairs, self._ranks = pairs[order], np.append(order, self._no_rank)

    def merge(self, sequences: Ragged) -> Ragged:
        """Return the symbols of each sequence after applying all merges."""
        output = np.full(len(sequences.values), -1, np.int32)
        for rows in slices_by_size(sequences.lengths, _SYMBOLS_PER_BATCH):
            self._merge_into(
                output[sequences.offsets[rows.start] :], sequences.rows(rows)
            )
        for row in np.flatnonzero(sequences.lengths > _MAX_VECTORIZED_LENGTH):
            Ragged(output, sequences.offsets).row(row)[:] = self._merge_one(
                sequences.row(row)
            )
        return Ragged(output, sequences.offsets).where(output >= 0)

    def _merge_into(self, output: np.ndarray, sequences: Ragged) -> None:
        """Merge a batch, writing each final symbol to ``output`` at its first byte's position."""
        is_vectorized = sequences.lengths <= _MAX_VECTORIZED_LENGTH
        positions = np.flatnonzero(np.repeat(is_vectorized, sequences.lengths))
        symbols = sequences.values[positions]
        lengths = sequences.lengths[is_vectorized]
        while len(symbols):
            lengths = lengths[lengths > 0]
            offsets = lengths_to_offsets(lengths)
            ranks = self._ranks[
                find_sorted(self._pairs, _pair_keys(symbols, np.roll(symbols, -1)))
            ]
            ranks[offsets[1:] - 1] = self._no_rank
            min_ranks = np.repeat(np.minimum.reduceat(ranks, offsets[:-1]), lengths)

            active = min_ranks != self._no_rank
            output[positions[~active]] = symbols[~active]
            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            symbols[pair_starts] = self._merged[ranks[pair_starts]]
            active[pair_starts + 1] = False
            symbols = symbols[active]
            positions = positions[active]
            lengths = Ragged(active, offsets).sums()

    def _merge_one(self, sequence: np.ndarray) -> list[int]:
        """Merge one sequence using a heap, leaving -1 at the positions of removed symbols."""
        rank_by_pair = dict(zip(self._pairs.tolist(), self._ranks.tolist()))
        symbols, heap = [*sequence.tolist(), -1], []
        prev_pos = list(range(-1, len(sequence)))
        next_pos = list(range(1, len(symbols) + 1))

        def get_rank(pos: int) -> int | None:
            return (
                rank_by_pair.get(symbols[pos] << 32 | symbols[next_pos[pos]])
                if symbols[pos] >= 0
                else None
            )

        def push_pair(pos: int) -> None:
            if (rank := get_rank(pos)) is not None:
                heapq.heappush(heap, (rank, pos))

        for pos in range(len(sequence)):
            push_pair(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank == get_rank(pos):
                right_pos = next_pos[pos]
                symbols[pos], symbols[right_pos] = int(self._merged[rank]), -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_pair(prev_pos[pos])
                push_pair(pos)
        return symbols[:-1]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(starts: np.ndarray) -> np.ndarray:
    """Where pairs overlap, as in a run of one symbol, keep every other pair from the left."""
    is_run_start = mark_run_starts(starts - np.arange(len(starts)))
    return starts[(starts - np.maximum.accumulate(starts * is_run_start)) % 2 == 0]

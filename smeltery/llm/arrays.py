"""Ragged array utilities: variable-length rows in flat NumPy arrays for vectorized processing."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` of all rows."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def element_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first element and those differing from the previous in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def mark_run_ends(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to a mask of run ends."""
    return np.roll(is_run_start, -1)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted by start."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_run_start], max_ends[mark_run_ends(is_run_start)]


def span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open span."""
    edges = np.column_stack(merge_spans(starts, ends)).ravel()
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=size)
    )


def find_sorted(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the sorted ``keys``, or -1 if it is not found."""
    if not len(keys):
        return np.full(len(targets), -1)
    index = np.searchsorted(keys[:-1], targets)
    return np.where(keys[index] == targets, index, -1)


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group consecutive rows into slices totalling about ``target_size``. Rows are never split."""
    starts = np.flatnonzero(
        mark_run_starts(lengths_to_offsets(sizes)[:-1] // target_size)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Build rows of bytes from an Arrow string or binary array. Nulls become empty rows."""
        strings = strings.cast(pa.large_binary())
        if strings.null_count:
            strings = strings.fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build from numeric Arrow lists. Null lists become empty rows; null elements become -1."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows(self, row_slice: slice) -> "Ragged":
        offsets = self.offsets[row_slice.start : row_slice.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the elements of each row by a boolean mask."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def expand(self, lookup: "Ragged") -> "Ragged":
        """Replace each element with the contents of the ``lookup`` row that it indexes."""
        gathered = lookup.take(self.values)
        return Ragged(gathered.values, gathered.offsets[self.offsets])

    def sums(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return the distinct rows and the index of each original row among them."""
        encoded = self.to_binary().dictionary_encode()
        dictionary = Ragged.of_bytes(encoded.dictionary)
        itemsize = self.values.itemsize
        rows = Ragged(
            dictionary.values.view(self.values.dtype), dictionary.offsets // itemsize
        )
        return rows, encoded.indices.to_numpy()

    def to_binary(self) -> pa.Array:
        arrays = (
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        )
        buffers = [None, *map(pa.py_buffer, arrays)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_strings(self) -> pa.Array:
        return self.to_binary().view(pa.large_string())

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


@dataclass(frozen=True)
class Spans:
    """Half-open spans over a block's flat positions, grouped into rows by ``offsets``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    SQL_TYPE = "array<struct<start: bigint, end: bigint>>"

    @classmethod
    def of_runs(cls, mask: np.ndarray, row_offsets: np.ndarray) -> "Spans":
        """Build spans from the maximal runs of true values. Runs never cross row boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[row_offsets] = False
        starts = np.flatnonzero(mask > continues_run[:-1])
        ends = np.flatnonzero(mask > continues_run[1:]) + 1
        return cls(starts, ends, np.searchsorted(starts, row_offsets))

    @classmethod
    def of_lists(cls, lists: pa.Array, row_offsets: np.ndarray) -> "Spans":
        """Build from Arrow lists of row-relative spans. Null lists are treated as empty."""
        counts = lists.value_lengths().fill_null(0).to_numpy()
        row_starts = np.repeat(row_offsets[:-1], counts)
        starts, ends = (
            row_starts + bound.to_numpy() for bound in lists.flatten().flatten()
        )
        return cls(starts, ends, lengths_to_offsets(counts))

    def cover(self, size: int) -> np.ndarray:
        return span_coverage_mask(size, self.starts, self.ends)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def per_row(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-span ``values`` within each row."""
        return Ragged(values, self.offsets).sums()

    def to_lists(self, row_offsets: np.ndarray) -> pa.Array:
        """Convert to Arrow lists of row-relative spans."""
        row_starts = np.repeat(row_offsets[:-1], self.counts)
        bounds = [self.starts - row_starts, self.ends - row_starts]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), spans)

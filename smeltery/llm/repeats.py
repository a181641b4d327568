"""Find duplicate fingerprints in a corpus and the first occurrence of each.

Fingerprints are deduplicated within each text block and then globally in one sorted shuffle. Only
the earliest occurrence in a block is compared globally, so a hot fingerprint sends its task one
record per block, and that task carries a single record between batches. Counting the fingerprints
and joining the counts back would shuffle them all twice.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from smeltery.llm.arrays import mark_run_starts, mark_run_ends
from smeltery.llm.blocks import Arrays, map_batches, map_blocks
from smeltery.session import get_shuffle_partitions

ALONE, FIRST, LATER = range(3)
SPAN_SCHEMA = "doc bigint, variant bigint, start int, end int"

_FINGERPRINT_SCHEMA = "high bigint, low bigint, doc bigint, variant bigint, start int, length int, standing int"


def records(
    high: np.ndarray,
    doc: np.ndarray,
    variant: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    low: np.ndarray | int = 0,
    standing: np.ndarray | int = ALONE,
) -> pa.RecordBatch:
    """Build a record batch of fingerprints (up to 128 bits) and their document spans."""
    columns = np.broadcast_arrays(high, low, doc, variant, start, end - start, standing)
    names = [field.split()[0] for field in _FINGERPRINT_SCHEMA.split(",")]
    return pa.record_batch([column.astype(np.int64) for column in columns], names)


def find_repeats(
    df: DataFrame, fingerprint_fn: Callable[..., pa.RecordBatch], *, with_first: bool
) -> DataFrame:
    """Return the ``(doc, variant, start, end)`` spans of records with a duplicate fingerprint.

    ``fingerprint_fn`` builds the records for a block of ``df``. If ``with_first`` is true, the
    first occurrence of each duplicate fingerprint is included.
    """

    def mark_block_duplicates(*columns: pa.Array) -> Arrays:
        marked = _mark_duplicates(fingerprint_fn(*columns))
        # Known duplicates need no further comparison, so partition them by document to avoid skew.
        doc_key = np.bitwise_xor(marked["doc"], marked["variant"])
        return [
            np.where(_is_later_duplicate(marked), doc_key, marked["high"]),
            *marked.columns[1:],
        ]

    def extract_spans(resolved: pa.RecordBatch) -> Arrays:
        duplicates = resolved.filter(
            resolved["standing"].to_numpy() >= (FIRST if with_first else LATER)
        )
        start = duplicates["start"].to_numpy()
        return [
            duplicates["doc"],
            duplicates["variant"],
            start,
            start + duplicates["length"].to_numpy(),
        ]

    def find_partition_duplicates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[Arrays]:
        pending = []
        for batch in batches:
            yield extract_spans(batch.filter(_is_later_duplicate(batch)))
            marked = _mark_duplicates(
                pa.concat_batches([*pending, batch.filter(~_is_later_duplicate(batch))])
            )
            is_pending = (
                marked["high"].to_numpy() == batch["high"][-1].as_py()
            ) & ~_is_later_duplicate(marked)
            pending = [marked.filter(is_pending)]
            yield extract_spans(marked.filter(~is_pending))
        yield from map(extract_spans, pending)

    fingerprints = map_blocks(df, mark_block_duplicates, _FINGERPRINT_SCHEMA)
    partitioned = fingerprints.repartition(
        get_shuffle_partitions(df.sparkSession), "high"
    )
    return map_batches(
        partitioned.sortWithinPartitions("high"), find_partition_duplicates, SPAN_SCHEMA
    )


def _is_later_duplicate(batch: pa.RecordBatch) -> np.ndarray:
    return batch["standing"].to_numpy() == LATER


def _mark_duplicates(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Mark each duplicate fingerprint's earliest record as ``FIRST`` and the rest as ``LATER``."""
    high, low, doc, variant, start, _, standing = (
        column.to_numpy() for column in batch.columns
    )
    order = np.argsort(high)
    is_run_start = mark_run_starts(high[order])
    candidates = order[~(is_run_start & mark_run_ends(is_run_start))]
    candidates = candidates[
        np.lexsort([key[candidates] for key in (start, variant, doc, low, high)])
    ]
    is_first = mark_run_starts(high[candidates], low[candidates])
    standing = standing.copy()
    standing[candidates[is_first & ~mark_run_ends(is_first)]] = FIRST
    standing[candidates[~is_first]] = LATER
    return pa.record_batch([*batch.columns[:-1], standing], batch.schema)

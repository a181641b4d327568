"""Byte-level substring deduplication using a sharded suffix array.

Two suffixes need comparing only if their first ``min_bytes`` bytes (their *window*) could be equal.
Equal windows have the same *minimizer*, the minimum hash of the short seeds they contain, so
suffixes are partitioned into shards by minimizer. Consecutive suffixes usually share a minimizer
and are shuffled together as one *chunk* of text, which keeps the shuffle far below a row per byte.

1. Suffixes with a unique minimizer cannot have duplicates, so they are not shuffled.
2. Chunks of a skewed minimizer (too much text for one shard) are rechunked with longer seeds.
3. Identical chunks are deduplicated before sorting.
4. Each shard sorts its suffixes with the difference-cover algorithm and compares adjacent prefixes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import (
    Ragged,
    Spans,
    element_row_indices,
    concat_ranges,
    mark_run_starts,
    slices_by_size,
)
from smeltery.llm.blocks import Arrays, map_blocks, map_groups
from smeltery.llm.corpus import Corpus, merge_spans_by_document, materialize
from smeltery.llm.difference_cover import suffix_array
from smeltery.llm.hashing import (
    sliding_uint64,
    reduce_windows,
    hash_byte_windows,
    hash_spans,
)
from smeltery.llm.repeats import ALONE, FIRST, SPAN_SCHEMA, find_repeats, records
from smeltery.llm.words import extract_word_bytes
from smeltery.operators.combine import union_all

MIN_BYTES = 200
SHARD_BYTES = 2**20

_CHUNK_SCHEMA = "bytes binary, doc bigint, variant bigint, start int, minimizer bigint"
_WINDOWS_PER_CHUNK = 256
# Small shards are batched into a single sort up to this size.
_SORT_BYTES = 2**16


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every window of ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross document boundaries. ``shard_bytes`` limits the amount of text per sort and does
    not affect the result.

    Returns every input row, with ``kept_bytes`` and ``removed_spans`` (maximal byte ranges) added
    or replaced. ``text`` is replaced by the decoded kept bytes, where a partially removed character
    becomes U+FFFD. Null text stays null and has no kept bytes. Rows with the same id and text are
    treated as one document rather than as duplicates (see ``Corpus``).
    """
    if not (1 <= min_bytes <= SHARD_BYTES and shard_bytes <= SHARD_BYTES):
        raise ValueError(
            f"min_bytes and shard_bytes must lie between 1 and {SHARD_BYTES}"
        )
    corpus = Corpus(docs)
    chunks = _build_sharded_chunks(corpus, min_bytes, shard_bytes)
    chunk_matches = find_repeats(
        chunks.drop("minimizer"), _fingerprint_chunks, with_first=True
    )
    distinct_chunks = chunks.groupBy("minimizer", "bytes").agg(
        (F.count("*") == 1).alias("is_single"),
        *(F.min(column).alias(column) for column in ("doc", "variant", "start")),
    )
    suffix_matches = map_groups(
        distinct_chunks,
        ["minimizer"],
        partial(_find_repeats_in_shards, min_bytes),
        SPAN_SCHEMA,
    )
    removed_spans = merge_spans_by_document(chunk_matches.unionByName(suffix_matches))
    deduped_docs = corpus.rewrite(
        removed_spans,
        _remove_spans,
        f"kept_bytes binary, removed_spans {Spans.SQL_TYPE}",
    )
    text = F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    return deduped_docs.withColumn("text", F.when(F.col("text").isNotNull(), text))


@dataclass(frozen=True)
class _Runs:
    """Runs of consecutive windows that share a minimizer within a block of texts."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    minimizers: np.ndarray
    holds_seed_twice: np.ndarray

    @classmethod
    def find(cls, texts: Ragged, window: int, seed: int) -> "_Runs":
        seed_hashes = hash_byte_windows(texts.values, seed)
        minimizers = reduce_windows(seed_hashes, window - seed + 1, np.minimum)
        is_run_start = mark_run_starts(minimizers)
        # A run can contain duplicate windows only if its minimizer seed occurs more than once.
        seed_repeats = np.flatnonzero(
            (seed_hashes[window - seed :] == minimizers) > is_run_start
        )

        start_limits = np.maximum(texts.offsets[1:] - window + 1, texts.offsets[:-1])
        boundaries = np.unique(
            np.concatenate([np.flatnonzero(is_run_start), texts.offsets, start_limits])
        )
        rows = np.searchsorted(texts.offsets, boundaries[:-1], "right") - 1
        chunk_counts = np.where(
            boundaries[:-1] < start_limits[rows],
            -(-np.diff(boundaries) // _WINDOWS_PER_CHUNK),
            0,
        )
        run_indices = element_row_indices(chunk_counts)
        starts = (
            boundaries[run_indices]
            + concat_ranges(0, chunk_counts) * _WINDOWS_PER_CHUNK
        )
        ends = np.minimum(starts + _WINDOWS_PER_CHUNK, boundaries[run_indices + 1])
        has_repeated_seed = np.searchsorted(seed_repeats, ends) > np.searchsorted(
            seed_repeats, starts
        )
        return cls(
            rows[run_indices], starts, ends, minimizers[starts], has_repeated_seed
        )


def _build_sharded_chunks(corpus: Corpus, window: int, shard_bytes: int) -> DataFrame:
    """Build chunks, keyed by minimizer, that contain each candidate window exactly once."""
    seed = window // 3 + 1
    candidate_spans = find_repeats(
        corpus.texts(), partial(_compute_minimizers, window, seed), with_first=True
    )
    candidates = corpus.texts_with(merge_spans_by_document(candidate_spans))
    chunks = materialize(
        map_blocks(candidates, partial(_chunk_spans, window, seed), _CHUNK_SCHEMA),
        "pieces",
    )

    unskewed_chunks = []
    # Once the seed is as long as the window, a shard has one distinct window and cannot be split.
    while (
        seed < window
        and not (skewed_keys := _find_skewed_minimizers(chunks, shard_bytes)).isEmpty()
    ):
        unskewed_chunks.append(
            chunks.join(skewed_keys, "minimizer", "left_anti").select(chunks.columns)
        )
        skewed_chunks = chunks.join(skewed_keys, "minimizer", "left_semi").drop(
            "minimizer"
        )
        seed = window - (window - seed) // 8
        chunks = materialize(
            map_blocks(skewed_chunks, partial(_rechunk, window, seed), _CHUNK_SCHEMA),
            "pieces",
        )
    return union_all([*unskewed_chunks, chunks])


def _find_skewed_minimizers(chunks: DataFrame, shard_bytes: int) -> DataFrame:
    """Return the minimizers whose distinct chunks total more than ``shard_bytes``."""
    chunk_sizes = chunks.select(
        "minimizer", F.xxhash64("bytes"), F.length("bytes").alias("size")
    )
    shard_sizes = (
        chunk_sizes.distinct().groupBy("minimizer").agg(F.sum("size").alias("size"))
    )
    return materialize(
        shard_sizes.where(F.col("size") > shard_bytes).select("minimizer"), "crowded"
    )


def _compute_minimizers(
    window: int, seed: int, column: pa.Array, doc: pa.Array, variant: pa.Array
) -> pa.RecordBatch:
    texts = Ragged.of_bytes(column)
    runs = _Runs.find(texts, window, seed)
    return records(
        high=runs.minimizers,
        doc=doc.to_numpy()[runs.rows],
        variant=variant.to_numpy()[runs.rows],
        start=runs.starts - texts.offsets[runs.rows],
        end=runs.ends - texts.offsets[runs.rows],
        standing=np.where(runs.holds_seed_twice, FIRST, ALONE),
    )


def _chunk_spans(
    window: int,
    seed: int,
    column: pa.Array,
    doc: pa.Array,
    variant: pa.Array,
    spans: pa.Array,
) -> Arrays:
    """Build chunks from the windows that start within ``spans``."""
    texts = Ragged.of_bytes(column)
    start_spans = Spans.of_lists(spans, texts.offsets)
    segments = extract_word_bytes(
        texts,
        Spans(start_spans.starts, start_spans.ends + window - 1, start_spans.offsets),
    )
    rows = element_row_indices(start_spans.counts)
    locations = (
        doc.take(rows),
        variant.take(rows),
        pa.array(start_spans.starts - texts.offsets[rows]),
    )
    return _rechunk(window, seed, segments.to_binary(), *locations)


def _rechunk(
    window: int,
    seed: int,
    column: pa.Array,
    doc: pa.Array,
    variant: pa.Array,
    start: pa.Array,
) -> Arrays:
    """Split text segments into chunks. ``start`` is each segment's offset in its document."""
    segments = Ragged.of_bytes(column)
    runs = _Runs.find(segments, window, seed)
    offsets = np.searchsorted(runs.starts, segments.offsets)
    return [
        extract_word_bytes(
            segments, Spans(runs.starts, runs.ends + window - 1, offsets)
        ).to_binary(),
        doc.take(runs.rows),
        variant.take(runs.rows),
        start.to_numpy()[runs.rows] + runs.starts - segments.offsets[runs.rows],
        runs.minimizers.view(np.int64),
    ]


def _fingerprint_chunks(
    column: pa.Array, doc: pa.Array, variant: pa.Array, start: pa.Array
) -> pa.RecordBatch:
    chunks = Ragged.of_bytes(column)
    bounds = chunks.offsets[:-1], chunks.offsets[1:]
    return records(
        high=hash_spans(chunks.values, *bounds, seed=1),
        low=hash_spans(chunks.values, *bounds, seed=2),
        doc=doc.to_numpy(),
        variant=variant.to_numpy(),
        start=start.to_numpy(),
        end=start.to_numpy() + chunks.lengths,
    )


def _find_repeats_in_shards(
    window: int, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Arrays]:
    """Yield repeated byte ranges in chunks that occur once. Duplicate chunks are removed whole."""
    all_chunks = Ragged.of_bytes(batch["bytes"])
    is_unique = batch["is_single"].to_numpy(zero_copy_only=False)
    shards_to_sort = np.flatnonzero(Ragged(is_unique, offsets).sums())
    shards = Ragged(np.arange(batch.num_rows), offsets).take(shards_to_sort)
    for shard_slice in slices_by_size(
        np.diff(all_chunks.offsets[offsets])[shards_to_sort], _SORT_BYTES
    ):
        rows = shards.rows(shard_slice).values
        chunks = all_chunks.take(rows)
        is_repeated = _mark_repeated_windows(chunks, window) & np.repeat(
            is_unique[rows], chunks.lengths
        )
        runs = Spans.of_runs(is_repeated, chunks.offsets)
        chunk_indices = element_row_indices(runs.counts)
        matches = batch.select(["doc", "variant", "start"]).take(rows[chunk_indices])
        shift = matches["start"].to_numpy() - chunks.offsets[chunk_indices]
        yield [
            matches["doc"],
            matches["variant"],
            runs.starts + shift,
            runs.ends + shift + window - 1,
        ]


def _mark_repeated_windows(chunks: Ragged, window: int) -> np.ndarray:
    """Return a mask of positions whose window matches that of an adjacent suffix array entry."""
    size = len(chunks.values)
    has_full_window = (
        np.repeat(chunks.offsets[1:], chunks.lengths) - np.arange(size) >= window
    )
    suffixes = suffix_array(chunks.values.astype(np.int64) + 1)
    suffixes = suffixes[has_full_window[suffixes]]

    words = sliding_uint64(chunks.values).copy()
    left = suffixes[:-1]
    right = suffixes[1:]
    for offset in range(0, window, 8):
        excess_bits = 8 * max(offset + 8 - window, 0)
        matches = np.flatnonzero(
            (words[offset:][left] ^ words[offset:][right]) << excess_bits == 0
        )
        left, right = left[matches], right[matches]
    is_repeated = np.zeros(size, bool)
    is_repeated[left] = is_repeated[right] = True
    return is_repeated


def _remove_spans(column: pa.Array, spans: pa.Array) -> Arrays:
    texts = Ragged.of_bytes(column)
    removed_spans = Spans.of_lists(spans, texts.offsets)
    return [
        texts.where(~removed_spans.cover(len(texts.values))).to_binary(),
        removed_spans.to_lists(texts.offsets),
    ]

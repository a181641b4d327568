"""Detect and remove benchmark contamination in training documents.

Texts are normalized by lowercasing A to Z and splitting on non-alphanumeric ASCII characters.
A *window* is a word n-gram from one benchmark item; a non-empty item shorter than the window size
forms a single window. The hashed windows are broadcast, each document is scanned against them,
and every hash match is verified word by word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import (
    Ragged,
    Spans,
    span_coverage_mask,
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
    mark_run_starts,
)
from smeltery.llm.blocks import Arrays, with_block_columns
from smeltery.llm.corpus import materialize, apply_preserving_columns
from smeltery.llm.hashing import hash_windows
from smeltery.llm.words import (
    ALPHANUMERIC,
    byte_spans,
    find_words,
    hash_words,
    lower_ascii,
    extract_word_bytes,
    remove_byte_spans,
)

WINDOW_WORDS = 13
# A document is contaminated if matched windows cover at least 1 / ONE_WORD_IN of its words.
ONE_WORD_IN = 20
# Bytes of benchmark text to index and broadcast at a time. The index can be up to 25x this size.
BROADCAST_BYTES = 2**23

_FINDINGS = (
    f"n_words bigint, n_hit bigint, hit_spans {Spans.SQL_TYPE}, items array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    one_word_in: int = ONE_WORD_IN,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate ``docs`` with their text overlap with ``benchmark``, an ``(item_id, text)`` table.

    Adds or replaces ``n_words``; ``n_hit``, the number of words covered by matched windows;
    ``hit_spans``, the UTF-8 byte ranges of the matched runs of words; ``items``, the sorted
    string ids of the matched items; and ``contaminated``.

    Documents are never shuffled. A benchmark larger than ``broadcast_bytes`` is hash-partitioned
    into shards of about that size and the documents are scanned once per shard, which does not
    affect the result.

    Rows are evaluated independently. Null text has no words. Duplicate items count once, and items
    with a null id are matched but not listed in ``items``. An empty benchmark matches nothing.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    num_shards = total_bytes // broadcast_bytes + 1
    docs = docs.withColumns(
        {
            "hit_spans": F.array().cast(Spans.SQL_TYPE),
            "items": F.array().cast("array<string>"),
        }
    )
    for shard in range(num_shards):
        if shard:
            docs = materialize(docs, "partly-scanned")
        shard_df = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        )
        docs = _add_window_matches(
            docs, WindowSet.build(shard_df.toArrow(), window_words)
        )
    n_hit = F.col("n_hit")
    return docs.withColumn(
        "contaminated", (n_hit > 0) & (n_hit * one_word_in >= F.col("n_words"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags and return the rest unchanged."""

    def filter_uncontaminated(df: DataFrame) -> DataFrame:
        return find_contamination(df, benchmark, **options).where(
            ~F.col("contaminated")
        )

    return apply_preserving_columns(docs, filter_uncontaminated)


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Remove the spans matched by ``find_contamination`` from ``text``, keeping all rows."""

    def remove_spans(column: pa.Array, hit_spans: pa.Array) -> Arrays:
        texts = Ragged.of_bytes(column)
        return [
            remove_byte_spans(column, texts, Spans.of_lists(hit_spans, texts.offsets))
        ]

    def decontaminate(df: DataFrame) -> DataFrame:
        annotated_df = find_contamination(df, benchmark, **options)
        return with_block_columns(
            annotated_df, ["text", "hit_spans"], remove_spans, "text string"
        )

    return apply_preserving_columns(docs, decontaminate)


@dataclass(frozen=True)
class WindowSet:
    """An index of the distinct windows in a set of benchmark items, sorted by hash."""

    hashes: np.ndarray
    may_hold: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    word_ids: np.ndarray
    vocabulary: pa.Array
    item_numbers: pa.Array
    item_ids: pa.Array

    @classmethod
    def build(cls, items: pa.Table, window_words: int) -> "WindowSet":
        texts = lower_ascii(Ragged.of_bytes(items["text"].combine_chunks()))
        words = find_words(texts, ALPHANUMERIC)
        vocabulary, word_ids = extract_word_bytes(texts, words).distinct()
        window_sizes = np.minimum(words.counts, window_words)
        window_counts = np.where(window_sizes > 0, words.counts - window_sizes + 1, 0)
        item_indices, starts = element_row_indices(window_counts), concat_ranges(
            words.offsets[:-1], window_counts
        )
        lengths, word_hashes = window_sizes[item_indices], hash_words(texts, words)
        hashes = np.zeros(len(starts), np.uint64)
        for length in np.unique(lengths):
            length_mask = lengths == length
            hashes[length_mask] = hash_windows(word_hashes, length)[starts[length_mask]]

        order = np.argsort(hashes)
        hashes, item_indices, starts, lengths = (
            c[order] for c in (hashes, item_indices, starts, lengths)
        )
        is_run_start = mark_run_starts(hashes, lengths)
        for position in range(window_words):
            is_run_start |= mark_run_starts(
                word_ids[starts + np.minimum(position, lengths - 1)]
            )
        run_starts = np.flatnonzero(is_run_start)
        bloom_filter = np.zeros(2 ** (len(run_starts).bit_length() + 3), bool)
        bloom_filter[_bucket_indices(hashes, bloom_filter)] = True
        return cls(
            hashes=hashes[run_starts],
            may_hold=bloom_filter,
            starts=starts[run_starts].astype(np.int32),
            lengths=lengths[run_starts].astype(np.int32),
            word_ids=word_ids,
            vocabulary=vocabulary.to_binary(),
            item_numbers=Ragged(
                item_indices.astype(np.int32), np.append(run_starts, len(item_indices))
            ).to_lists(),
            item_ids=items["item_id"].combine_chunks(),
        )

    def occurrences(
        self, texts: Ragged, words: Spans, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the window index of each verified match."""
        word_hashes = hash_words(texts, words)
        candidates = [self._hash_hits(word_hashes, length) for length in lengths]
        starts, windows = np.concatenate(
            [np.zeros((2, 0), np.int64), *candidates], axis=1
        )
        text_ends = words.offsets[np.searchsorted(words.offsets, starts, "right")]
        in_bounds = starts + self.lengths[windows] <= text_ends
        starts = starts[in_bounds]
        windows = windows[in_bounds]
        if not len(starts):
            return starts, windows

        sizes = self.lengths[windows]
        candidate_mask = span_coverage_mask(len(word_hashes), starts, starts + sizes)
        ids = np.full(len(word_hashes), -1)
        candidate_words = extract_word_bytes(texts, words, candidate_mask).to_binary()
        ids[candidate_mask] = (
            pc.index_in(candidate_words, self.vocabulary).fill_null(-1).to_numpy()
        )
        is_mismatch = (
            ids[concat_ranges(starts, sizes)]
            != self.word_ids[concat_ranges(self.starts[windows], sizes)]
        )
        is_verified = Ragged(is_mismatch, lengths_to_offsets(sizes)).sums() == 0
        return starts[is_verified], windows[is_verified]

    def items_of(self, windows: np.ndarray) -> list[str]:
        item_indices = self.item_numbers.take(np.unique(windows)).flatten().unique()
        return self.item_ids.take(item_indices).drop_null().to_pylist()

    def _hash_hits(self, word_hashes: np.ndarray, length: int) -> np.ndarray:
        hashes = hash_windows(word_hashes, length)
        starts = np.flatnonzero(self.may_hold[_bucket_indices(hashes, self.may_hold)])
        lower_bounds = np.searchsorted(self.hashes, hashes[starts])
        counts = np.searchsorted(self.hashes, hashes[starts], "right") - lower_bounds
        return np.stack(
            [np.repeat(starts, counts), concat_ranges(lower_bounds, counts)]
        )


def _bucket_indices(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return each hash's high bits as an index into ``table``, whose size is a power of two."""
    return (hashes >> (65 - len(table).bit_length())).view(np.int64)


def _add_window_matches(docs: DataFrame, window_set: WindowSet) -> DataFrame:
    """Match documents against ``window_set`` and merge the results with their existing matches."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast(vars(window_set))
    lengths = np.unique(window_set.lengths)

    def scan_block(
        column: pa.Array, existing_spans: pa.Array, existing_items: pa.Array
    ) -> Arrays:
        index = WindowSet(**broadcast_index.value)
        texts = lower_ascii(Ragged.of_bytes(column))
        words = find_words(texts, ALPHANUMERIC)
        starts, windows = index.occurrences(texts, words, lengths)
        hit_mask = span_coverage_mask(
            len(words.starts), starts, starts + index.lengths[windows]
        )
        hit_mask |= Spans.of_lists(existing_spans, texts.offsets).cover(
            len(texts.values)
        )[words.starts]

        items = existing_items.to_pylist()
        rows = np.searchsorted(words.offsets, starts, "right") - 1
        for row in np.unique(rows):
            items[row] = sorted({*items[row], *index.items_of(windows[rows == row])})
        spans = byte_spans(words, hit_mask).to_lists(texts.offsets)
        return [words.counts, words.per_row(hit_mask), spans, items]

    return with_block_columns(
        docs, ["text", "hit_spans", "items"], scan_block, _FINDINGS
    )

"""Word-level substring deduplication using difference-cover anchors, keeping first occurrences.

For any two positions, a difference cover modulo a period has a shift smaller than the period that
moves both onto cover positions. Two identical windows therefore always contain an identical
*anchor* at the same relative offset: a shorter n-gram that starts at a cover position. Only anchors
are compared across the whole corpus. Duplicate anchors are then expanded to the full windows that
contain them, and these candidates are compared by 128-bit fingerprints.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from smeltery.llm.arrays import Ragged, Spans, element_row_indices, concat_ranges
from smeltery.llm.blocks import Arrays
from smeltery.llm.corpus import Corpus, merge_spans_by_document, materialize
from smeltery.llm.hashing import hash_windows
from smeltery.llm.repeats import find_repeats, records
from smeltery.llm.words import byte_spans, find_words, hash_words, remove_byte_spans

WINDOW_WORDS = 20

# Perfect difference sets keyed by period. Each is a minimum-size difference cover for its period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every window of ``window_words`` consecutive words that duplicates an earlier one.

    Words are split on ASCII whitespace and compared without normalization. The earlier occurrence
    may be in a previous document or in the same one, so the first occurrence of a passage is kept.
    Duplicates are detected on the input text and are not re-evaluated after removal.

    Returns every input row, with ``text`` replaced by the deduplicated text and with ``n_words``,
    ``n_removed`` and ``removed_spans`` (byte ranges in the original text) added or replaced. Null
    text stays null and has zero words. See ``Corpus`` for how null and duplicate ids are ordered.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    corpus = Corpus(docs)
    anchors = find_repeats(
        corpus.texts(), partial(_fingerprint_anchors, window_words), with_first=True
    )
    candidates = materialize(
        corpus.texts_with(merge_spans_by_document(anchors)), "suspects"
    )
    duplicates = find_repeats(
        candidates, partial(_fingerprint_windows, window_words), with_first=False
    )
    schema = (
        f"text string, n_words bigint, n_removed bigint, removed_spans {Spans.SQL_TYPE}"
    )
    return corpus.rewrite(merge_spans_by_document(duplicates), _remove_spans, schema)


def _fingerprint_anchors(
    window: int, column: pa.Array, doc: pa.Array, variant: pa.Array
) -> pa.RecordBatch:
    """Return a fingerprint record per anchor, spanning the starts of the windows containing it."""
    # A longer period needs fewer anchors, but they are shorter and produce more false positives.
    period = max(period for period in DIFFERENCE_COVERS if 3 * period <= 2 * window + 1)
    anchor_length = window - period + 1
    in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])

    texts = Ragged.of_bytes(column)
    words = find_words(texts)
    ngram_counts = np.where(words.counts >= window, words.counts - anchor_length + 1, 0)
    positions = concat_ranges(0, ngram_counts)
    anchor_indices = np.flatnonzero(in_cover[positions % period])
    rows = element_row_indices(ngram_counts)[anchor_indices]
    anchor_starts = positions[anchor_indices]
    return records(
        high=hash_windows(hash_words(texts, words), anchor_length)[
            words.offsets[rows] + anchor_starts
        ],
        doc=doc.to_numpy()[rows],
        variant=variant.to_numpy()[rows],
        start=np.maximum(anchor_starts - period + 1, 0),
        end=np.minimum(anchor_starts, words.counts[rows] - window) + 1,
    )


def _fingerprint_windows(
    window: int, column: pa.Array, doc: pa.Array, variant: pa.Array, spans: pa.Array
) -> pa.RecordBatch:
    """Return a fingerprint record for each window that starts within ``spans``."""
    texts = Ragged.of_bytes(column)
    words = find_words(texts)
    flat_starts = np.flatnonzero(
        Spans.of_lists(spans, words.offsets).cover(len(words.starts))
    )
    rows = np.searchsorted(words.offsets, flat_starts, "right") - 1
    high, low = (
        hash_windows(hash_words(texts, words, seed), window)[flat_starts]
        for seed in (1, 2)
    )
    starts = flat_starts - words.offsets[rows]
    return records(
        high=high,
        low=low,
        doc=doc.to_numpy()[rows],
        variant=variant.to_numpy()[rows],
        start=starts,
        end=starts + window,
    )


def _remove_spans(column: pa.Array, spans: pa.Array) -> Arrays:
    texts = Ragged.of_bytes(column)
    words = find_words(texts)
    is_removed = Spans.of_lists(spans, words.offsets).cover(len(words.starts))
    removed_spans = byte_spans(words, is_removed)
    deduped_texts = remove_byte_spans(column, texts, removed_spans)
    return [
        deduped_texts,
        words.counts,
        words.per_row(is_removed),
        removed_spans.to_lists(texts.offsets),
    ]

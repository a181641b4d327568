"""Split blocks of UTF-8 text into words, lines and sliding word windows."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smeltery.llm.arrays import Ragged, Spans, lengths_to_offsets, concat_ranges
from smeltery.llm.hashing import hash_spans


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table marking which byte values match a regular expression."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# ASCII digits and letters, plus all non-ASCII bytes.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
_UTF8_CONTINUATION = byte_class(rb"[\x80-\xBF]")


def classify_bytes(texts: Ragged, lookup_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``texts`` that belong to a byte class."""
    return np.frombuffer(texts.values.tobytes().translate(lookup_table), bool)


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return Ragged(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
    )


def find_words(texts: Ragged, word_byte_class: bytes = NOT_SPACE) -> Spans:
    """Return the spans of maximal runs of word bytes. By default, split on ASCII whitespace."""
    return Spans.of_runs(classify_bytes(texts, word_byte_class), texts.offsets)


def find_lines(texts: Ragged) -> Spans:
    """Return the spans of LF-delimited lines, including empty ones. An empty text has no lines."""
    newlines = np.flatnonzero(texts.values == 10)
    is_nonempty = texts.lengths > 0
    starts = np.sort(np.concatenate([texts.offsets[:-1][is_nonempty], newlines + 1]))
    ends = np.sort(np.concatenate([newlines, texts.offsets[1:][is_nonempty]]))
    return Spans(
        starts,
        ends,
        np.searchsorted(newlines, texts.offsets) + lengths_to_offsets(is_nonempty),
    )


def count_characters(texts: Ragged, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Count the Unicode code points in each byte range."""
    continuations = np.flatnonzero(classify_bytes(texts, _UTF8_CONTINUATION))
    return (
        ends
        - starts
        - (
            np.searchsorted(continuations, ends)
            - np.searchsorted(continuations, starts)
        )
    )


def hash_words(texts: Ragged, words: Spans, seed: int = 0) -> np.ndarray:
    return hash_spans(texts.values, words.starts, words.ends, seed)


def extract_word_bytes(
    texts: Ragged, words: Spans, selection: np.ndarray | slice = slice(None)
) -> Ragged:
    """Return the bytes of the selected words, one row per word."""
    starts = words.starts[selection]
    lengths = words.ends[selection] - starts
    return Ragged(
        texts.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def window_starts(offsets: np.ndarray, length: int) -> Ragged:
    """Return the flat start indices of each row's sliding windows of ``length`` elements."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    return Ragged(concat_ranges(offsets[:-1], counts), lengths_to_offsets(counts))


def byte_spans(words: Spans, word_mask: np.ndarray) -> Spans:
    """Return the byte span of each maximal run of selected words, from first word to last."""
    runs = Spans.of_runs(word_mask, words.offsets)
    return Spans(words.starts[runs.starts], words.ends[runs.ends - 1], runs.offsets)


def remove_byte_spans(column: pa.Array, texts: Ragged, spans: Spans) -> pa.Array:
    """Remove the given byte ranges from a text column, preserving nulls."""
    remaining_texts = texts.where(~spans.cover(len(texts.values)))
    return pc.if_else(column.is_valid(), remaining_texts.to_strings(), None)

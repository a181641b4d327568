"""Quality filters: two base rules on length and repetition, then per-language perplexity bounds.

Leftover markup and gibberish have much higher perplexity than typical text, while templated and
repetitive text has much lower perplexity. A document is therefore rejected if its per-word
perplexity falls outside the bounds for its language.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.llm.arrays import Ragged, Spans, span_coverage_mask, element_row_indices
from smeltery.llm.blocks import Arrays
from smeltery.llm.corpus import disable_broadcast, materialize
from smeltery.llm.hashing import hash_pairs, hash_windows, mix64
from smeltery.llm.kneser_ney import BROADCAST_ENTRIES, LanguageModel
from smeltery.llm.words import (
    ALPHANUMERIC,
    byte_class,
    classify_bytes,
    count_characters,
    find_lines,
    find_words,
    hash_words,
    window_starts,
)
from smeltery.operators.combine import null_safe_join
from smeltery.session import generate_unique_name

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# The bounds extend this many interquartile ranges beyond the quartiles (Tukey's fences).
IQR_MULTIPLIER = 1.5

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = f"{' bigint, '.join(COUNT_COLUMNS)} bigint, n_terms bigint, kin bigint, log_perplexity double"
_SYMBOLS = byte_class(rb"[#*$%&|<>]")
_REPEAT_WORDS = 3
_MINHASH_SHINGLE_WORDS = 8


def evaluate_quality(
    docs: DataFrame,
    model: LanguageModel | None = None,
    fence: float = IQR_MULTIPLIER,
    broadcast_entries: int = BROADCAST_ENTRIES,
) -> DataFrame:
    """Evaluate each row of ``docs``, which must have ``doc_id``, ``text`` and ``lang``.

    If ``model`` is omitted, one is trained on all of ``docs``, including the low-quality ones, so a
    model trained on trusted text discriminates better. Words are split on ASCII whitespace. The
    result has ``doc_id``, ``lang``, a hash of the text in ``text_hash``, and:

    - ``n_words``; ``word_chars``, their code points; ``n_symbols``, the count of ``#*$%&|<>``;
    - ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``, the number of words covered by a trigram that repeats within the text;
    - ``base_failed``: the text has fewer than 50 words, or over half are in repeated trigrams;
    - ``log_perplexity``, in bits per term, where a term is a run of letters and digits;
    - ``band_lower`` and ``band_upper``, from the language's documents that pass the base rules;
    - ``kept``: the text passes the base rules and is within the bounds, up to a length-based
      tolerance. The mean of n terms varies by up to about the median bits per term / sqrt(n).

    A null text has no words, so it fails. A null ``lang`` is treated as a separate language.
    Duplicate rows are all counted and get the same result. Other columns of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", "text", "lang")
    model = model or LanguageModel.train(docs)
    metrics = model.with_scores(
        docs, _compute_metrics, _METRICS_SCHEMA, broadcast_entries
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    metrics = metrics.withColumns(
        {"text_hash": F.xxhash64("text"), "base_failed": base_failed}
    )
    metrics = materialize(metrics.drop("text"), "quality-measures")

    tolerance = F.col("typical") / F.sqrt("n_terms")
    in_bounds = F.col("log_perplexity").between(
        F.col("band_lower") - tolerance, F.col("band_upper") + tolerance
    )
    with_bounds = null_safe_join(
        metrics, _compute_perplexity_bounds(metrics, fence), ["lang"], "left"
    )
    results = with_bounds.withColumn("kept", ~F.col("base_failed") & in_bounds)
    return results.drop("typical", "n_terms", "kin")


def drop_low_quality_documents(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    rejected_key_col = f"_{generate_unique_name()}"
    failures = evaluate_quality(docs, **options).where(~F.col("kept"))
    rejected = materialize(
        failures.select(
            F.struct("doc_id", "lang", "text_hash").alias(rejected_key_col)
        ),
        "junk",
    )
    join_key = F.struct("doc_id", "lang", F.xxhash64("text").alias("text_hash"))
    return docs.join(
        disable_broadcast(rejected), join_key == F.col(rejected_key_col), "left_anti"
    )


def _compute_perplexity_bounds(metrics: DataFrame, iqr_multiplier: float) -> DataFrame:
    """Compute per-language bounds from the quartiles of a histogram with 0.01-bit bins.

    Each group of exact or near duplicates counts once, at its mean. Otherwise one heavily
    duplicated text would determine the bounds for its language.
    """
    mean = F.round(F.avg(F.round(100 * F.col("log_perplexity")))) / 100
    passing = metrics.where(~F.col("base_failed"))
    bins = (
        passing.groupBy("lang", "kin")
        .agg(mean.alias("bits"))
        .groupBy("lang", "bits")
        .count()
    )
    lang_window = Window.partitionBy("lang")
    cumulative_share = F.sum("count").over(lang_window.orderBy("bits")) / F.sum(
        "count"
    ).over(lang_window)
    q1, median, q3 = (
        F.min(F.when(F.col("share") >= quartile / 4, F.col("bits")))
        for quartile in (1, 2, 3)
    )
    bounds = (
        bins.withColumn("share", cumulative_share)
        .groupBy("lang")
        .agg(
            median.alias("typical"),
            (q1 - iqr_multiplier * (q3 - q1)).alias("band_lower"),
            (q3 + iqr_multiplier * (q3 - q1)).alias("band_upper"),
        )
    )
    return materialize(bounds, "perplexity-bands")


def _compute_metrics(column: pa.Array, bits: np.ndarray) -> Arrays:
    texts = Ragged.of_bytes(column)
    words = find_words(texts)
    hashes = hash_words(texts, words)
    n_spaces = texts.lengths - words.per_row(words.ends - words.starts)
    # The model also predicts the end of the text, so it counts as a term.
    n_terms = find_words(texts, ALPHANUMERIC).counts + 1
    return [
        words.counts,
        count_characters(texts, texts.offsets[:-1], texts.offsets[1:]) - n_spaces,
        texts.where(classify_bytes(texts, _SYMBOLS)).lengths,
        _count_duplicate_lines(texts, words),
        _count_repeated_words(hashes, words),
        n_terms,
        _compute_minhash(hashes, words),
        bits / n_terms,
    ]


def _row_scoped_hashes(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Assign an integer id to each distinct ``(row, hash)`` pair."""
    salted_hashes = hash_pairs(mix64(row_indices.astype(np.uint64)), hashes)
    return pa.array(salted_hashes).dictionary_encode().indices.to_numpy()


def _count_duplicate_lines(texts: Ragged, words: Spans) -> np.ndarray:
    lines = find_lines(texts)
    first_word, next_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
    is_duplicate = next_word > first_word
    line_ids = _row_scoped_hashes(
        hash_words(texts, lines), element_row_indices(lines.counts)
    )
    is_duplicate[np.unique(line_ids, return_index=True)[1]] = False
    return lines.per_row(is_duplicate)


def _count_repeated_words(word_hashes: np.ndarray, words: Spans) -> np.ndarray:
    windows = window_starts(words.offsets, _REPEAT_WORDS)
    hashes = hash_windows(word_hashes, _REPEAT_WORDS)[windows.values]
    ngram_ids = _row_scoped_hashes(hashes, element_row_indices(windows.lengths))
    starts = windows.values[np.bincount(ngram_ids)[ngram_ids] > 1]
    return words.per_row(
        span_coverage_mask(len(words.starts), starts, starts + _REPEAT_WORDS)
    )


def _compute_minhash(word_hashes: np.ndarray, words: Spans) -> np.ndarray:
    """Return each text's minimum shingle hash, which most of its near duplicates share."""
    windows = window_starts(words.offsets, _MINHASH_SHINGLE_WORDS)
    hashes = hash_windows(word_hashes, _MINHASH_SHINGLE_WORDS)[windows.values].view(
        np.int64
    )
    minhashes = np.zeros(len(windows), np.int64)
    has_window = windows.lengths > 0
    minhashes[has_window] = np.minimum.reduceat(
        hashes, windows.offsets[:-1][has_window]
    )
    return minhashes

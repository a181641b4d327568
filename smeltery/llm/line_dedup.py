"""Deduplicate runs of lines using a suffix array over line ids.

A line that occurs only once cannot be part of a duplicate, so each document is reduced to maximal
runs of repeated lines. A run identical to an earlier one is a full duplicate. The distinct runs go
into the suffix array (see ``prefix_doubling``), which gives each line its longest previous factor:
the longest run starting at that line that also starts at an earlier position.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.llm.arrays import Ragged, Spans, span_coverage_mask, lengths_to_offsets
from smeltery.llm.blocks import Arrays
from smeltery.llm.corpus import DOCUMENT_KEY, Corpus, materialize
from smeltery.llm.prefix_doubling import find_longest_previous_factors
from smeltery.llm.words import count_characters, find_lines, remove_byte_spans

# Runs of only empty lines are paragraph separators, not duplicate text.
MIN_CHARS = 1


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove duplicate runs of at least ``min_lines`` lines and ``min_chars`` characters.

    Lines are split on line feeds and compared exactly; line feeds do not count as characters. The
    first occurrence is kept, ordered by document and then by position. By default every duplicate
    line is removed, however short, but an empty line is removed only as part of a run that
    contains text. Duplicates are detected on the original input, not after removal.

    Returns every row, with ``text`` replaced by the remaining lines and with ``n_lines``,
    ``n_removed`` and ``removed_runs`` (zero-based line ranges) added or replaced. Null text stays
    null, and both null and empty texts have zero lines. See ``Corpus`` for how null and duplicate
    ids are ordered.
    """
    corpus = Corpus(docs)
    runs = _find_duplicate_runs(_find_repeated_line_runs(corpus)).where(
        F.col("length") >= min_lines
    )
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    spans = materialize(
        runs.groupBy(*DOCUMENT_KEY).agg(F.collect_list(span).alias("spans")),
        "line-runs",
    )
    schema = (
        f"text string, n_lines bigint, n_removed bigint, removed_runs {Spans.SQL_TYPE}"
    )
    return corpus.rewrite(spans, partial(_delete, min_chars), schema)


def _find_repeated_line_runs(corpus: Corpus) -> DataFrame:
    """Return each maximal run of repeated lines as ``place`` (position) and ``symbols`` (ids)."""
    digests = F.transform(F.split("text", "\n"), lambda line: F.unhex(F.md5(line)))
    texts = corpus.texts().where(F.col("text") != "")
    lines = materialize(
        texts.select(*DOCUMENT_KEY, F.posexplode(digests).alias("line", "digest")),
        "lines",
    )
    repeated = lines.groupBy("digest").count().where(F.col("count") > 1)
    line_ids = materialize(
        repeated.select("digest", F.monotonically_increasing_id().alias("id")),
        "line-ids",
    )

    run_id = F.col("line") - F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy("line")
    )
    runs = (
        lines.join(line_ids, "digest")
        .withColumn("stretch", run_id)
        .groupBy(*DOCUMENT_KEY, "stretch")
        .agg(
            F.struct(*DOCUMENT_KEY, F.min("line").alias("start")).alias("place"),
            F.sort_array(F.collect_list(F.struct("line", "id")))["id"].alias("symbols"),
        )
    )
    return materialize(runs.select("place", "symbols"), "stretches")


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    """Return duplicate runs as ``(doc, variant, start, length)``, including all maximal ones."""
    distinct_runs = (
        runs.groupBy("symbols").agg(F.min("place").alias("place")).orderBy("place")
    )
    distinct_runs = materialize(
        distinct_runs.withColumn("sequence", F.monotonically_increasing_id()),
        "sequences",
    )
    full_duplicates = runs.join(distinct_runs, "place", "left_anti").select(
        "place.*", F.size("symbols").alias("length")
    )
    partial_duplicates = (
        find_longest_previous_factors(distinct_runs.select("sequence", "symbols"))
        .join(distinct_runs.select("sequence", "place.*"), "sequence")
        .select(
            *DOCUMENT_KEY, (F.col("start") + F.col("offset")).alias("start"), "length"
        )
    )
    return full_duplicates.unionByName(partial_duplicates)


def _delete(min_chars: int, column: pa.Array, spans: pa.Array) -> Arrays:
    texts = Ragged.of_bytes(column)
    lines = find_lines(texts)
    duplicates = Spans.of_lists(spans, lines.offsets)
    char_offsets = lengths_to_offsets(count_characters(texts, lines.starts, lines.ends))
    is_long = (
        char_offsets[duplicates.ends] - char_offsets[duplicates.starts] >= min_chars
    )
    is_removed = span_coverage_mask(
        len(lines.starts), duplicates.starts[is_long], duplicates.ends[is_long]
    )

    # Also remove each run's trailing line feed, or the preceding one if the run ends the text.
    runs = Spans.of_runs(is_removed, lines.offsets)
    starts = lines.starts[runs.starts]
    ends = lines.ends[runs.ends - 1]
    is_last = runs.ends == np.repeat(lines.offsets[1:], runs.counts)
    is_first = runs.starts == np.repeat(lines.offsets[:-1], runs.counts)
    byte_spans = Spans(starts - (is_last & ~is_first), ends + ~is_last, runs.offsets)
    deduplicated = remove_byte_spans(column, texts, byte_spans)
    return [
        deduplicated,
        lines.counts,
        lines.per_row(is_removed),
        runs.to_lists(lines.offsets),
    ]

"""Test byte and word span deduplication against brute-force sliding-window references."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm import repeats
from smeltery.llm.difference_cover import suffix_array
from smeltery.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from smeltery.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    index_by_doc_id,
    documents,
    generate_overlapping_texts,
    generate_text,
)
from tests.llm.plain import deduplicate_byte_spans, deduplicate_word_spans


def with_shuffled_ids(texts: list[str | None]) -> dict[int, str | None]:
    return dict(zip(random.Random(3).sample(range(-500, 500), len(texts)), texts))


def generate_texts_with_shared_passage(count: int) -> list[str]:
    rng = random.Random(4)
    passage = generate_text(rng, 45)
    return [
        f"{generate_text(rng, 40)} {passage} {generate_text(rng, 40)}"
        for _ in range(count)
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array_is_sorted_lexicographically(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_fingerprints_match_only_when_high_and_low_halves_match(spark):
    def fingerprint(_, doc):
        doc_ids = doc.to_numpy()
        return repeats.records(
            doc_ids % 2, doc_ids, 0, 0, 1, low=np.minimum(doc_ids, 3)
        )

    docs = documents(
        spark, [("x", doc_id) for doc_id in range(6)], "text string, doc bigint"
    )
    for with_first, expected in [(True, [3, 5]), (False, [5])]:
        duplicates = repeats.find_repeats(docs, fingerprint, with_first=with_first)
        assert sorted(row.doc for row in duplicates.collect()) == expected


@pytest.mark.parametrize("size, shard_bytes", [(200, 2000), (13, 2**20)])
def test_byte_span_deduplication_matches_reference(spark, size, shard_bytes):
    unique = generate_text(random.Random(5), 200, "b c d f g h j")
    boundary_texts = [
        f"<{unique[:199]}>",
        f"[{unique[:199]}]",
        f"<{unique[300:500]}>",
        unique[300:500],
    ]
    periodic_texts = ["z" * 200, "y" * 201, "qr" * 101]
    texts = with_shuffled_ids(
        [
            *generate_overlapping_texts(5, 80),
            *generate_texts_with_shared_passage(40),
            *boundary_texts,
            *periodic_texts,
        ]
    )
    deduped = remove_repeated_bytes(documents(spark, texts.items()), size, shard_bytes)
    assert index_by_doc_id(
        deduped, "kept_bytes", "removed_spans"
    ) == deduplicate_byte_spans(texts, size)


@pytest.mark.parametrize("size", [20, 4])
def test_word_span_deduplication_matches_reference(spark, settings, size):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    unique_words = iter(map(str, range(10**6)))
    shifted = []
    for shift in range(14):
        for length in (19, 20):
            passage = [next(unique_words) for _ in range(length)]
            shifted += [
                " ".join(passage),
                "\t".join([next(unique_words) for _ in range(shift)] + passage),
            ]
    texts = with_shuffled_ids(
        [
            *generate_overlapping_texts(6, 80),
            *generate_texts_with_shared_passage(40),
            *shifted,
        ]
    )
    deduped = remove_repeated_passages(documents(spark, texts.items()), size)
    results = index_by_doc_id(deduped, "text", "n_words", "n_removed")
    actual = {
        i: ((text or "").encode().split(), *counts)
        for i, (text, *counts) in results.items()
    }
    assert actual == deduplicate_word_spans(texts, size)


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "d e f"),
        (None, "d e f"),
        (None, "g h"),
        (2, None),
    ]
    schema = "doc_id bigint, text string, doc int, spans int, n_words string"
    docs = documents(spark, [(*row, 7, None, "x") for row in rows], schema)

    def collect_row_counts(df):
        return Counter(
            map(tuple, df.where("doc = 7").select("doc_id", "text").collect())
        )

    expected_keep_first = [*rows[:3], (None, ""), *rows[4:]]
    assert collect_row_counts(remove_repeated_passages(docs, 3)) == Counter(
        expected_keep_first
    )
    expected_remove_both = [*rows[:2], (1, ""), *expected_keep_first[3:]]
    assert collect_row_counts(remove_repeated_bytes(docs, 5)) == Counter(
        expected_remove_both
    )

"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm import decontamination
from smeltery.llm.arrays import Ragged
from smeltery.llm.decontamination import (
    WindowSet,
    remove_benchmark_spans,
    drop_contaminated,
    find_contamination,
)
from smeltery.llm.words import find_words
from tests.llm.corpora import index_by_doc_id, documents, generate_overlapping_texts
from tests.llm.plain import detect_contamination

ITEMS_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ("n_words", "n_hit", "items", "contaminated")


@pytest.mark.parametrize("broadcast_bytes", [2**20, 1500])
def test_find_contamination_matches_brute_force(spark, broadcast_bytes):
    texts = generate_overlapping_texts(seed=2, count=60)
    items = [
        (3 * n, text[20:220].upper().replace(" ", ", "))
        for n, text in enumerate(texts[8::6])
    ]
    items += [
        items[0],
        (100, items[1][1]),
        (101, "Ha-ha!"),
        (102, "?"),
        (103, None),
        (None, "x"),
    ]
    result_df = find_contamination(
        documents(spark, enumerate(texts)),
        documents(spark, items, ITEMS_SCHEMA),
        broadcast_bytes=broadcast_bytes,
    )
    expected = detect_contamination(dict(enumerate(texts)), items)
    assert index_by_doc_id(result_df, *RESULT_COLUMNS) == expected
    assert {row[3] for row in expected.values()} == {True, False}


def test_drops_documents_at_five_percent_contamination(spark):
    rows = [
        (1, "Secret " + "w " * 19, 7),
        (2, "secret " + "w " * 20, 7),
        (None, None, None),
    ]
    docs_df = documents(
        spark, [*rows, rows[1]], "doc_id bigint, text string, contaminated int"
    )
    clean_df = drop_contaminated(
        docs_df, documents(spark, [(1, "secret")], ITEMS_SCHEMA)
    )
    assert sorted(map(tuple, clean_df.collect()), key=str) == [
        rows[1],
        rows[1],
        rows[2],
    ]


def test_removes_spans_without_crossing_document_boundaries(spark):
    texts = ["é Red, FOX! é red fox", "a red", "fox b", None]
    docs_df = (
        documents(spark, enumerate(texts)).coalesce(1).sortWithinPartitions("doc_id")
    )
    clean_df = remove_benchmark_spans(
        docs_df, documents(spark, [(1, "red fox")], ITEMS_SCHEMA)
    )
    assert index_by_doc_id(clean_df, "text") == {
        0: ("é ! é ",),
        1: ("a red",),
        2: ("fox b",),
        3: (None,),
    }


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "a b")])
    empty_df = documents(spark, [], ITEMS_SCHEMA)
    assert index_by_doc_id(find_contamination(docs_df, empty_df), *RESULT_COLUMNS) == {
        1: (2, 0, [], False)
    }
    assert find_contamination(documents(spark, []), empty_df).collect() == []


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    def constant_hash(_, words):
        return np.zeros(len(words.starts), np.uint64)

    monkeypatch.setattr(decontamination, "hash_words", constant_hash)
    window_set = WindowSet.build(
        pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]}), 2
    )
    texts = Ragged.of_bytes(pa.array(["a c d b"]))
    starts, windows = window_set.occurrences(texts, find_words(texts), np.array([2]))
    assert (starts.tolist(), window_set.items_of(windows)) == ([1], ["2"])

"""Tests for the line suffix array and line deduplication, checked against brute-force searches."""

import random
from collections import Counter
from os.path import commonprefix

import pytest

from corpus_pipeline import deduplicate_lines
from smeltery.llm.line_dedup import remove_repeated_lines
from smeltery.llm.prefix_doubling import find_longest_previous_factors, suffix_array
from smeltery.llm.queries import line_deduplication
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_doc_id, documents
from tests.llm.plain import lines_left

SEQUENCES_SCHEMA = "sequence bigint, symbols array<bigint>"


@pytest.fixture(scope="module")
def suffixes() -> dict[tuple[int, int], list[int]]:
    rng = random.Random(7)
    sequences = [rng.choices((0, 0, 0, 1, 2), k=rng.randint(1, 7)) for _ in range(80)]
    return {
        (n, offset): row[offset:]
        for n, row in enumerate(sequences)
        for offset in range(len(row))
    }


def make_sequences_df(spark, suffixes):
    return documents(
        spark,
        [(n, row) for (n, offset), row in suffixes.items() if not offset],
        SEQUENCES_SCHEMA,
    )


def test_suffix_array_has_correct_order_and_lcp_lengths(spark, suffixes):
    rows = suffix_array(make_sequences_df(spark, suffixes)).collect()
    rows.sort(key=lambda row: (row.name, row.sequence, row.offset))
    order = sorted(suffixes, key=suffixes.get)
    lcp_lengths = [
        len(commonprefix([suffixes[a], suffixes[b]])) for a, b in zip(order, order[1:])
    ]
    assert [(row.sequence, row.offset) for row in rows] == order
    assert [row.shared for row in rows] == [0, *lcp_lengths]


def test_finds_longest_previous_factors_across_partitions(
    spark, suffixes, as_on_a_cluster
):
    positions = list(suffixes)
    expected = {
        position: max(
            len(commonprefix([suffixes[position], suffixes[p]])) for p in positions[:i]
        )
        for i, position in enumerate(positions[1:], 1)
    }
    actual = find_longest_previous_factors(make_sequences_df(spark, suffixes)).collect()
    assert sorted(actual) == [
        (*position, length) for position, length in expected.items() if length
    ]


@pytest.mark.parametrize("min_lines, min_chars", [(1, 12), (3, 0)])
def test_remove_repeated_lines_matches_brute_force(spark, min_lines, min_chars):
    rng = random.Random(8)
    pool = ["", " ", "ok", "ok\r", "ééééé", "twelve chars", "eleven char"]

    def generate_line() -> str:
        return rng.choice(pool) if rng.random() < 0.85 else str(rng.random())

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 14))) for _ in range(60)
    ]
    texts = [*texts, *texts[:5], *EDGE_CASE_TEXTS[:-1], "\n\n\n"]
    texts = dict(zip(rng.sample(range(-99, 99), len(texts)), texts))
    deduped_df = remove_repeated_lines(
        documents(spark, texts.items()), min_lines, min_chars
    )
    assert index_by_doc_id(deduped_df, "text", "n_lines", "n_removed") == lines_left(
        texts, min_lines, min_chars
    )


def test_query_and_pipeline_stage_remove_short_headers_and_footers(spark, tmp_path):
    # Synthetic test pages.
    pages = {
        1: "Home\none\n\ntwo\n©",
        2: "Home\nthree\n\nfour\n©",
        3: "five\nfive",
        4: "©",
    }
    expected = {1: (pages[1],), 2: ("three\n\nfour",), 3: ("five",)}
    docs_df = documents(spark, pages.items())
    data_dir = str(tmp_path)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    assert index_by_doc_id(line_deduplication(spark, data_dir), "text") == expected | {
        4: ("",)
    }
    assert (
        index_by_doc_id(deduplicate_lines(spark, docs_df, data_dir), "text") == expected
    )


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "b\nc"), (2, None)]
    schema = "doc_id bigint, text string, line int, n_lines string"
    docs_df = documents(spark, [(*row, 7, "x") for row in rows], schema)
    deduped_df = remove_repeated_lines(docs_df, min_chars=1)
    actual = Counter(
        map(tuple, deduped_df.where("line = 7").select("doc_id", "text").collect())
    )
    assert actual == Counter([*rows[:3], (None, "c"), (2, None)])

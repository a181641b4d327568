"""Tests for MinHash near-duplicate clustering, checked against an all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm import minhash
from smeltery.llm.minhash import (
    drop_near_duplicates,
    estimate_similarity,
    find_near_duplicates,
    compute_minhashes,
    pack_signatures,
    shingle_sets,
)
from tests.llm.corpora import (
    index_by_doc_id,
    documents,
    generate_overlapping_texts,
    generate_text,
)
from tests.llm.plain import cluster_near_duplicates


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = str(rng.random())
    return " ".join(words)


@pytest.mark.parametrize("block_members", [1024, 8])
def test_clusters_match_all_pairs_comparison(spark, block_members):
    rng = random.Random(12)
    base = generate_text(rng, 120)
    chain = [generate_text(rng, 100)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [apply_random_edits(rng, base, rng.randint(0, 5)) for _ in range(70)]
    numeric_texts = [
        " ".join(map(str, range(*span))) for span in [(0, 103), (0, 83), (21, 103)]
    ]
    short_texts = ["A b", "a\tB", "a b c", "É", "é", "", None]
    texts = [
        *generate_overlapping_texts(12, 40),
        *chain,
        *variants,
        *numeric_texts,
        *short_texts,
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = find_near_duplicates(
        documents(spark, texts.items()), 4, block_members=block_members
    )
    assert index_by_doc_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == cluster_near_duplicates(texts, 4)


@pytest.fixture
def group_sizes(monkeypatch) -> list[int]:
    """Record the size of every candidate group passed to ``link_similar``."""
    sizes, link_similar = [], minhash.link_similar

    def record_sizes(members_df, *args):
        sizes.extend(
            row["count"] for row in members_df.groupBy("group").count().collect()
        )
        return link_similar(members_df, *args)

    monkeypatch.setattr(minhash, "link_similar", record_sizes)
    return sizes


def test_boilerplate_does_not_skew_buckets_or_reduce_recall(spark, group_sizes):
    rng = random.Random(15)
    footer = generate_text(rng, 40)
    texts = [f"{generate_text(rng, 70)} {footer}" for _ in range(1500)]
    texts += [apply_random_edits(rng, text, 2) for text in texts[:100]]
    actual = index_by_doc_id(
        find_near_duplicates(documents(spark, enumerate(texts))), "component_id"
    )
    assert actual == {doc_id: (doc_id % 1500,) for doc_id in range(1600)}
    assert max(group_sizes) < 30


def test_template_pages_avoid_all_pairs_comparison(spark, group_sizes):
    rng = random.Random(16)
    template = generate_text(rng, 84)

    def make_page(n_unique_words: int) -> str:
        return " ".join([template, *(str(rng.random()) for _ in range(n_unique_words))])

    # The template has 80 shingles, so adding 20 puts a page exactly at the Jaccard threshold.
    texts = [
        make_page(0),
        make_page(20),
        make_page(20),
        *(make_page(rng.randint(21, 30)) for _ in range(500)),
    ]
    texts = dict(enumerate([*texts, *(f"{text} again" for text in texts[-5:])]))
    actual = find_near_duplicates(documents(spark, texts.items()), block_members=32)
    actual = index_by_doc_id(actual, "n_shingles", "component_id", "kept")
    assert actual == cluster_near_duplicates(texts, 5)
    assert sorted(i for i, (*_, kept) in actual.items() if not kept) == [
        1,
        2,
        *range(503, 508),
    ]
    assert max(group_sizes) <= 32


@pytest.mark.parametrize("common", [0, 100, 180])
def test_corrected_jaccard_estimate_is_unbiased(common):
    def build_signatures(side: str) -> np.ndarray:
        texts = [
            " ".join(f"{pair}-{n}{side * (n >= common)}" for n in range(200))
            for pair in range(300)
        ]
        return pack_signatures(compute_minhashes(shingle_sets(pa.array(texts), 1)))

    estimates = estimate_similarity(build_signatures("a"), build_signatures("b"))
    assert estimates.mean() == pytest.approx(common / (400 - common), abs=0.01)
    assert estimates.std() < 0.055


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "c d"),
        (2, None),
        (3, None),
        (None, "e"),
        (None, "C D"),
    ]
    rows = [(*row, "mine", 7) for row in rows]
    docs_df = documents(
        spark, rows, "doc_id bigint, text string, kept string, `a.node` int"
    )
    assert Counter(map(tuple, drop_near_duplicates(docs_df).collect())) == Counter(
        rows[:-1]
    )

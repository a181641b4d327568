"""Test the language model against reference formulas and the quality filters on synthetic text."""

import math
import random
from collections import Counter, defaultdict

import pytest

from smeltery.llm import kneser_ney
from smeltery.llm.kneser_ney import LanguageModel
from smeltery.llm.quality import (
    COUNT_COLUMNS,
    evaluate_quality,
    drop_low_quality_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_overlapping_texts,
    generate_text,
)
from tests.llm.plain import measures

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {"one": "ka lo mi ne ru sé ta vo", None: "ash eth ing orn ump ult"}


def extract_ngrams(text: str | None, order: int) -> list[bytes]:
    padded = b"\xff" * (order - 1) + (text or "").encode().lower() + b"\xff"
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def build_reference_model(counts: Counter):
    """Return a function that gives the Kneser-Ney probability of an n-gram's last byte.

    `counts` holds the counts of all n-grams of that order.
    """
    if not counts or b"" in counts:
        return lambda ngram: 1 / 256
    lower_order_model = build_reference_model(Counter(ngram[1:] for ngram in counts))
    n = Counter(counts.values())
    discounts = {0: 0}
    counts_by_context = defaultdict(list)
    for k in (1, 2, 3):
        can_estimate = n[k] and n[1] + n[2]
        estimate = (
            can_estimate and k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
        )
        discounts[k] = estimate if 0 < estimate < k else k / 2
    for ngram, count in counts.items():
        counts_by_context[ngram[:-1]].append(count)

    def probability(ngram: bytes) -> float:
        context_counts = counts_by_context[ngram[:-1]]
        if not context_counts:
            return lower_order_model(ngram[1:])
        backoff_mass = sum(discounts[min(count, 3)] for count in context_counts)
        discounted = counts[ngram] - discounts[min(counts[ngram], 3)]
        return (discounted + backoff_mass * lower_order_model(ngram[1:])) / sum(
            context_counts
        )

    return probability


def test_broadcast_and_sharded_scores_match_reference_model(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_SHARD_BYTES", 2000)
    rng = random.Random(9)
    training = [
        (generate_text(rng, 60, SYLLABLES[lang]), lang) for lang in list(SYLLABLES) * 15
    ]
    unseen = [(text, "one") for text in EDGE_CASE_TEXTS] + [
        ("KA LO", "one"),
        ("ka lo", "unknown"),
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(training + unseen)]
    model = LanguageModel.train(
        documents(spark, rows[: len(training)], DOCUMENTS_SCHEMA)
    )

    reference = {
        lang: build_reference_model(
            Counter(
                g
                for t, doc_lang in training
                if doc_lang == lang
                for g in extract_ngrams(t, 5)
            )
        )
        for lang in (*SYLLABLES, "unknown")
    }
    assert sum(
        reference["one"](b" kal" + bytes([b])) for b in range(256)
    ) == pytest.approx(1)
    expected = {
        doc_id: (
            pytest.approx(
                -sum(math.log2(reference[lang](g)) for g in extract_ngrams(text, 5))
            ),
        )
        for doc_id, text, lang in rows
    }
    docs = documents(spark, rows, DOCUMENTS_SCHEMA)
    broadcast, sharded = (
        index_by_doc_id(
            model.with_scores(docs, lambda _, bits: [bits], "bits double", limit),
            "bits",
        )
        for limit in (10**6, 0)
    )
    assert broadcast == expected
    assert sharded == broadcast


def test_duplicate_rows_are_distributed_across_shards(spark, monkeypatch):
    text = generate_text(random.Random(17), 20)
    monkeypatch.setattr("smeltery.llm.kneser_ney._SHARD_BYTES", 50 * len(text.encode()))
    docs = documents(spark, [(None, text, "one")] * 500, DOCUMENTS_SCHEMA)

    def with_batch_size(texts, bits):
        return [bits, [len(texts)] * len(texts)]

    model = LanguageModel.train(docs)
    scored = model.with_scores(
        docs, with_batch_size, "bits double, together int", 0
    ).collect()
    assert len(scored) == 500
    assert len({row.bits for row in scored}) == 1
    assert max(row.together for row in scored) < 100


def test_quality_metrics_match_reference(spark):
    unique_words = " ".join(map(str, range(25)))
    boundary_texts = [
        f"{'x ' * 25}{unique_words}",
        f"{'x ' * 26}{unique_words}",
        f"{'x ' * 24}{unique_words}",
    ]
    texts = [
        *generate_overlapping_texts(10, 40),
        *boundary_texts,
        "a <b> & c\n \n \na <b> & c\na <b> & c\r\n#*$%|",
    ]
    docs = documents(
        spark, [(n, text, "one") for n, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    results = index_by_doc_id(
        evaluate_quality(docs), *COUNT_COLUMNS, "base_failed", "kept"
    )
    assert {n: row[:-1] for n, row in results.items()} == dict(
        enumerate(map(measures, texts))
    )
    assert {kept for *_, failed, kept in results.values() if failed} == {False}


def test_drops_documents_outside_per_language_score_range(spark):
    rng = random.Random(11)
    high_quality = [
        (generate_text(rng, rng.randint(55, 300), SYLLABLES[k]), k)
        for k in list(SYLLABLES) * 80
    ]
    repetitive_text = (
        " ".join(f"{n:b}x.x.x.x.x" for n in range(99))
        .replace("0", ",")
        .replace("1", ";")
    )
    low_quality = [
        (
            generate_text(rng, 150, " ".join("abcdefghijklmnopqrstuvwxyz0123456789")),
            "one",
        ),
        (generate_text(rng, 150).replace(" ", "#$% "), None),
        (
            generate_text(rng, 150, SYLLABLES[None])
            + " "
            + generate_text(rng, 60, "qz xj wv pb 77 91 yy"),
            "one",
        ),
        (repetitive_text, "one"),
        (None, None),
    ]
    rows = [
        (doc_id, *row, "mine") for doc_id, row in enumerate(high_quality + low_quality)
    ]
    edge_case_rows = [rows[0], (None, *rows[1][1:])]
    training = [
        (None, generate_text(rng, 2000, syllables), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    model = LanguageModel.train(documents(spark, training, DOCUMENTS_SCHEMA))
    docs = documents(spark, rows + edge_case_rows, f"{DOCUMENTS_SCHEMA}, kept string")
    filtered = drop_low_quality_documents(docs, model=model)
    assert Counter(map(tuple, filtered.collect())) == Counter(
        rows[: len(high_quality)] + edge_case_rows
    )


def test_many_near_duplicates_do_not_make_other_documents_outliers(spark):
    rng = random.Random(14)
    template = generate_text(rng, 200)
    distinct_texts = [generate_text(rng, 200) for _ in range(60)]
    texts = distinct_texts + [f"{template} {generate_text(rng, 2)}" for _ in range(400)]
    docs = documents(
        spark, [(n, text, "one") for n, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    results = index_by_doc_id(evaluate_quality(docs), "kept")
    assert all(results[doc_id][0] for doc_id in range(len(distinct_texts)))

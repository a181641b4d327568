"""Test token counting, encoding and decoding against the `tokenizers` library."""

import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from smeltery.llm.arrays import Ragged
from smeltery.llm.bpe import Codec, decode, encode, round_trip
from smeltery.llm.merging import BpeMerger
from smeltery.llm.token_counts import count_tokens
from smeltery.llm.vocabulary import Vocabulary, default_tokenizer_path
from tests.llm.corpora import index_by_doc_id, documents, generate_overlapping_texts

TOKENIZER_EDGE_CASES = [
    "It's 'TIS we'll ''s I'm'd 1234 ½²",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "ΟΔΟΣ Σ İstanbul ǅ é Å ́x ﬁ Å 각",
    "two  spaces    x à b ß c\x1c\x1f\x85 \n \n end ",
    "".join(random.Random(1).choices("abcdeinst", k=4000)),
    "".join(random.Random(2).choices("aaabcdeinsté", k=60_000)) + " " + "z" * 9001,
]
TEXTS = [*TOKENIZER_EDGE_CASES, *generate_overlapping_texts(seed=1, count=30)]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    return Codec(Vocabulary(path))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_counts_match_reference(spark, path, library):
    result = count_tokens(documents(spark, enumerate(TEXTS)), path)
    expected = {
        doc_id: (len(reference_token_ids(library, text)),)
        for doc_id, text in enumerate(TEXTS)
    }
    assert index_by_doc_id(result, "n_tokens") == expected


def test_token_ids_and_decoded_texts_match_reference(spark, path, library):
    docs = documents(spark, enumerate(TEXTS))
    expected = {
        doc_id: (
            ids := reference_token_ids(library, text),
            library.decode(ids, skip_special_tokens=False),
        )
        for doc_id, text in enumerate(TEXTS)
    }
    assert index_by_doc_id(round_trip(docs, path), "ids", "decoded") == expected
    assert (
        index_by_doc_id(decode(encode(docs, path), path), "ids", "decoded") == expected
    )


def test_latin_character_tokenization_matches_reference(codec, library):
    texts = [f"a{c}b {c}{c} 1{c}. {c}" for c in map(chr, range(0x260))]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(library, t) for t in texts
    ]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text() | st.text(" \n'sltre1.é́ Σ"), min_size=1, max_size=5))
def test_encoding_arbitrary_text_matches_reference(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(library, t) for t in texts
    ]


def test_unmergeable_bytes_are_split_into_separate_fragments(path, codec):
    pre_tokens = (
        Vocabulary(path).pre_tokenize(pa.array(["\x01\x02\x03"])).symbols_of_pre_tokens
    )
    fragments, _ = codec.fragments(pre_tokens)
    assert (len(pre_tokens), len(fragments)) == (1, 3)


def test_decoding_unknown_ids_and_truncated_characters_matches_reference(
    codec, library
):
    rows = [[500, 10**6, 600], [127, 160, 222], []]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in rows]
    decoded = codec.decode(pa.array([*rows, None, [None, -4]], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [*expected, "", ""]


def test_merges_leftmost_lowest_rank_pair_first_in_each_sequence():
    merger = BpeMerger(np.array([[1, 2, 3], [1, 1, 4], [4, 4, 5]], np.int32))
    rows = pa.array([[1, 1, 2], [], [1, 1, 1], [1] * 5, [2], [1]], pa.list_(pa.int32()))
    merged = merger.merge(Ragged.of_lists(rows)).to_lists().to_pylist()
    assert merged == [[1, 3], [], [4, 1], [5, 1], [2], [1]]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    schema = "doc_id bigint, text string, n_tokens string, ids string"
    docs = documents(
        spark, [(None, "a b", "x", "y")] * 2 + [(1, None, None, None)], schema
    )
    result = encode(count_tokens(docs)).selectExpr("doc_id", "n_tokens", "size(ids)")
    assert sorted(map(tuple, result.collect()), key=str) == [
        (1, 0, 0),
        (None, 2, 2),
        (None, 2, 2),
    ]
    assert round_trip(count_tokens(documents(spark, []))).collect() == []


def test_rejects_unsupported_tokenizers(tmp_path):
    spec = json.loads(Path(default_tokenizer_path()).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="supported kind"):
        Vocabulary(str(tmp_path / "other.json"))

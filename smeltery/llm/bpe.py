"""BPE encoding with forced-boundary splitting, and BPE decoding.

If two bytes are never adjacent in any vocabulary token, no merge can join them. Splitting between
all such pairs produces fragments that can be encoded independently. Fragments are shorter than
pre-tokens and repeat far more often, so each distinct fragment is encoded once per block and the
results are concatenated.

All three operators process rows independently, without a shuffle. Nulls are treated as empty, and
output columns replace existing columns of the same name.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from smeltery.llm.arrays import Ragged, slices_by_size
from smeltery.llm.blocks import Arrays, with_block_columns
from smeltery.llm.merging import BpeMerger
from smeltery.llm.vocabulary import (
    TOKENIZER_BLOCK_BYTES,
    Vocabulary,
    byte_level_alphabet,
)

_WORDS_PER_BATCH = 2**17


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, without truncating or adding BOS/EOS tokens."""
    codec = Codec(Vocabulary(tokenizer_path))
    return with_block_columns(
        docs,
        ["text"],
        lambda texts: [codec.encode(texts)],
        "ids array<int>",
        TOKENIZER_BLOCK_BYTES,
    )


def decode(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, including special tokens.

    Unknown and null ids are skipped. If the tokenizer has no decoder, tokens are joined by spaces.
    """
    codec = Codec(Vocabulary(tokenizer_path))
    return with_block_columns(
        encoded_df, ["ids"], lambda ids: [codec.decode(ids)], "decoded string"
    )


def round_trip(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Compute ``decode(encode(docs))`` in a single Python UDF."""
    codec = Codec(Vocabulary(tokenizer_path))

    def encode_and_decode(texts: pa.Array) -> Arrays:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    schema = "ids array<int>, decoded string"
    return with_block_columns(
        docs, ["text"], encode_and_decode, schema, TOKENIZER_BLOCK_BYTES
    )


class Codec:
    """Encodes and decodes blocks of rows."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._merger = BpeMerger(vocabulary.merges)
        self._letter_of, self._joinable = _build_byte_adjacency_table(vocabulary)
        self._spellings = _token_bytes(vocabulary) if vocabulary.decodes_bytes else None

    def encode(self, texts: pa.Array) -> pa.Array:
        block = self._vocabulary.pre_tokenize(texts)
        fragments, offsets = self.fragments(block.symbols_of_pre_tokens)
        fragments, fragment_indices = fragments.distinct()
        ids_by_pre_token = Ragged(fragment_indices, offsets).expand(
            self._merger.merge(fragments)
        )
        ids_by_word = block.pre_tokens_of_words.expand(ids_by_pre_token)
        batches = _iter_row_batches(block.words_of_texts)
        return pa.concat_arrays(
            [batch.expand(ids_by_word).to_lists() for batch in batches]
        )

    def fragments(self, pre_tokens: Ragged) -> tuple[Ragged, np.ndarray]:
        """Split at forced boundaries. Return the fragments and each pre-token's offset in them."""
        byte_codes = self._letter_of[pre_tokens.values]
        is_boundary = np.ones(len(byte_codes) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[byte_codes[:-1], byte_codes[1:]]
        is_boundary[pre_tokens.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Ragged(pre_tokens.values, boundaries), np.searchsorted(
            boundaries, pre_tokens.offsets
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        batches = _iter_row_batches(Ragged.of_lists(ids))
        return pa.concat_arrays([self._decode(batch) for batch in batches])

    def _decode(self, ids: Ragged) -> pa.Array:
        tokens = self._vocabulary.tokens
        is_valid_id = np.append(tokens.is_valid().to_numpy(zero_copy_only=False), False)
        ids = ids.where(is_valid_id[np.clip(ids.values, -1, len(tokens))])
        if self._spellings is None:
            return pc.binary_join(
                Ragged(tokens.take(ids.values), ids.offsets).to_lists(), " "
            )
        texts = ids.expand(self._spellings).to_binary().to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _iter_row_batches(rows: Ragged) -> Iterator[Ragged]:
    return map(rows.rows, slices_by_size(rows.lengths, _WORDS_PER_BATCH))


def _build_byte_adjacency_table(
    vocabulary: Vocabulary,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a compact code per single-byte id and a matrix of code pairs adjacent in any token.

    Every adjacent byte pair in a token was joined by one of the merges that built it. Special
    tokens get code 0, which is adjacent to nothing.
    """
    byte_ids = np.unique(vocabulary.byte_ids)
    id_to_code = np.zeros(len(vocabulary.tokens), np.int16)
    id_to_code[byte_ids] = np.arange(1, len(byte_ids) + 1)
    adjacency = np.zeros((len(byte_ids) + 1,) * 2, bool)
    first_codes = id_to_code.tolist()
    last_codes = id_to_code.tolist()
    for left, right, merged in vocabulary.merges.tolist():
        adjacency[last_codes[left], first_codes[right]] = True
        first_codes[merged], last_codes[merged] = first_codes[left], last_codes[right]
    return id_to_code, adjacency


def _token_bytes(vocabulary: Vocabulary) -> Ragged:
    """Return the byte sequence for each token id."""
    char_to_byte = {char: byte for byte, char in enumerate(byte_level_alphabet())}
    token_bytes = [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in vocabulary.tokens.fill_null("").to_pylist()
    ]
    return Ragged.of_bytes(pa.array(token_bytes, pa.binary()))

"""Per-document token counts, computed by rank-synchronous BPE merging over ragged arrays."""

import pyarrow as pa
from pyspark.sql import DataFrame

from smeltery.llm.arrays import Ragged
from smeltery.llm.blocks import Arrays, with_block_columns
from smeltery.llm.merging import BpeMerger
from smeltery.llm.vocabulary import TOKENIZER_BLOCK_BYTES, Vocabulary


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add an ``n_tokens`` column with the number of tokens in each document's full ``text``.

    The distinct pre-tokens in a block are merged as one batch (see ``merging``) and the resulting
    symbols are counted, without materializing each text's token ids. No shuffle is required.

    No BOS or EOS token is added, and a special token within a text counts as one token. Null or
    empty text has a count of 0. Rows are counted independently, and any existing ``n_tokens``
    column is replaced.
    """
    vocabulary = Vocabulary(tokenizer_path)
    merger = BpeMerger(vocabulary.merges)

    def count_block_tokens(texts: pa.Array) -> Arrays:
        block = vocabulary.pre_tokenize(texts)
        counts = merger.merge(block.symbols_of_pre_tokens).lengths
        for indices in (block.pre_tokens_of_words, block.words_of_texts):
            counts = Ragged(counts[indices.values], indices.offsets).sums()
        return [counts]

    return with_block_columns(
        docs, ["text"], count_block_tokens, "n_tokens bigint", TOKENIZER_BLOCK_BYTES
    )

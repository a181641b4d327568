"""Per-language interpolated modified Kneser-Ney models over byte n-grams, trained with Spark.

Byte n-grams need no vocabulary or tokeniser, so all languages are handled the same way and nothing
is pruned or out of vocabulary. ASCII letters are lower-cased first. The probability of a byte given
its context is

    weight(context + byte) + backoff(context) * probability given the shorter context

with a uniform distribution over the 256 byte values as the base case. Weights and backoffs are
keyed by 64-bit hashes and looked up in sorted arrays. See Chen and Goodman, "An empirical study of
smoothing techniques for language modeling", 1998.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.llm.arrays import (
    Ragged,
    span_coverage_mask,
    find_sorted,
    lengths_to_offsets,
)
from smeltery.llm.blocks import (
    Arrays,
    compute_in_blocks,
    map_batches,
    map_blocks,
    with_block_columns,
)
from smeltery.llm.corpus import materialize
from smeltery.llm.hashing import sliding_uint64, mix64
from smeltery.llm.words import lower_ascii
from smeltery.operators.combine import union_all
from smeltery.session import generate_unique_name

ORDER = 5
# Maximum number of model entries (12 bytes each) to broadcast.
BROADCAST_ENTRIES = 6_000_000

# Boundary marker that pads both ends of every text. This byte never occurs in UTF-8.
_EDGE = 0xFF
_WEIGHT, _BACKOFF = 0, 1
_BLOCK_BYTES = 2**22
_SHARD_BYTES = 2**25


@dataclass(frozen=True)
class HashArrays:
    """Model entries sorted by key: the full model, or the subset needed to score some texts."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> "HashArrays":
        keys = entries["key"].to_numpy()
        values = entries["value"].to_numpy()
        sort_indices = np.argsort(keys)
        return cls(keys[sort_indices], values[sort_indices])

    def probabilities(
        self, language: int, ngrams: np.ndarray, order: int
    ) -> np.ndarray:
        """Return the probability of each n-gram's last byte given the preceding bytes."""
        if not order:
            return np.full(len(ngrams), 1 / 256)
        suffixes, indices = _dictionary_encode(ngrams >> 8)
        weights = self._get(_keys(language, order, _WEIGHT, ngrams), 0)
        backoffs = self._get(
            _keys(language, order, _BACKOFF, _contexts(ngrams, order)), 1
        )
        return (
            weights
            + backoffs * self.probabilities(language, suffixes, order - 1)[indices]
        )

    def bits(self, texts: pa.Array, languages: pa.Array, order: int) -> np.ndarray:
        """Return each text's negative log-likelihood in bits, including its end marker."""
        bits = np.zeros(len(texts))
        for language, rows, ngrams in _ngrams_by_language(texts, languages, order):
            unique_ngrams, indices = _dictionary_encode(ngrams.values)
            surprisals = -np.log2(self.probabilities(language, unique_ngrams, order))
            bits[rows] = np.add.reduceat(surprisals[indices], ngrams.offsets[:-1])
        return bits

    def _get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = find_sorted(self.keys, keys)
        values = np.full(len(keys), float(default))
        values[indices >= 0] = self.values[indices[indices >= 0]]
        return values


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Its ``(key, value)`` ``entries`` can be saved and used on other corpora."""

    entries: DataFrame
    order: int = ORDER

    @classmethod
    def train(cls, docs: DataFrame, order: int = ORDER) -> "LanguageModel":
        """Train on all n-grams of ``text``, per ``lang``. Null counts as a separate language."""
        if not 2 <= order <= 7:
            raise ValueError("the order must lie between 2 and 7")
        block_counts = map_blocks(
            docs.select("text", _language_hash()),
            partial(_count_ngrams, order),
            "language bigint, gram bigint, count bigint",
            _BLOCK_BYTES,
        )
        counts = block_counts.groupBy("language", "gram").agg(
            F.sum("count").alias("count")
        )
        estimates = _estimate_weights_and_backoffs(
            _add_lower_order_counts(materialize(counts, "n-grams"), order)
        )
        entries = map_batches(estimates, _hash_entries, "key bigint, value float")
        return cls(materialize(entries, "language-model"), order)

    def with_scores(
        self,
        docs: DataFrame,
        compute_columns: Callable[[pa.Array, np.ndarray], Arrays],
        schema: str,
        broadcast_entries: int = BROADCAST_ENTRIES,
    ) -> DataFrame:
        """Add or replace the columns returned by ``compute_columns(texts, bits)``.

        A model with at most ``broadcast_entries`` entries is broadcast. Otherwise the documents
        are sharded and each shard is cogrouped with only the entries it needs. Both strategies
        produce the same scores.
        """
        order = self.order

        def score(lookup: HashArrays, texts: pa.Array, languages: pa.Array) -> Arrays:
            return compute_columns(texts, lookup.bits(texts, languages, order))

        if self.entries.count() > broadcast_entries:
            return self._score_in_shards(docs, score, StructType.fromDDL(schema))
        model_arrays = vars(HashArrays.of(self.entries.toArrow()))
        broadcast_model = docs.sparkSession.sparkContext.broadcast(model_arrays)
        return with_block_columns(
            docs,
            ["text", _language_hash()],
            lambda *columns: score(HashArrays(**broadcast_model.value), *columns),
            schema,
            _BLOCK_BYTES,
        )

    def _score_in_shards(
        self, docs: DataFrame, score: Callable[..., Arrays], schema: StructType
    ) -> DataFrame:
        n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        lang_col, shard_col, result_col = (
            f"_{generate_unique_name()}" for _ in range(3)
        )
        # Sharding by content would skew on duplicate rows. Materialise to keep assignments stable.
        shard_id = F.pmod(
            F.xxhash64(F.monotonically_increasing_id()),
            F.lit(n_bytes // _SHARD_BYTES + 1),
        )
        docs = materialize(
            docs.withColumns({lang_col: _language_hash(), shard_col: shard_id}),
            "dealt-documents",
        )
        lookup_keys = map_blocks(
            docs.select("text", lang_col, shard_col)
            .repartition(shard_col)
            .sortWithinPartitions(shard_col),
            partial(_get_lookup_keys, self.order),
            f"{shard_col} bigint, key bigint",
            _BLOCK_BYTES,
        )
        shard_entries = materialize(
            lookup_keys.distinct().join(self.entries, "key"), "wanted-entries"
        )

        def score_shard(rows: pa.Table, entries: pa.Table) -> pa.Table:
            columns = [rows[name].combine_chunks() for name in ("text", lang_col)]
            score_block = partial(score, HashArrays.of(entries))
            scores = compute_in_blocks(columns, score_block, schema, _BLOCK_BYTES)
            return rows.append_column(result_col, pa.chunked_array(scores))

        scored = (
            docs.groupBy(shard_col)
            .cogroup(shard_entries.groupBy(shard_col))
            .applyInArrow(
                score_shard, StructType(docs.schema.fields[:]).add(result_col, schema)
            )
        )
        fields = {name: F.col(result_col)[name] for name in schema.names}
        return scored.withColumns(fields).drop(lang_col, shard_col, result_col)


def _language_hash() -> Column:
    return F.xxhash64("lang")


def _ngrams_by_language(
    texts: pa.Array, languages: pa.Array, order: int
) -> Iterator[tuple[int, np.ndarray, Ragged]]:
    """Yield each language, its row indices and their n-grams packed as little-endian integers."""
    languages = languages.to_numpy()
    for language in np.unique(languages):
        rows = np.flatnonzero(languages == language)
        lowered = lower_ascii(Ragged.of_bytes(texts.take(rows)))
        padded = np.insert(lowered.values, np.repeat(lowered.offsets, order - 1), _EDGE)
        starts = lowered.offsets[:-1] + (order - 1) * np.arange(len(rows))
        counts = lowered.lengths + 1
        ngrams = sliding_uint64(padded)[
            span_coverage_mask(len(padded) + 1, starts, starts + counts)
        ]
        ngrams &= 2 ** (8 * order) - 1
        yield language, rows, Ragged(ngrams.view(np.int64), lengths_to_offsets(counts))


def _contexts(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & (2 ** (8 * order - 8) - 1)


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _keys(language, order, kind, ngrams: np.ndarray) -> np.ndarray:
    """Compute the hash keys of model entries. Keys are collision-free within a language."""
    hashes = mix64((ngrams | (2 * order + kind) << 56).view(np.uint64)).view(np.int64)
    return hashes ^ language


def _count_ngrams(order: int, texts: pa.Array, languages: pa.Array) -> Arrays:
    language_counts = []
    for language, _, ngrams in _ngrams_by_language(texts, languages, order):
        unique_ngrams, counts = np.unique(ngrams.values, return_counts=True)
        language_counts.append([np.full(len(counts), language), unique_ngrams, counts])
    return list(np.concatenate(language_counts, axis=1))


def _get_lookup_keys(
    order: int, texts: pa.Array, languages: pa.Array, shards: pa.Array
) -> Arrays:
    shard_keys = []
    for shard in shards.unique().to_numpy():
        in_shard = shards.to_numpy() == shard
        by_language = _ngrams_by_language(
            texts.filter(in_shard), languages.filter(in_shard), order
        )
        for language, _, text_ngrams in by_language:
            ngrams = text_ngrams.values
            for n in range(order, 0, -1):
                ngrams = _dictionary_encode(ngrams)[0]
                contexts = _dictionary_encode(_contexts(ngrams, n))[0]
                for kind, values in ((_WEIGHT, ngrams), (_BACKOFF, contexts)):
                    shard_keys.append(
                        [np.full(len(values), shard), _keys(language, n, kind, values)]
                    )
                ngrams = ngrams >> 8
    return list(np.concatenate(shard_keys, axis=1))


def _add_lower_order_counts(highest_order_counts: DataFrame, order: int) -> DataFrame:
    """Add the continuation count (number of distinct preceding bytes) of each shorter n-gram."""
    counts_by_order = {order: highest_order_counts}
    for n in range(order - 1, 0, -1):
        suffix = F.shiftright("gram", 8).alias("gram")
        counts_by_order[n] = counts_by_order[n + 1].groupBy("language", suffix).count()
    tagged = (
        counts.withColumn("order", F.lit(n)) for n, counts in counts_by_order.items()
    )
    return materialize(union_all(tagged), "n-gram-counts")


def _compute_discounts(counts: DataFrame) -> DataFrame:
    """Compute the discounts for counts of 1, 2 and 3 or more, per language and order."""
    n_with_count = {
        count: F.count_if(F.col("count") == count) for count in (1, 2, 3, 4)
    }
    scale = F.try_divide(n_with_count[1], n_with_count[1] + 2 * n_with_count[2])

    def estimate_discount(count: int) -> Column:
        estimate = count - (count + 1) * scale * F.try_divide(
            n_with_count[count + 1], n_with_count[count]
        )
        # Fall back to count / 2 if the n-grams are too sparse or too uniform for a valid estimate.
        return F.when((estimate > 0) & (estimate < count), estimate).otherwise(
            count / 2
        )

    discounts = F.array(*map(estimate_discount, (1, 2, 3))).alias("discounts")
    return materialize(counts.groupBy("language", "order").agg(discounts), "discounts")


def _estimate_weights_and_backoffs(counts: DataFrame) -> DataFrame:
    """Return n-gram weights and context backoffs as ``(language, order, kind, gram, value)``."""
    context = F.expr("gram & (shiftleft(1L, 8 * order - 8) - 1)")
    # At most 256 distinct bytes follow a context, so window partitions stay small for any corpus.
    window = Window.partitionBy("language", "order", "context")
    bucket = F.least("count", F.lit(3)).cast("int") - 1
    total = F.sum("count").over(window)
    discount_mass = sum(
        F.col("discounts")[i] * F.count_if(bucket == i).over(window) for i in range(3)
    )
    estimates = (
        counts.join(_compute_discounts(counts), ["language", "order"])
        .withColumn("context", context)
        .withColumns(
            {
                "weight": (F.col("count") - F.col("discounts")[bucket]) / total,
                "backoff": F.when(
                    F.col("gram") == F.min("gram").over(window), discount_mass / total
                ),
            }
        )
    )
    weight = (F.lit(_WEIGHT), "gram", "weight")
    backoff = (F.lit(_BACKOFF), "context", "backoff")
    stacked = F.stack(F.lit(2), *weight, *backoff)
    entries = estimates.select(
        "language", "order", stacked.alias("kind", "gram", "value")
    )
    return entries.where(F.col("value").isNotNull())


def _hash_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[Arrays]:
    for batch in batches:
        *key_parts, values = (column.to_numpy() for column in batch.columns)
        yield [
            _keys(*(part.astype(np.int64) for part in key_parts)),
            values.astype(np.float32),
        ]

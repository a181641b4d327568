"""Near-duplicate detection with b-bit MinHash.

1. Compute 192 MinHash values from each document's word shingles. Hash them into LSH bands and pack
   their lowest four bits into a 96-byte signature. Deduplicate identical shingle sets.
2. Treat documents that share bands as candidates. Estimate their similarity from signature
   mismatches, corrected for random collisions, and group likely matches into candidate clusters.
3. Shuffle the full shingle sets once, for cluster members only, to verify matches exactly.

Before steps 2 and 3, members that provably have no match are pruned from large groups (see
``loners``).

See Li and König, "b-bit minwise hashing", 2010.
"""

from functools import partial
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.llm.arrays import (
    Ragged,
    span_coverage_mask,
    find_sorted,
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
    mark_run_starts,
)
from smeltery.llm.blocks import Arrays, map_blocks
from smeltery.llm.corpus import (
    DOCUMENT_KEY,
    NULL_ID_SENTINEL,
    Corpus,
    materialize,
    apply_preserving_columns,
)
from smeltery.llm.hashing import hash_windows, mix64, pseudorandom_uint64
from smeltery.llm.linking import BLOCK_MEMBERS, PairPredicate, link_similar
from smeltery.llm.loners import drop_isolated_members
from smeltery.llm.words import find_words, hash_words, lower_ascii
from smeltery.operators.components import connected_components

SHINGLE_WORDS = 5
MIN_PERCENT = 80

MINIMA = 192
BITS = 4
SIGNATURE_WORDS = MINIMA * BITS // 64

# Maximum probability that a pair at the threshold shares no more than _SPARE_BANDS bands.
# The largest band size that meets this bound is used.
_MISS_CHANCE = 1e-7
_SPARE_BANDS = 3
# Pairs estimated up to this many standard deviations below the threshold are still verified.
_DEVIATIONS = 6
_SKETCHES = (
    "doc bigint, variant bigint, n_shingles bigint, set_hash binary, signature binary, "
    "bands array<bigint>"
)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Annotate each row of ``docs`` with its near-duplicate cluster.

    Text is split on ASCII whitespace, with A to Z lowercased. Its shingle set holds the distinct
    n-grams of ``shingle_words`` words; a shorter text forms a single shingle. Two documents match
    if the Jaccard similarity of their sets is at least ``min_percent`` percent. There are no false
    positives, and a pair exactly at the threshold is missed with a probability of about 1e-7.

    Adds or replaces ``n_shingles``; ``component_id``, the smallest ``doc_id`` in the connected
    component; and ``kept``, which is true for that document. Null texts and texts without words
    never match. See ``Corpus`` for the ordering of null and duplicate ids. ``block_members`` limits
    the work per task and does not affect the result.
    """
    corpus = Corpus(docs)
    return corpus.attach(
        _find_duplicate_components(corpus, shingle_words, min_percent, block_members)
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the first document of each ``find_near_duplicates`` cluster, unchanged."""
    return apply_preserving_columns(
        docs, lambda df: find_near_duplicates(df, **options).where("kept")
    )


def shingle_sets(column: pa.Array, shingle_words: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text."""
    texts = lower_ascii(Ragged.of_bytes(column))
    words = find_words(texts)
    # Zero-pad each text so that a short text still yields one full shingle.
    pad_positions = np.repeat(words.offsets[1:], shingle_words - 1)
    windows = hash_windows(
        np.insert(hash_words(texts, words), pad_positions, 0), shingle_words
    )
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = words.offsets[:-1] + (shingle_words - 1) * np.arange(len(texts))
    shingles = Ragged(
        mix64(windows[concat_ranges(starts, counts)]), lengths_to_offsets(counts)
    )
    for row in range(len(shingles)):
        shingles.row(row).sort()
    return shingles.where(mark_run_starts(shingles.values, element_row_indices(counts)))


def compute_minhashes(sets: Ragged) -> np.ndarray:
    """Compute one row of MinHash values per set, using random permutations of 32-bit hashes."""
    hashes = sets.values.astype(np.uint32)
    nonempty_rows = np.flatnonzero(sets.lengths)
    multipliers, increments = (
        pseudorandom_uint64(2 * MINIMA, seed=9).astype(np.uint32).reshape(2, MINIMA)
    )
    minhashes = np.zeros((len(sets), MINIMA), np.uint64)
    permuted = np.empty_like(hashes)
    for i in range(MINIMA):
        np.multiply(hashes, multipliers[i] | 1, out=permuted)
        permuted += increments[i]
        minhashes[nonempty_rows, i] = np.minimum.reduceat(
            permuted, sets.offsets[nonempty_rows]
        )
    # Linear permutations leave the low bits correlated across MinHash values, so mix them.
    return mix64(minhashes + pseudorandom_uint64(MINIMA, seed=10))


def pack_signatures(minhashes: np.ndarray) -> np.ndarray:
    """Pack the lowest ``BITS`` bits of each MinHash value into 64-bit words."""
    low_bits = (minhashes & 2**BITS - 1).reshape(
        len(minhashes), SIGNATURE_WORDS, 64 // BITS
    )
    return np.bitwise_or.reduce(
        low_bits << np.arange(0, 64, BITS, dtype=np.uint64), axis=2
    )


def estimate_similarity(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from pairs of signatures, correcting for random collisions."""
    differences = one ^ other
    for shift in (1, 2):
        differences |= differences >> shift
    mismatches = np.bitwise_count(differences & (2**64 - 1) // (2**BITS - 1)).sum(
        axis=-1
    )
    return 1 - mismatches / MINIMA / (1 - 2.0**-BITS)


def _find_duplicate_components(
    corpus: Corpus, shingle_words: int, percent: int, block_members: int
) -> DataFrame:
    if not (shingle_words >= 1 and 30 <= percent <= 100):
        raise ValueError(
            "shingles need a word, and the threshold must lie between 30 and 100"
        )
    sketch_fn = partial(
        _compute_sketches, shingle_words, _choose_rows_per_band(percent / 100)
    )
    sketches = materialize(map_blocks(corpus.texts(), sketch_fn, _SKETCHES), "sketches")
    sets = _deduplicate_shingle_sets(sketches)

    def select_candidates(groups: DataFrame) -> DataFrame:
        shingle_fn = partial(shingle_sets, shingle_words=shingle_words)
        remaining = drop_isolated_members(
            groups, corpus, sets, shingle_fn, percent, block_members
        )
        return remaining.join(sets, "node")

    signature = F.col("signature").alias("payload")
    buckets = select_candidates(_assign_lsh_buckets(sets)).select(
        "group", "node", signature
    )
    candidate_edges = link_similar(
        buckets, partial(_build_signature_matcher, percent), block_members
    )
    clusters = connected_components(candidate_edges).withColumnRenamed(
        "component", "group"
    )
    candidates = select_candidates(clusters).select(
        "first.*", "group", "node", "signature"
    )
    members = map_blocks(
        corpus.texts_with(materialize(candidates, "families")),
        partial(_with_shingles, shingle_words),
        "group bigint, node bigint, payload binary",
    )
    verified_edges = link_similar(
        members, partial(_build_exact_jaccard_matcher, percent), block_members
    )
    return _assign_canonical_documents(
        sketches, sets, connected_components(verified_edges)
    )


def _assign_canonical_documents(
    sketches: DataFrame, sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Map each document to the earliest one with the same shingle set or connected component."""
    linked = materialize(
        components.join(sets, "node").select("component", "set_hash", "first"), "linked"
    )
    earliest = materialize(
        linked.groupBy("component").agg(F.min("first").alias("earliest")), "earliest"
    )
    earliest_by_set = linked.join(earliest, "component").select("set_hash", "earliest")
    canonical_docs = sets.join(earliest_by_set, "set_hash", "left").select(
        "set_hash", F.coalesce("earliest", "first").alias("leader")
    )
    canonical_key = F.coalesce("leader", F.struct(*DOCUMENT_KEY))
    assignments = sketches.join(
        materialize(canonical_docs, "leaders"), "set_hash", "left"
    ).select(
        *DOCUMENT_KEY,
        "n_shingles",
        F.nullif(canonical_key["doc"], F.lit(NULL_ID_SENTINEL)).alias("component_id"),
        (canonical_key == F.struct(*DOCUMENT_KEY)).alias("kept"),
    )
    return materialize(assignments, "near-duplicates")


def _choose_rows_per_band(threshold: float) -> int:
    """Choose the number of MinHash values per LSH band."""

    def miss_probability(rows: int) -> float:
        bands = MINIMA // rows
        match_prob = threshold**rows
        match_counts = range(_SPARE_BANDS + 1)
        return sum(
            comb(bands, n) * match_prob**n * (1 - match_prob) ** (bands - n)
            for n in match_counts
        )

    return next(
        (
            rows
            for rows in (16, 8, 6, 4, 3, 2)
            if miss_probability(rows) <= _MISS_CHANCE
        ),
        1,
    )


def _compute_sketches(
    shingle_words: int,
    band_rows: int,
    column: pa.Array,
    doc: pa.Array,
    variant: pa.Array,
) -> Arrays:
    def to_ragged(matrix: np.ndarray) -> Ragged:
        return Ragged(
            matrix.ravel().view(np.int64), np.arange(len(matrix) + 1) * matrix.shape[1]
        )

    sets = shingle_sets(column, shingle_words)
    minhashes = compute_minhashes(sets)
    sums = [
        Ragged(v.view(np.int64), sets.offsets).sums()
        for v in (sets.values, mix64(sets.values))
    ]
    return [
        doc,
        variant,
        sets.lengths,
        to_ragged(np.column_stack(sums)).to_binary(),
        to_ragged(pack_signatures(minhashes)).to_binary(),
        to_ragged(minhashes.reshape(len(sets), -1, band_rows).sum(axis=2)).to_lists(),
    ]


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with its ``first`` document and a unique ``node`` id."""
    sets = (
        sketches.where(F.col("n_shingles") > 0)
        .groupBy("set_hash")
        .agg(
            F.min(F.struct(*DOCUMENT_KEY)).alias("first"),
            *(
                F.any_value(column).alias(column)
                for column in ("n_shingles", "signature", "bands")
            ),
        )
    )
    return materialize(sets.withColumn("node", F.monotonically_increasing_id()), "sets")


def _assign_lsh_buckets(sets: DataFrame) -> DataFrame:
    """Return ``(group, node)`` rows for sets that share a band, where ``group`` is the band hash.

    Each set skips its ``_SPARE_BANDS`` largest buckets, which come from boilerplate. Two sets that
    share more bands than that are still compared, in the bucket of their rarest shared band.
    """
    bands = sets.select(F.explode("bands").alias("group"), "node")
    shared_bands = materialize(
        bands.groupBy("group").count().where(F.col("count") > 1), "shared-bands"
    )
    size_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "group")
    )
    ranked = bands.join(shared_bands, "group").withColumn("crowding", size_rank)
    return ranked.where(F.col("crowding") > _SPARE_BANDS).select("group", "node")


def _with_shingles(shingle_words: int, column: pa.Array, *others: pa.Array) -> Arrays:
    """Build member rows whose payload is the signature followed by the full shingle set."""
    *_, group, node, signatures = others
    sets = shingle_sets(column, shingle_words)
    signature_words = Ragged.of_bytes(signatures).values.view(np.uint64)
    payloads = np.insert(
        sets.values, np.repeat(sets.offsets[:-1], SIGNATURE_WORDS), signature_words
    )
    return [
        group,
        node,
        Ragged(
            payloads, lengths_to_offsets(sets.lengths + SIGNATURE_WORDS)
        ).to_binary(),
    ]


def _build_signature_matcher(percent: int, payloads: Ragged) -> PairPredicate:
    threshold = percent / 100
    collision_prob = 2.0**-BITS
    match_prob = collision_prob + (1 - collision_prob) * threshold
    stddev = (match_prob * (1 - match_prob) / MINIMA) ** 0.5 / (1 - collision_prob)
    # Near a threshold of 1, mismatch counts are small and discrete, so allow two extra mismatches.
    cutoff = threshold - _DEVIATIONS * stddev - 2 / MINIMA
    signatures = payloads.values[
        payloads.offsets[:-1, None] + np.arange(SIGNATURE_WORDS)
    ]
    return (
        lambda one, other: estimate_similarity(signatures[one], signatures[other])
        >= cutoff
    )


def _build_exact_jaccard_matcher(percent: int, payloads: Ragged) -> PairPredicate:
    """Build an exact Jaccard predicate that prefilters pairs by set size and signature."""
    signatures_match = _build_signature_matcher(percent, payloads)
    starts = payloads.offsets[:-1] + SIGNATURE_WORDS
    sets = payloads.where(
        span_coverage_mask(len(payloads.values), starts, payloads.offsets[1:])
    )
    # Shingles unique to one set cannot be in an intersection. The resulting upper bound rules out
    # most pairs of templated pages.
    sorted_hashes = np.sort(sets.values)
    shared_hashes = pa.array(np.unique(sorted_hashes[~mark_run_starts(sorted_hashes)]))
    is_shared = pc.is_in(sets.values, shared_hashes).to_numpy(zero_copy_only=False)
    sizes = sets.lengths
    max_overlap = Ragged(is_shared, sets.offsets).sums()

    def are_similar(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        def meets_threshold(overlap: np.ndarray) -> np.ndarray:
            return 100 * overlap >= percent * (sizes[one] + sizes[other] - overlap)

        candidates = np.flatnonzero(
            meets_threshold(np.minimum(max_overlap[one], max_overlap[other]))
        )
        candidates = candidates[signatures_match(one[candidates], other[candidates])]
        overlap = np.zeros(len(one), np.int64)
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(one[candidates])), len(candidates)]
        ):
            pairs = candidates[start:end]
            other_sets = sets.take(other[pairs])
            is_common = find_sorted(sets.row(one[pairs[0]]), other_sets.values) >= 0
            overlap[pairs] = Ragged(is_common, other_sets.offsets).sums()
        return meets_threshold(overlap)

    return are_similar

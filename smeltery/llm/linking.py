"""Link similar members within each group without materialising all candidate pairs.

Only connected components are needed, so two members are compared only if they are not yet
connected, and a task emits at most one edge per member. Groups too large for one task are
hash-partitioned into blocks. Each block is first compared with the group's first block, which
captures a large cluster of near-duplicates in linear time. Only the members outside that cluster
are then compared with all others, one tile (pair of blocks) at a time.
"""

from collections.abc import Callable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from smeltery.llm.blocks import Arrays, map_groups
from smeltery.llm.corpus import materialize

BLOCK_MEMBERS = 1024
# When sizing blocks, this many payload bytes count as one additional member.
_MEMBER_BYTES = 4096

# Takes pairs as two arrays of row indices and returns a mask of the similar ones.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds a PairPredicate from member payloads, given as rows of 64-bit words.
PairPredicateFactory = Callable[[Ragged], PairPredicate]


def link_similar(
    members: DataFrame, match: PairPredicateFactory, block_members: int = BLOCK_MEMBERS
) -> DataFrame:
    """Return ``(node, leader)`` edges that connect the similar members of each group.

    The connected components are the same as if every similar pair within a group were linked.
    ``members`` has numeric ``group`` and ``node`` columns and a binary ``payload`` column.
    """
    members = materialize(members, "members")
    sizes = members.groupBy("group").agg(
        _count_blocks(F.lit(True), block_members).alias("blocks")
    )
    large_groups = materialize(sizes.where(F.col("blocks") > 1), "large-groups")
    small_tiles = _assign_tile(
        members.join(large_groups, "group", "left_anti"), F.lit(0), F.col("node")
    )
    if large_groups.isEmpty():
        return _link_tiles(small_tiles, match)

    large_group_members = members.join(large_groups, "group")
    clustered = materialize(
        _cluster_by_first_block(large_group_members, match), "gathered"
    )
    tiles = _tile_unclustered_members(
        large_group_members.join(clustered, ["group", "node"], "left"), block_members
    )
    return _link_tiles(small_tiles.unionByName(tiles), match).unionByName(
        clustered.drop("group")
    )


def _count_blocks(condition: Column, block_members: int) -> Column:
    weight = F.floor(F.length("payload") / _MEMBER_BYTES) + 1
    return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / block_members)


def _assign_block(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(n_blocks_col))


def _assign_tile(members: DataFrame, tile: Column, side: Column) -> DataFrame:
    """Assign ``tile`` and ``side``. Within a tile, only members on different sides are compared."""
    return members.select(
        "group", "node", "payload", tile.alias("tile"), side.alias("side")
    )


def _cluster_by_first_block(
    members: DataFrame, match: PairPredicateFactory
) -> DataFrame:
    """Find the largest cluster in each group's first block and the members that link to it.

    Returns ``(group, node, leader)`` rows.
    """

    def expand_cluster(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Arrays]:
        for start, end in pairwise(offsets):
            tile = batch.slice(start, end - start)
            n_pivots = np.count_nonzero(tile["side"].to_numpy() == 0)
            if n_pivots:
                is_similar = match(_decode_payloads(tile))
                sides = np.arange(len(tile))
                root = np.bincount(
                    _find_cluster_leaders(np.array([0, n_pivots]), sides, is_similar)
                ).argmax()
                leaders = _find_cluster_leaders(
                    np.array([0, len(tile)]), sides, is_similar
                )
                in_tile_block = tile["side"].to_numpy() == tile["tile"].to_numpy()
                linked = tile.filter(in_tile_block & (leaders == leaders[root]))
                yield [
                    linked["group"],
                    linked["node"],
                    pa.repeat(tile["node"][root], len(linked)),
                ]

    block = _assign_block("blocks")
    tile_ids = F.sequence(
        block, F.when(block == 0, F.col("blocks") - 1).otherwise(block)
    )
    tiles = _assign_tile(members, F.explode(tile_ids), block)
    schema = "group bigint, node bigint, leader bigint"
    return map_groups(
        tiles, ["group", "tile"], expand_cluster, schema, order_by=["side", "node"]
    )


def _tile_unclustered_members(members: DataFrame, block_members: int) -> DataFrame:
    """Pair each block of members that have no ``leader`` with every block in its group."""
    is_unclustered = F.col("leader").isNull()
    block_counts = members.groupBy("group").agg(
        _count_blocks(is_unclustered, block_members).alias("outer"),
        _count_blocks(~is_unclustered, block_members).alias("inner"),
    )
    n_blocks = F.col("outer") + F.col("inner")
    clustered_block = F.col("outer") + _assign_block("inner")
    block = F.when(is_unclustered, _assign_block("outer")).otherwise(clustered_block)
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_unclustered, n_blocks).otherwise(F.col("outer")) - 1
    )
    replicated_members = (
        members.join(
            materialize(block_counts.where(F.col("outer") > 0), "outsiders"), "group"
        )
        .withColumn("own", block)
        .withColumn("partner", F.explode(partner_blocks))
    )
    tile = F.least("own", "partner") * n_blocks + F.greatest("own", "partner")
    side = F.when(F.col("own") == F.col("partner"), F.col("node")).otherwise(
        F.col("own")
    )
    return _assign_tile(replicated_members, tile, side)


def _link_tiles(tiles: DataFrame, match: PairPredicateFactory) -> DataFrame:
    def link_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Arrays]:
        nodes = batch["node"].to_numpy()
        is_similar = match(_decode_payloads(batch))
        leaders = nodes[
            _find_cluster_leaders(offsets, batch["side"].to_numpy(), is_similar)
        ]
        yield [nodes[nodes != leaders], leaders[nodes != leaders]]

    schema = "node bigint, leader bigint"
    return map_groups(
        tiles, ["group", "tile"], link_batch, schema, order_by=["side", "node"]
    )


def _decode_payloads(batch: pa.RecordBatch) -> Ragged:
    payloads = Ragged.of_bytes(batch["payload"])
    return Ragged(payloads.values.view(np.uint64), payloads.offsets // 8)


def _find_cluster_leaders(
    offsets: np.ndarray, sides: np.ndarray, is_similar: PairPredicate
) -> np.ndarray:
    """Return the index of each row's cluster representative within its tile.

    Each tile's rows must be sorted by side. Tiles are processed in lockstep: each step compares
    one pivot row per tile with the later rows of that tile.
    """
    leaders = np.arange(offsets[-1])
    starts, sizes = offsets[:-1], np.diff(offsets)
    for step in count():
        has_candidates = sides[starts + step] != sides[starts + sizes - 1]
        starts = starts[has_candidates]
        sizes = sizes[has_candidates]
        if not len(starts):
            break
        rows = concat_ranges(starts, sizes)
        pivots = np.repeat(starts + step, sizes)
        is_candidate = (sides[rows] > sides[pivots]) & (
            leaders[rows] != leaders[pivots]
        )
        left = pivots[is_candidate]
        right = rows[is_candidate]
        is_match = is_similar(left, right)
        leaders[leaders[right[is_match]]] = leaders[left[is_match]]
        leaders[rows] = leaders[leaders[rows]]
        is_disconnected = (
            Ragged(leaders[rows] != leaders[pivots], lengths_to_offsets(sizes)).sums()
            > 0
        )
        starts = starts[is_disconnected]
        sizes = sizes[is_disconnected]
    return leaders

"""Linear-time pruning of large-group members that cannot be similar to any other member.

Pages generated from one template share most of their shingles without being near-duplicates, and
comparing them pairwise would take quadratic time. However, a shingle that is *exclusive* to one
page is in every union with that page and in no intersection. So the Jaccard similarity of A to any
B is at most

    (shingles of A - exclusive shingles of A) / (shingles of A + exclusive shingles of B)

A member is *isolated* if this bound is below the threshold even for the smallest exclusive shingle
count in its group. The bound always holds, so pruning loses no links.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import Ragged
from smeltery.llm.blocks import Arrays, map_blocks
from smeltery.llm.corpus import Corpus, disable_broadcast, materialize

# Returns the distinct shingle hashes of each text in a block.
Shingler = Callable[[pa.Array], Ragged]


def drop_isolated_members(
    members: DataFrame,
    corpus: Corpus,
    shingle_sets: DataFrame,
    shingler: Shingler,
    threshold_percent: int,
    max_unpruned_size: int,
) -> DataFrame:
    """Return the ``(group, node)`` rows of ``members``, excluding isolated members of large groups.

    ``shingle_sets`` maps each ``node`` to ``n_shingles`` and ``first``, a document in ``corpus``.
    Groups of up to ``max_unpruned_size`` members are cheap to compare and are not pruned.
    """
    members = materialize(members.select("group", "node"), "candidates")
    sizes = members.groupBy("group").count()
    large_groups = materialize(
        sizes.where(F.col("count") > max_unpruned_size).select("group"),
        "crowded-groups",
    )
    if large_groups.isEmpty():
        return members

    candidates = members.join(large_groups, "group", "left_semi")
    nodes = shingle_sets.join(candidates, "node", "left_semi").select(
        "first.*", "node", "n_shingles"
    )
    shingle_counts = _count_exclusive_shingles(
        corpus, materialize(nodes, "crowded-sets"), shingler
    )
    candidates = materialize(candidates.join(shingle_counts, "node"), "crowd")
    min_exclusive = materialize(
        candidates.groupBy("group").agg(F.min("own").alias("fewest")), "fewest-own"
    )
    intersection = F.col("n_shingles") - F.col("own")
    union = F.col("n_shingles") + F.col("fewest")
    retained = candidates.join(min_exclusive, "group").where(
        100 * intersection >= threshold_percent * union
    )
    return members.join(large_groups, "group", "left_anti").unionByName(
        retained.select("group", "node")
    )


def _count_exclusive_shingles(
    corpus: Corpus, nodes: DataFrame, shingler: Shingler
) -> DataFrame:
    """Return ``(node, n_shingles, own)``, where ``own`` counts shingles no other input node has."""

    def count_doc_frequencies(column: pa.Array, node_ids: pa.Array) -> Arrays:
        shingle_sets = shingler(column)
        shingles, first_indices, doc_counts = np.unique(
            shingle_sets.values, return_index=True, return_counts=True
        )
        return [
            shingles.view(np.int64),
            np.repeat(node_ids.to_numpy(), shingle_sets.lengths)[first_indices],
            doc_counts,
        ]

    texts = corpus.texts_with(nodes).select("text", "node")
    exclusive_counts = (
        map_blocks(
            texts, count_doc_frequencies, "shingle bigint, node bigint, holders bigint"
        )
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.sum("holders").alias("holders"))
        .where(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    nodes_with_counts = nodes.join(
        disable_broadcast(materialize(exclusive_counts, "own-shingles")), "node", "left"
    )
    return nodes_with_counts.select(
        "node", "n_shingles", F.zeroifnull("own").alias("own")
    )

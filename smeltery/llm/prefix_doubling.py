"""A generalized suffix array over integer sequences, built by prefix doubling in Spark.

Each round ranks every suffix by its first ``2 * depth`` symbols, by sorting and numbering the
distinct rank pairs at ``depth``. These ranks, stored in the ``name`` column, are reused to compute
the longest common prefix (LCP) of adjacent suffixes. The LCP intervals then identify the repeats.
See Manber and Myers, "Suffix arrays", 1993, and Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix
trees with enhanced suffix arrays", 2004.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.llm.blocks import Arrays, map_batches
from smeltery.llm.corpus import materialize
from smeltery.operators.ordered import SLICE, RangePartitionedGroups
from smeltery.session import limit_partitions

_END_SENTINEL = -1
_ENTRY_SCHEMA = (
    "sequence bigint, offset int, shared int, head bigint, name bigint, is_open boolean"
)


def find_longest_previous_factors(sequences: DataFrame) -> DataFrame:
    """Find the longest prefix of each suffix that also occurs at an earlier position.

    ``sequences`` has a unique number ``sequence``, which defines the order, and an array
    ``symbols`` of non-negative integers. Returns ``(sequence, offset, length)`` rows, omitting
    suffixes with no earlier match.
    """
    within_slices = materialize(
        _close_lcp_intervals(suffix_array(sequences), SLICE), "line-intervals"
    )
    across_slices = _close_lcp_intervals(within_slices.where("is_open"), "head")
    closed = within_slices.unionByName(across_slices).where(~F.col("is_open"))
    return closed.select("sequence", "offset", F.col("shared").alias("length"))


def suffix_array(sequences: DataFrame) -> DataFrame:
    """Build the suffix array, with each suffix's LCP with its predecessor in ``shared``.

    The sort key is ``(name, sequence, offset)``, ``SLICE`` identifies evenly sized key ranges, and
    ``head`` is the first symbol. Identical suffixes are distributed across slices like any others.
    """
    *earlier_levels, final_level = _rank_suffixes_by_depth(sequences)
    suffixes = RangePartitionedGroups.cut_all(
        final_level.drop("next"), [], ["name", "sequence", "offset"]
    )
    suffix_struct = F.struct("sequence", "offset", "head", "name")
    pairs = materialize(
        suffixes.with_previous("before", suffix_struct).rows, "adjacent-suffixes"
    )

    are_equal = F.col("name").eqNullSafe(F.col("before.name"))
    is_partial_match = F.col("head").eqNullSafe(F.col("before.head")) & ~are_equal
    initial_lcp = pairs.withColumn(
        "shared", F.when(are_equal, F.col("remaining")).otherwise(0)
    )
    computed_lcp = _compute_pair_lcp(
        initial_lcp.where(is_partial_match), earlier_levels
    )
    return (
        initial_lcp.where(~is_partial_match)
        .unionByName(computed_lcp)
        .drop("before", "remaining")
    )


def _rank_suffixes_by_depth(sequences: DataFrame) -> list[DataFrame]:
    """Rank suffixes by their first 1, 2, 4, ... symbols until the number of ranks stops growing."""
    level = sequences.select(
        "sequence",
        F.size("symbols").alias("size"),
        F.posexplode("symbols").alias("offset", "name"),
    ).select(
        "sequence",
        "offset",
        (F.col("size") - F.col("offset")).alias("remaining"),
        F.col("name").alias("head"),
        "name",
    )
    window = Window.partitionBy("sequence").orderBy("offset")
    levels = []
    rank_count = 0
    suffix_count = sequences.agg(F.sum(F.size("symbols"))).first()[0] or 0
    while True:
        next_rank = F.lead("name", 2 ** len(levels), _END_SENTINEL).over(window)
        levels.append(
            materialize(
                limit_partitions(level.withColumn("next", next_rank), suffix_count),
                "suffix-names",
            )
        )
        pairs = levels[-1].select("name", "next").distinct().orderBy("name", "next")
        ranked_pairs = pairs.withColumn("longer", F.monotonically_increasing_id())
        ranks = materialize(limit_partitions(ranked_pairs, suffix_count), "name-pairs")
        previous_count = rank_count
        rank_count = ranks.count()
        if rank_count == previous_count:
            return levels
        reranked = levels[-1].join(ranks, ["name", "next"])
        level = reranked.drop("name", "next").withColumnRenamed("longer", "name")


def _compute_pair_lcp(pairs: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Compute each pair's LCP by binary lifting, advancing ``depth`` symbols when ranks match."""
    for power in reversed(range(len(levels))):
        depth = 2**power
        ranks = levels[power].where(F.col("remaining") >= depth)
        for side, prefix in (("own", ""), ("other", "before.")):
            join_condition = [
                F.col(f"{side}.sequence") == F.col(f"{prefix}sequence"),
                F.col(f"{side}.offset") == F.col(f"{prefix}offset") + F.col("shared"),
            ]
            rank_lookup = ranks.select(
                F.struct("sequence", "offset", "name").alias(side)
            )
            pairs = pairs.join(rank_lookup, join_condition, "left")
        step = F.when(F.col("own.name") == F.col("other.name"), depth).otherwise(0)
        pairs = pairs.withColumn("shared", F.col("shared") + step).drop("own", "other")
    return pairs


class _IntervalEntry(NamedTuple):
    """The earliest suffix of an interval, and the interval's LCP with the previous entry."""

    sequence: int
    offset: int
    shared: int
    head: int
    name: int


def _close_lcp_intervals(suffixes: DataFrame, partition_col: str) -> DataFrame:
    """Scan each partition of the suffix array and close the LCP intervals contained in it.

    At most two entries per distinct LCP stay open at a slice's boundaries, regardless of interval
    size. All suffixes in an interval have the same first symbol, so a second pass partitioned by
    ``head`` closes the rest.
    """
    partitioned = suffixes.select(
        F.col(partition_col).alias("part"), *_IntervalEntry._fields
    ).repartition("part")
    ordered = partitioned.sortWithinPartitions("part", "name", "sequence", "offset")
    return map_batches(
        ordered,
        partial(_traverse_lcp_intervals, ends_closed=partition_col == "head"),
        _ENTRY_SCHEMA,
    )


def _traverse_lcp_intervals(
    batches: Iterable[pa.RecordBatch], ends_closed: bool
) -> Iterator[Arrays]:
    stack: list[_IntervalEntry] = []
    output_rows: list[tuple] = []

    def close_intervals(min_lcp: int) -> None:
        # Merge adjacent entries whose LCP is at least that with either outer neighbour. Emit the
        # later occurrence as a repeat of that length and keep the earlier to represent both.
        while len(stack) > 1 and stack[-1].shared >= max(min_lcp, stack[-2].shared):
            right, left = stack.pop(), stack.pop()
            if right.shared:
                output_rows.append(
                    (*max(left, right)._replace(shared=right.shared), False)
                )
            stack.append(min(left, right)._replace(shared=left.shared))

    def finish_partition() -> None:
        if ends_closed:
            close_intervals(0)
        output_rows.extend((*entry, True) for entry in stack)
        stack.clear()

    def flush_output() -> Arrays:
        columns = list(zip(*output_rows)) or [()]
        output_rows.clear()
        return columns

    current_partition = None
    for batch in batches:
        for partition, *fields in zip(
            *(column.to_numpy().tolist() for column in batch.columns)
        ):
            if partition != current_partition:
                finish_partition()
            current_partition, entry = partition, _IntervalEntry(*fields)
            close_intervals(entry.shared)
            stack.append(entry)
        yield flush_output()
    finish_partition()
    yield flush_output()

"""Find the record boundaries of archives whose splits are read in parallel.

A task that starts mid-file cannot distinguish a record from a payload that looks like one, so it
lists every candidate with the offset of its successor. The true records are the candidates
reachable from the start of the file through the successor chain. Pointer jumping traverses that
chain in a logarithmic number of steps, using arrays within each split and joins across splits.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import find_sorted
from smeltery.llm.blocks import Arrays, map_batches
from smeltery.llm.corpus import materialize
from smeltery.llm.warc_format import ArchiveSplit
from smeltery.session import get_shuffle_partitions

_CANDIDATE_SCHEMA = (
    "path string, start bigint, end bigint, "
    "offsets array<bigint>, successors array<bigint>, exits array<bigint>"
)


def find_reachable_splits(files: DataFrame, split_bytes: int) -> DataFrame:
    """Return the reachable splits of the ``(path, length)`` files, evenly partitioned.

    Each row has the split's ``start`` and ``end``, its candidates' ``offsets`` and ``successors``,
    and ``entry``, the offset at which the record chain enters the split.
    """
    files = files.where(F.col("length") > 0)
    split_count = F.ceil(F.col("length") / split_bytes)
    max_splits, total_splits = files.agg(F.max(split_count), F.sum(split_count)).first()
    num_partitions = min(total_splits or 1, get_shuffle_partitions(files.sparkSession))
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = files.withColumn("start", F.explode(starts)).select(
        "path", "start", F.least(F.col("start") + split_bytes, "length").alias("end")
    )
    candidates = materialize(
        map_batches(
            splits.repartition(num_partitions), _scan_candidates, _CANDIDATE_SCHEMA
        ),
        "candidates",
    )

    entries = _find_reachable_offsets(
        candidates, rounds=((max_splits or 1) - 1).bit_length()
    )
    entries = entries.withColumn("start", F.col("entry") - F.col("entry") % split_bytes)
    return (
        candidates.drop("exits")
        .join(entries, ["path", "start"])
        .repartition(num_partitions)
    )


def mark_reachable_candidates(
    offsets: np.ndarray, successors: np.ndarray, entry: int
) -> np.ndarray:
    """Return a mask of the split's candidates that are reachable from ``entry``."""
    is_reachable = offsets == entry
    for jump_table in _iter_jump_tables(offsets, successors):
        is_reachable[jump_table[is_reachable]] = True
    return is_reachable


def _iter_jump_tables(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield jump tables for 1, 2, 4, ... steps, clamped to each chain's end within the split."""
    jump_table = find_sorted(offsets, successors)
    jump_table = np.where(jump_table < 0, np.arange(len(jump_table)), jump_table)
    for _ in range(len(jump_table).bit_length() + 1):
        yield jump_table
        jump_table = jump_table[jump_table]


def _scan_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[Arrays]:
    """Yield each split's candidates and their *exits*, the final successors of their chains."""
    for batch in batches:
        for path, start, end in zip(*batch.to_pydict().values()):
            with closing(ArchiveSplit(path, start, end)) as split:
                offsets, successors = (
                    np.array(list(split.candidates()), np.int64).reshape(-1, 2).T
                )
            *_, chain_ends = _iter_jump_tables(offsets, successors)
            yield [
                [value]
                for value in (
                    path,
                    start,
                    end,
                    offsets,
                    successors,
                    successors[chain_ends],
                )
            ]


def _find_reachable_offsets(candidates: DataFrame, rounds: int) -> DataFrame:
    """Return ``(path, entry)`` for offset 0 and all exits under ``2 ** rounds`` hops from it."""
    entries = candidates.where(F.col("start") == 0).select(
        "path", F.col("start").alias("entry")
    )
    if not rounds:
        return entries
    pairs = F.arrays_zip(F.col("offsets").alias("entry"), F.col("exits").alias("exit"))
    jumps = candidates.select("path", "end", F.inline(pairs))
    jumps = jumps.where(F.col("exit") >= F.col("end")).drop("end")

    def select_jump_targets(df: DataFrame) -> DataFrame:
        return df.select("path", F.col("exit").alias("entry"))

    # Apart from offset 0, only jump targets can be entries, which leaves about one per split.
    join_keys = ["path", "entry"]
    jumps = jumps.join(
        entries.unionByName(select_jump_targets(jumps)).distinct(),
        join_keys,
        "left_semi",
    )
    for _ in range(rounds):
        jumps = materialize(jumps, "jumps")
        entries = materialize(
            entries.unionByName(select_jump_targets(jumps.join(entries, join_keys))),
            "entries",
        )
        next_jumps = jumps.toDF("path", "exit", "further")
        jumps = jumps.join(next_jumps, ["path", "exit"]).select(
            *join_keys, F.col("further").alias("exit")
        )
    return entries

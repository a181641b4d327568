"""Parquet tables with exactly-once batch writes.

Every write goes to a new numbered folder and is committed by a marker file. Partial writes are
therefore never visible on any storage backend, and data is never modified in place.
"""

import json
import math
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.files import HadoopFileSystem
from smeltery.schemas import conform_to_schema

_COMMIT_MARKER = "_COMPLETE"
_FOLDER_NAME_PATTERN = re.compile(r"(\d+)\.(?:batch\.([\w-]+)|rewrite\.after-(\d+))")


class ConcurrentWriteError(RuntimeError):
    """Raised when a write is aborted because another writer modified the table concurrently."""


class _BatchFolder(NamedTuple):
    number: int
    batch: str | None
    # A rewrite supersedes the earlier folders whose sequence number is greater than this.
    after: int
    path: str


class BatchedTable:
    """A table made of named batches. A rewrite supersedes the most recent batches, or all of them.

    With ``partition_by``, a rewrite replaces only the partitions that it contains.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.partition_by = partition_by
        self._files = HadoopFileSystem(spark, location)

    def is_empty(self) -> bool:
        """Return whether the table has no committed writes."""
        return next(self._complete_newest_first(), None) is None

    def has(self, batch_name: str) -> bool:
        return bool(self._paths_of(batch_name))

    def add(
        self,
        batch_name: str,
        df: DataFrame,
        split_by: Column | None = None,
        note: Callable[[], dict] = dict,
    ) -> bool:
        """Write a batch unless its name is already committed, and return whether it was written.

        Each file contains a single value of ``split_by``. ``note`` is called after the rows are
        written, and its result is stored as the batch's commit metadata.
        """
        if not re.fullmatch(r"[\w-]+", batch_name):
            raise ValueError(
                f"a batch name has only letters, digits, _ and -, unlike {batch_name!r}"
            )
        if self.has(batch_name):
            return False
        self._complete(self._write(f"batch.{batch_name}", df, split_by), note())
        return True

    def rewrite(
        self, df: DataFrame, source_paths: Sequence[str], note: dict | None = None
    ) -> None:
        """Replace ``source_paths`` with ``df``, provided they are still the newest live paths."""
        retained_paths = (
            [] if self.partition_by else self.live_paths()[len(source_paths) :]
        )
        last_retained = max(
            (
                folder.number
                for folder in self._folders()
                if folder.path in retained_paths
            ),
            default=0,
        )
        path = self._write(f"rewrite.after-{last_retained}", df, None)
        if self.live_paths() != [*source_paths, *retained_paths]:
            raise ConcurrentWriteError(
                f"{self.location} changed while it was being rewritten"
            )
        self._complete(path, note or {})

    def fold_if_many(
        self, threshold: int, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the newest folders with ``combine`` once there are ``threshold`` live folders.

        An older folder is included only if the newer ones total at least half its size. Small
        batches thus never rewrite a large table, and write amplification is logarithmic.
        """
        paths = self.live_paths()
        if len(paths) < threshold:
            return
        sizes = list(map(self._files.size, paths))
        count = max(threshold // 2, 2)
        while count < len(paths) and sizes[count] <= 2 * sum(sizes[:count]):
            count += 1
        self.rewrite(combine(self.read_folders(paths[:count])), paths[:count])

    def rows(self) -> DataFrame:
        return self.read_folders(self.live_paths())

    def batch_rows(self, batch_name: str) -> DataFrame:
        """Read a batch as originally written, even if a rewrite has since superseded it."""
        return self.read_folders(self._paths_of(batch_name))

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*paths)

    def last_note(self) -> dict:
        """Return the metadata of the latest commit, or an empty dict if there are no commits."""
        latest = next(self._complete_newest_first(), None)
        return (
            json.loads(self._files.read_text(f"{latest.path}/{_COMMIT_MARKER}"))
            if latest
            else {}
        )

    def live_paths(self) -> list[str]:
        """Return the folders in the table's current snapshot, newest first."""
        if self.partition_by:
            return self._live_partitions()
        paths, max_live_number = [], math.inf
        for folder in reversed(self._folders()):
            if folder.number <= max_live_number and self._is_complete(folder):
                paths.append(folder.path)
                max_live_number = folder.number if folder.batch else folder.after
        return paths

    def obsolete_folders(self) -> list[str]:
        """Return superseded and uncommitted folders, which the table's owner must clean up.

        Delete them only while no job is running, and only for batches that will not be redelivered.
        """
        paths = self.live_paths()
        live_folders = (
            {path.rpartition("/")[0] for path in paths}
            if self.partition_by
            else set(paths)
        )
        return [
            folder.path for folder in self._folders() if folder.path not in live_folders
        ]

    def _live_partitions(self) -> list[str]:
        paths, superseded = [], set()
        for folder in self._complete_newest_first():
            partitions = set(self._files.names(folder.path)) - superseded
            paths += [f"{folder.path}/{partition}" for partition in sorted(partitions)]
            if folder.batch is None:
                superseded |= partitions
        return paths

    def _write(self, label: str, df: DataFrame, split_by: Column | None) -> str:
        sequence_number = (
            max((folder.number for folder in self._folders()), default=0) + 1
        )
        path = f"{self.location}/{sequence_number:08d}.{label}"
        partition_cols = {"part": F.col(self.partition_by)} if self.partition_by else {}
        if split_by is not None:
            partition_cols["split"] = split_by
        df = conform_to_schema(df, self.schema, self.location).withColumns(
            partition_cols
        )
        df.write.partitionBy(*partition_cols).parquet(path)
        return path

    def _complete(self, path: str, note: dict) -> None:
        """Commit a folder. A stale writer, such as a hung job, fails if a newer write has begun."""
        if self._folders()[-1].path != path:
            raise ConcurrentWriteError(f"another write to {self.location} has begun")
        self._files.write_text(f"{path}/{_COMMIT_MARKER}", json.dumps(note))

    def _folders(self) -> list[_BatchFolder]:
        matches = filter(
            None, map(_FOLDER_NAME_PATTERN.fullmatch, self._files.names(self.location))
        )
        return [
            _BatchFolder(int(m[1]), m[2], int(m[3] or 0), f"{self.location}/{m[0]}")
            for m in matches
        ]

    def _is_complete(self, folder: _BatchFolder) -> bool:
        return self._files.exists(f"{folder.path}/{_COMMIT_MARKER}")

    def _complete_newest_first(self) -> Iterator[_BatchFolder]:
        return filter(self._is_complete, reversed(self._folders()))

    def _paths_of(self, batch_name: str) -> list[str]:
        batch_folders = (
            folder for folder in self._folders() if folder.batch == batch_name
        )
        return [folder.path for folder in batch_folders if self._is_complete(folder)]

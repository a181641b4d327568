"""Helpers for cross-document operators: assign document keys and join results back to rows."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import Spans, merge_spans
from smeltery.llm.blocks import Arrays, map_groups, with_block_columns
from smeltery.session import new_scratch_path, generate_unique_name

DOCUMENT_KEY = ["doc", "variant"]
NULL_ID_SENTINEL = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint ``df`` to shared scratch storage and let Spark clean up its shuffle files.

    This truncates the lineage, so a lost executor forces at most one step to be recomputed, and
    local disks hold the shuffle files of only one step at a time.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def disable_broadcast(results_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that per-document results are never broadcast.

    They grow with the corpus, and Spark would estimate their size from files compressed tenfold.
    """
    return results_df.hint("merge")


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator`` to filter rows or rewrite ``text``, leaving all other columns unchanged.

    The other columns are packed into a struct so the operator's output cannot overwrite them.
    """
    passthrough_col = f"_{generate_unique_name()}"
    packed_df = docs.select(
        "text", F.struct("*").dropFields("text").alias(passthrough_col), "doc_id"
    )
    return operator(packed_df).select(
        *(
            name if name == "text" else F.col(passthrough_col)[name].alias(name)
            for name in docs.columns
        )
    )


class Corpus:
    """A table of documents with an integer ``doc_id``, a ``text`` and a deterministic order.

    Documents are ordered by id, nulls last. Rows with the same id and text count as one document
    and all receive its result. Rows with the same id but different text are separate documents,
    distinguished and ordered by a hash of the text, the *variant*.
    """

    def __init__(self, docs: DataFrame):
        doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL))
        self.docs = docs
        self._ids_repeat = (
            docs.groupBy(doc_id).count().where(F.col("count") > 1).count() > 0
        )
        variant = F.xxhash64("text") if self._ids_repeat else F.lit(0).cast("bigint")
        self._key = {"doc": doc_id, "variant": variant}

    def texts(self) -> DataFrame:
        """Return one ``(text, doc, variant)`` row per document."""
        texts = self.docs.select(
            "text", *(key.alias(name) for name, key in self._key.items())
        )
        return texts.dropDuplicates(DOCUMENT_KEY) if self._ids_repeat else texts

    def texts_with(self, results_df: DataFrame) -> DataFrame:
        """Inner join ``texts()`` with ``results_df``, returning ``text`` and the result columns."""
        return (
            self.texts()
            .join(disable_broadcast(results_df), DOCUMENT_KEY)
            .select("text", *results_df.columns)
        )

    def attach(self, results_df: DataFrame) -> DataFrame:
        """Left join per-document results onto all rows, adding or replacing the result columns."""
        struct_col = f"_{generate_unique_name()}"
        result_cols = [name for name in results_df.columns if name not in DOCUMENT_KEY]
        join_conditions = [
            key == F.col(struct_col)[name] for name, key in self._key.items()
        ]
        packed_df = disable_broadcast(
            results_df.select(F.struct("*").alias(struct_col))
        )
        joined_df = self.docs.join(packed_df, join_conditions, "left")
        return joined_df.withColumns(
            {name: F.col(struct_col)[name] for name in result_cols}
        ).drop(struct_col)

    def rewrite(
        self,
        spans: DataFrame,
        func: Callable[[pa.Array, pa.Array], Arrays],
        schema: str,
    ) -> DataFrame:
        """Return all rows with the columns ``func`` computes from their text and ``spans``."""
        spans_col = f"_{generate_unique_name()}"
        joined_df = self.attach(spans.withColumnRenamed("spans", spans_col))
        return with_block_columns(joined_df, ["text", spans_col], func, schema).drop(
            spans_col
        )


def merge_spans_by_document(spans: DataFrame) -> DataFrame:
    """Merge ``(doc, variant, start, end)`` spans into one materialized row per document."""

    def merge_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Arrays]:
        # Shift each document into a disjoint range so all spans can be merged in one call.
        base_offsets = np.arange(len(offsets)) << 32
        shift = np.repeat(base_offsets[:-1], np.diff(offsets))
        starts, ends = merge_spans(
            *(shift + batch[bound].to_numpy() for bound in ("start", "end"))
        )
        merged = Spans(starts, ends, np.searchsorted(starts, base_offsets))
        yield [
            *(batch[key].take(offsets[:-1]) for key in DOCUMENT_KEY),
            merged.to_lists(base_offsets),
        ]

    schema = f"doc bigint, variant bigint, spans {Spans.SQL_TYPE}"
    return materialize(map_groups(spans, DOCUMENT_KEY, merge_batch, schema), "spans")

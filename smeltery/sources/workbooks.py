"""Decode uploaded spreadsheets into bronze rows and report on each upload."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from smeltery.functions.text import null_unless_matches
from smeltery.functions.times import add_audit_timestamp
from smeltery.operators.dedup import dedup_earliest
from smeltery.schemas import INT, SHEET_COLUMNS, STRING, TIMESTAMP, columns
from smeltery.session import materialize, repartition_to_cores
from smeltery.sources import xlsx
from smeltery.sources.folders import read_all_files
from smeltery.sources.inputs import read_input

LOADED = "loaded"
MISSING_HEADER = "missing_header"
UNREADABLE = "unreadable"

WORKBOOK_SUFFIX = "xlsx"
HEADERS = SHEET_COLUMNS.names
PLAIN_DECIMAL = r"[+-]?\d+(\.\d+)?"

_BATCH_ROWS = 10_000
_DECODED = columns(
    file_path=STRING,
    uploaded_at=TIMESTAMP,
    digest=STRING,
    outcome=STRING,
    problem=STRING,
    sheet_row=INT,
    **dict.fromkeys(HEADERS, STRING),
)

# Pickle the decoder by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def read_workbooks(
    spark: SparkSession, input_dir: str, folder: str | None = None
) -> DataFrame:
    """Read uploads from the .xlsx files under ``folder`` if given, else from ``workbook_files``."""
    if folder is None:
        return read_input(spark, input_dir, "workbook_files")
    return files_as_uploads(read_all_files(spark, folder, WORKBOOK_SUFFIX))


def files_as_uploads(files: DataFrame) -> DataFrame:
    """Convert files to upload records, using the modification time as ``uploaded_at``."""
    return files.select(
        F.col("path").alias("file_path"),
        F.col("modificationTime").alias("uploaded_at"),
        F.col("content").alias("file_bytes"),
    )


def conform_columns(raw_df: DataFrame) -> DataFrame:
    """Cast ``amount`` to double and drop rows whose sheet columns are all null.

    Amounts that are not plain decimal numbers become null; the other five columns remain strings.
    """
    amount = null_unless_matches("amount", PLAIN_DECIMAL).try_cast("double")
    typed_df = raw_df.withColumn("amount", F.when(F.abs(amount) < float("inf"), amount))
    return typed_df.dropna(how="all", subset=HEADERS)


@dataclass(frozen=True)
class DecodedWorkbooks:
    """One status record per file (with ``outcome`` set), plus one record per loaded sheet row."""

    records: DataFrame

    def sheet_rows(self, ingested_at: datetime | None = None) -> DataFrame:
        """Return bronze rows with their source file path and row number."""
        raw_df = self.records.where(F.isnull("outcome"))
        typed_df = conform_columns(raw_df).select(
            "file_path", "sheet_row", *HEADERS, "uploaded_at"
        )
        return add_audit_timestamp(typed_df, "ingested_at", ingested_at)

    def rejected_files(self) -> DataFrame:
        """Return the files that failed to load, with the rejection reason."""
        rejected_df = self.records.where(F.col("outcome") != LOADED)
        return rejected_df.select("file_path", "uploaded_at", "outcome", "problem")


def load_report(uploads: DataFrame) -> DataFrame:
    """Report each file's outcome, row count, null amounts and any earlier upload it duplicates."""
    decoded = decode_workbooks(uploads, with_digests=True)
    files_df = decoded.records.where(F.isnotnull("outcome"))
    originals_df = dedup_earliest(
        files_df, ["digest"], ["uploaded_at", "file_path"]
    ).select("digest", F.col("file_path").alias("original"))
    counts_df = (
        decoded.sheet_rows()
        .groupBy("file_path")
        .agg(F.count("*").alias("rows"), F.count_if(F.isnull("amount")).alias("nulls"))
    )
    # Materializing makes the originals a plain join input, so Spark can split skewed digests.
    return (
        files_df.join(materialize(originals_df, "original-uploads"), "digest")
        .join(counts_df, "file_path", "left")
        .select(
            "file_path",
            "outcome",
            F.zeroifnull("rows").alias("row_count"),
            F.zeroifnull("nulls").alias("null_amounts"),
            F.nullif("original", "file_path").alias("copy_of"),
        )
    )


def decode_workbooks(
    uploads: DataFrame, with_digests: bool = False
) -> DecodedWorkbooks:
    """Decode each upload once on the executors, reporting corrupt files without failing the job.

    The result is materialized because decoding is far more expensive than any downstream step.
    """
    digest = F.sha2("file_bytes", 256) if with_digests else F.lit(None).cast("string")
    uploads = repartition_to_cores(uploads).select(
        "file_path", "uploaded_at", digest, "file_bytes"
    )
    arrow_schema = to_arrow_schema(_DECODED)

    def to_record_batch(records: Iterable[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(map(list, zip(*records))), schema=arrow_schema)

    def decode_file(
        path: str, uploaded_at: datetime, digest: str | None, content: bytes | None
    ) -> tuple[list[pa.RecordBatch], list[tuple]]:
        """Return full batches and leftover records eagerly, as corruption may only show at EOF."""

        def build_status_record(outcome: str, reason: str | None = None) -> tuple:
            return (
                path,
                uploaded_at,
                digest,
                outcome,
                reason,
                None,
                *[None] * len(HEADERS),
            )

        if content is None:
            return [], [
                build_status_record(
                    UNREADABLE, "hidden from Spark by a leading _ or . in its path"
                )
            ]
        try:
            full_batches, records = [], [build_status_record(LOADED)]
            for row in xlsx.read_columns(content, HEADERS, undated="amount"):
                records.append((path, uploaded_at, None, None, None, *row))
                if len(records) == _BATCH_ROWS:
                    full_batches.append(to_record_batch(records))
                    records = []
            return full_batches, records
        except xlsx.MissingHeaderError:
            return [], [
                build_status_record(MISSING_HEADER, f"row 1 needs {', '.join(HEADERS)}")
            ]
        except MemoryError:
            raise
        except Exception as error:
            # Catch broadly: malformed input can raise many zip, deflate or XML error types.
            return [], [build_status_record(UNREADABLE, ascii(error))]

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for upload in zip(*batch.columns):
                full_batches, records = decode_file(
                    *(value.as_py() for value in upload)
                )
                yield from full_batches
                buffer += records
                if len(buffer) >= _BATCH_ROWS:
                    yield to_record_batch(buffer)
                    buffer = []
        if buffer:
            yield to_record_batch(buffer)

    return DecodedWorkbooks(
        materialize(uploads.mapInArrow(decode_partition, _DECODED), "workbooks")
    )

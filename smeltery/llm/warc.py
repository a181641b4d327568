"""Write pages to WARC archives and read archives of any size in parallel.

Tasks open the files through ``pyarrow.fs``, so the folder must be on storage it can access from
every executor: a shared mount, S3, GCS, Azure or HDFS.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import HadoopFileSystem
from smeltery.llm.blocks import Arrays, map_batches
from smeltery.llm.boundary_chain import find_reachable_splits, mark_reachable_candidates
from smeltery.llm.corpus import materialize
from smeltery.llm.warc_format import ArchiveSplit, resolve_file_system, format_record

# For payloads below this size, a revisit record saves no space.
MIN_REVISIT_BYTES = 100
SPLIT_BYTES = 2**22

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Maps each output column to the WARC header field it is read from.
_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "declared_digest": "warc-payload-digest",
    "page_id": "page-id",
}
_RECORD_SCHEMA = (
    f"path string, offset bigint, {' string, '.join(_FIELDS)} string, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    compress: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    timestamp: datetime | None = None,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row; return each file's path and record count.

    The payload is the UTF-8 encoded html, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a response
    and the rest as revisit records that refer to it. Null ids sort last, and rows tied for the
    smallest id are all responses. A null url is written as ``about:blank``. Other columns are
    ignored, and empty input produces no files.

    The folder must contain no files. Each task writes a hidden temporary file and renames it on
    completion, so task retries leave no partial or duplicate archives.
    """
    file_system = HadoopFileSystem(pages.sparkSession, folder)
    if file_system.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    file_system.make_folder(folder)

    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    originals = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    pages = pages.join(
        materialize(originals.drop("copies"), "originals"), "digest", "left"
    )
    date = (
        (timestamp or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_file, file_system.qualified(folder), date, compress
    )
    return materialize(
        map_batches(pages, write_partition, "path string, records bigint"), "archives"
    )


def read_archives(
    spark: SparkSession,
    folder: str,
    split_bytes: int = SPLIT_BYTES,
    allow_damage: bool = False,
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``folder``, returning one row per record.

    Each row has the file's ``path``, the record's ``offset``, the main header fields and the
    ``payload``, which for an HTTP message is its body. Payload content that resembles a record is
    never parsed as one (see ``boundary_chain``). Payloads are not shuffled.

    A truncated or corrupt file raises an error. With ``allow_damage``, the records before the
    corruption are returned instead.
    """
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    files = (
        spark.read.format("binaryFile")
        .options(**options)
        .load(folder)
        .select("path", "length")
    )
    splits = find_reachable_splits(files, split_bytes)
    records = map_batches(splits, partial(_read_splits, allow_damage), _RECORD_SCHEMA)
    return records.withColumn("page_id", F.col("page_id").try_cast("bigint"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each response and revisit record with the size and SHA-256 of its resolved payload.

    Both are computed from the actual payload rather than taken from the headers. For a revisit,
    ``refers_to`` becomes the ``page_id`` of the referenced response. All three columns are null if
    that response is missing.
    """
    is_response = F.col("record_type") == "response"
    summaries = records.where(F.col("record_type").isin("response", "revisit")).select(
        "page_id",
        "record_type",
        F.when(is_response, F.col("record_id"))
        .otherwise(F.col("refers_to"))
        .alias("response_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    summaries = materialize(summaries, "record-summaries")
    responses = summaries.where(is_response)
    response_lookup = responses.dropDuplicates(["response_id"]).select(
        "response_id",
        "payload_bytes",
        "payload_digest",
        F.col("page_id").alias("refers_to"),
    )
    revisits = summaries.where(~is_response).select(
        "page_id", "record_type", "response_id"
    )
    revisits = revisits.join(
        materialize(response_lookup, "responses"), "response_id", "left"
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _write_file(
    folder: str, date: str, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Arrays]:
    if (first_batch := next(batches, None)) is None:
        return
    file_system, root = resolve_file_system(folder)
    file_name = f"pages-{TaskContext.get().partitionId():05}.warc{'.gz' * compress}"
    temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
    record_count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        for batch in chain([first_batch], batches):
            for page in batch.to_pylist():
                file.write(format_record(*_build_page_record(date, **page), compress))
            record_count += batch.num_rows
    file_system.move(temp_path, f"{root}/{file_name}")
    yield [[f"{folder}/{file_name}"], [record_count]]


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> tuple[dict, bytes]:
    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{record_page_id}:{digest}').urn}>"

    is_revisit = original not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return fields, _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)


def _read_splits(
    allow_damage: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[Arrays]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            split = batch.slice(row_index, 1).to_pylist()[0]
            if rows := list(_read_split(allow_damage, **split)):
                yield list(zip(*rows))


def _read_split(
    allow_damage: bool,
    path: str,
    start: int,
    end: int,
    offsets: list[int],
    successors: list[int],
    entry: int,
) -> Iterator[tuple]:
    offsets, successors = np.array([offsets, successors], np.int64)
    is_reachable = mark_reachable_candidates(offsets, successors, entry)
    verified_end = successors[is_reachable].max(initial=entry)
    if verified_end < end and not allow_damage:
        raise ValueError(f"{path} has no whole WARC record at offset {verified_end}")
    with closing(ArchiveSplit(path, start, end)) as split:
        for offset, next_offset in zip(
            offsets[is_reachable].tolist(), successors[is_reachable].tolist()
        ):
            for fields, block in split.records(offset, next_offset):
                is_http = fields.get("content-type", "").startswith("application/http")
                payload = block.partition(b"\r\n\r\n")[2] if is_http else block
                yield path, offset, *map(fields.get, _FIELDS.values()), payload

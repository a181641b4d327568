"""WARC record framing (ISO 28500), either uncompressed or with one gzip member per record."""

import re
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import regex
from pyarrow import fs

_BLANK_LINE = b"\r\n\r\n"
_HEADER = regex.compile(rb"WARC/1\.[01]\r\n(?:(?:[^\s:]++:|[ \t])[^\r\n]*+\r\n)++\r\n")
_CONTENT_LENGTH = re.compile(rb"(?i)\r\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r\n")
_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_READ_BYTES = 8192


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path for use in a task."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@"))


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([header, _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, 1, _GZIP_WBITS) if compress else record


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Parse consecutive records into header fields (keyed by lowercase name) and content blocks."""
    start = 0
    while start < len(data):
        header = _HEADER.match(data, start)
        length_match = header and _CONTENT_LENGTH.search(header[0])
        if not length_match:
            raise ValueError(
                "a gzip member holds something other than whole WARC records"
            )
        lines = re.sub(r"\r\n[ \t]+", " ", header[0].decode(errors="replace")).split(
            "\r\n"
        )[1:-2]
        field_parts = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip() for name, _, value in field_parts}
        end = header.end() + int(length_match[1])
        yield fields, data[header.end() : end]
        start = end + len(_BLANK_LINE)


class ArchiveSplit:
    """A byte range of an archive. A record that starts in the range may end beyond it."""

    def __init__(self, uri: str, start: int, end: int):
        file_system, path = resolve_file_system(uri)
        self._file = file_system.open_input_file(path)
        self._is_compressed = path.lower().endswith(".gz")
        self._start, self._end = start, end
        self._held = self._read_file(start, end - start + _READ_BYTES)

    def close(self) -> None:
        self._file.close()

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of candidate records, possibly with false positives."""
        magic = _GZIP_MAGIC if self._is_compressed else _PLAIN_MAGIC
        find_end = self._member_end if self._is_compressed else self._record_end
        for match in re.finditer(re.escape(magic), self._held):
            offset = self._start + match.start()
            if offset < self._end and (next_offset := find_end(offset)):
                yield offset, next_offset

    def records(
        self, offset: int, next_offset: int
    ) -> Iterator[tuple[dict[str, str], bytes]]:
        data = self._read(offset, next_offset - offset)
        return parse_records(
            zlib.decompress(data, _GZIP_WBITS) if self._is_compressed else data
        )

    def _record_end(self, offset: int) -> int | None:
        read_size = _READ_BYTES
        while header := _HEADER.match(
            data := self._read(offset, read_size), partial=True
        ):
            if not header.partial:
                length_match = _CONTENT_LENGTH.search(header[0])
                end = length_match and offset + header.end() + int(length_match[1])
                return end + 4 if end and self._read(end, 4) == _BLANK_LINE else None
            if len(data) < read_size:
                break
            read_size *= 4
        return None

    def _member_end(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        prefix = b""
        try:
            while not decompressor.eof and _PLAIN_MAGIC.startswith(prefix):
                if not (data := self._read(offset, _READ_BYTES)):
                    return None
                prefix = (prefix + decompressor.decompress(data))[: len(_PLAIN_MAGIC)]
                offset += len(data)
        except zlib.error:
            return None
        return (
            offset - len(decompressor.unused_data) if prefix == _PLAIN_MAGIC else None
        )

    def _read(self, offset: int, size: int) -> bytes:
        buffer_offset = offset - self._start
        if buffer_offset + size <= len(self._held):
            return self._held[buffer_offset : buffer_offset + size]
        return self._read_file(offset, size)

    def _read_file(self, offset: int, size: int) -> bytes:
        size = min(size, self._file.size() - offset)
        return self._file.read_at(size, offset) if size > 0 else b""

"""Test WARC round trips. The pages and the forged records embedded in them are synthetic."""

import gzip
from collections import Counter

import pytest
from pyspark.errors import PythonException

from smeltery.llm.warc import read_archives, resolve_revisits, write_archives
from smeltery.llm.warc_format import ArchiveSplit, format_record
from tests.llm.corpora import documents
from tests.llm.plain import expected_warc_records

PAGES_SCHEMA = "page_id bigint, url string, html string"
FORGED_RECORD = format_record(
    {"WARC-Type": "response", "Page-ID": 666}, b"forged", compress=False
)


@pytest.mark.parametrize("compress, split_bytes", [(False, 2000), (True, 2**22)])
def test_round_trip_preserves_pages_and_ignores_forged_records(
    spark, tmp_path, compress, split_bytes
):
    htmls = [
        "é" * 50,
        "x" * 99,
        FORGED_RECORD.decode() * 60,
        None,
        "",
        "WARC/1.1\r\n\r\n",
    ] * 2
    pages = [(20 - n, f"http://example.com/{n}", html) for n, html in enumerate(htmls)]
    pages += [
        pages[0],
        pages[6],
        (None, None, htmls[0]),
        (30, "a b\r\nPage-ID: 7" * 900, "y"),
    ]
    pages_df = documents(
        spark, [(*page, 1) for page in pages], f"{PAGES_SCHEMA}, digest int"
    )
    archive_dir = str(tmp_path / "with space%20")
    files = write_archives(pages_df, archive_dir, compress).collect()
    assert sum(file.records for file in files) == len(pages)
    actual = resolve_revisits(read_archives(spark, archive_dir, split_bytes)).collect()
    assert Counter(map(tuple, actual)) == expected_warc_records(pages)
    with pytest.raises(FileExistsError):
        write_archives(pages_df, archive_dir)


def test_rejects_forged_records_aligned_with_real_records_or_nested_in_gzip_members(
    spark, tmp_path
):
    # With its trailer stripped, the forged record ends at the enclosing record's trailer, so both
    # point to the same next record.
    blocks = [FORGED_RECORD[:-4], b"second", gzip.compress(FORGED_RECORD) * 3]
    records = [
        format_record({"WARC-Type": "resource"}, block, compress=False)
        for block in blocks
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(gzip.compress(record, 0) for record in records)
    )
    for file in tmp_path.iterdir():
        assert len(list(ArchiveSplit(file.as_uri(), 0, 10**6).candidates())) > len(
            blocks
        )
    actual = read_archives(spark, str(tmp_path), split_bytes=53).collect()
    assert Counter(record.payload for record in actual) == Counter(blocks * 2)


def test_truncated_file_raises_unless_allow_damage_is_set(spark, tmp_path):
    # Deliberately truncate the last record.
    (tmp_path / "cut.warc").write_bytes((FORGED_RECORD * 3)[:-9])
    with pytest.raises(PythonException, match=f"offset {2 * len(FORGED_RECORD)}"):
        read_archives(spark, str(tmp_path)).collect()
    assert read_archives(spark, str(tmp_path), allow_damage=True).count() == 2

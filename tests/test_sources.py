import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from smeltery.schemas import SchemaError
from smeltery.sources import payloads, workbooks, xlsx
from smeltery.sources.inputs import read_input
from smeltery.sources.order_batches import unreadable_order_times
from smeltery.sources.workbooks import decode_workbooks, load_report, read_workbooks
from tests.support.compare import collect_sorted_rows
from tests.support.inputs import (
    DAY_1,
    DAY_2,
    make_api_user,
    make_arrow_table,
    batch_record,
    make_page,
    table,
    make_upload,
)
from tests.support.workbooks import HEADERS, Cell, workbook

SAMPLE_SHEET_ROW = ["W-1", "Odo", "Books", 12.5, "2026-03-01", "Alder"]


def test_read_input_raises_on_missing_column(spark, tmp_path):
    batches = make_arrow_table("order_batches", [batch_record(1, "a")]).drop_columns(
        "amount"
    )
    pq.write_table(batches, tmp_path / "order_batches.parquet")
    with pytest.raises(SchemaError, match="missing columns amount"):
        read_input(spark, str(tmp_path), "order_batches")


def test_reports_unparseable_order_timestamps_but_not_nulls(spark):
    timestamps = ["2026-03-01 00:00:00 UTC", "soon", None]
    records = [
        batch_record(n, "a", order_timestamp=ts) for n, ts in enumerate(timestamps)
    ]
    report_df = unreadable_order_times(table(spark, "order_batches", records))
    assert collect_sorted_rows(report_df) == [(1, "a", DAY_2, "soon")]


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        (" a <&>\r\n", " a <&>\r\n"),
        ("", ""),
        (17015637.0, "17015637"),
        (1e21, "1000000000000000000000"),
        (1.5e-7, "0.00000015"),
        (-0.0, "0"),
        (Cell("", "<v>0.10000000000000001</v>"), "0.1"),
        (date(2026, 10, 1), "2026-10-01"),
        (Cell('s="2"', "<v>46296.99</v>"), "2026-10-01"),
        (Cell('s="1"', "<v>59</v>"), "1900-02-28"),
        (Cell('s="1"', "<v>1e12</v>"), "1000000000000"),
        (Cell('s="3"', "<v>46296</v>"), "46296"),
        (Cell('s="4"', "<v>3</v>"), "3"),
        (Cell("", "<f>1/2</f><v>0.5</v>"), "0.5"),
        (Cell('t="str"', '<f>""</f><v></v>'), ""),
        (
            Cell(
                't="inlineStr"',
                "<is><r><t>a</t></r><r><t>b</t></r><rPh><t>c</t></rPh></is>",
            ),
            "ab",
        ),
        (Cell('t="b"', "<v>1</v>"), "TRUE"),
        (Cell('t="d"', "<v>2026-10-01T08:00:00</v>"), "2026-10-01"),
        (Cell('t="e"', "<v>#N/A</v>"), None),
        (Cell("", "<f>A1</f>"), None),
        (Cell('s="3"', ""), None),
        (None, None),
    ],
)
def test_converts_cell_to_text(cell, text):
    assert list(xlsx.read_columns(workbook([[cell]], ["a"]), ["a"], undated="")) == [
        (2, text)
    ]


def test_supports_1904_date_system():
    content = workbook(
        [[Cell('s="1"', "<v>1</v>")]], ["a"], settings='<workbookPr date1904="1"/>'
    )
    assert list(xlsx.read_columns(content, ["a"], undated="")) == [(2, "1904-01-02")]


def test_reads_columns_from_first_sheet_by_leftmost_matching_header():
    content = workbook(
        [None, ["1", "2", "3", "4"]], ["b", "note", "a", "b"], second_tab=True
    )
    assert list(xlsx.read_columns(content, ["a", "b"], undated="")) == [(3, "3", "1")]
    with pytest.raises(xlsx.MissingHeaderError):
        list(xlsx.read_columns(content, ["a", "B"], undated=""))


def test_parses_amounts_only_from_numbers_or_plain_decimal_text(spark):
    cells = [3, "-12.50", date(1900, 4, 9)]
    cells += ["1,5", " 1", "1e3", "NaN", "9" * 400, Cell("", "<v>NaN</v>")]
    content = workbook(
        [["id", None, None, cell] for cell in cells] + [[None, None, None, "n/a"]]
    )
    sheet_df = decode_workbooks(
        table(spark, "workbook_files", [make_upload("a", content)])
    ).sheet_rows()
    amounts = [
        amount
        for _, amount in collect_sorted_rows(sheet_df.select("sheet_row", "amount"))
    ]
    assert amounts == [3.0, -12.5, 100.0] + [None] * 6


def test_corrupt_workbooks_are_rejected_without_failing_the_load(spark):
    # Build truncated and bit-flipped copies of a valid workbook.
    valid = workbook([SAMPLE_SHEET_ROW] * 3)
    rng = random.Random(5)
    corrupted = [valid[:length] for length in range(0, len(valid), 97)]
    for offset in rng.sample(range(len(valid)), 300):
        corrupted.append(
            valid[:offset] + bytes([valid[offset] ^ 0x55]) + valid[offset + 1 :]
        )
    uploads = [
        make_upload(f"{i}.xlsx", content)
        for i, content in enumerate([valid, *corrupted])
    ]
    decoded = decode_workbooks(table(spark, "workbook_files", uploads))

    report_rows = load_report(table(spark, "workbook_files", uploads)).collect()
    assert len(report_rows) == len(uploads)
    assert {(row.outcome, row.row_count) for row in report_rows} == {
        ("loaded", 3),
        ("unreadable", 0),
    }
    assert collect_sorted_rows(decoded.sheet_rows().select(*HEADERS).distinct()) == [
        tuple(SAMPLE_SHEET_ROW)
    ]
    rejected_paths = {
        row.file_path for row in decoded.rejected_files().dropna().collect()
    }
    assert rejected_paths == {
        row.file_path for row in report_rows if row.outcome == "unreadable"
    }


def test_reads_workbooks_from_directory(spark, tmp_path):
    (tmp_path / "march").mkdir()
    (tmp_path / "march" / "desk orders.XLSX").write_bytes(workbook([SAMPLE_SHEET_ROW]))
    (tmp_path / "notes.txt").write_text("not a workbook")
    (tmp_path / "march" / "empty 1%.xlsx").touch()
    (tmp_path / "_hidden.xlsx").write_bytes(workbook([SAMPLE_SHEET_ROW]))
    decoded = decode_workbooks(read_workbooks(spark, "unused", folder=str(tmp_path)))
    assert collect_sorted_rows(decoded.sheet_rows().select("file_path", *HEADERS)) == [
        (f"file:{tmp_path}/march/desk orders.XLSX", *SAMPLE_SHEET_ROW)
    ]
    assert collect_sorted_rows(
        decoded.rejected_files().dropna().select("file_path", "outcome")
    ) == [
        (f"file:{tmp_path}/_hidden.xlsx", "unreadable"),
        (f"file:{tmp_path}/march/empty 1%.xlsx", "unreadable"),
    ]


def test_reads_all_rows_when_sheet_exceeds_batch_size(spark, monkeypatch):
    monkeypatch.setattr(workbooks, "_BATCH_ROWS", 4)
    uploads = [
        make_upload(str(size), workbook([SAMPLE_SHEET_ROW] * size))
        for size in (1, 3, 4, 11)
    ]
    sheet_df = decode_workbooks(table(spark, "workbook_files", uploads)).sheet_rows()
    assert collect_sorted_rows(sheet_df.groupBy("file_path").count()) == [
        ("1", 1),
        ("11", 11),
        ("3", 3),
        ("4", 4),
    ]


def get_flattened_values(spark, json_elements, column: str) -> list:
    pages_df = table(
        spark, "user_payloads", [make_page(1, f"[{','.join(json_elements)}]")]
    )
    users_df = payloads.parse_pages(pages_df).users().select("element_index", column)
    return [value for _, value in collect_sorted_rows(users_df)]


def test_parses_ids_only_from_integers_or_digit_strings(spark):
    valid = {"12": 12, "-3": -3, '"007"': 7, str(2**63 - 1): 2**63 - 1}
    invalid = [str(2**63), f'"{2**63}"', '"-3"', '" 5"', '"5\\n"']
    invalid += ["5.0", "5e0", "true", "[5]", "null"]
    expected = valid | dict.fromkeys(invalid, 0)
    assert get_flattened_values(
        spark, [f'{{"id": {v}}}' for v in expected], "id"
    ) == list(expected.values())


def test_string_field_preserves_json_scalar_text(spark):
    scalars = ["1.50", "1.0", "1e3", "-0", "12", "9" * 50, "false"]
    expected = {value: value for value in scalars} | {
        "null": "",
        "[1]": "",
        '{"a": 1}': "",
    }
    expected |= {'" O\'D \\u00f6\\n"': " O'D ö\n", '"{\\"a\\": 1.50}"': '{"a": 1.50}'}
    names = get_flattened_values(
        spark, [f'{{"name": {value}}}' for value in expected], "name"
    )
    assert names == list(expected.values())


def test_malformed_field_does_not_affect_other_fields(spark):
    json_elements = [
        '{"address": "x", "company": {"name": "Acme"}}',
        '{"Company": {"name": "Acme"}}',
        '{"company": [{"name": "Acme"}]}',
        '{"company": "{\\"name\\": \\"Acme\\"}"}',
        '{"id": 1, "id": 2, "company": {"name": "Twice"}}',
        '"{}"',
    ]
    assert get_flattened_values(spark, json_elements, "company_name") == [
        "Acme",
        "",
        "",
        "",
        "Twice",
    ]


def test_rejected_pages_include_rejection_reason(spark):
    pages = [
        make_page(1, []),
        make_page(2, "[1"),
        make_page(3, None),
        make_page(4, [], http_status=502),
    ]
    pages.append(make_page(5, None, http_status=None))
    rejected_df = payloads.parse_pages(
        table(spark, "user_payloads", pages)
    ).rejected_pages()
    assert collect_sorted_rows(rejected_df) == [
        (2, DAY_1, 200, "unreadable"),
        (3, DAY_1, 200, "unreadable"),
        (4, DAY_1, 502, "failed"),
        (5, DAY_1, None, "failed"),
    ]


def test_reads_pages_from_directory(spark, tmp_path):
    (tmp_path / "one.json").write_text(
        make_page(1, [make_api_user(1), make_api_user(2)])["payload"] + "\n"
    )
    (tmp_path / "TWO.JSON").write_text('[\n{"id": 3}\n]')
    (tmp_path / "cut.json").write_text("[{")
    (tmp_path / "empty.json").touch()
    (tmp_path / "_hidden.json").write_text("[]")
    pages_df = payloads.read_pages(spark, "unused", folder=str(tmp_path))
    users_df = payloads.parse_pages(pages_df).users().select("id", "city")
    assert collect_sorted_rows(users_df) == [(1, "Alder"), (2, "Alder"), (3, "")]
    assert payloads.parse_pages(pages_df).rejected_pages().count() == 3


def test_loads_valid_pages_with_oversized_unknown_fields(spark):
    oversized_fields = [
        f'"note": "{"x" * 21_000_000}"',
        f'"{"k" * 60_000}": 1',
        f'"note": {"[" * 20_000}{"]" * 20_000}',
        f'"note": [{"9" * 1200}]',
        f'"note": {"9" * 1200}',
    ]
    user_fields = (
        '"id": "007", "name": 1.50, "email": "\\u00e9", "address": {"city": "Alder"}'
    )
    bodies = [
        f'[{{{field}, {user_fields}}}, null, {{"id": "-3"}}]'
        for field in oversized_fields
    ]
    pages = [
        make_page(page_id, body)
        for page_id, body in enumerate([*bodies, f"{bodies[1][:-1]},]"])
    ]
    parsed = payloads.parse_pages(table(spark, "user_payloads", pages))
    assert collect_sorted_rows(
        parsed.users().drop("ingested_at", "username", "company_name")
    ) == [
        row
        for page_id in range(5)
        for row in [(page_id, 0, 7, "1.50", "é", "Alder"), (page_id, 2, 0, "", "", "")]
    ]
    assert collect_sorted_rows(parsed.rejected_pages()) == [
        (5, DAY_1, 200, "unreadable")
    ]
    assert collect_sorted_rows(parsed.load_report()) == [(DAY_1, 6, 0, 1, 10, 5, 5, 5)]

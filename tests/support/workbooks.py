"""Build small .xlsx files and read them with a parser independent of the library."""

import html
import io
import re
import zipfile
from dataclasses import dataclass
from datetime import date, timedelta
from xml.sax.saxutils import escape

import numpy as np

HEADERS = ("order_id", "customer_name", "category", "amount", "order_date", "city")

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_EXCEL_EPOCH = date(1899, 12, 30)

# Cell styles 1 and 2 format dates, 3 formats money and 4 a number with a "days" suffix.
_STYLES_XML = (
    f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts><cellXfs>'
    + "".join(f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 164, 4, 165))
    + "</cellXfs></styleSheet>"
)


@dataclass(frozen=True)
class Cell:
    """A cell defined by its raw XML attributes and content."""

    attributes: str
    content: str


def workbook(
    rows, headers=HEADERS, *, inline=False, second_tab=False, settings=""
) -> bytes:
    """Build an .xlsx file with `rows` on its first sheet. None omits a cell or an entire row."""
    shared_strings = []

    def render_cell(address: str, value) -> str:
        if isinstance(value, str):
            text_xml = (
                f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'
            )
            shared_strings.append(f"<si>{text_xml}</si>")
            shared_cell = Cell('t="s"', f"<v>{len(shared_strings) - 1}</v>")
            value = (
                Cell('t="inlineStr"', f"<is>{text_xml}</is>") if inline else shared_cell
            )
        elif isinstance(value, date):
            value = Cell('s="1"', f"<v>{(value - _EXCEL_EPOCH).days}</v>")
        elif not isinstance(value, Cell):
            value = Cell("", f"<v>{value!r}</v>")
        return f'<c r="{address}" {value.attributes}>{value.content}</c>'

    def render_row(row_num: int, row) -> str:
        cells = (
            render_cell(f"{chr(65 + i)}{row_num}", v)
            for i, v in enumerate(row)
            if v is not None
        )
        return f'<row r="{row_num}">{"".join(cells)}</row>'

    def render_sheet(sheet_rows) -> str:
        body = "".join(
            render_row(n, row)
            for n, row in enumerate(sheet_rows, start=1)
            if row is not None
        )
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'

    def render_relationships(*targets: tuple[str, str]) -> str:
        entries = "".join(
            f'<Relationship Id="rId{rel_id}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets, start=1)
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{entries}</Relationships>'

    sheets = {"sheet1.xml": render_sheet([headers, *rows])}
    if second_tab:
        sheets = {
            "sheet2.xml": sheets["sheet1.xml"],
            "sheet1.xml": render_sheet([HEADERS, ["draft"] * 6]),
        }
    sheets_xml = "".join(
        f'<sheet name="Tab {n}" r:id="rId{n}"/>' for n in range(1, len(sheets) + 1)
    )
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">'
        f"{settings}<sheets>{sheets_xml}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": render_relationships(
            *(("worksheet", f"worksheets/{name}") for name in sheets),
            ("styles", "styles.xml"),
            ("sharedStrings", "/xl/sharedStrings.xml"),
        ),
        "xl/styles.xml": _STYLES_XML,
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
        **{f"xl/worksheets/{name}": text for name, text in sheets.items()},
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def read_workbook(content: bytes) -> tuple[str, list[dict]]:
    """Return a workbook's load status and typed rows. Assumes styles 1 and 2 are its date styles."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return "unreadable", []
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        rf'Id="{rel_id}"[^>]*Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )

    cells_by_row = {}
    cells = re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>]*)>(.*?)</c>', parts[f"xl/{sheet_path}"], re.DOTALL
    )
    for column, row_num, attributes, body in cells:
        cells_by_row.setdefault(int(row_num), {})[column] = _parse_cell_value(
            attributes, body, shared_strings
        )

    columns = {
        header: column for column, header in reversed(cells_by_row.pop(1, {}).items())
    }
    if not set(HEADERS) <= set(columns):
        return "missing_header", []
    typed_rows = {
        n: {h: _cast_cell_value(h, row.get(columns[h])) for h in HEADERS}
        for n, row in cells_by_row.items()
    }
    return "loaded", [
        {"sheet_row": row_num, **row}
        for row_num, row in typed_rows.items()
        if set(row.values()) != {None}
    ]


def _parse_cell_value(
    attributes: str, body: str, shared_strings: list[str]
) -> str | tuple[float, bool] | None:
    """Return a string, a (number, is_date) tuple, or None for an empty or error cell."""
    value_match = re.search("<v>(.*?)</v>", body, re.DOTALL)
    if 't="s"' in attributes or 't="inlineStr"' in attributes:
        text_xml = shared_strings[int(value_match[1])] if value_match else body
        return html.unescape(
            "".join(re.findall("<t(?: [^>]*)?>(.*?)</t>", text_xml, re.DOTALL))
        )
    if value_match is None or 't="e"' in attributes:
        return None
    if 't="str"' in attributes:
        return html.unescape(value_match[1])
    return float(value_match[1]), bool(re.search('s="[12]"', attributes))


def _cast_cell_value(
    header: str, value: str | tuple[float, bool] | None
) -> str | float | None:
    if isinstance(value, tuple):
        number, is_date = value
        if header == "amount":
            return number
        date_value = _EXCEL_EPOCH + timedelta(days=int(number)) if is_date else None
        return str(date_value or np.format_float_positional(number, trim="-"))
    if header == "amount":
        return (
            float(value)
            if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value or "")
            else None
        )
    return value

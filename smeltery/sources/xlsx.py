"""Extract cell text from an .xlsx file, a zip archive of XML parts (ECMA-376).

Spark has no reader for the format, so this runs in Python workers. It uses only the standard
library and leaves type casting, filtering and reporting to Spark.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from decimal import Decimal
from xml.etree.ElementTree import Element, fromstring, iterparse

# IDs of the built-in date number formats, including the East Asian ones.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 55), 57, 58}
# Format code tokens to ignore in date detection: quoted text, bracketed modifiers and escapes.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')


class MissingHeaderError(Exception):
    """Raised when the first row of an otherwise valid workbook lacks a required header."""


def read_columns(
    content: bytes, headers: Sequence[str], undated: str
) -> Iterator[tuple]:
    """Yield ``(row number, *cell texts)`` for each row below row 1 of the first sheet.

    Date-formatted numbers are converted to ISO dates, except in the column named by ``undated``.
    A corrupt file or missing header raises an exception; discard any rows yielded before it.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        if corrupt_member := archive.testzip():
            raise zipfile.BadZipFile(f"bad checksum in {corrupt_member}")
        sheet, header_indexes = _FirstSheet(archive), {}
        for row_number, cells in sheet.rows():
            if row_number == 1:
                for col_index in sorted(cells):
                    header_indexes.setdefault(sheet.text(cells[col_index]), col_index)
            else:
                yield row_number, *(
                    sheet.text(cells.get(header_indexes.get(h)), h != undated)
                    for h in headers
                )
    if not header_indexes.keys() >= set(headers):
        raise MissingHeaderError


class _FirstSheet:
    """Reader for a workbook's first sheet that resolves shared strings and cell styles."""

    def __init__(self, archive: zipfile.ZipFile):
        self._archive = archive
        workbook_part = self._links("")["officeDocument"]
        workbook = fromstring(archive.read(workbook_part))
        rels = self._links(workbook_part)
        self._ns = workbook.tag.removesuffix("workbook")

        sheet_attrs = workbook.find("{*}sheets/{*}sheet").attrib
        self._sheet_part = rels[
            [value for key, value in sheet_attrs.items() if key.endswith("}id")][0]
        ]
        self._counts_from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.findall("{*}workbookPr")
        )
        strings, styles = (
            (
                fromstring(archive.read(rels[rel_type]))
                if rel_type in rels
                else Element(rel_type)
            )
            for rel_type in ("sharedStrings", "styles")
        )
        self._strings = [
            self._joined_runs(item) for item in strings.findall(self._ns + "si")
        ]
        self._date_styles = _date_styles(styles)

    def rows(self) -> Iterator[tuple[int, dict[int, Element]]]:
        """Yield each row's number and cells by column. Omitted positions are inferred in order."""
        row_number, row_tag = 0, self._ns + "row"
        with self._archive.open(self._sheet_part) as part:
            for _, row in iterparse(part):
                if row.tag == row_tag:
                    row_number, col_index, cells = (
                        int(row.get("r", row_number + 1)),
                        0,
                        {},
                    )
                    for cell in row.findall(self._ns + "c"):
                        col_index = _column_number(cell.get("r", "")) or col_index + 1
                        cells[col_index] = cell
                    yield row_number, cells
                    row.clear()

    def text(self, cell: Element | None, parse_dates: bool = True) -> str | None:
        if cell is None:
            return None
        cell_type = cell.get("t", "n")
        value = cell.findtext(self._ns + "v")
        if cell_type == "inlineStr":
            item = cell.find(self._ns + "is")
            return None if item is None else self._joined_runs(item)
        if cell_type == "str":
            return value
        if not value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "b":
            return "TRUE" if value == "1" else "FALSE"
        if cell_type == "d":
            return value.partition("T")[0]
        number = float(value)
        iso_date = (
            self._day(number)
            if parse_dates and cell.get("s", "0") in self._date_styles
            else None
        )
        return iso_date or f"{Decimal(repr(number + 0.0)).normalize():f}"

    def _day(self, serial: float) -> str | None:
        if self._counts_from_1904:
            epoch = date(1904, 1, 1)
        else:
            # The 1900 date system includes a nonexistent 29 February 1900 (serial 60).
            epoch = date(1899, 12, 31 if 0 < serial < 60 else 30)
        try:
            return (epoch + timedelta(days=serial // 1)).isoformat()
        except (OverflowError, ValueError):
            return None

    def _joined_runs(self, item: Element) -> str:
        """Concatenate plain and rich text runs, excluding phonetic hints."""
        runs = (item, *item.findall(self._ns + "r"))
        return "".join(run.findtext(self._ns + "t", "") for run in runs)

    def _links(self, part: str) -> dict[str, str]:
        """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        rels = {}
        for rel in fromstring(
            self._archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        ):
            target = posixpath.normpath(
                posixpath.join(folder, rel.get("Target"))
            ).lstrip("/")
            rels[rel.get("Id")] = rels[posixpath.basename(rel.get("Type"))] = target
        return rels


def _date_styles(styles: Element) -> set[str]:
    """Return the indexes of the cell styles that format numbers as dates."""
    is_date_format = {str(format_id): True for format_id in _DATE_FORMAT_IDS}
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date_format[custom_format.get("numFmtId")] = bool(
            re.search("[dy]|mmm", code, re.IGNORECASE)
        )
    cell_styles = enumerate(styles.findall("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if is_date_format.get(style.get("numFmtId"))
    }


def _column_number(address: str) -> int:
    """Return the 1-based column number: 1 for ``A7``, 27 for ``AA7``, 0 for an empty address."""
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number

"""Read raw cell values from a workbook's first sheet. This code runs on the executors.

Header matching, type conversion and error reporting are handled by Spark expressions.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

TEXT = "t"
NUMBER = "n"
DATE = "d"
BOOLEAN = "b"
EMPTY = " "
MAX_COLUMNS = 16_384

# Built-in number formats for dates and times (ECMA-376 part 1, section 18.8.30).
_DATE_FORMAT_IDS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
    *range(71, 82),
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


class UnreadableWorkbookError(Exception):
    """Raised when the content is corrupt or is not a workbook."""


class SheetRow(NamedTuple):
    """A non-empty row: its number, its cells starting at column A, and one type code per cell."""

    number: int
    cells: list[str | None] | None
    kinds: str


def read_first_sheet(content: bytes) -> tuple[list[SheetRow], bool]:
    """Return the first sheet's non-empty rows and whether it uses the 1904 date system."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            workbook_path = _read_relationships(archive, "").get(
                "officeDocument", "xl/workbook.xml"
            )
            workbook = ElementTree.fromstring(archive.read(workbook_path))
            rels = _read_relationships(archive, workbook_path)
            sheet = workbook.findall("{*}sheets/{*}sheet")[0]
            (rel_id,) = [value for name, value in sheet.items() if name.endswith("}id")]
            string_items = _iter_elements(archive, rels.get("sharedStrings"), "si")
            shared_strings = [_extract_rich_text(item) for item in string_items]
            date_styles = _read_date_styles(archive, rels.get("styles"))
            rows = list(
                _parse_rows(
                    _iter_elements(archive, rels[rel_id], "row"),
                    shared_strings,
                    date_styles,
                )
            )
    except _CORRUPT_WORKBOOK_ERRORS as error:
        raise UnreadableWorkbookError(f"{type(error).__name__}: {error}") from error
    properties = workbook.findall("{*}workbookPr")
    return rows, any(prop.get("date1904") in ("1", "true") for prop in properties)


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both ID and type."""
    directory, name = posixpath.split(part)
    rels_path = posixpath.join(directory, "_rels", f"{name}.rels")
    rels = {}
    if rels_path in archive.namelist():
        for rel in ElementTree.fromstring(archive.read(rels_path)):
            target = posixpath.normpath(
                posixpath.join(directory, rel.attrib["Target"])
            ).lstrip("/")
            rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = (
                target
            )
    return rels


def _iter_elements(
    archive: zipfile.ZipFile, part: str | None, tag: str
) -> Iterator[Element]:
    """Stream a part's ``tag`` elements, clearing each after use to free memory."""
    if part is None:
        return
    suffix = "}" + tag
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _extract_rich_text(item: Element) -> str:
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _read_date_styles(archive: zipfile.ZipFile, part: str | None) -> set[str]:
    """Return the indices of the cell styles that format numbers as dates."""
    if part is None:
        return set()
    styles = ElementTree.fromstring(archive.read(part))
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", "")).lower()
        is_date[int(custom_format.attrib["numFmtId"])] = any(
            letter in code for letter in "ymdhs"
        )
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    ]
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }


def _parse_rows(
    rows: Iterator[Element], shared_strings: list[str], date_styles: set[str]
) -> Iterator[SheetRow]:
    row_number = 0
    for row in rows:
        row_number = int(row.get("r", row_number + 1))
        if not 0 < row_number < 2**32:
            raise ValueError(f"no such row: {row_number}")
        namespace = row.tag.removesuffix("row")
        value_tag, values, column = f"{namespace}v", {}, 0
        for cell in row.findall(f"{namespace}c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            cell_type, text = _parse_cell_value(
                cell, cell.findtext(value_tag, ""), shared_strings, date_styles
            )
            if text := text.strip(" \t"):
                values[column] = (text, cell_type)
        if values:
            cells, cell_types = zip(
                *[values.get(i + 1, (None, EMPTY)) for i in range(max(values))]
            )
            yield SheetRow(row_number, list(cells), "".join(cell_types))


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 <= number <= MAX_COLUMNS:
        raise ValueError(f"no such cell: {address}")
    return number


def _parse_cell_value(
    cell: Element, raw_value: str, shared_strings: list[str], date_styles: set[str]
) -> tuple[str, str]:
    match cell.get("t", "n"):
        case "n":
            return DATE if cell.get("s", "0") in date_styles else NUMBER, raw_value
        case "s" if raw_value:
            return TEXT, shared_strings[int(raw_value)]
        case "inlineStr":
            return TEXT, "".join(
                _extract_rich_text(item) for item in cell.findall("{*}is")
            )
        case "str":
            return TEXT, raw_value
        case "b" if raw_value:
            return BOOLEAN, "TRUE" if raw_value in ("1", "true") else "FALSE"
        case "d":
            return DATE, raw_value
    return EMPTY, ""

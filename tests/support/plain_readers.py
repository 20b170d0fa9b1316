"""Slow, simple reference readers for the sample workbooks and CSVs, used to verify Spark jobs."""

import io
import re
import zipfile
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple
from xml.dom import minidom

from tests.support.compare import connect_duckdb

CSV_COLUMNS = (
    "order_date order_id order_line quantity price model bikeshop_name".split()
)


class Sheet(NamedTuple):
    """A workbook's first sheet: the header, plus {column: value} data rows keyed by row number."""

    header: dict[int, object]
    rows: dict[int, dict[int, object]]


def read_sheets(
    data_dir: str, folder: str = "%"
) -> list[tuple[int, bytes, Sheet | None]]:
    """Return (file_id, content, sheet) per workbook in ``folder``; sheet is None if unreadable."""
    query = "SELECT file_id, content FROM workbooks WHERE folder LIKE ?"
    cursor = connect_duckdb(data_dir).execute(query, [folder])
    return [
        (file_id, content, _parse_sheet(content))
        for file_id, content in cursor.fetchall()
    ]


def read_sheet_records(data_dir: str, folder: str, converters: dict) -> list[tuple]:
    """Return (file_id, row number, index, *converted values) for each data row.

    Files that lack any of the headers in ``converters`` are skipped.
    """
    records = []
    for file_id, _, sheet in read_sheets(data_dir, folder):
        positions = (
            {name: column for column, name in sheet.header.items()} if sheet else {}
        )
        if converters.keys() <= positions.keys():
            for row_number, row in sheet.rows.items():
                index = None if 1 in sheet.header else integer(row.get(1))
                values = [
                    convert(row.get(positions[name]))
                    for name, convert in converters.items()
                ]
                records.append((file_id, row_number, index, *values))
    return records


def read_csv_records(data_dir: str) -> list[dict]:
    """Return records as {column name: text} dicts, skipping files that lack a required column."""
    records = []
    for file_id, _, content in (
        connect_duckdb(data_dir).sql("FROM csv_exports").fetchall()
    ):
        header, *rows = split_csv(content) or [[]]
        if set(CSV_COLUMNS) <= set(header):
            defaults = dict.fromkeys(CSV_COLUMNS)
            records += [
                defaults | dict(zip(header, fields), file_id=file_id) for fields in rows
            ]
    return records


def split_csv(content: str) -> list[list[str | None]]:
    """Parse well-formed CSV text into records, one character at a time."""
    records, fields, field, in_quotes = [], [], "", False
    for character in content.removeprefix("\N{BYTE ORDER MARK}") + "\n":
        in_quotes ^= character == '"'
        if in_quotes or character not in ",\n":
            field += character
            continue
        fields, field = [*fields, field.strip(" \t\r")], ""
        if character == "\n":
            if fields != [""]:
                unquoted = [
                    f[1:-1].replace('""', '"') if f.startswith('"') else f
                    for f in fields
                ]
                records.append(
                    [None if value in ("", "NA") else value for value in unquoted]
                )
            fields = []
    return records


def integer(value: object) -> int | None:
    if isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+", value):
        value = Decimal(value)
    is_bigint = isinstance(value, Decimal) and value % 1 == 0 and abs(value) < 2**63
    return int(value) if is_bigint else None


def number(value: object) -> Decimal | None:
    if isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value):
        return Decimal(value)
    return value if isinstance(value, Decimal) else None


def money(value: object) -> Decimal | None:
    amount = number(value)
    return None if amount is None else amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


def moment(value: object) -> datetime | None:
    if isinstance(value, str) and re.fullmatch(r"\d{4}-\d\d-\d\d", value):
        return datetime.fromisoformat(value)
    return value if isinstance(value, datetime) else None


def text(value: object) -> str | None:
    return None if value is None else str(value)


def _parse_sheet(content: bytes) -> Sheet | None:
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        exists = part in archive.namelist()
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if exists
            else []
        )

    rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    rels = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    (target,) = [
        rel.getAttribute("Target") for rel in rels if rel.getAttribute("Id") == rel_id
    ]
    from_1904 = (
        find_elements("xl/workbook.xml", "workbookPr")[0].getAttribute("date1904")
        == "1"
    )
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
    shared_strings = [
        _inner_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]

    rows = {}
    for cell in find_elements(f"xl/worksheets/{target.rpartition('/')[2]}", "c"):
        if (value := _value(cell, shared_strings, epoch)) not in (None, ""):
            address = cell.getAttribute("r")
            rows.setdefault(int(address[1:]), {})[ord(address[0]) - 64] = value
    return Sheet(rows.pop(min(rows)) if rows else {}, rows)


def _value(cell: minidom.Element, shared_strings: list[str], epoch: datetime) -> object:
    cell_type = cell.getAttribute("t")
    raw_value = _inner_text(cell, "v")
    if cell_type in ("s", "inlineStr"):
        return (
            shared_strings[int(raw_value)]
            if cell_type == "s"
            else _inner_text(cell, "t")
        ).strip(" \t")
    if cell_type == "e" or not raw_value:
        return None
    if cell_type == "b":
        return raw_value == "1"
    if cell.getAttribute("s") == "1":
        return epoch + timedelta(seconds=round(Decimal(raw_value) * 86400))
    return Decimal(raw_value)


def _inner_text(element: minidom.Element, tag: str) -> str:
    items = element.getElementsByTagName(tag)
    return "".join(node.data for item in items for node in item.childNodes)

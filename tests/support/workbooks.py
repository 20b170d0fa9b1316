"""Helpers for building small .xlsx files from synthetic test data."""

import io
import zipfile
from collections.abc import Sequence
from typing import NamedTuple
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

ORDER_HEADER = [
    None,
    *"order.id order.line order.date customer.id product.id quantity".split(),
]
BIKE_HEADER = ["bike.id", "model", "description", "price"]
SHOP_HEADER = ["bikeshop.id", "bikeshop.name", "location"]

BUILT_IN_DATE = 1
CUSTOM_DATE = 2
CUSTOM_NUMBER = 3
_STYLES_XML = f"""<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>
<numFmt numFmtId="164" formatCode="yyyy\\-mm"/>
<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


class Cell(NamedTuple):
    """A worksheet cell defined by its raw XML attributes and content."""

    attributes: str
    content: str


ERROR_CELL = Cell('t="e"', "<v>#N/A</v>")
BLANK_CELL = Cell("", "")


def make_styled_cell(value: float, style: int = BUILT_IN_DATE) -> Cell:
    """Return a styled numeric cell. The default style treats the value as a date serial."""
    return Cell(f's="{style}"', f"<v>{value}</v>")


def make_inline_cell(*runs: str) -> Cell:
    """Return an inline string cell containing the given rich text runs."""
    return Cell(
        't="inlineStr"', f"<is>{''.join(f'<r><t>{run}</t></r>' for run in runs)}</is>"
    )


def make_workbook(
    rows: Sequence[Sequence], *, from_1904: bool = False, first_row: int = 1
) -> bytes:
    """Build a workbook with the rows on its first sheet and a dummy second sheet.

    The second sheet is stored as sheet1.xml, the part name normally used for the first.
    """
    shared_strings: list[str] = []
    rows_xml = "".join(
        f'<row r="{row_number}">'
        + "".join(
            _cell(f"{chr(65 + col_index)}{row_number}", value, shared_strings)
            for col_index, value in enumerate(row)
        )
        + "</row>"
        for row_number, row in enumerate(rows, start=first_row)
    )
    shared_strings_xml = "".join(
        f"<si><t>{escape(text)}</t></si>" for text in shared_strings
    )
    relationships = [
        ("worksheet", "/xl/worksheets/sheet2.xml"),
        ("worksheet", "worksheets/sheet1.xml"),
        ("styles", "styles.xml"),
        ("sharedStrings", "sharedStrings.xml"),
    ]
    parts = {
        "_rels/.rels": _build_relationships_xml(
            [("officeDocument", "xl/workbook.xml")]
        ),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}">'
        f'<workbookPr date1904="{int(from_1904)}"/><sheets><sheet name="Data" r:id="rId0"/>'
        '<sheet name="Notes" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(relationships),
        "xl/worksheets/sheet1.xml": _build_sheet_xml(
            '<row r="1"><c r="A1"><v>1</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": _build_sheet_xml(rows_xml),
        "xl/styles.xml": _STYLES_XML,
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for part_name, part_xml in parts.items():
            archive.writestr(zipfile.ZipInfo(part_name), part_xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def _build_sheet_xml(rows_xml: str) -> str:
    return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'


def _build_relationships_xml(relationships: Sequence[tuple[str, str]]) -> str:
    entries = "".join(
        f'<Relationship Id="rId{index}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{entries}</Relationships>'


def _cell(address: str, value: object, shared_strings: list[str]) -> str:
    if value is None:
        return ""
    if isinstance(value, str):
        shared_strings.append(value)
        value = Cell('t="s"', f"<v>{len(shared_strings) - 1}</v>")
    elif isinstance(value, bool):
        value = Cell('t="b"', f"<v>{int(value)}</v>")
    elif not isinstance(value, Cell):
        value = Cell("", f"<v>{value}</v>")
    return f'<c r="{address}" {value.attributes}>{value.content}</c>'

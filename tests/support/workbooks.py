"""Build ``.xlsx`` files from lists of values."""

import io
import zipfile
from datetime import date
from xml.sax.saxutils import escape

HEADERS = [
    "Check ID",
    "Item Name",
    "Date",
    "Sale Time - Exact",
    "Is Beverage on Check?",
    "Cost Center",
    "Category",
    "Day Part",
    "Gross Revenue",
]

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawCell(str):
    """Raw XML for a cell that cannot be expressed as a plain value."""


def build_workbook(sheets, inline_text=False):
    """Return workbook bytes. ``sheets`` maps names to rows of text, numbers, dates and None."""
    shared_strings = {}

    def render_cell(address, value):
        if value is None or isinstance(value, RawCell):
            return value or ""
        if isinstance(value, date):
            value = (value - date(1899, 12, 30)).days
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if inline_text:
            return f'<c r="{address}" t="inlineStr"><is>{_text(value)}</is></c>'
        return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'

    def render_row(row_num, values):
        cells = (
            render_cell(f"{_column_letters(i)}{row_num}", value)
            for i, value in enumerate(values)
        )
        return f'<row r="{row_num}">{"".join(cells)}</row>'

    parts, sheet_elements = {}, []
    relationships = [
        f'<Relationship Id="texts" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="texts.xml"/>'
    ]
    for index, (name, rows) in enumerate(sheets.items()):
        part = f"xl/worksheets/sheet{len(sheets) - index}.xml"
        rows_xml = "".join(
            render_row(row_num, values) for row_num, values in enumerate(rows, start=1)
        )
        parts[part] = (
            f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        sheet_elements.append(
            f'<sheet name="{name}" sheetId="{index + 1}" r:id="s{index}"/>'
        )
        relationships.append(
            f'<Relationship Id="s{index}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/{part}"/>'
        )
    shared_strings_xml = "".join(f"<si>{_text(text)}</si>" for text in shared_strings)
    parts["xl/texts.xml"] = f'<sst xmlns="{_MAIN_NS}">{shared_strings_xml}</sst>'
    parts["xl/_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="{_PACKAGE_NS}">{"".join(relationships)}</Relationships>'
    )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        f'<sheets>{"".join(sheet_elements)}</sheets></workbook>'
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def _text(value):
    return '<t xml:space="preserve">' + escape(value).replace("\r", "_x000D_") + "</t>"


def _column_letters(index):
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )

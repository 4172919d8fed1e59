"""Extract the raw cells of one sheet from an ``.xlsx`` file. Runs inside Spark tasks."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from string import ascii_uppercase
from xml.etree import ElementTree

# A cell's text, and whether the file stores it as a number.
Cell = tuple[str, bool]
# Cells keyed by row number, then by column number. Both are 1-based.
Sheet = dict[int, dict[int, Cell]]

# Maximum sheet dimensions in the XLSX format.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384

# XLSX escapes for control characters, and for an underscore that would otherwise start an escape.
_ESCAPE_PATTERN = re.compile("_x(00[01][0-9A-F]|005F)_")


def read_sheet(content: bytes, sheet_name: str) -> Sheet | None:
    """Return the non-empty cells of the named sheet, or None if the workbook has no such sheet.

    Raises if ``content`` is not a readable workbook. The sheet is parsed eagerly, so a file that
    is corrupt near its end never produces partial results.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        entries = ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
            ".//{*}sheet"
        )
        entry = next(
            (sheet for sheet in entries if sheet.get("name") == sheet_name), None
        )
        if entry is None:
            return None
        (rel_id,) = (value for key, value in entry.items() if key.endswith("}id"))
        parts, shared_strings = {}, []
        for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
            part = posixpath.normpath(posixpath.join("/xl", rel.get("Target"))).lstrip(
                "/"
            )
            parts[rel.get("Id")] = part
            if rel.get("Type").endswith("/sharedStrings"):
                shared_strings = [
                    _text(item) for item in ElementTree.fromstring(archive.read(part))
                ]

        sheet, row_number = {}, 0
        for _, element in ElementTree.iterparse(archive.open(parts[rel_id])):
            if element.tag.endswith("}row"):
                row_number = int(element.get("r", row_number + 1))
                if cells := _parse_cells(element, shared_strings):
                    if not (0 < row_number <= MAX_ROWS and max(cells) <= MAX_COLUMNS):
                        raise ValueError("A cell lies outside the sheet.")
                    sheet[row_number] = cells
                element.clear()
        return sheet


def _parse_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> dict[int, Cell]:
    namespace = row.tag.removesuffix("row")
    cells, column = {}, 0
    for cell in row.findall(f"{namespace}c"):
        address = cell.get("r")
        cell_type = cell.get("t", "n")
        column = (
            _parse_column_number(address.rstrip("0123456789"))
            if address
            else column + 1
        )
        value = cell.findtext(f"{namespace}v")
        if cell_type == "inlineStr":
            value = "".join(map(_text, cell.findall(f"{namespace}is")))
        elif cell_type == "s" and value:
            value = shared_strings[int(value)]
        elif cell_type == "b" and value:
            value = "TRUE" if value == "1" else "FALSE"
        if value:
            cells[column] = (value, cell_type == "n")
    return cells


def _text(item: ElementTree.Element) -> str:
    """Extract and unescape plain or rich text, excluding phonetic runs."""
    text = "".join(
        node.text or ""
        for run in item
        if not run.tag.endswith("}rPh")
        for node in run.iter()
        if node.tag.endswith("}t")
    )
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + ascii_uppercase.index(letter) + 1
    return number

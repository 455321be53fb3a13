"""Read named columns from a workbook's first sheet as strings."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from decimal import Decimal
from xml.etree.ElementTree import Element, iterparse

_ESCAPED_CHAR_PATTERN = re.compile("_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_MAX_ROW_NUMBER = 2**31 - 1
_MAX_EXPONENT = 308


class MissingColumnError(ValueError):
    """Raised when a required header is missing from the sheet's first row."""


def read_columns(
    content: bytes, headers: Sequence[str], continued: bool = False
) -> list[tuple]:
    """Return ``(row number, value, ...)`` for each data row with a value in any requested column.

    Headers are read from row 1; for duplicates, the leftmost is used. Empty cells are ``None``.
    With ``continued``, overflow sheets (the first sheet's name plus ``_2``, ``_3``, etc.) are read
    too, and row numbering continues across sheets.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheets, shared_strings = _read_sheets_and_shared_strings(archive)
        rows = []
        for sheet_number, (name, part) in enumerate(sheets, start=1):
            if sheet_number > 1 and not (
                continued and name == f"{sheets[0][0]}_{sheet_number}"
            ):
                break
            rows += _iter_sheet_rows(
                archive, part, headers, shared_strings, rows[-1][0] if rows else 0
            )
    return rows


def _iter_sheet_rows(
    archive: zipfile.ZipFile,
    part: str,
    headers: Sequence[str],
    strings: list[str],
    row_offset: int,
) -> Iterator[tuple]:
    positions = {}
    for row_number, cells in _rows(archive, part):
        if row_number == 1:
            header_map = {
                _parse_cell_value(cells[p], strings): p
                for p in sorted(cells, reverse=True)
            }
            positions = {
                header: header_map[header] for header in headers if header in header_map
            }
        elif any(
            values := [
                _parse_cell_value(cells.get(p), strings) for p in positions.values()
            ]
        ):
            yield row_offset + row_number, *values
    if missing := [header for header in headers if header not in positions]:
        raise MissingColumnError(f"no column headed {', '.join(missing)}")


def _read_sheets_and_shared_strings(
    archive: zipfile.ZipFile,
) -> tuple[list[tuple[str, str]], list[str]]:
    """Return each sheet's ``(name, part)`` in workbook order, and the shared strings table."""
    workbook = dict(_read_relationships(archive, "").values())["officeDocument"]
    rels = _read_relationships(archive, workbook)
    sheets = [
        (sheet.get("name"), rels.get(rel_id, (None, rel_id))[1])
        for sheet in _iter_elements(archive, workbook, "sheet")
        for attribute, rel_id in sheet.attrib.items()
        if attribute.endswith("}id")
    ]
    if not sheets:
        raise ValueError("the workbook has no sheet")
    strings_part = dict(rels.values()).get("sharedStrings")
    return sheets, (
        [_extract_text(item) for item in _iter_elements(archive, strings_part, "si")]
        if strings_part
        else []
    )


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Map each relationship ID of ``part`` to its type and target path within the archive."""
    folder, name = posixpath.split(part)
    rels = _iter_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    )
    return {
        rel.get("Id"): (
            posixpath.basename(rel.get("Type")),
            posixpath.normpath(posixpath.join("/", folder, rel.get("Target"))).lstrip(
                "/"
            ),
        )
        for rel in rels
    }


def _iter_elements(archive: zipfile.ZipFile, part: str, name: str) -> Iterator[Element]:
    """Stream a part's elements with the given local name, clearing each after use."""
    with archive.open(part) as xml:
        for _, element in iterparse(xml):
            if _local_name(element) == name:
                yield element
                element.clear()


def _rows(
    archive: zipfile.ZipFile, sheet: str
) -> Iterator[tuple[int, dict[int, Element]]]:
    """Yield each row's number and cells by column. Missing references imply the next position."""
    row_number = 0
    for row in _iter_elements(archive, sheet, "row"):
        row_number = int(row.get("r", row_number + 1))
        if not 0 < row_number <= _MAX_ROW_NUMBER:
            raise ValueError(f"impossible row number {row_number}")
        cells, position = {}, 0
        for cell in row:
            position = _parse_column_number(cell.get("r", "")) or position + 1
            cells[position] = cell
        yield row_number, cells


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_cell_value(cell: Element | None, shared_strings: list[str]) -> str | None:
    if cell is None:
        return None
    cell_type = cell.get("t", "n")
    children = {_local_name(child): child for child in cell}
    if "is" in children:
        return _extract_text(children["is"]) or None
    raw_value = children["v"].text if "v" in children else None
    if not raw_value or cell_type == "e":
        return None
    if cell_type == "s":
        return shared_strings[int(raw_value)] or None
    if cell_type == "n":
        number = Decimal(raw_value)
        if number.adjusted() <= _MAX_EXPONENT and number == number.to_integral_value():
            return format(number.to_integral_value(), "f")
    return raw_value


def _extract_text(item: Element) -> str:
    """Concatenate and unescape all text runs, excluding phonetic hints."""
    runs = [item, *(child for child in item if _local_name(child) == "r")]
    text = "".join(t.text or "" for run in runs for t in run if _local_name(t) == "t")
    return _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _local_name(element: Element) -> str:
    return element.tag.rpartition("}")[2]

"""Build and read XLSX workbooks independently of siteroll, so it is never tested against itself."""

import io
import re
import zipfile
from datetime import date, timedelta
from pathlib import Path
from xml.etree import ElementTree

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def text_cell_xml(cell_ref: str, text: str) -> str:
    return f'<c r="{cell_ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def text_rows_xml(*rows: list[str]) -> str:
    """Return worksheet row XML with each value stored as an inline string."""
    return "".join(
        f'<row r="{row_num}">'
        + "".join(
            text_cell_xml(f"{column}{row_num}", value)
            for column, value in zip("ABCDEF", row)
        )
        + "</row>"
        for row_num, row in enumerate(rows, start=1)
    )


def workbook(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build a workbook whose first sheet is stored as ``sheet2.xml``.

    ``sheet1.xml`` holds a notes sheet with similar headers, to catch readers that use file order.
    """

    def build_relationships_xml(*relationships):
        entries = (
            f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in relationships
        )
        return f'<Relationships xmlns="{RELATIONSHIPS_NS}">{"".join(entries)}</Relationships>'

    def build_sheet_xml(sheet_data):
        return f'<worksheet xmlns="{MAIN_NS}"><sheetData>{sheet_data}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": build_relationships_xml(
            ("w", "officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>'
            '<sheet name="dados" r:id="b"/><sheet name="notas" r:id="a"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("a", "worksheet", "worksheets/sheet1.xml"),
            ("b", "worksheet", "/xl/worksheets/sheet2.xml"),
            ("s", "sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": build_sheet_xml(
            text_rows_xml(["cnpj", "situacao"], ["nota", "Ativa"])
        ),
        "xl/worksheets/sheet2.xml": build_sheet_xml(rows_xml),
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN_NS}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def read_sheets(path: Path) -> dict[str, list[tuple]]:
    """Read a workbook into a mapping of sheet name to rows of typed values, header first."""
    with zipfile.ZipFile(path) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    targets = {
        rel.get("Id"): rel.get("Target") for rel in parts["xl/_rels/workbook.xml.rels"]
    }
    declared_parts = {entry.get("PartName") for entry in parts["[Content_Types].xml"]}
    assert {f"/xl/{target}" for target in targets.values()} <= declared_parts
    sheets = {}
    for sheet in parts["xl/workbook.xml"].iter(f"{{{MAIN_NS}}}sheet"):
        worksheet = parts[f"xl/{targets[sheet.get(f'{{{RELATIONSHIPS_NS}}}id')]}"]
        rows = []
        for row_num, row in enumerate(worksheet.iter(f"{{{MAIN_NS}}}row"), start=1):
            assert row.get("r") == str(row_num)
            rows.append(
                {
                    cell.get("r").removesuffix(str(row_num)): _parse_cell_value(cell)
                    for cell in row
                }
            )
            assert rows[-1].keys() <= rows[0].keys()
        sheets[sheet.get("name")] = [tuple(map(row.get, rows[0])) for row in rows]
    return sheets


def _parse_cell_value(cell: ElementTree.Element):
    text = "".join(cell.itertext())
    if cell.get("t") == "inlineStr":
        return re.sub("_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)
    if cell.get("s") == "1":
        return date(1899, 12, 30) + timedelta(int(text))
    return int(text) if text.lstrip("-").isdigit() else float(text)

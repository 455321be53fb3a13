"""Encode Arrow batches as compressed sheet chunks and assemble them into a minimal XLSX file.

Byte-aligned deflate streams can be concatenated, so chunks compressed by different tasks are
combined into a single ZIP entry without being decompressed.
"""

import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from functools import reduce
from itertools import chain, groupby
from operator import attrgetter, itemgetter
from string import ascii_uppercase
from typing import BinaryIO, NamedTuple
from xml.sax.saxutils import escape, quoteattr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_NS = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'

# Cell style 0 is the default and style 1 is the date format.
_STYLES_XML = (
    f'<styleSheet xmlns="{_MAIN_NS}">'
    '<numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/></numFmts>'
    '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="2"><fill><patternFill patternType="none"/></fill>'
    '<fill><patternFill patternType="gray125"/></fill></fills>'
    '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
    '<cellXfs count="2"><xf/><xf numFmtId="164" applyNumberFormat="1"/></cellXfs></styleSheet>'
)

# Excel serial dates count days from this epoch, but are only correct from March 1900 onward.
_EXCEL_EPOCH = date(1899, 12, 30)
_MIN_SERIAL_DATE = date(1900, 3, 1)

# Matches characters that XML can't represent, and underscores that would be misread as the start
# of the XLSX escape sequence for them, _xHHHH_.
_NEEDS_ESCAPE = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})")
_CONTROL_BYTES = bytes([*range(0x09), *range(0x0B, 0x20)])


# Chunks are split at sheet boundaries and every _PIECE_ROWS rows of a group. Their XML is rendered
# in batches of at most _STEP_ROWS rows.
_PIECE_ROWS, _STEP_ROWS = 50_000, 2_000
# The CRC-32 generator polynomial and the polynomials 1 and x^8, in reflected bit order.
_CRC_POLYNOMIAL = 0xEDB88320
_CRC_ONE = 1 << 31
_CRC_BYTE = 1 << 23


class SheetChunk(NamedTuple):
    """Consecutive sheet rows as deflated XML, with the size and CRC-32 of the uncompressed XML."""

    sheet: int
    first_row: int
    row_count: int
    size: int
    packed_size: int
    checksum: int
    packed: bytes | None


def render_rows(
    batches: Iterable[pa.RecordBatch], first_row: int, rows_per_sheet: int
) -> Iterator[SheetChunk]:
    """Yield compressed chunks for rows starting at offset ``first_row`` in their workbook."""
    for (sheet, _), xml_batches in groupby(
        _iter_xml_batches(batches, first_row, rows_per_sheet), key=itemgetter(0)
    ):
        chunk = _compress_chunk(map(itemgetter(1), xml_batches))._replace(
            sheet=sheet, first_row=first_row
        )
        first_row += chunk.row_count
        yield chunk


def write_workbook(
    stream: BinaryIO,
    chunks: Iterable[SheetChunk],
    header: Sequence[str],
    sheet_name: str,
) -> int:
    """Stream chunks into a workbook with a header on each sheet, and return the data row count.

    Only one payload is held in memory at a time. Chunks must be in order, and each sheet's chunks
    must be preceded by metadata-only copies (``packed=None``) of all of them.
    """
    header_cells = "".join(
        f'<c r="{_column_letters(index)}1" t="inlineStr"><is><t>{escape(title)}</t></is></c>'
        for index, title in enumerate(header)
    )
    prefix_xml = f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NS}"><sheetData><row r="1">{header_cells}</row>'
    prefix = _compress_chunk([(0, prefix_xml.encode())])
    suffix = _compress_chunk([(0, b"</sheetData></worksheet>")], zlib.Z_FINISH)
    sheet_names, row_count, chunk_metadata = [], 0, []
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:

        def add_sheet(sheet_chunks: Iterable[SheetChunk]) -> None:
            sheet_names.append(
                f"{sheet_name}_{len(sheet_names) + 1}" if sheet_names else sheet_name
            )
            entry = _entry(
                f"xl/worksheets/sheet{len(sheet_names)}.xml",
                [prefix, *chunk_metadata, suffix],
            )
            entry.header_offset = stream.tell()
            stream.write(entry.FileHeader())
            stream.writelines(
                map(attrgetter("packed"), chain([prefix], sheet_chunks, [suffix]))
            )
            archive.filelist.append(entry)
            archive.start_dir = stream.tell()

        for has_payload, group in groupby(
            chunks, key=lambda piece: piece.packed is not None
        ):
            if has_payload:
                add_sheet(group)
            else:
                chunk_metadata = list(group)
                row_count += sum(chunk.row_count for chunk in chunk_metadata)
        if not sheet_names:
            add_sheet([])
        for name, xml in _build_static_parts(sheet_names).items():
            with archive.open(name, "w") as part:
                part.write((_XML_DECLARATION + xml).encode())
    return row_count


def _iter_xml_batches(
    batches: Iterable[pa.RecordBatch], offset: int, rows_per_sheet: int
) -> Iterator[tuple]:
    """Yield ``((sheet index, chunk index), (row count, XML))`` for each slice of the batches."""
    for batch in batches:
        while len(batch):
            sheet, sheet_offset = divmod(offset, rows_per_sheet)
            count = min(
                len(batch),
                rows_per_sheet - sheet_offset,
                _STEP_ROWS - offset % _STEP_ROWS,
            )
            yield (sheet, offset // _PIECE_ROWS), (
                count,
                _render_rows_xml(batch[:count], sheet_offset + 2),
            )
            batch, offset = batch[count:], offset + count


def _compress_chunk(
    xml_batches: Iterable[tuple[int, bytes]], flush_mode: int = zlib.Z_SYNC_FLUSH
) -> SheetChunk:
    compressor = zlib.compressobj(1, wbits=-zlib.MAX_WBITS)
    row_count, size, checksum, parts = 0, 0, 0, []
    for count, xml in xml_batches:
        row_count = row_count + count
        size = size + len(xml)
        checksum = zlib.crc32(xml, checksum)
        parts.append(compressor.compress(xml))
    compressed = b"".join([*parts, compressor.flush(flush_mode)])
    return SheetChunk(0, 0, row_count, size, len(compressed), checksum, compressed)


def _entry(name: str, chunks: Sequence[SheetChunk]) -> zipfile.ZipInfo:
    entry = zipfile.ZipInfo(name)
    entry.compress_type = zipfile.ZIP_DEFLATED
    entry.file_size = sum(chunk.size for chunk in chunks)
    entry.compress_size = sum(chunk.packed_size for chunk in chunks)
    entry.CRC = reduce(_crc32_combine, chunks, 0)
    return entry


def _crc32_combine(checksum: int, piece: SheetChunk) -> int:
    """Extend a running CRC-32 with a chunk: shift by the chunk's size, then XOR its checksum."""
    shift = _CRC_BYTE
    for bit in range(piece.size.bit_length()):
        if piece.size >> bit & 1:
            checksum = _crc32_multiply(checksum, shift)
        shift = _crc32_multiply(shift, shift)
    return checksum ^ piece.checksum


def _crc32_multiply(left: int, right: int) -> int:
    product = 0
    for power in range(32):
        if left & _CRC_ONE >> power:
            product ^= right
        right = right >> 1 ^ _CRC_POLYNOMIAL * (right & 1)
    return product


def _render_rows_xml(batch: pa.RecordBatch, first_row_number: int) -> bytes:
    """Render ``<row>`` elements, vectorized by column. Cells with null values are omitted."""
    row_numbers = pa.array(np.arange(len(batch)) + first_row_number).cast(pa.string())
    cells = (
        _concat(
            f'<c r="{_column_letters(index)}', row_numbers, _render_cell_content(values)
        )
        for index, values in enumerate(batch.columns)
    )
    rows = _concat(
        '<row r="', row_numbers, '">', *cells, "</row>", null_handling="skip"
    )
    return _escape_control_chars(b"".join(rows.cast(pa.binary()).to_pylist()))


def _render_cell_content(values: pa.Array) -> pa.Array:
    """Render the XML that follows each cell reference.

    Strings are written as text, so leading zeros are preserved and ``=`` doesn't start a formula.
    """
    dtype = values.type
    strings = values.cast(pa.string())
    if pa.types.is_integer(dtype) or pa.types.is_decimal(dtype):
        return _concat('"><v>', strings, "</v></c>")
    escaped = strings
    for character in "&<>":
        escaped = pc.replace_substring(escaped, character, escape(character))
    text = _concat(
        '" t="inlineStr"><is><t xml:space="preserve">', escaped, "</t></is></c>"
    )
    if pa.types.is_floating(dtype):
        return pc.if_else(
            pc.is_finite(values), _concat('"><v>', strings, "</v></c>"), text
        )
    if pa.types.is_date(dtype):
        serial = pc.days_between(pa.scalar(_EXCEL_EPOCH, dtype), values).cast(
            pa.string()
        )
        has_valid_serial = pc.greater_equal(values, pa.scalar(_MIN_SERIAL_DATE, dtype))
        return pc.if_else(
            has_valid_serial, _concat('" s="1"><v>', serial, "</v></c>"), text
        )
    return text


def _concat(*parts: pa.Array | str, null_handling: str = "emit_null") -> pa.Array:
    arrow_parts = (
        pa.scalar(p, pa.string()) if isinstance(p, str) else p for p in (*parts, "")
    )
    return pc.binary_join_element_wise(*arrow_parts, null_handling=null_handling)


def _column_letters(index: int) -> str:
    quotient, remainder = divmod(index, len(ascii_uppercase))
    return (_column_letters(quotient - 1) if quotient else "") + ascii_uppercase[
        remainder
    ]


def _escape_control_chars(xml: bytes) -> bytes:
    """Escape ``_NEEDS_ESCAPE`` matches. A fast pre-check lets nearly all data skip the regex."""
    has_control_chars = len(xml.translate(None, _CONTROL_BYTES)) < len(xml)
    if not has_control_chars and b"_x" not in xml and b"\xef\xbf" not in xml:
        return xml
    return _NEEDS_ESCAPE.sub(
        lambda match: f"_x{ord(match[0]):04X}_", xml.decode()
    ).encode()


def _build_static_parts(sheet_names: Sequence[str]) -> dict[str, str]:
    sheet_ids = range(1, len(sheet_names) + 1)
    parts = [
        *(("worksheet", f"worksheets/sheet{n}.xml") for n in sheet_ids),
        ("styles", "styles.xml"),
    ]
    overrides = "".join(
        f'<Override PartName="/xl/{target}" ContentType="{_CONTENT_TYPE_PREFIX}.{part_type}+xml"/>'
        for part_type, target in [("sheet.main", "workbook.xml"), *parts]
    )
    sheets = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>'
        for n, name in zip(sheet_ids, sheet_names, strict=True)
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types"><Default Extension="rels" '
            'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Default Extension="xml" ContentType="application/xml"/>{overrides}</Types>'
        ),
        "_rels/.rels": _render_relationships([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _render_relationships(parts),
        "xl/styles.xml": _STYLES_XML,
    }


def _render_relationships(parts: Sequence[tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NS}/{part_type}" Target="{target}"/>'
        for n, (part_type, target) in enumerate(parts, start=1)
    )
    return f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">{relationships}</Relationships>'

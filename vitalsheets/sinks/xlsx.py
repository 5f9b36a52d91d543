"""Streaming XLSX I/O, using the minimal subset of Office Open XML that spreadsheet programs open."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree
from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr, unescape
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Cell = str | int | None

# XLSX format limits.
MAX_ROWS = 1_048_576
MAX_SHEET_NAME_LENGTH = 31

# Worksheets with more rows may exceed 2 GB and need ZIP64, which older programs do not support.
_ZIP64_ROW_THRESHOLD = 100_000

# Office Open XML namespaces and content types.
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_RELS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"

# Characters that XML cannot represent are escaped as _xHHHH_, as is any underscore that could be
# mistaken for the start of such an escape.
_UNWRITABLE = re.compile("[\x00-\x08\x0b-\x1f￾￿]|_(?=x[0-9A-Fa-f]{4})")
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")
_MAY_NEED_ESCAPES = r"[&<>\x00-\x08\x0b-\x1f\x{FFFE}\x{FFFF}]|_x"

# The markup between a cell's address and its value, and the closing tags after the value.
_NUMBER_CELL_TAGS = ('"><v>', "</v></c>")
_TEXT_CELL_TAGS = ('" t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>")

_READ_BYTES = 1 << 20


class Worksheet(NamedTuple):
    """A worksheet's name, rows and estimated row count.

    Rows can be supplied individually or as Arrow batches, which are much faster.
    """

    name: str
    rows: Iterable[Sequence[Cell] | pa.RecordBatch]
    expected_rows: int = 0


class WorksheetStats(NamedTuple):
    """A worksheet's header column count and summary statistics for its data rows."""

    column_count: int
    row_count: int
    number_cells: int
    text_cells: int
    number_sum: int
    total_chars: int


def write_workbook(file: BinaryIO, worksheets: Iterable[Worksheet]) -> None:
    """Write worksheets to a workbook, with integers as numbers, strings as text and None as blank."""
    names = []
    with ZipFile(file, "w", ZIP_DEFLATED, compresslevel=1) as archive:
        for name, rows, expected_rows in worksheets:
            names.append(name)
            path = f"xl/worksheets/sheet{len(names)}.xml"
            with archive.open(
                path, "w", force_zip64=expected_rows > _ZIP64_ROW_THRESHOLD
            ) as part:
                part.write(f'<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode())
                for markup in _serialise_rows(rows):
                    part.write(markup)
                part.write(b"</sheetData></worksheet>")
        for path, content in _build_metadata_parts(names).items():
            archive.writestr(path, content)


def read_workbook(file: BinaryIO) -> Iterator[tuple[str, Iterator[list[str | int]]]]:
    """Yield (name, rows) for each worksheet written by ``write_workbook``, omitting blank cells."""
    return ((name, _parse_rows(part)) for name, part in _iter_worksheet_parts(file))


def profile_workbook(file: BinaryIO) -> Iterator[tuple[str, WorksheetStats]]:
    """Yield (name, stats) for each worksheet written by ``write_workbook``. Fails on malformed XML."""
    for name, part in _iter_worksheet_parts(file):
        chunks = _iter_row_aligned_chunks(part)
        header, _, remainder = next(chunks).partition(b"</row>")
        _, number_cells, text_cells, *_ = _counts(header)
        totals = map(sum, zip(_counts(remainder), *map(_counts, chunks)))
        yield name, WorksheetStats(number_cells + text_cells, *totals)


def _iter_worksheet_parts(file: BinaryIO) -> Iterator[tuple[str, BinaryIO]]:
    with ZipFile(file) as archive:
        for sheet in ElementTree.fromstring(archive.read("xl/workbook.xml")).iter(
            f"{{{_MAIN_NS}}}sheet"
        ):
            with archive.open(f"xl/worksheets/sheet{sheet.get('sheetId')}.xml") as part:
                yield sheet.get("name"), part


def _serialise_rows(rows: Iterable[Sequence[Cell] | pa.RecordBatch]) -> Iterator[bytes]:
    row_number = 1
    for row in rows:
        if isinstance(row, pa.RecordBatch):
            yield _serialise_batch(row, row_number)
            row_number += row.num_rows
        else:
            cells = "".join(
                _serialise_cell(f"{_column_letters(index)}{row_number}", value)
                for index, value in enumerate(row)
            )
            yield f'<row r="{row_number}">{cells}</row>'.encode()
            row_number += 1


def _serialise_cell(address: str, value: Cell) -> str:
    if value is None:
        return ""
    (prefix, suffix), text = (
        (_NUMBER_CELL_TAGS, value)
        if isinstance(value, int)
        else (_TEXT_CELL_TAGS, _escape_text(value))
    )
    return f'<c r="{address}{prefix}{text}{suffix}'


def _escape_text(text: str) -> str:
    return escape(_UNWRITABLE.sub(lambda match: f"_x{ord(match[0]):04X}_", text))


def _serialise_batch(batch: pa.RecordBatch, first: int) -> bytes:
    """Serialise a batch to XML rows numbered from ``first``, using vectorised column operations."""
    row_numbers = pa.array(np.arange(first, first + batch.num_rows)).cast(pa.string())
    cells = []
    for index, column in enumerate(batch.columns):
        values = column.cast(pa.string())
        if (
            escape_mask := pc.match_substring_regex(values, _MAY_NEED_ESCAPES)
        ).true_count:
            escaped = pa.array(
                map(_escape_text, values.filter(escape_mask).to_pylist()), pa.string()
            )
            values = pc.replace_with_mask(values, escape_mask, escaped)
        prefix, suffix = (
            _NUMBER_CELL_TAGS if pa.types.is_integer(column.type) else _TEXT_CELL_TAGS
        )
        fragments = (
            f'<c r="{_column_letters(index)}',
            row_numbers,
            prefix,
            values,
            suffix,
        )
        cells.append(pc.binary_join_element_wise(*fragments, ""))
    fragments = ('<row r="', row_numbers, '">', *cells, "</row>")
    rows = pc.binary_join_element_wise(*fragments, "", null_handling="replace")
    return b"".join(rows.cast(pa.binary()).to_numpy(zero_copy_only=False))


@cache
def _column_letters(column: int) -> str:
    return (_column_letters(column // 26 - 1) if column >= 26 else "") + chr(
        ord("A") + column % 26
    )


def _parse_rows(part: BinaryIO) -> Iterator[list[str | int]]:
    for event, element in ElementTree.iterparse(part, ("start", "end")):
        if event == "start" and element.tag.endswith("}sheetData"):
            sheet_data = element
        elif event == "end" and element.tag.endswith("}row"):
            yield [_parse_cell(cell) for cell in element]
            sheet_data.clear()


def _parse_cell(cell: ElementTree.Element) -> str | int:
    text = "".join(cell.itertext())
    return _unescape_text(text) if cell.get("t") else int(text)


def _unescape_text(text: str) -> str:
    return _ESCAPED.sub(lambda match: chr(int(match[1], 16)), text)


def _iter_row_aligned_chunks(part: BinaryIO) -> Iterator[bytes]:
    """Yield a worksheet's XML in chunks split at row boundaries, checking that it is well formed."""
    parser, remainder = expat.ParserCreate(), b""
    while chunk := part.read(_READ_BYTES):
        parser.Parse(chunk)
        rows, end_tag, remainder = (remainder + chunk).rpartition(b"</row>")
        if end_tag:
            yield rows + end_tag
    parser.Parse(b"", True)
    yield remainder


def _counts(rows: bytes) -> tuple[int, ...]:
    """Compute the ``WorksheetStats`` fields from ``row_count`` onwards for a chunk of row XML.

    Relies on cell values never containing an unescaped ``<``.
    """
    numbers = re.findall(rb"<v>([^<]*)", rows)
    strings = re.findall(rb'xml:space="preserve">([^<]*)', rows)
    # The separator prevents an escape sequence from forming across two adjacent strings.
    total_chars = len(
        _unescape_text(unescape(b"<".join([*strings, b""]).decode()))
    ) - len(strings)
    return (
        rows.count(b"</row>"),
        len(numbers),
        len(strings),
        sum(map(int, numbers)),
        total_chars,
    )


def _build_metadata_parts(names: list[str]) -> dict[str, str]:
    """Build the content type, relationship and workbook XML parts, keyed by archive path."""

    def build_relationships(rel_type: str, targets: list[str]) -> str:
        relationships = "".join(
            f'<Relationship Id="rId{number}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for number, target in enumerate(targets, 1)
        )
        return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{relationships}</Relationships>'

    parts = [f"worksheets/sheet{number}.xml" for number in range(1, len(names) + 1)]
    content_types = {"workbook.xml": "sheet.main", **dict.fromkeys(parts, "worksheet")}
    overrides = "".join(
        f'<Override PartName="/xl/{part}" ContentType="{_CONTENT_TYPE_PREFIX}.{content_type}+xml"/>'
        for part, content_type in content_types.items()
    )
    sheets = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{number}" r:id="rId{number}"/>'
        for number, name in enumerate(names, 1)
    )
    return {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE_NS}/content-types">'
        f'<Default Extension="rels" ContentType="{_RELS_CONTENT_TYPE}"/>{overrides}</Types>',
        "_rels/.rels": build_relationships("officeDocument", ["xl/workbook.xml"]),
        "xl/_rels/workbook.xml.rels": build_relationships("worksheet", parts),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">'
        f"<sheets>{sheets}</sheets></workbook>",
    }

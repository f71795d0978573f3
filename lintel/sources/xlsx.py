"""Decode xlsx files into cells on the executors, since Spark has no built-in xlsx reader."""

from __future__ import annotations

import io
import posixpath
import re
import zlib
from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from functools import reduce
from itertools import islice
from lzma import LZMAError
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from lintel.session import register_pickle_by_value

register_pickle_by_value(__name__)

FILES_PER_TASK = 256

_CELL_SCHEMA = pa.schema(
    {
        "sheet_name": pa.string(),
        "row_no": pa.int32(),
        "col_no": pa.int32(),
        "text_value": pa.string(),
        "date_value": pa.date32(),
        "number_value": pa.float64(),
        "fault": pa.string(),
    }
)
_CELLS_PER_BATCH = 50_000
_ARCHIVE_ERRORS = (BadZipFile, EOFError, LZMAError, OSError, RuntimeError, zlib.error)
_CONTENT_ERRORS = (LookupError, OverflowError, ParseError, ValueError)

# IDs of the built-in date number formats (ECMA-376, part 1, 18.8.30).
_BUILT_IN_DATE_FORMATS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)}
# Format code segments with no placeholders: quoted text, escapes, colours and locales.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]')


def decode_workbooks(files_df: DataFrame, sheet_names: Sequence[str]) -> DataFrame:
    """Expand ``file_bytes`` into one row per non-empty cell in the named sheets.

    One of ``text_value``, ``date_value`` and ``number_value`` is set. A file that is corrupt or
    has none of the sheets produces a single row instead, with the error message in ``fault``.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns("file_bytes")
            for index, content in enumerate(batch["file_bytes"]):
                for cells in _decode_file(content.as_py(), sheet_names):
                    file_metadata = metadata.take(pa.repeat(index, len(cells)))
                    column_names = file_metadata.schema.names + _CELL_SCHEMA.names
                    yield pa.record_batch(
                        file_metadata.columns + cells.columns, names=column_names
                    )

    schema = StructType(
        [*files_df.drop("file_bytes").schema, *from_arrow_schema(_CELL_SCHEMA)]
    )
    return files_df.mapInArrow(decode_partition, schema)


def _decode_file(
    content: bytes | None, sheet_names: Sequence[str]
) -> list[pa.RecordBatch]:
    """Return all cells or a single error row, so a corrupt file never yields partial data."""
    try:
        cells = _iter_workbook_cells(content, sheet_names)
        chunks = iter(lambda: list(islice(cells, _CELLS_PER_BATCH)), [])
        return [_to_record_batch(chunk) for chunk in chunks]
    except (*_ARCHIVE_ERRORS, *_CONTENT_ERRORS) as error:
        return [_to_record_batch([(None,) * 6 + (f"{type(error).__name__}: {error}",)])]


def _to_record_batch(cells: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*cells)), schema=_CELL_SCHEMA)


def _iter_workbook_cells(
    content: bytes | None, sheet_names: Sequence[str]
) -> Iterator[tuple]:
    if not content:
        raise ValueError("the file has no content")
    archive = ZipFile(io.BytesIO(content))
    workbook = fromstring(archive.read("xl/workbook.xml"))
    part_paths = {}
    for rel in fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        path = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"]))[1:]
        part_paths[rel.attrib["Id"]] = part_paths[
            posixpath.basename(rel.attrib["Type"])
        ] = path

    def read_part(part_type: str) -> Element:
        return (
            fromstring(archive.read(part_paths[part_type]))
            if part_type in part_paths
            else Element(part_type)
        )

    selected_sheets = [
        s
        for s in workbook.iterfind("{*}sheets/{*}sheet")
        if s.get("name") in sheet_names
    ]
    if not selected_sheets:
        raise LookupError(f"no sheet named {' or '.join(sheet_names)}")
    shared_strings = [
        _extract_text(item) for item in read_part("sharedStrings").iterfind("{*}si")
    ]
    date_styles = _find_date_styles(read_part("styles"))
    is_date1904 = any(
        p.get("date1904") in ("1", "true") for p in workbook.iterfind("{*}workbookPr")
    )
    for sheet in selected_sheets:
        attributes = {name.rpartition("}")[2]: value for name, value in sheet.items()}
        for row_no, col_no, cell in _iter_sheet_cells(
            archive.open(part_paths[attributes["id"]])
        ):
            if value := _value(cell, shared_strings, date_styles, is_date1904):
                yield attributes["name"], row_no, col_no, *value, None


def _iter_sheet_cells(sheet: io.IOBase) -> Iterator[tuple[int, int, Element]]:
    """Stream non-empty cells. A row or cell without a reference follows the previous one."""
    row_no, column_numbers = 0, {}
    for _, row in iterparse(sheet):
        if row.tag.endswith("}row"):
            row_no, col_no = int(row.get("r", row_no + 1)), 0
            for cell in row:
                letters = cell.get("r", "").rstrip("0123456789")
                if letters not in column_numbers:
                    column_numbers[letters] = _column_number(letters)
                col_no = column_numbers[letters] or col_no + 1
                if len(cell):
                    yield row_no, col_no, cell
            row.clear()


def _column_number(letters: str) -> int:
    """Convert column letters to a number: 1 for ``A``, 27 for ``AA``, 0 for an empty string."""
    return reduce(lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1, letters, 0)


def _value(
    cell: Element, shared_strings: list[str], date_styles: set[str], is_date1904: bool
) -> tuple:
    """Return a cell's ``(text, date, number)``, or an empty tuple if it has only formatting."""
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        inline_string = cell.find("{*}is")
        return (
            () if inline_string is None else (_extract_text(inline_string), None, None)
        )
    raw = cell.findtext(cell.tag[:-1] + "v")
    if not raw:
        return ()
    if cell_type == "s":
        return shared_strings[int(raw)], None, None
    if cell_type == "d":
        return None, date.fromisoformat(raw.partition("T")[0]), None
    if cell_type == "b":
        return "TRUE" if raw == "1" else "FALSE", None, None
    if cell_type != "n":
        return raw, None, None
    date_value = (
        _parse_serial_date(float(raw), is_date1904)
        if cell.get("s", "0") in date_styles
        else None
    )
    return (None, date_value, None) if date_value else (None, None, float(raw))


def _parse_serial_date(serial: float, is_date1904: bool) -> date | None:
    # Excel's 1900 date system counts the nonexistent 29 February 1900 as serial 60.
    epoch = (
        date(1904, 1, 1) if is_date1904 else date(1899, 12, 31 if serial < 60 else 30)
    )
    in_range = 0 <= serial <= (date.max - epoch).days
    return epoch + timedelta(days=int(serial)) if in_range else None


def _extract_text(item: Element) -> str:
    """Extract the text of a plain or rich-text string, excluding phonetic hints."""
    return "".join(
        t.text or "" for path in ("{*}t", "{*}r/{*}t") for t in item.iterfind(path)
    )


def _find_date_styles(styles: Element) -> set[str]:
    """Return the indexes of the cell styles that format a number as a date."""
    is_date_format = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_chars = set(
            _FORMAT_LITERALS.sub("", custom_format.get("formatCode", "").lower())
        )
        has_month = "m" in format_chars and not format_chars & {"h", "s"}
        is_date_format[int(custom_format.attrib["numFmtId"])] = has_month or bool(
            format_chars & {"y", "d"}
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }

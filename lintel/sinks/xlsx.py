"""Write xlsx files on the executors. Spark renders the row XML; Python tasks only zip it."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from xml.sax.saxutils import quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.errors import SizeLimitError
from lintel.session import register_pickle_by_value
from lintel.storage import Location

register_pickle_by_value(__name__)

# Worksheet size limits of the xlsx format.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

# Namespaces and content types of the Office Open XML format (ECMA-376).
_MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NAMESPACE = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_WORKBOOK_CONTENT_TYPE = (
    "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"
)
_SHEET_CONTENT_TYPE = (
    "application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"
)
_RELATIONSHIPS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"

_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\ufffe\uffff]"


def check_sheet_limits(sheets_df: DataFrame, rows: Column, columns: Column) -> None:
    """Raise if any ``(file_name, sheet_name)`` would exceed the xlsx row or column limit."""
    oversized_df = sheets_df.filter((rows > MAX_ROWS) | (columns > MAX_COLUMNS))
    if violation := oversized_df.select(
        "sheet_name", "file_name", rows, columns
    ).first():
        raise SizeLimitError(
            "sheet {} of {} needs {} rows and {} columns".format(*violation)
            + f", but xlsx holds {MAX_ROWS} and {MAX_COLUMNS}"
        )


def write_workbooks(sheet_rows_df: DataFrame, output_dir: Location) -> int:
    """Write one workbook per ``file_name`` to a new directory and return the workbook count.

    Each input row becomes a row of the sheet ``sheet_name``: its ``texts`` followed by its
    ``figures``, with nulls left blank. Rows are ordered by ``position`` within a sheet. They are
    streamed to a temporary file that is renamed on completion, so tasks are safe to retry.
    """
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    uri = quote(output_dir.qualified.replace("s3a://", "s3://", 1), safe="/:@")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for file_name, file_rows in groupby(rows, itemgetter(0)):
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                _write_archive(stream, file_rows)
            fs.move(temp_path, f"{root}/{quote(file_name, safe='')}.xlsx")
            yield pa.record_batch({"file_name": [file_name]})

    output_dir.make_folder()
    cells = F.concat(
        F.transform("texts", _text_cell), F.transform("figures", _number_cell)
    )
    row_xml = F.concat(F.lit("<row>"), F.array_join(cells, "", "<c/>"), F.lit("</row>"))
    sorted_df = sheet_rows_df.repartition("file_name").sortWithinPartitions(
        "file_name", "sheet_name", "position"
    )
    rendered_df = sorted_df.select(
        "file_name", "sheet_name", row_xml.cast("binary").alias("row")
    )
    return rendered_df.mapInArrow(write_partition, "file_name string").count()


def _text_cell(text: Column) -> Column:
    text = F.regexp_replace(text, _INVALID_XML_CHARS, "\ufffd")
    for character, entity in _XML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    opening_tags = F.lit('<c t="inlineStr"><is><t xml:space="preserve">')
    return F.concat(opening_tags, text, F.lit("</t></is></c>"))


def _number_cell(number: Column) -> Column:
    return F.concat(F.lit("<c><v>"), number.cast("string"), F.lit("</v></c>"))


def _write_archive(stream: BinaryIO, rows: Iterable[tuple[str, str, bytes]]) -> None:
    sheet_names = []
    with ZipFile(stream, "w", ZIP_DEFLATED, compresslevel=3) as archive:
        for sheet_name, sheet_rows in groupby(rows, itemgetter(1)):
            sheet_names.append(sheet_name)
            path = f"xl/worksheets/sheet{len(sheet_names)}.xml"
            with archive.open(path, "w", force_zip64=True) as sheet:
                sheet.write(
                    f'<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetData>'.encode()
                )
                sheet.writelines(row for _, _, row in sheet_rows)
                sheet.write(b"</sheetData></worksheet>")
        for path, text in _build_manifest_parts(sheet_names).items():
            archive.writestr(path, text)


def _build_manifest_parts(sheet_names: list[str]) -> dict[str, str]:
    """Build the workbook, relationship and content-type XML parts that declare the sheets."""
    sheets_xml = ""
    relationships_xml = ""
    overrides_xml = ""
    for sheet_id, name in enumerate(sheet_names, 1):
        path = f"worksheets/sheet{sheet_id}.xml"
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
        )
        relationships_xml += f'<Relationship Id="rId{sheet_id}" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="{path}"/>'
        overrides_xml += (
            f'<Override PartName="/xl/{path}" ContentType="{_SHEET_CONTENT_TYPE}"/>'
        )
    rels_template = f'<Relationships xmlns="{_PACKAGE_NAMESPACE}/relationships">{{}}</Relationships>'
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NAMESPACE}/content-types">'
            f'<Default Extension="rels" ContentType="{_RELATIONSHIPS_CONTENT_TYPE}"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{_WORKBOOK_CONTENT_TYPE}"/>{overrides_xml}</Types>'
        ),
        "_rels/.rels": rels_template.format(
            f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NAMESPACE}/officeDocument" Target="xl/workbook.xml"/>'
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": rels_template.format(relationships_xml),
    }

"""Naive reference implementations of the workbook jobs, sharing no code with the library."""

from __future__ import annotations

import html
import io
import re
from collections import defaultdict
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from xml.etree.ElementTree import Element, fromstring
from zipfile import BadZipFile, ZipFile

import pyarrow.parquet as pq

NUMBER_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *")
TOTAL_LABELS = {
    "Total (Type of Building)": "Total",
    "Total (Type of Work)": "Total Work",
}
STATES = "States and Territories"
SECTOR = "Total Sector"
WORK = "Total Work"


def files(input_dir: str) -> list[dict]:
    """Return all downloaded workbook files, oldest first."""
    return (
        pq.read_table(f"{input_dir}/workbook_files.parquet")
        .sort_by("file_id")
        .to_pylist()
    )


def cells(
    content: bytes | None, sheet_name: str = "Data1"
) -> dict[tuple[int, int], object]:
    """Return a sheet's values keyed by (row, column). Only supports the simple test workbooks."""
    try:
        archive = ZipFile(io.BytesIO(content or b""))
    except BadZipFile:
        return {}
    parts = defaultdict(
        str, {name: archive.read(name).decode() for name in archive.namelist()}
    )
    rel_id = re.search(
        rf'name="{sheet_name}"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"]
    )
    if not rel_id:
        return {}
    target = re.search(
        rf'Id="{rel_id[1]}".*?(worksheets/[\w.]+)', parts["xl/_rels/workbook.xml.rels"]
    )
    epoch = (
        date(1904, 1, 1)
        if 'date1904="1"' in parts["xl/workbook.xml"]
        else date(1899, 12, 30)
    )
    shared_strings = re.findall("<si>(.*?)</si>", parts["xl/sharedStrings.xml"], re.S)
    cell_values = {}
    for col_letters, row_no, attrs, inner_xml in re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{target[1]}"], re.S
    ):
        if 't="s"' in attrs:
            inner_xml = shared_strings[int(inner_xml[3:-4])]
        value = html.unescape(re.sub("<[^>]*>", "", inner_xml))
        if "t=" not in attrs:
            is_date = 's="1"' in attrs or 's="2"' in attrs
            value = epoch + timedelta(int(value)) if is_date else float(value)
        col_no = sum(
            (ord(c) - 64) * 26**power for power, c in enumerate(reversed(col_letters))
        )
        cell_values[int(row_no), col_no] = value
    return cell_values


def read_exported_rows(content: bytes, sheet_name: str) -> list[list]:
    """Return an exported sheet's rows, checking that every workbook part is well-formed XML."""
    archive = ZipFile(io.BytesIO(content))
    parts = {name: fromstring(archive.read(name)) for name in archive.namelist()}
    assert {"[Content_Types].xml", "_rels/.rels"} <= parts.keys()
    *_, rel_id = (
        parts["xl/workbook.xml"].find(f".//*[@name='{sheet_name}']").attrib.values()
    )
    target = (
        parts["xl/_rels/workbook.xml.rels"].find(f"*[@Id='{rel_id}']").get("Target")
    )

    def parse_cell(cell: Element) -> str | float | None:
        text = "".join(cell.itertext())
        return text if cell.get("t") else float(text) if text else None

    return [
        [parse_cell(cell) for cell in row]
        for row in parts[f"xl/{target}"].iterfind(".//{*}row")
    ]


def iter_observations(content: bytes | None) -> Iterator[tuple[str, str, float | None]]:
    """Yield (header, quarter, value) for each series in each dated row, in sheet order."""
    sheet = cells(content)
    headers = {
        col: text for (row, col), text in sorted(sheet.items()) if row == 1 and col > 1
    }
    for row_no in sorted(row for row, col in sheet if row > 10 and col == 1):
        try:
            obs_date = datetime.strptime(str(sheet[row_no, 1]), "%Y-%m-%d")
        except ValueError:
            continue
        for col_no, header in headers.items():
            text = str(sheet.get((row_no, col_no)))
            value = float(text) if NUMBER_PATTERN.fullmatch(text) else None
            yield header, f"{obs_date.year}Q{(obs_date.month + 2) // 3}", value


def iter_series_rows(
    input_dir: str,
    topic: str,
    release: str,
    num_fields: int,
    measure: str | None = None,
):
    """Yield the labels, quarter, value, rolling four-quarter total and end date for one release."""
    content_by_path = {
        file["file_path"]: file["file_bytes"]
        for file in files(input_dir)
        if (file["topic"], file["release_name"]) == (topic, release)
    }
    series = defaultdict(lambda: defaultdict(list))
    for content in content_by_path.values():
        for header, quarter, value in iter_observations(content):
            fields = header.split(";", num_fields - 1)
            fields[num_fields - 1 :] = [
                text.strip("; ") for text in fields[num_fields - 1 :]
            ]
            fields = [
                TOTAL_LABELS.get(text.strip(), text.strip()) for text in fields
            ] + [None] * num_fields
            if measure in (None, fields[0]):
                series[tuple(fields[1:num_fields])][quarter].append(value)
    for labels, quarter_values in series.items():
        history = []
        for quarter in sorted(quarter_values):
            history.append(
                quarter_values[quarter][0]
                if len(quarter_values[quarter]) == 1
                else None
            )
            is_complete = len(history) >= 4 and None not in (*history[-4:], *labels)
            month, day = {"1": (3, 31), "2": (6, 30), "3": (9, 30), "4": (12, 31)}[
                quarter[-1]
            ]
            rolling_total = sum(history[-4:]) if is_complete else None
            yield *labels, quarter, history[-1], rolling_total, date(
                int(quarter[:4]), month, day
            )


def demolitions_report(input_dir: str) -> list[tuple]:
    rows = iter_series_rows(input_dir, "demolitions", "oct-2024", 3)
    return [
        (region, STATES, WORK, SECTOR, building_type, *rest)
        for building_type, region, *rest in rows
    ]


def value_not_commenced_report(input_dir: str) -> list[tuple]:
    measure = "Value of work not yet commenced"
    rows = iter_series_rows(input_dir, "value_not_commenced", "jun-2024", 3, measure)
    return [
        (
            region,
            STATES,
            WORK,
            SECTOR,
            building_type,
            "Current Prices",
            "Original",
            *rest,
        )
        for building_type, region, *rest in rows
    ]


def dwellings_not_commenced_report(input_dir: str) -> list[tuple]:
    rows = iter_series_rows(input_dir, "dwellings_not_commenced", "jun-2024", 4)
    return [
        (
            region,
            STATES,
            work_type,
            SECTOR,
            building_type,
            "Original",
            quarter,
            "Current Prices",
            *rest,
        )
        for building_type, work_type, region, quarter, *rest in rows
    ]


def scan_workbook_cells(input_dir: str) -> list[tuple]:
    type_names = {str: "text", date: "date", float: "number"}
    return [
        (file["file_id"], *position, type_names[type(value)])
        + tuple(
            value if isinstance(value, cell_type) else None for cell_type in type_names
        )
        for file in files(input_dir)
        for position, value in cells(file["file_bytes"]).items()
    ]


def stream_workbook_ingest(input_dir: str) -> list[tuple]:
    dated_files = [
        file
        for file in files(input_dir)
        if re.match(r"[a-z]{3}-\d", file["release_name"])
    ]
    latest_by_key = {
        (file["topic"], header, quarter): (file["release_name"], file["file_id"], value)
        for file in sorted(
            dated_files,
            key=lambda file: datetime.strptime(file["release_name"], "%b-%Y"),
        )
        for header, quarter, value in iter_observations(file["file_bytes"])
    }
    return [key + record for key, record in latest_by_key.items()]

"""Builders for small test input tables. All regions, values and URLs are synthetic."""

from __future__ import annotations

import io
import os
import re
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.parquet as pq

from lintel.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
_id_counter = count(1)

APPROVALS_SERIES = {
    "measure": "1",
    "sector": "9",
    "work_type": "TOT",
    "building_type": "TOT",
    "region_type": "STE",
    "region": "000001",
    "freq": "M",
}
ACTIVITY_SERIES = {
    "measure": "M6",
    "region": "000001",
    "price_adj": "CUR",
    "bld_work_type": "TOT",
    "sector_own": "9",
    "type_bldg": "TOT",
    "tsest": "10",
    "freq": "Q",
}
SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def write_tables(base_dir: Path, **tables: Sequence[Mapping] | pa.Table) -> str:
    """Append one Parquet file to each named table, with a later mtime than its existing files."""
    for name, rows in tables.items():
        if not isinstance(rows, pa.Table):
            column_types = {
                column: _ARROW_TYPES[dtype]
                for column, dtype in map(str.split, SCHEMAS[name].split(","))
            }
            month_types = {
                column: pa.float64()
                for row in rows
                for column in row
                if column not in column_types
            }
            rows = pa.Table.from_pylist(
                list(rows), pa.schema(column_types | month_types)
            )
        table_dir = base_dir / f"{name}.parquet"
        part_no = next(_id_counter)
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it, so a running stream never reads a partial file.
        temp_file = table_dir / "_draft"
        pq.write_table(rows, temp_file)
        mtime = 1_700_000_000 + len(os.listdir(table_dir))
        os.utime(temp_file, (mtime, mtime))
        temp_file.rename(table_dir / f"part-{part_no}.parquet")
    return str(base_dir)


def months(first_month: str, num_months: int) -> list[str]:
    """Return consecutive months starting at ``first_month``, formatted like ``2020-07``."""
    start = int(first_month[:4]) * 12 + int(first_month[5:]) - 1
    return [
        f"{month // 12}-{month % 12 + 1:02d}"
        for month in range(start, start + num_months)
    ]


def quarter_range(first_year: int, num_quarters: int) -> list[str]:
    """Return consecutive quarters starting at Q1 of ``first_year``."""
    return [
        f"{first_year + index // 4}Q{index % 4 + 1}" for index in range(num_quarters)
    ]


def approval(
    month: str, value: float | None, published: str = "2024-01-01", **changes
) -> dict:
    """Build one delivery row for the approvals cube."""
    vintage = "2016_2021" if month < "2021-07" else "2021_onwards"
    return (
        APPROVALS_SERIES
        | _make_delivery(month, value, published)
        | {"vintage": vintage}
        | changes
    )


def activity(
    quarter: str, value: float | None, published: str = "2024-01-01", **changes
) -> dict:
    """Build one delivery row for the activity cube."""
    return ACTIVITY_SERIES | _make_delivery(quarter, value, published) | changes


def make_redeliveries(delivery: dict, n: int) -> list[dict]:
    """Return ``n`` exact duplicates of a delivery and ``n`` revisions whose value sometimes changes."""
    revisions = [
        delivery
        | {"obs_id": next(_id_counter), "obs_value": float(i // 700 % 3)}
        | {"published_at": delivery["published_at"] + timedelta(minutes=i // 2)}
        for i in range(n)
    ]
    return [delivery] * n + revisions


def _make_delivery(period: str, value: float | None, published: str) -> dict:
    return {
        "obs_id": next(_id_counter),
        "time_period": period,
        "obs_value": value,
        "published_at": datetime.fromisoformat(published),
    }


def region(
    code: str, label: str, level: str = "STE", parent: str | None = None
) -> dict:
    """Build a region code list entry that supersedes earlier entries for the same code."""
    return {
        "seq": next(_id_counter),
        "code": code,
        "label": label,
        "region_level": level,
        "parent_code": parent,
    }


def code(
    dimension: str, code_value: str, label: str, parent: str | None = None
) -> dict:
    """Build a non-region code list entry that supersedes earlier entries for the same code."""
    entry = {"seq": next(_id_counter), "dimension": dimension, "code": code_value}
    return entry | {"label": label, "parent_code": parent}


def code_lists() -> list[dict]:
    """Build short code lists for every dimension except region."""
    entries_by_dims = {
        ("SECTOR", "SECTOR_OWN"): [
            ("9", "Total Sector"),
            ("1", "Private", "9"),
            ("5", "Public", "9"),
        ],
        ("WORK_TYPE", "BLD_WORK_TYPE"): [("TOT", "Total Work"), ("1", "New", "TOT")],
        ("BUILDING_TYPE", "TYPE_BLDG"): [
            ("TOT", "All buildings"),
            ("100", "Homes", "TOT"),
            ("700", "Other", "TOT"),
            ("110", "Houses", "100"),
            ("150", 'Attached, "semi" homes', "100"),
            ("120", "Terraces", "150"),
            ("130", "Flats", "150"),
        ],
        ("MEASURE",): [
            (name, f"Measure {name}") for name in "1 2 3 M1 M3 M4 M5 M6 M7 M8".split()
        ],
        ("REGION_TYPE",): [
            ("AUS", "Nation"),
            ("STE", "States"),
            ("SA2", "Small areas"),
        ],
        ("PRICE_ADJ",): [("CUR", "Current Prices"), ("CVM", "Constant")],
        ("TSEST",): [("10", "Original"), ("20", "Adjusted"), ("30", "Trend")],
        ("FREQ",): [("M", "Monthly")],
    }
    return [
        code(dim, *entry)
        for dims in entries_by_dims
        for dim in dims
        for entry in entries_by_dims[dims]
    ]


def message(
    body: str | None, content_type: str | None = "application/xml", **changes
) -> dict:
    """Build a message row for a successful first attempt with a unique request ID."""
    message_id = next(_id_counter)
    return {
        "message_id": message_id,
        "request_id": message_id,
        "attempt": 1,
        "request_url": "https://stats.example/rest/data/STATS,ACTIVITY,1.0.0/..CUR....10.Q?a=b/c",
        "received_at": datetime(2024, 12, 1, 9, 30),
        "http_status": 200,
        "content_type": content_type,
        "body": body,
    } | changes


def build_observation(
    series: Mapping[str, str], period: str, value: str, **changes: str
) -> dict:
    """Build one observation with the upper-case field names used in API responses."""
    fields = {**series, "time_period": period, "obs_value": value, **changes}
    return {name.upper(): text for name, text in fields.items()}


def build_xml_body(
    *observations: Mapping[str, str] | str, dataflow: str = "ACTIVITY"
) -> str:
    """Build an XML response body from field mappings or pre-rendered XML elements."""

    def render_observation(fields: Mapping[str, str]) -> str:
        key_values = "".join(
            f'<generic:Value id="{name}" value={quoteattr(text)}/>'
            for name, text in fields.items()
            if name != "OBS_VALUE"
        )
        value = f"<generic:ObsValue value={quoteattr(fields['OBS_VALUE'])}/>"
        return f"<generic:Obs><generic:ObsKey>{key_values}</generic:ObsKey>{value}</generic:Obs>"

    content = "".join(
        obs if isinstance(obs, str) else render_observation(obs) for obs in observations
    )
    return (
        '<?xml version="1.0"?><message:GenericData xmlns:message="urn:m" xmlns:generic="urn:g">'
        f'<message:DataSet structureRef="{dataflow}">{content}</message:DataSet>'
        "</message:GenericData>"
    )


def build_xml_series(
    codes: Mapping[str, str], values_by_period: Mapping[str, str]
) -> str:
    """Build an XML series element with one nested observation per period."""
    key_values = "".join(
        f'<generic:Value id="{name.upper()}" value="{codes[name]}"/>' for name in codes
    )
    observations = "".join(
        f'<generic:Obs><generic:ObsDimension value="{period}"/>'
        f'<generic:ObsValue value="{value}"/></generic:Obs>'
        for period, value in values_by_period.items()
    )
    series_key = f"<generic:SeriesKey>{key_values}</generic:SeriesKey>"
    return f"<generic:Series>{series_key}{observations}</generic:Series>"


def build_csv_body(*observations: Mapping[str, str], dataflow: str = "ACTIVITY") -> str:
    """Build a CSV response body. Field values must not require quoting."""
    lines = [["DATAFLOW", *observations[0]]]
    lines += [[f"STATS:{dataflow}(1.0.0)", *fields.values()] for fields in observations]
    return "".join(",".join(line) + "\r\n" for line in lines)


def build_sheet_cells(
    headers: Sequence[str | None], *rows: Sequence
) -> dict[tuple[int, int], object]:
    """Build the cells of a time-series sheet. Each row starts with its date; None is a blank cell."""
    cells = {
        (1, 1): "Period",
        (2, 1): "Unit",
        (2, 2): "Homes",
        (7, 1): date(1999, 1, 1),
        (7, 2): 9,
    }
    cells |= {(1, col_no): header for col_no, header in enumerate(headers, 2)}
    for row_no, row in enumerate(rows, 11):
        cells |= {(row_no, col_no): value for col_no, value in enumerate(row, 1)}
    return {position: value for position, value in cells.items() if value is not None}


def build_archive_rows(cells: Mapping, topic: str, release: str) -> list[dict]:
    """Convert one file's cells to rows of the ``sheet_cells`` archive table."""
    file_metadata = {
        "file_id": next(_id_counter),
        "topic": topic,
        "release_name": release,
        "sheet_name": "Data1",
    }
    return [
        file_metadata | {"row_no": row_no, "col_no": col_no, "cell_text": str(value)}
        for (row_no, col_no), value in cells.items()
    ]


def build_workbook(
    cells: Mapping | str,
    sheet_name: str = "Data1",
    strings: str = "",
    formats: Sequence[str] = (),
    from_1904: bool = False,
) -> bytes:
    """Build an xlsx file with a dummy first sheet, from a cell mapping or pre-rendered row XML.

    Style 1 is a built-in date format, and styles 2 onwards use the custom ``formats``.
    """
    rows_xml = cells if isinstance(cells, str) else _render_sheet_rows(cells)
    custom_formats = "".join(
        f'<numFmt numFmtId="{format_id}" formatCode={quoteattr(format_code)}/>'
        for format_id, format_code in enumerate(formats, 164)
    )
    styles = "".join(
        f'<xf numFmtId="{n}"/>' for n in (0, 14, *range(164, 164 + len(formats)))
    )
    targets = [
        ("worksheet", "worksheets/sheet2.xml"),
        ("worksheet", "/xl/worksheets/sheet1.xml"),
        ("styles", "styles.xml"),
        ("sharedStrings", "sharedStrings.xml"),
    ]
    relationships = "".join(
        f'<Relationship Id="r{index}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    parts = {
        "workbook.xml": (
            f'<workbook xmlns:r="{RELATIONSHIPS_NAMESPACE}"><workbookPr date1904="{from_1904:d}"/><sheets>'
            f'<sheet name="Contents" r:id="r0"/><sheet name="{sheet_name}" r:id="r1"/>'
            "</sheets></workbook>"
        ),
        "_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
        "styles.xml": (
            f"<styleSheet><numFmts>{custom_formats}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>"
        ),
        "sharedStrings.xml": f"<sst>{strings}</sst>",
        "worksheets/sheet1.xml": f"<worksheet><sheetData>{rows_xml}</sheetData></worksheet>",
        "worksheets/sheet2.xml": (
            "<worksheet><sheetData><row><c><v>1</v></c></row></sheetData></worksheet>"
        ),
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for path, text in parts.items():
            archive.writestr(
                f"xl/{path}",
                re.sub(r"^<\w+", rf'\g<0> xmlns="{SHEET_NAMESPACE}"', text),
            )
    return buffer.getvalue()


def _render_sheet_rows(cells: Mapping) -> str:
    rows: dict[int, str] = {}
    for (row_no, col_no), value in sorted(cells.items()):
        if isinstance(value, str):
            content = f't="inlineStr"><is><t>{escape(value)}</t></is>'
        elif isinstance(value, date):
            content = f's="1"><v>{(value - date(1899, 12, 30)).days}</v>'
        else:
            content = f"><v>{value}</v>"
        rows[row_no] = (
            rows.get(row_no, "") + f'<c r="{chr(64 + col_no)}{row_no}" {content}</c>'
        )
    return "".join(
        f'<row r="{row_no}">{content}</row>' for row_no, content in rows.items()
    )


def build_download(
    content: bytes | None, topic: str, release: str, volume: str = "one"
) -> dict:
    """Build a row for a downloaded file that supersedes earlier downloads of the same volume."""
    return {
        "file_id": next(_id_counter),
        "file_path": f"{topic}/release={release}/{volume}.xlsx",
        "topic": topic,
        "release_name": release,
        "landed_at": datetime(2024, 12, 1),
        "file_bytes": content,
    }

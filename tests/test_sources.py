"""Test reading tables, API responses and workbooks. The malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import re
from datetime import date
from random import Random
from xml.etree.ElementTree import ParseError, fromstring

import pyarrow as pa
import pytest

from lintel.errors import MissingInputError, SchemaError
from lintel.plans.ingest.replies import (
    extract_decoded_cubes,
    fetch_outcomes,
    scan_sdmx_csv,
    scan_sdmx_observations,
)
from lintel.plans.ingest.workbooks import scan_workbook_cells
from lintel.sources.tables import read_table
from tests import building as b
from tests.comparing import assert_same_rows, read_parquet_rows, to_tuples

OBSERVATION = b.build_observation(b.ACTIVITY_SERIES, "2024-Q1", "12")


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="input table region_codes not found"):
        read_table(spark, str(tmp_path), "region_codes")


def test_schema_error_lists_all_invalid_columns(spark, land):
    input_dir = land(series_keys=pa.table({"key_id": ["1"], "cube_name": ["activity"]}))
    with pytest.raises(
        SchemaError,
        match="key_id should be bigint but is string; series_key .* missing",
    ):
        read_table(spark, input_dir, "series_keys")


def test_narrow_integers_are_widened(spark, land):
    keys = pa.table(
        {"key_id": pa.array([1], pa.int32()), "cube_name": ["a"], "series_key": ["."]}
    )
    df = read_table(spark, land(series_keys=keys), "series_keys")
    assert df.dtypes[0] == ("key_id", "bigint")


def test_xml_well_formedness_check_matches_strict_parser(spark, land, output):
    xml = b.build_xml_body(OBSERVATION)
    bodies = [
        *[xml[:length] for length in range(0, len(xml), 7)],
        *[
            xml + suffix
            for suffix in ("", "\n", "<!-- end -->", "x", "<more/>", "<a></a>", xml)
        ],
        *[prefix + xml for prefix in ("\ufeff", " ", "x")],
        xml[:-1],
        xml + xml[xml.index("<message:G") :],
        xml + "<!-- not closed",
        xml.replace("12", "&unknown;"),
        xml.replace("</generic:ObsKey>", ""),
        xml.replace('id="FREQ"', 'id="FREQ" id="AGAIN"'),
        xml.replace("?>", "?><!-- <decoy> -->"),
        "<html><body>Try later</body></html>",
        "<html><body>Try later<br></body></html>",
        "<error><error>nested</error></error>",
        '<error code="7" />',
        "Try later",
    ]
    messages = [b.message(body) for body in bodies]

    def is_well_formed(body: str) -> bool:
        try:
            return fromstring(body.encode()) is not None
        except ParseError:
            return False

    valid_ids = {
        message["message_id"] for message in messages if is_well_formed(message["body"])
    }
    input_dir = land(cube_messages=messages)
    outcomes = fetch_outcomes(spark, input_dir, str(output)).collect()
    assert {row.loaded_message_id for row in outcomes} == {*valid_ids, None}
    assert {
        row["request_id"] for row in read_parquet_rows(output / "fetch_again")
    }.isdisjoint(valid_ids)

    loaded_rows = scan_sdmx_observations(spark, input_dir, str(output)).collect()
    quarantined_ids = {
        row["message_id"]
        for row in read_parquet_rows(output / "quarantine/xml_observations")
    }
    assert (
        quarantined_ids == {message["message_id"] for message in messages} - valid_ids
    )
    assert {row.message_id for row in loaded_rows} == {
        message["message_id"] for message in messages if "Obs>" in message["body"]
    } & valid_ids


def test_xml_fields_are_extracted_by_id_as_strings(spark, land, output):
    edge_case_xml = """
        <generic:Obs>
          <generic:ObsKey>
            <generic:Value value=" 007 " id="REGION" />
            <generic:Value id='TYPE_BLDG' value='1.0'></generic:Value>
          </generic:ObsKey>
          <generic:Attributes>
            <generic:Value id="OBS_COMMENT" value="a &amp; b &lt;&#233;&#10;"/>
          </generic:Attributes>
        </generic:Obs>
        <!-- <generic:Obs/> -->"""
    second_dataset = '</message:DataSet><message:DataSet structureRef="OTHER/1">'
    body = b.build_xml_body(
        edge_case_xml, "<generic:Obs/>", second_dataset, OBSERVATION
    )
    message = b.message(body.replace("generic", "g"))
    loaded_df = scan_sdmx_observations(
        spark, land(cube_messages=[message, message]), str(output)
    )
    assert_same_rows(
        loaded_df.select(
            "obs_no", "dataflow", "region", "building_type", "obs_value", "obs_comment"
        ),
        [
            (1, "ACTIVITY", " 007 ", "1.0", None, "a & b <é\n"),
            (2, "ACTIVITY", None, None, None, None),
            (3, "OTHER/1", "000001", "TOT", 12.0, None),
        ],
    )
    assert (output / "xml_observations/dataflow=ACTIVITY").is_dir()


def test_nested_observations_inherit_series_key(spark, land, output):
    series_xml = """
        <generic:Series>
          <generic:SeriesKey><generic:Value id="REGION" value="007"/></generic:SeriesKey>
          <generic:Obs>
            <generic:ObsDimension id="TIME_PERIOD" value="2024-01"/><generic:ObsValue value="3"/>
          </generic:Obs>
          <generic:Obs>
            <generic:ObsDimension value="2024-02"/>
            <generic:Attributes><generic:Value id="OBS_STATUS" value="q"/></generic:Attributes>
          </generic:Obs>
        </generic:Series>"""
    message = b.message(
        b.build_xml_body(
            series_xml, "<generic:Series/>", series_xml.replace("007", "008")
        )
    )
    loaded_df = scan_sdmx_observations(
        spark, land(cube_messages=[message]), str(output)
    )
    assert_same_rows(
        loaded_df.select("obs_no", "region", "time_period", "obs_value", "obs_status"),
        [
            (1, "007", "2024-01", 3.0, None),
            (2, "007", "2024-02", None, "q"),
            (3, "008", "2024-01", 3.0, None),
            (4, "008", "2024-02", None, "q"),
        ],
    )


def test_csv_parsing_matches_standard_library(spark, land, output):
    rng = Random(5)
    tokens = [
        "a",
        "007",
        " ",
        "é",
        ",",
        ",",
        '"',
        '""',
        '"x,y"',
        '"1\r\n2"',
        "\n",
        "\r\n",
    ]
    header = "OBS_COMMENT,REGION,OBS_STATUS"
    bodies = [header + "\n" + "".join(rng.choices(tokens, k=40)) for _ in range(150)]
    long_field = '"' + 'say ""no"", ' * 20_000 + '"'
    bodies += ["", header, f'\ufeff"REGION",OBS_COMMENT\r\n1,{long_field}']
    messages = [b.message(body, "text/csv") for body in bodies]

    csv.field_size_limit(10**6)
    accepted, rejected = [], []
    for message in messages:
        columns, *records = list(
            csv.reader(io.StringIO(message["body"].lstrip("\ufeff"), ""))
        ) or [[]]
        for record_no, record in enumerate(records, 1):
            fields = [
                dict(zip(columns, record)).get(name) or None
                for name in header.split(",")
            ]
            if len(record) == len(columns):
                accepted.append((message["message_id"], record_no, *fields))
            else:
                rejected.append((message["message_id"], record_no))
    assert len(accepted) > 50

    loaded_df = scan_sdmx_csv(spark, land(cube_messages=messages), str(output))
    assert_same_rows(
        loaded_df.select("message_id", "record_no", *header.lower().split(",")),
        accepted,
    )
    quarantined = read_parquet_rows(output / "quarantine/csv_observations")
    assert_same_rows(
        [(row["message_id"], row["record_no"]) for row in quarantined], rejected
    )


def test_success_beyond_retry_limit_leaves_request_unanswered(spark, land, output):
    body = b.build_xml_body(OBSERVATION)
    messages = [
        b.message(body[:-9], request_id=1),
        b.message(body, request_id=1, attempt=4),
        b.message(None, request_id=2, http_status=None),
        b.message(body, request_id=2, attempt=3),
    ]
    input_dir = land(cube_messages=messages, code_lists=b.code_lists(), region_codes=[])
    extracted_df = extract_decoded_cubes(spark, input_dir, str(output))
    assert to_tuples(extracted_df.select("request_id", "period", "region")) == [
        (2, "2024Q1", None)
    ]
    assert [
        row["request_id"] for row in read_parquet_rows(output / "unanswered_requests")
    ] == [1]


def scan(spark, land, output, *contents: bytes | None) -> list[tuple]:
    files = [
        b.build_download(content, "demolitions", "oct-2024") for content in contents
    ]
    cells_df = scan_workbook_cells(spark, land(workbook_files=files), str(output))
    return [
        (row.row_no, row.col_no, row[f"{row.kind}_value"])
        for row in cells_df.orderBy("file_id", "row_no", "col_no").collect()
    ]


def test_reads_all_cell_types(spark, land, output):
    text_runs = '<r><t xml:space="preserve">a </t></r><r><t>&amp; b</t></r>'
    shared_strings = f"<si>{text_runs}<rPh><t>hint</t></rPh></si>"
    rows_xml = (
        '<row r="3"><c r="B3" t="s"><v>0</v></c><c r="Z3" s="1"/>'
        '<c r="AA3" t="inlineStr"><is><t>2024-01-01</t></is></c><c><v>1E-3</v></c></row>'
        '<row><c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c><c t="str"><f>A1</f><v>7</v></c></row>'
    )
    assert scan(
        spark, land, output, b.build_workbook(rows_xml, strings=shared_strings)
    ) == [
        (3, 2, "a & b"),
        (3, 27, "2024-01-01"),
        (3, 28, 0.001),
        (4, 1, "TRUE"),
        (4, 2, "#N/A"),
        (4, 3, "7"),
    ]
    assert (output / "workbook_cells/topic=demolitions/release_name=oct-2024").is_dir()


def test_dates_are_detected_by_format_and_use_workbook_date_system(spark, land, output):
    formats = [
        r"mmm\-yyyy",
        "[$-409]mmmm",
        '0.0" days"',
        "[Red]0;\\m0",
        "[h]:mm",
        "General",
    ]
    styled_cells = "".join(
        f'<c s="{style}"><v>45352.5</v></c>' for style in range(1, 8)
    )
    boundary_cells = "".join(
        f'<c s="1"><v>{serial}</v></c>' for serial in (1, 59, 61, 1e12)
    )
    cells = scan(
        spark,
        land,
        output,
        b.build_workbook(
            f"<row>{styled_cells}</row><row>{boundary_cells}</row>", formats=formats
        ),
        b.build_workbook('<row><c s="1"><v>43890</v></c></row>', from_1904=True),
    )
    expected_date = date(2024, 3, 1)
    assert [value for _, _, value in cells] == [
        *[expected_date] * 3,
        *[45352.5] * 4,
        *[date(1900, 1, 1), date(1900, 2, 28), date(1900, 3, 1), 1e12],
        expected_date,
    ]


def test_unreadable_workbooks_are_quarantined_without_partial_load(spark, land, output):
    row_xml = "<row><c><v>1</v></c></row>"
    corrupt_files = [
        None,
        b"<html>Not found</html>",
        b.build_workbook(row_xml)[:-30],
        b.build_workbook(row_xml, "Data10"),
        b.build_workbook(row_xml + "<row><c>"),
        b.build_workbook(row_xml + '<row><c t="s"><v>5</v></c></row>'),
        b.build_workbook(row_xml).replace(b"<v>1</v>", b"<v>2</v>"),
        b.build_workbook(row_xml.replace("<row>", f'<row r="{10**20}">')),
        # The ZIP central directory declares a compression method that the entries do not use.
        re.sub(
            rb"(PK\x01\x02.{6})\x00",
            b"\\1\x0c",
            b.build_workbook(row_xml),
            flags=re.DOTALL,
        ),
    ]
    assert scan(spark, land, output, *corrupt_files, b.build_workbook(row_xml)) == [
        (1, 1, 1.0)
    ]
    reasons = [
        row["reason"] for row in read_parquet_rows(output / "quarantine/workbook_cells")
    ]
    assert len(reasons) == len(corrupt_files)
    assert "LookupError: no sheet named Data1" in reasons

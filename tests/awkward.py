"""Small input tables full of edge cases and data quality issues. All data is synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import product
from random import Random

from tests import building as b

STATES = ("000001", "000002", "000003", "000004", "000008", "000009")
AREAS = (
    "00000111001",
    "00000111002",
    "00000111003",
    "00000111004",
    "00000211001",
    "000007/1.01",
)
MISSING_VALUES = (None, float("nan"), float("inf"), float("-inf"))
EDGE_CASE_CELL_TEXTS = (
    "np",
    " ",
    "1,204",
    "NaN",
    "INF",
    "1d",
    "0x1p3",
    " 7 ",
    "-.5e1",
    "+3.",
    "\t4",
    None,
)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all input tables. The output is deterministic except for the generated IDs."""
    rng = Random(7)
    sheets = _make_sheets(rng)
    tables = {
        "approvals_obs": _make_approvals(rng),
        "activity_obs": _make_activity(rng),
        "approvals_wide_old": _make_wide_extract(rng, "2021-04", STATES[:5]),
        "approvals_wide_new": _make_wide_extract(rng, "2021-07", STATES[1:]),
        "cube_messages": _make_messages(rng),
        "sheet_cells": [
            row for sheet in sheets for row in b.build_archive_rows(*sheet)
        ],
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    return tables | {
        "workbook_files": _make_downloads(sheets),
        "region_codes": _make_regions(),
        "code_lists": _make_code_lists(),
        "series_keys": _make_series_keys(),
        "state_messages": _make_state_messages(),
    }


def _make_regions() -> list[dict]:
    renamed_councils = [
        b.region(f"0000019{i * 7 % 23:02d}", f"Shire {i + offset}", "LGA", "000001")
        for i in range(23)
        for offset in (0, 1)
    ]
    return [
        b.region("NAT", "Nation", "AUS"),
        b.region("00", "Nation", "AUS"),
        b.region("000001", "Old name", "STE", "000002"),
        b.region("000001", ' Étang, "Upper"\r\nand \\ lower ', "STE", "NAT"),
        b.region("000002", "Twin", "STE", "unlisted"),
        b.region("000003", "Twin", "STE", "NAT"),
        b.region("000004", "Gone", "STE", "NAT"),
        b.region("000004", "", "STE", "000004"),
        b.region("0000011", "Twin", "SA4", "000001"),
        b.region("00000111001", "\U0001d538 Vale", "SA2", "0000011"),
        b.region("00000111002", "\uff21 Vale", "SA2", "00000111001"),
        b.region("00000111003", "Loop", "SA2", "00000111004"),
        b.region("00000111004", "Loop", "SA2", "00000111003"),
        b.region("00000211001", "Heath", "SA2", "000002"),
        *renamed_councils,
    ]


def _make_code_lists() -> list[dict]:
    return [
        *b.code_lists(),
        b.code("BUILDING_TYPE", "110", "Detached houses", "100"),
        b.code("BUILDING_TYPE", "739", "Other"),
        b.code("TYPE_BLDG", "110", "Houses, as activity calls them", "100"),
        b.code("PRICE_ADJ", "NOM", "Current Prices"),
        b.code("REGION_TYPE", "LGA2021", "Councils"),
        b.code("REGION_TYPE", "LGA2022", "Councils"),
    ]


def _deliveries(
    rng: Random,
    build_row,
    series: list[dict],
    periods: list[str],
    invalid_periods: list[str],
):
    rows = []
    for codes in series:
        missing_rate = rng.choice([0, 0, 0.03, 0.2])
        scale = rng.choice([0, 3, 40, 2e7])
        for period in periods[rng.choice([0, 0, 5]) :]:
            if rng.random() < missing_rate:
                continue
            value = float(round(scale * rng.random()))
            for _ in range(rng.choice([1, 1, 1, 2, 4])):
                value = rng.choice([value, value, value + 1, value * 10 - 1.5])
                obs_value = (
                    rng.choice(MISSING_VALUES) if rng.random() < missing_rate else value
                )
                published = f"{rng.randint(2021, 2024)}-{rng.choice(['01', '07'])}-01"
                rows.append(build_row(period, obs_value, published, **codes))
        rows.append(build_row(rng.choice(invalid_periods), 1.0, **codes))
        rows.append(build_row(periods[0], -1.0, "2025-06-01", **codes, freq="A"))
    return rows


def _make_approvals(rng: Random) -> list[dict]:
    regions = [
        *product(["STE"], STATES),
        *product(["AUS"], ["NAT", "00", "000001"]),
        *product(["LGA2021", "LGA2022"], ["000001900", "000001907", "000005100"]),
        ("SA4", "0000011"),
    ]
    categories = [
        ("1", "9", "TOT"),
        ("1", "9", "110"),
        ("2", "9", "110"),
        ("3", "9", "tot"),
    ]
    area_categories = [
        *categories,
        *product(["1"], ["9"], ["120", "130"]),
        *product(["1"], "15", ["TOT"]),
    ]
    dimensions = ("region_type", "region", "measure", "sector", "building_type")
    combinations = [
        *product(regions, categories),
        *product(product(["SA2"], AREAS), area_categories),
    ]
    series = [
        dict(zip(dimensions, region + category)) for region, category in combinations
    ]
    periods = [month for month in b.months("2020-09", 32) if month != "2020-12"]
    invalid_periods = [
        "2021-13",
        "2021-7",
        " 2021-07",
        "2021-07\n",
        "",
        "2021-Q3",
        "\u0662021-07",
    ]
    rows = _deliveries(rng, b.approval, series, periods, invalid_periods)
    overlap_rows = [
        b.approval("2021-06", 5.0, **codes, vintage="2021_onwards")
        for codes in series[::5]
    ]
    return [
        *rows,
        *overlap_rows,
        b.approval("2022-01", 1.0, region="000002", sector="X", vintage=""),
    ]


def _make_activity(rng: Random) -> list[dict]:
    adjustments = [("CVM", "10"), ("CUR", "20"), ("CUR", "30"), ("NOM", "10")]
    categories = [
        *product(
            ["M1", "M3", "M4", "M5", "M6", "M7", "M8", "M9"], ["TOT"], [("CUR", "10")]
        ),
        *product(["M1"], ["TOT"], adjustments),
        *product(["M6"], ["110", "999"], [("CUR", "10")]),
    ]
    series = [
        {
            "region": region,
            "measure": measure,
            "type_bldg": building_type,
            "price_adj": price_adj,
            "tsest": tsest,
        }
        for region, (measure, building_type, (price_adj, tsest)) in product(
            [*STATES, "NAT"], categories
        )
    ]
    periods = [quarter for quarter in b.quarter_range(2020, 14) if quarter != "2020Q2"]
    rows = _deliveries(
        rng, b.activity, series, periods, ["2021-Q5", "2021q1", "2021Q1\n", "2021-03"]
    )
    for row in rows[::2]:
        row["time_period"] = row["time_period"].replace("1Q", "1-Q")
    return rows


def _make_wide_extract(
    rng: Random, first_month: str, regions: tuple[str, ...]
) -> list[dict]:
    month_cols = ["m" + month.replace("-", "_") for month in b.months(first_month, 3)]
    codes = {
        name: value for name, value in b.APPROVALS_SERIES.items() if name != "freq"
    }
    return [
        codes
        | {"region": region, "measure": measure}
        | {
            column: rng.choice([*MISSING_VALUES, 0.0, 2.5, -7.0, 1e9])
            for column in month_cols
        }
        for region, measure in product(regions, "12")
    ]


def _make_messages(rng: Random) -> list[dict]:
    urls = [
        f"https://stats.example/rest/data/{path}"
        for path in ("STATS,FLOW,1/1+2..M", "X")
    ]
    rows = []
    for request_id, attempt in product(range(30), (1, 2, 2, 3, 4)):
        series, periods = rng.choice(
            [
                (b.APPROVALS_SERIES, b.months("2023-02", 5)),
                (b.ACTIVITY_SERIES, b.quarter_range(2022, 6)),
            ]
        )
        observations = [
            b.build_observation(
                series, period, rng.choice("0 1 2.5 1E-2 3 4 np".split()), region=region
            )
            for region, period in product(rng.sample(STATES, 2), periods)
            if rng.random() < 0.9
        ]
        xml = b.build_xml_body(*observations)
        csv = b.build_csv_body(*observations)
        body, content_type, status = rng.choice(
            [
                (xml, "application/xml", 200),
                ("\ufeff" + csv + "too,short\n", "text/csv", 200),
                (xml[:-30], "application/xml", 200),
                (b.build_xml_body(), "application/xml", 200),
                (None, rng.choice(["application/xml", "text/csv"]), 200),
                (xml, rng.choice(["text/html", None]), 200),
                (xml, "application/xml", rng.choice([504, None])),
            ]
        )
        # Spans the DST transition in the session time zone, when clocks jump from 02:00 to 03:00.
        received_at = datetime(2024, 10, 6) + timedelta(minutes=30 * rng.randrange(9))
        if rng.random() < 0.6:
            metadata = {
                "request_id": request_id,
                "attempt": attempt,
                "received_at": received_at,
            }
            url = rng.choice(urls)
            rows.append(
                b.message(
                    body, content_type, http_status=status, request_url=url, **metadata
                )
            )
    return rows


def _make_state_messages() -> list[dict]:
    series = [
        b.build_xml_series(
            b.APPROVALS_SERIES | {"region": region}, dict.fromkeys(months, "2")
        )
        for region, months in zip(STATES, [b.months("2022-01", 14), ["2023-04"], []])
    ]
    body = b.build_xml_body(*series, dataflow="APPROVALS_2021_ONWARDS")
    return [b.message(body), b.message(body[:-9])] * 2


def _make_sheets(rng: Random) -> list[tuple[dict, str, str]]:
    releases_by_topic = {
        "demolitions": ["nov-2023", "feb-2024", "oct-2024", "Feb 2024"],
        "value_not_commenced": ["dec-2023", "jun-2024"],
        "dwellings_not_commenced": ["sep-2023", "jun-2024", "a/b=c"],
    }
    sheets = []
    for topic, releases in releases_by_topic.items():
        work_type = (
            " Total (Type of Work)\t;" if topic == "dwellings_not_commenced" else ""
        )
        measure = "Value of work not yet commenced"
        total = "Total (Type of Building)"
        for release, region in product(releases, ["Twin", "Nation", 'A, "B" ; C']):
            headers = [
                f"{measure} ;  {total} ;{work_type}  {region} ;",
                f" {measure};Houses ;{work_type}{region}; ;",
                f"{measure} ; Flats ;{work_type} {region}",
                f"{measure};Flats;{work_type}{region};",
                None,
                f"Other measure ; Total ;{work_type} {region} East ;\t",
                f"{measure} ; {total} x ;{work_type};",
                f"{measure} ; Sheds of {region}",
                rng.choice([measure, ""]),
            ]
            dates = [
                date(2021 + index // 4, index % 4 * 3 + 3, 1) for index in range(9)
            ]
            dates[rng.randrange(9)] = rng.choice(
                ["2022-02-30", None, dates[0], "2023-09-01"]
            )
            rows = [
                [date_cell, *[_random_sheet_value(rng) for _ in headers]]
                for date_cell in [*dates[:: rng.choice([1, -1])], "(a) A footnote."]
            ]
            sheets.append((b.build_sheet_cells(headers, *rows), topic, release))
    return sheets


def _random_sheet_value(rng: Random) -> object:
    return (
        rng.choice(EDGE_CASE_CELL_TEXTS)
        if rng.random() < 0.12
        else rng.choice([0, 1, 2, 12.5])
    )


def _make_downloads(sheets: list[tuple[dict, str, str]]) -> list[dict]:
    files = [
        b.build_download(b.build_workbook(cells), topic, release, f"volume{i % 3}")
        for i, (cells, topic, release) in enumerate(sheets)
    ]
    valid_xlsx, wrong_sheet_xlsx = (
        b.build_workbook(sheets[0][0], name) for name in ("Data1", "data1")
    )
    edge_case_contents = [
        valid_xlsx,
        valid_xlsx[:400],
        None,
        b"<html>Not found</html>",
        wrong_sheet_xlsx,
    ]
    return files + [
        b.build_download(content, "demolitions", "oct-2024", f"extra{max(i, 1)}")
        for i, content in enumerate(edge_case_contents)
    ]


def _make_series_keys() -> list[dict]:
    keys = [
        *product(
            ["approvals"],
            ["......", "1+1..TOT+.tot+110...M", ".....NAT+00.", "...+...", ""],
        ),
        *product(
            ["approvals"], [None, ". 9.....", ".......", "......A", "1.....000001.M+A"]
        ),
        *product(
            ["activity"], ["..CUR+NOM....10.Q", "M9.......", "......", "M2......."]
        ),
        ("Activity", "......."),
    ]
    return [
        {"key_id": key_id, "cube_name": cube, "series_key": key}
        for key_id, (cube, key) in enumerate(keys)
    ]

"""Tests for point-in-time URL blocklist and allowlist filtering. All hosts are fictitious."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

import duckdb

from lintel.llm.jobs import url_verdicts
from lintel.llm.url_lists import (
    CAPTURE_VERDICTS_SQL,
    drop_blocked,
    evaluate_captures,
    build_validity_intervals,
)
from tests.comparing import assert_same_rows, assert_same_table, to_tuples
from tests.llm.corpora import write_table, table, with_conflicting_columns

CAPTURE_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz"
LIST_CHANGE_SCHEMA = (
    "list_name string, pattern string, action string, dated timestamp_ntz"
)


def day_to_timestamp(day_offset: int | None) -> datetime | None:
    return None if day_offset is None else datetime(2024, 1, 1) + timedelta(day_offset)


def kept(spark, changes: list[tuple], captures: list[tuple]) -> list[bool]:
    captures_df = table(
        spark,
        [(n, url, day_to_timestamp(day)) for n, (url, day) in enumerate(captures)],
        CAPTURE_SCHEMA,
    )
    changes_df = table(
        spark,
        [(*change, day_to_timestamp(day)) for *change, day in changes],
        LIST_CHANGE_SCHEMA,
    )
    return [
        row.kept
        for row in evaluate_captures(captures_df, changes_df)
        .orderBy("page_id")
        .collect()
    ]


def test_builds_validity_intervals_from_changes(spark):
    changes = [
        ("spam", "*.Bad.test.", "block", day_to_timestamp(1)),
        ("spam", "bad.test", "block", day_to_timestamp(1)),
        ("spam", "http://bad.test/", "remove", day_to_timestamp(5)),
        ("spam", "bad.test", "remove", day_to_timestamp(9)),
        ("spam", "bad.test", "block", day_to_timestamp(9)),
        ("other", "bad.test", "remove", day_to_timestamp(2)),
        *[
            ("spam", None, "block", day_to_timestamp(3)),
            ("spam", "bad.test", "ban", day_to_timestamp(3)),
        ],
        *[
            ("spam", "bad.test", None, day_to_timestamp(3)),
            ("spam", "bad.test", "remove", None),
        ],
    ]
    assert_same_rows(
        build_validity_intervals(table(spark, changes, LIST_CHANGE_SCHEMA)),
        [
            (
                "spam",
                "bad.test",
                "block",
                day_to_timestamp(start),
                day_to_timestamp(end),
            )
            for start, end in [(1, 5), (9, None)]
        ],
    )


def test_applies_only_entries_active_at_fetch_time(spark):
    history = [("block", 10), ("remove", 20), ("block", 30)]
    changes = [("a", "bad.test", *change) for change in history]
    captures = [
        ("https://bad.test/x", day) for day in (9, 10, 19, 20, 29, 30, 9999, None)
    ]
    assert kept(spark, changes, captures) == [
        True,
        False,
        False,
        True,
        True,
        False,
        False,
        False,
    ]


def test_most_specific_entry_takes_precedence_and_urls_are_normalized(spark):
    changes = [("a", "bad.test", "block", 0), ("b", "bad.test/ok", "allow", 0)]
    changes += [("b", "fine.test/a b", "block", 0), ("c", "bad.test", "allow", 0)]
    blocked = [
        "HTTP://me:pw@WWW.Bad.Test.:8080/x?y#z",
        "bad.test/okay",
        "//fine.test//a%20b/c",
    ]
    blocked += ["http://" + "x." * 5000 + "bad.test" + "/y" * 5000]
    allowed = [
        "http://bad.test/ok/1",
        "http://notbad.test",
        "http://x.test/?to=a@bad.test",
    ]
    allowed += ["%", "", None]
    verdicts = kept(spark, changes, [(url, 1) for url in blocked + allowed])
    assert verdicts == [False] * len(blocked) + [True] * len(allowed)


def test_dot_segments_are_resolved_before_matching(spark):
    changes = [
        ("a", "x.test/bad", "block", 0),
        ("a", "x.test/old/../bad/ok", "allow", 0),
    ]
    blocked = [
        "/ok/../bad/1",
        "/ok/%2e%2E/bad",
        "/../../bad",
        "/bad/ok/../1",
        "/bad/...",
    ]
    allowed = ["/bad/../ok", "/bad/1/.%2e/..", "/bad/ok", "/ok?up=/../bad"]
    verdicts = kept(
        spark, changes, [(f"https://x.test{path}", 1) for path in blocked + allowed]
    )
    assert verdicts == [False] * len(blocked) + [True] * len(allowed)


def test_verdicts_match_reference_sql(spark, tmp_path):
    rng = Random(0)
    hosts = ["test", "a.test", "b.test", "x.a.test", "y.x.a.test"] + ["a.test"] * 3
    paths = ["", "", "/p", "/p/q", "/r"]

    def random_url() -> str:
        return rng.choice(hosts) + rng.choice(paths)

    def random_change() -> tuple:
        action = rng.choice(["block", "allow", "remove", "remove"])
        return (
            rng.choice("lm"),
            random_url(),
            action,
            day_to_timestamp(rng.randrange(99)),
        )

    changes = table(spark, [random_change() for _ in range(150)], LIST_CHANGE_SCHEMA)
    captures = [
        (n, f"https://{random_url()}?n=1", day_to_timestamp(rng.randrange(-9, 120)))
        for n in range(900)
    ]
    captures += [
        captures[0],
        (None, "http://a.test", None),
        (1, None, day_to_timestamp(3)),
    ]
    tables = {"captures": table(spark, captures, CAPTURE_SCHEMA), "changes": changes}
    write_table(tables["captures"], tmp_path, "captures")
    write_table(tables["changes"], tmp_path, "list_changes")
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        expected = connection.sql(CAPTURE_VERDICTS_SQL).to_arrow_table()
    assert_same_table(url_verdicts(spark, str(tmp_path)).toArrow(), expected)


def test_filtering_preserves_columns_and_duplicate_rows(spark):
    rows = [(0, "http://bad.test", None), (1, "http://bad.test", day_to_timestamp(2))]
    rows += [(2, "http://bad.test", day_to_timestamp(0))] * 2 + [(None, None, None)]
    captures = with_conflicting_columns(table(spark, rows, CAPTURE_SCHEMA))
    result = drop_blocked(
        captures,
        table(
            spark, [("a", "bad.test", "block", day_to_timestamp(1))], LIST_CHANGE_SCHEMA
        ),
    )
    assert result.dtypes == captures.dtypes
    assert_same_rows(result, to_tuples(captures)[2:])


def test_empty_lists_and_empty_captures(spark):
    assert kept(spark, [], [("http://bad.test", 1)]) == [True]
    assert kept(spark, [("a", "bad.test", "block", 0)], []) == []

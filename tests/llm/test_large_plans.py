"""Check that plans for large inputs (no broadcast joins, salted hot keys) return the same rows."""

from __future__ import annotations

from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from lintel.llm import jobs
from lintel.operators import sizing, skew
from lintel.session import default_settings


@pytest.mark.parametrize(
    "job", [jobs.simhash_groups, jobs.quality_verdicts, corpus_pipeline.run]
)
def test_shuffle_joins_match_broadcast_joins(spark, corpus_dir, monkeypatch, job):
    def collect_rows() -> Counter[str]:
        return Counter(map(repr, job(spark, corpus_dir).collect()))

    expected = collect_rows()
    for module in (sizing, skew):
        monkeypatch.setattr(module, "fits_broadcast", lambda *_: False)
    monkeypatch.setattr(skew, "salted_lookup", partial(skew.salted_lookup, hot_rows=2))
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_rows() == expected

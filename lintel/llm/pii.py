"""Detect and redact personally identifiable information (PII).

Spans that match an unambiguous format are always reported. In addition, high-recall generators
produce overlapping candidates, boosted trees score them on format and context, and those that meet
the calibrated threshold for their kind are added. Runs in a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lintel.llm.corpus import PassthroughColumns, sanitized_text
from lintel.llm.memory import release_memory
from lintel.llm.pii_candidates import (
    PII_KINDS,
    find_base_spans,
    features,
    generate_candidates,
)
from lintel.llm.pii_model import SpanModel, default_model

_TEXTS_PER_BATCH = 1024
_CANDIDATES_PER_BATCH = 8192
_PII_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "is_base": pa.bool_(),
        "probability": pa.float64(),
    }
)


class PiiSpan(NamedTuple):
    """A PII span in code points, end exclusive. ``is_base`` marks a rule-based format match."""

    kind: str
    start: int
    end: int
    is_base: bool = True
    probability: float = 1.0


def find_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return ``(doc_id, spans)`` for each ``(doc_id, text)`` row, with spans sorted by start, kind.

    Null and empty texts have no spans. Overlapping candidates are resolved by highest probability,
    then longest span, then earliest start. Candidates fully covered by base spans are dropped. Rows
    are scanned independently, so ids may be null or duplicated. Other columns are ignored.
    """
    model = model or default_model()

    @F.arrow_udf(from_arrow_type(pa.list_(_PII_SPAN_TYPE)))
    def detect_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _scan(texts, model)], pa.list_(_PII_SPAN_TYPE)
        )

    return docs.select("doc_id", detect_udf(sanitized_text()).alias("spans"))


def redact_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans merge into one placeholder, named after
    the first span. Null texts and texts without PII are unchanged. If an ``n_chars`` column exists,
    it is recomputed for the redacted rows.
    """
    model = model or default_model()

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        redacted_texts = [
            redact_text(text, spans) if spans else None
            for text, spans in _scan(texts, model)
        ]
        return pa.array(redacted_texts, pa.string())

    working_columns = {"text": F.col("text"), "changed": redact_udf(sanitized_text())}
    output_columns = {"text": F.coalesce("changed", "text")}
    if "n_chars" in docs.columns:
        working_columns["n_chars"] = F.col("n_chars")
        redacted_length = F.length("changed").cast(docs.schema["n_chars"].dataType)
        output_columns["n_chars"] = F.coalesce(redacted_length, "n_chars")
    passthrough = PassthroughColumns(docs, **working_columns)
    return passthrough.restore(passthrough.rows, **output_columns)


def detect_pii_spans(texts: Sequence[str], model: SpanModel) -> list[list[PiiSpan]]:
    """Return the sorted PII spans of each text, scoring candidates in batches across texts."""
    accepted: list[list[PiiSpan]] = [[] for _ in texts]
    indexed_candidates = (
        (index, span)
        for index, text in enumerate(texts)
        for span in generate_candidates(text)
    )
    while batch := list(islice(indexed_candidates, _CANDIDATES_PER_BATCH)):
        probabilities = model.probabilities(
            np.array([features(texts[i], span) for i, span in batch])
        )
        for (index, span), probability in zip(batch, probabilities.tolist()):
            if probability >= model.thresholds[span[0]]:
                accepted[index].append(PiiSpan(*span, False, probability))
    return [
        _select_spans(text, candidates) for text, candidates in zip(texts, accepted)
    ]


def redact_text(text: str, spans: Sequence[PiiSpan]) -> str:
    """Replace ``spans``, which must be sorted by start, with placeholders."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _scan(texts: pa.Array, model: SpanModel) -> Iterator[tuple[str, list[PiiSpan]]]:
    for start in range(0, len(texts), _TEXTS_PER_BATCH):
        batch = texts.slice(start, _TEXTS_PER_BATCH).to_pylist()
        yield from zip(batch, detect_pii_spans(batch, model))
    release_memory()


def _select_spans(text: str, candidates: list[PiiSpan]) -> list[PiiSpan]:
    selected = [PiiSpan(*span) for span in find_base_spans(text)]
    if candidates:
        base_mask, candidate_mask = np.zeros((2, len(text)), bool)
        for span in selected:
            base_mask[span.start : span.end] = True
        for span in sorted(
            candidates, key=lambda c: (-c.probability, c.start - c.end, c.start)
        ):
            span_slice = slice(span.start, span.end)
            if not candidate_mask[span_slice].any():
                candidate_mask[span_slice] = True
                if not base_mask[span_slice].all():
                    selected.append(span)
    return sorted(
        selected, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )

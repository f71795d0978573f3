"""Detect licenses in documents by matching against license text templates."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lintel.llm.corpus import text_bytes
from lintel.llm.license_texts import BASE_PHRASES, TEMPLATES
from lintel.llm.templates import Template, normalize_text

# Number of exactly matched words that gives a score of 0.5.
SCORE_MIDPOINT_WORDS = 4
_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "exact": pa.int64(),
        "label": pa.string(),
        "is_base": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


def find_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Return ``(doc_id, n_words, matches)`` for each ``(doc_id, text)`` row, without a shuffle.

    ``templates`` holds ``(label, markup)`` pairs. Each match is ``(start, end, exact, label,
    is_base)``, with zero-based word offsets. ``exact`` counts the words that match the template
    literally, and ``is_base`` flags a short phrase such as "MIT License". A template does not match
    if any of its mandatory words differs.

    Null and empty texts have zero words. All matches are returned, including overlapping ones. Rows
    are scanned independently, so ids may be null or duplicated. Other columns are ignored.
    """
    matchers = [(Template(*phrase), True) for phrase in BASE_PHRASES]
    matchers += [(Template(*template), False) for template in templates]
    mandatory_words = frozenset().union(
        *(template.mandatory for template, _ in matchers)
    )

    def scan_text(text: bytes) -> tuple[int, list[tuple]]:
        words = normalize_text(text).split()
        present_words = mandatory_words.intersection(words)
        return len(words), sorted(
            (*match, template.label, is_base)
            for template, is_base in matchers
            if template.mandatory <= present_words
            for match in template.matches(words)
        )

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan_udf(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(text.as_py()) for text in texts], _SCAN_RESULT_TYPE)

    return docs.select("doc_id", scan_udf(text_bytes()).alias("scan")).select(
        "doc_id", "scan.*"
    )


def summarize_licenses(matches_df: DataFrame) -> DataFrame:
    """Return each document's base phrase count and positions, license labels and ``score``.

    The score is 0 with no matches and approaches 1 as the best match's exact word count grows. A
    license name alone scores about 0.33, a notice above 0.5 and a full license text close to 1.
    """

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches.label)), ",")

    base_matches = F.filter("matches", lambda match: match.is_base)
    max_exact = F.coalesce(F.array_max("matches.exact"), F.lit(0))
    return matches_df.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches.start).alias("first_word"),
        F.array_max(base_matches.start).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        (max_exact / (max_exact + SCORE_MIDPOINT_WORDS)).alias("score"),
    )

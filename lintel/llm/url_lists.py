"""Point-in-time filtering of captures by the blocklists and allowlists in effect at fetch time.

Each list is stored as a change log of ``(list_name, pattern, action, dated)`` rows. The action is
``block``, ``allow`` or ``remove``, and applies until that list's next change to the same pattern. A
pattern is a host, which also matches its subdomains, with an optional path prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lintel.functions.columns import typed_lit
from lintel.llm.corpus import PassthroughColumns
from lintel.operators.skew import salted_lookup, skew_safe_lookup
from lintel.storage import materialise

# In ascending precedence, to break ties when a list changes a pattern twice at the same timestamp.
ACTIONS = ("remove", "allow", "block")
# The list history is split into time buckets, so a capture only joins entries in its own bucket.
NUM_TIME_BUCKETS = 16
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#\\]*@)?"
    r"(\[[^\]]*+\]|[^/?#:\\\s]*+)(?::[0-9]*+)?((?:[^?#]*[^?#\s])?)"
)
_PARENT_SEGMENT_PATTERN = r"(?:\.|%2[Ee]){2}"

# DuckDB equivalent of ``evaluate_captures``, over ``captures`` and ``changes`` with simple URLs.
CAPTURE_VERDICTS_SQL = r"""
WITH entries AS (
  SELECT list_name, pattern, action, dated,
         lead(dated) OVER (
           PARTITION BY list_name, pattern
           ORDER BY dated, list_position(['remove', 'allow', 'block'], action)) AS ended,
         split_part(pattern, '/', 1) AS host, regexp_extract(pattern, '/.*') AS path
  FROM changes
  WHERE dated IS NOT NULL AND action IN ('remove', 'allow', 'block')
), pages AS (
  SELECT DISTINCT page_id, url, fetched_at,
         nullif(lower(regexp_extract(url, '^\w+://([^/?#:]*)', 1)), '') AS host,
         regexp_extract(url, '^\w+://[^/?#]*([^?#]*)', 1) AS path
  FROM captures
)
SELECT page_id, url, fetched_at, p.host, action, list_name, pattern, dated AS listed_at,
       action IS DISTINCT FROM 'block' AS kept
FROM pages p
LEFT JOIN (FROM entries WHERE action <> 'remove') e
  ON ends_with('.' || p.host, '.' || e.host) AND starts_with(p.path || '/', e.path || '/')
 AND coalesce(dated <= fetched_at, true) AND (ended IS NULL OR fetched_at < ended)
QUALIFY row_number() OVER (
  PARTITION BY page_id, url, fetched_at
  ORDER BY length(e.host) DESC, length(e.path) DESC, action DESC, dated DESC, list_name DESC) = 1
"""


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert a change log to ``(list_name, pattern, action, valid_from, valid_to)`` intervals.

    ``valid_from`` is inclusive; ``valid_to`` is exclusive, and null for current entries. Patterns
    are normalized like URLs. Changes without a host, a date or a known action are ignored, and
    repeated changes are deduplicated.
    """
    pattern = F.concat_ws(
        "/", _extract_host(F.col("pattern")), _extract_path_segments(F.col("pattern"))
    )
    valid_df = changes.filter(
        _extract_host(F.col("pattern")).isNotNull() & F.col("action").isin(*ACTIONS)
    )
    valid_df = valid_df.select("list_name", pattern.alias("pattern"), "action", "dated")
    precedence = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    versions = valid_df.dropna(subset="dated").groupBy("list_name", "pattern", "dated")
    versions = versions.agg(F.max_by("action", precedence).alias("action"))
    valid_to = F.lead("dated").over(
        Window.partitionBy("list_name", "pattern").orderBy("dated")
    )
    validity_cols = [F.col("dated").alias("valid_from"), valid_to.alias("valid_to")]
    return versions.select("list_name", "pattern", "action", *validity_cols).filter(
        "action != 'remove'"
    )


def evaluate_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each distinct ``(page_id, url, fetched_at)`` with its best list match and ``kept``.

    Entries valid at fetch time are ranked by longest host, then longest path, then ``block`` over
    ``allow``, then most recent. Captures with no matching entry or no host are kept. A capture with
    a null ``fetched_at`` is evaluated against the current lists. Other columns are ignored.
    """
    key_cols = ["page_id", "url", "fetched_at"]
    matches = _join_entries_as_of(
        captures.select(*key_cols), materialise(build_validity_intervals(changes))
    )
    entry_cols = ["entry.action", "entry.list_name", "entry.pattern", "entry.listed_at"]
    is_kept = ~F.col("entry.action").eqNullSafe("block")
    return matches.select(
        *key_cols,
        _extract_host(F.col("url")).alias("host"),
        *entry_cols,
        is_kept.alias("kept"),
    )


def drop_blocked(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the ``(url, fetched_at)`` rows that ``evaluate_captures`` keeps, with all columns."""
    matches = _join_entries_as_of(
        captures.select("url", "fetched_at"),
        materialise(build_validity_intervals(changes)),
    )
    join_key = F.struct("url", "fetched_at").alias("capture")
    blocked_df = materialise(
        matches.select(join_key, "entry.action").filter("action = 'block'")
    )
    passthrough = PassthroughColumns(captures, capture=join_key)
    joined_df = skew_safe_lookup(passthrough.rows, blocked_df, ["capture"])
    return passthrough.restore(joined_df.filter(F.col("action").isNull()))


def _join_entries_as_of(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each distinct capture to the highest-ranked ``entry`` valid at its fetch time."""
    pattern = F.col("pattern")
    entries = intervals.withColumns(
        {
            "labels": F.size(F.split(_extract_host(pattern), r"\.")),
            "depth": F.size(F.split(pattern, "/")) - 1,
            "start": _to_epoch_micros("valid_from"),
            "end": _to_epoch_micros("valid_to"),
        }
    )
    pattern_lengths = F.collect_set(F.array("labels", "depth"))
    min_start, max_start, pattern_lengths = (
        entries.agg(F.min("start"), F.max("start"), pattern_lengths).fillna(0).first()
    )

    def time_bucket(time_col: str) -> Column:
        bucket = F.floor(
            (F.col(time_col) - min_start)
            / ((max_start - min_start) // NUM_TIME_BUCKETS + 1)
        )
        return F.greatest(F.least(bucket, F.lit(NUM_TIME_BUCKETS - 1)), F.lit(0))

    rank_cols = [
        "labels",
        "depth",
        "action",
        F.col("valid_from").alias("listed_at"),
        "list_name",
    ]
    entries = entries.select(
        *("pattern", "start", "end"),
        F.explode(F.sequence(time_bucket("start"), time_bucket("end"))).alias("era"),
        F.struct(*rank_cols, "pattern").alias("entry"),
    )
    bucketed_df = captures.withColumn("at", _to_epoch_micros("fetched_at")).withColumn(
        "era", time_bucket("at")
    )
    joined_df = salted_lookup(
        _explode_candidate_patterns(bucketed_df, pattern_lengths),
        entries.hint("merge"),
        ["pattern", "era"],
    )
    has_started = F.coalesce(F.col("start") <= F.col("at"), F.lit(True))
    is_active = has_started & (F.col("end").isNull() | (F.col("at") < F.col("end")))
    best_entry = F.max(F.when(is_active, F.col("entry")))
    return joined_df.groupBy(*captures.columns).agg(best_entry.alias("entry"))


def _explode_candidate_patterns(
    captures: DataFrame, pattern_lengths: list[list[int]]
) -> DataFrame:
    """Explode each URL into one row per candidate ``pattern``, or one null row if there is none.

    Only the ``pattern_lengths`` found in the lists are tried: (host label, path segment) counts.
    """
    labels = F.col("labels")
    path = F.col("path")
    url = F.col("url")

    def fits_url(lengths: Column) -> Column:
        return (lengths[0] <= F.array_size(labels)) & (lengths[1] <= F.array_size(path))

    def build_pattern(lengths: Column) -> Column:
        host = F.array_join(F.slice(labels, -lengths[0], lengths[0]), ".")
        return F.concat_ws("/", host, F.slice(path, 1, lengths[1]))

    parsed_df = captures.withColumns(
        {
            "labels": F.split(_extract_host(url), r"\."),
            "path": _extract_path_segments(url),
        }
    )
    candidates = F.transform(
        F.filter(typed_lit(pattern_lengths, "array<array<int>>"), fits_url),
        build_pattern,
    )
    return parsed_df.withColumn("pattern", F.explode_outer(candidates))


def _extract_host(url: Column) -> Column:
    """Extract the lowercase host without userinfo, port, wildcard or trailing dot, or null."""
    return F.nullif(
        F.btrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit("*.")), F.lit("")
    )


def _extract_path_segments(url: Column) -> Column:
    """Split the path into segments, decoding well-formed percent-escapes and resolving ``..``."""

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.array_size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(acc, segment))

    path = F.regexp_extract(url, _URL_PATTERN, 2)
    decoded = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    segments = F.array_remove(F.array_remove(F.split(decoded, r"[/\\]"), ""), ".")
    resolved = F.aggregate(segments, F.array().cast("array<string>"), resolve_segment)
    return F.when(F.rlike(url, F.lit(_PARENT_SEGMENT_PATTERN)), resolved).otherwise(
        segments
    )


def _to_epoch_micros(col_name: str) -> Column:
    """Convert a date or timestamp column, with or without a time zone, to epoch microseconds."""
    return F.unix_micros(F.col(col_name).cast("timestamp"))

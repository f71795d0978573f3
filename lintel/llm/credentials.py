"""Scan text for secrets and pair up the components of multi-part credentials.

A username, host or random-looking string is weak evidence on its own. Weak matches are reported
only when a secret is near an identifier or endpoint in the same scope (a paragraph or a config
file section). Everything runs in Spark SQL, and only offsets are shuffled, never secret values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lintel.errors import ParameterError
from lintel.functions.columns import any_of
from lintel.llm.corpus import sanitized_text
from lintel.storage import materialise

MAX_PAIR_DISTANCE = 200


@dataclass(frozen=True)
class SecretPattern:
    """Regex for one span kind. If ``min_value`` is set, group 1 must be at least that long."""

    kind: str
    role: str
    pattern: str
    is_base: bool = False
    min_value: int = 0


_ASSIGNMENT_PATTERN = r"""["']? *+[:=] *+["']?"""
_VALUE_CHAR_PATTERN = r"""[^\s"',;&<>]"""
_NAME_START_PATTERN = r"(?i)(?<![a-z0-9])"

SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        "secret",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        is_base=True,
        min_value=8,
    ),
    SecretPattern("access", "identifier", r"AKIA[A-Z0-9]{12,}", is_base=True),
    SecretPattern("hex", "secret", r"[0-9a-f]{32,}", is_base=True),
    SecretPattern(
        "weak_assign",
        "secret",
        rf"{_NAME_START_PATTERN}(?:pass(?:word|wd|phrase)?|pwd?|pin|secret|token|key|auth)"
        rf"{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{4,}}",
    ),
    SecretPattern(
        "opaque",
        "secret",
        # A maximal run of 24 or more base64 characters containing a digit and mixed-case letters.
        r"(?<![A-Za-z0-9+/_=.%#?&-])(?=[A-Za-z0-9+/_-]{24})(?=[A-Za-z+/_-]*+[0-9])"
        r"(?=[A-Z0-9+/_-]*+[a-z])(?=[a-z0-9+/_-]*+[A-Z])(?!/)[A-Za-z0-9+/_-]++={0,2}",
    ),
    SecretPattern("url_login", "secret", r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)"),
    SecretPattern(
        "identifier",
        "identifier",
        rf"{_NAME_START_PATTERN}(?:(?-i:ASIA[A-Z0-9]{{16}})"
        r"|(?:user(?:_?name|_?id)?|login|uid|(?:client|app|key|account)_?(?:s?id|name))"
        rf"{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{2,}})",
    ),
    SecretPattern(
        "endpoint",
        "endpoint",
        rf"{_NAME_START_PATTERN}(?:[a-z][a-z0-9+]{{1,15}}+://(?:[^\s/@]*+@)?[a-z0-9.-]*[a-z0-9](?::[0-9]+)?"
        rf"|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{3,}})",
    ),
    # A blank line, a section header or a document separator.
    SecretPattern(
        "scope_end", "boundary", r"\n[ \t\r]*+(?=\n|\[[^\]\n]*+\][ \t\r]*+\n|---)"
    ),
)
BASE_KINDS = tuple(spec.kind for spec in SECRET_PATTERNS if spec.is_base)


def find_secrets(docs_df: DataFrame, reach: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """Return ``(doc_id, spans)`` for each ``(doc_id, text)`` row.

    Spans are ``(kind, start, end, is_base)``, with code point offsets and an exclusive end, sorted
    by start and then by ``SECRET_PATTERNS`` order. Base spans are always reported. A weak span
    requires a complementary match within ``reach`` characters in the same scope, and is dropped if
    a base span already contains it.

    Null and empty texts have no spans. Rows are scanned independently, so ids may be null or
    duplicated. Other columns are ignored.
    """
    if reach < 1:
        raise ParameterError("the reach must be one character at least")
    scanned_df = materialise(_scan(docs_df))
    matches_df = materialise(_compute_match_offsets(scanned_df))
    reported_df = matches_df.filter("is_base").unionByName(
        _find_paired_matches(matches_df, reach)
    )

    sorted_matches = F.sort_array(
        F.collect_list(F.struct("start", "part", "end", "is_base"))
    )
    kinds = F.lit([spec.kind for spec in SECRET_PATTERNS])

    def to_span(match: Column) -> Column:
        fields = [match[name].alias(name) for name in ("start", "end", "is_base")]
        return F.struct(F.get(kinds, match.part).alias("kind"), *fields)

    spans_df = reported_df.groupBy("row").agg(
        F.transform(sorted_matches, to_span).alias("spans")
    )
    joined_df = scanned_df.select("row", "doc_id").join(spans_df, "row", "left")
    return joined_df.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _scan(docs_df: DataFrame) -> DataFrame:
    """Assign row ids and extract the matches for each pattern.

    Pairing requires a secret, so rows without one skip the weak non-secret patterns.
    """
    first_pass = [
        spec for spec in SECRET_PATTERNS if spec.is_base or spec.role == "secret"
    ]
    df = docs_df.select("doc_id", sanitized_text().alias("text"))
    df = df.withColumns({spec.kind: _extract_matches(spec) for spec in first_pass})
    has_secret = any_of(
        F.col(spec.kind).isNotNull() for spec in first_pass if spec.role == "secret"
    )
    second_pass = {
        spec.kind: F.when(has_secret, _extract_matches(spec))
        for spec in SECRET_PATTERNS
        if spec not in first_pass
    }
    matches = F.array(*[spec.kind for spec in SECRET_PATTERNS]).alias("matches")
    row_id = F.monotonically_increasing_id().alias("row")
    return df.withColumns(second_pass).select(row_id, "doc_id", matches)


def _extract_matches(spec: SecretPattern) -> Column:
    """Return each match's preceding gap, length and validity flag, or null if nothing matches."""
    pattern = F.lit(spec.pattern)
    matches = F.arrays_zip(
        F.split("text", spec.pattern).alias("before"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, 1 if spec.min_value else 0).alias(
            "value"
        ),
    )

    def measure_match(match: Column) -> Column:
        return F.struct(
            F.length(match.before).alias("gap"),
            F.length(match.whole).alias("size"),
            (F.length(match.value) >= spec.min_value).alias("counts"),
        )

    return F.when(F.rlike("text", pattern), F.transform(matches, measure_match))


def _compute_match_offsets(scanned_df: DataFrame) -> DataFrame:
    """Return one row per match with its offsets and scope. Windows are partitioned by document."""
    matches_df = scanned_df.select(
        "row", F.posexplode("matches").alias("part", "found")
    )
    matches_df = matches_df.select(
        "row", "part", F.posexplode("found").alias("match_no", "match")
    )
    pattern_window = Window.partitionBy("row", "part").orderBy("match_no")
    end = F.sum(F.col("match.gap") + F.col("match.size")).over(pattern_window)
    spans_df = (
        matches_df.repartition("row").withColumn("end", end).filter("match.counts")
    )
    spans_df = spans_df.withColumn("start", F.col("end") - F.col("match.size"))

    is_base = F.get(F.lit([spec.is_base for spec in SECRET_PATTERNS]), "part")
    role = F.get(F.lit([spec.role for spec in SECRET_PATTERNS]), "part")
    doc_window = Window.partitionBy("row").orderBy("start")
    base_end = F.max(F.when(is_base, F.col("end")).otherwise(0)).over(doc_window)
    return spans_df.select(
        *("row", "part", "start", "end"),
        is_base.alias("is_base"),
        (role == "secret").alias("is_secret"),
        F.count_if(role == "boundary").over(doc_window).alias("scope"),
        (F.col("end") <= base_end).alias("in_base"),
    ).filter(role != "boundary")


def _find_paired_matches(matches_df: DataFrame, reach: int) -> DataFrame:
    """Find weak matches with a complementary match within ``reach``, using a binned range join.

    Matches that overlap a bin are first merged into one interval, which avoids a quadratic join on
    match-heavy text. This is lossless because a candidate's search range is wider than a bin.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        return F.explode(F.sequence(F.floor(start / reach), F.floor(end / reach)))

    join_keys = ["row", "scope", "bin", "is_secret"]
    complements_df = (
        matches_df.withColumn("bin", explode_bins(F.col("start"), F.col("end")))
        .withColumn("is_secret", ~F.col("is_secret"))
        .groupBy(*join_keys)
        .agg(F.min("start").alias("first"), F.max("end").alias("last"))
    )
    low = F.col("start") - reach
    high = F.col("end") + reach
    candidates_df = matches_df.filter(~F.col("in_base")).withColumn(
        "bin", explode_bins(low, high)
    )
    overlaps = (F.col("first") <= high) & (F.col("last") >= low)
    return (
        candidates_df.join(complements_df, join_keys)
        .filter(overlaps)
        .select(*matches_df.columns)
        .distinct()
    )

"""Document-level quality rules and host-level quality filtering.

A host whose failure rate is far above that of other hosts is rejected entirely, including its
documents that pass the rules. Failure rates are shrunk towards a beta prior fitted to all hosts, so
that a small host is not rejected because of a few bad pages.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import islice, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.functions.columns import as_column, true_condition_names
from lintel.llm.corpus import PassthroughColumns, text_bytes
from lintel.llm.memory import release_memory
from lintel.operators.skew import skew_safe_lookup
from lintel.storage import materialise

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
BASE_RULES = ("too_short", "repeated_words")
REPEAT_WINDOW = 5
_ALL_METRICS = (*QUALITY_METRICS, "dup_line_chars", "n_capitals")
_SYMBOLS = b"#*$%&|<>"
_UPPERCASE_BYTES = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# ASCII whitespace and UTF-8 continuation bytes.
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Rule thresholds. Percentages are integers, so ties compare exactly and pass."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 25
    max_dup_line_percent: int = 30
    max_capital_percent: int = 50
    # A host is rejected if its pass rate is below this fraction of the mean host pass rate.
    min_host_pass_ratio: float = 0.5
    # Lower bound on the prior's weight, in documents, regardless of the variance between hosts.
    min_prior_documents: float = 5.0

    def tests(self) -> dict[str, Column]:
        """Map each rule name to a condition on the metrics that is true if a document fails it."""

        def exceeds_percent(numerator: str, percent: int, denominator: str) -> Column:
            return 100 * F.col(numerator) > percent * F.col(denominator)

        return {
            "too_short": F.col("n_words") < self.min_words,
            "repeated_words": exceeds_percent(
                "n_repeat_words", self.max_repeat_percent, "n_words"
            ),
            "symbols": exceeds_percent(
                "n_symbols", self.max_symbols_per_100_words, "n_words"
            ),
            "repeated_lines": exceeds_percent(
                "dup_line_chars", self.max_dup_line_percent, "word_chars"
            ),
            "capitals": exceeds_percent(
                "n_capitals", self.max_capital_percent, "word_chars"
            ),
        }


def assess_quality(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the metrics, failed rules and verdicts for each ``(doc_id, text, host)`` row.

    A document is ``kept`` if it fails no rule and its host is not rejected. A null text has no
    words, so it is too short. A document without a host is evaluated on its text alone. Duplicate
    rows are counted and returned once per occurrence. Other columns are ignored.
    """
    input_df = docs.select(
        "doc_id", _host_key(host).alias("host"), text_bytes().alias("bytes")
    )
    metrics_df = materialise(_add_quality_metrics(input_df, rules))
    assessed_df = _apply_host_verdicts(
        metrics_df, compute_host_verdicts(metrics_df, rules)
    )
    base_failed = F.arrays_overlap("failed_rules", F.lit(list(BASE_RULES))).alias(
        "base_failed"
    )
    verdict_cols = ["kept", "failed_rules", "host_failure_rate", "host_rejected"]
    return assessed_df.select("doc_id", *QUALITY_METRICS, base_failed, *verdict_cols)


def drop_low_quality(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with all their columns.

    Metrics are computed twice, once for the host statistics and once for the row filter, to avoid
    shuffling or materialising the text.
    """
    passthrough = PassthroughColumns(docs, host=_host_key(host), bytes=text_bytes())
    metrics_df = _add_quality_metrics(passthrough.rows, rules)
    return passthrough.restore(
        _apply_host_verdicts(
            metrics_df, compute_host_verdicts(metrics_df, rules)
        ).filter("kept")
    )


def compute_host_verdicts(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute each host's smoothed failure rate and verdict from ``(host, failed_rules)`` rows.

    The result also has ``documents`` and ``failures`` counts, and a failure count column per rule.
    """
    rule_failure_counts = [
        F.count_if(F.array_contains("failed_rules", r)).alias(r) for r in rules.tests()
    ]
    host_stats = materialise(
        metrics_df.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(F.size("failed_rules") > 0).alias("failures"),
            *rule_failure_counts,
        )
    )
    prior_mean, prior_weight = _estimate_beta_prior(host_stats)
    prior_weight = max(prior_weight, rules.min_prior_documents)
    smoothed_rate = (F.col("failures") + prior_mean * prior_weight) / (
        F.col("documents") + prior_weight
    )
    is_rejected = 1 - smoothed_rate < rules.min_host_pass_ratio * (1 - prior_mean)
    return host_stats.withColumns(
        {"host_failure_rate": smoothed_rate, "host_rejected": is_rejected}
    )


def compute_text_metrics(text: bytes) -> tuple[int, ...]:
    """Compute the counts used by the rules. Words are case-sensitive and split on ASCII whitespace.

    ``word_chars`` counts code points. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line. ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once.
    """
    words = text.split()
    line_counts = Counter(line for line in text.split(b"\n") if line.strip())
    return (
        len(words),
        _count_word_chars(text),
        len(text) - len(text.translate(None, _SYMBOLS)),
        line_counts.total() - len(line_counts),
        _count_repeated_words(words),
        sum(
            (count - 1) * _count_word_chars(line)
            for line, count in line_counts.items()
            if count > 1
        ),
        len(text) - len(text.translate(None, _UPPERCASE_BYTES)),
    )


def _count_word_chars(text: bytes) -> int:
    return len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(
        zip(*(islice(words, offset, None) for offset in range(REPEAT_WINDOW)))
    )
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return REPEAT_WINDOW + sum(min(b - a, REPEAT_WINDOW) for a, b in pairwise(starts))


def _host_key(column: str | Column) -> Column:
    return as_column(column).cast("string")


def _add_quality_metrics(df: DataFrame, rules: QualityRules) -> DataFrame:
    @F.arrow_udf(", ".join(f"{name} bigint" for name in _ALL_METRICS))
    def metrics_udf(texts: pa.Array) -> pa.Array:
        release_memory()
        struct_type = pa.struct([(name, pa.int64()) for name in _ALL_METRICS])
        return pa.array(
            [compute_text_metrics(text.as_py()) for text in texts], struct_type
        )

    metrics_df = df.withColumn("measures", metrics_udf("bytes")).select(
        "*", "measures.*"
    )
    failed_rules = true_condition_names(rules.tests())
    return metrics_df.drop("bytes", "measures").withColumn("failed_rules", failed_rules)


def _apply_host_verdicts(metrics_df: DataFrame, host_verdicts: DataFrame) -> DataFrame:
    joined_df = skew_safe_lookup(
        metrics_df, host_verdicts.drop("documents", "failures"), ["host"]
    )
    is_rejected = F.coalesce("host_rejected", F.lit(False))
    is_kept = (F.size("failed_rules") == 0) & ~is_rejected
    return joined_df.withColumns({"host_rejected": is_rejected, "kept": is_kept})


def _estimate_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and weight (in documents) by the method of moments.

    Hosts are weighted equally, so that one very large host cannot dominate the prior. Variance in
    excess of sampling noise is attributed to differences between hosts. If there is no excess, the
    hosts are treated as homogeneous and the prior's weight is the total document count.
    """
    failure_rate = F.col("failures") / F.col("documents")
    mean, variance, mean_inverse_size, total_docs = host_stats.agg(
        F.avg(failure_rate),
        F.var_samp(failure_rate),
        F.avg(1 / F.col("documents")),
        F.sum("documents"),
    ).first()
    if not variance or mean_inverse_size == 1:
        return mean or 0.0, total_docs or 0
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    return mean, min(1 / correlation - 1, total_docs) if correlation > 0 else total_docs

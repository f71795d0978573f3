"""Job entry points that run each corpus operator on a stored table with production defaults."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.llm import credentials, pii_candidates
from lintel.llm.bit_codes import DEFAULT_NUM_NEIGHBOURS, build_index, search
from lintel.llm.corpus import read_corpus, span_summary_columns, resolve_table_path
from lintel.llm.licenses import find_licenses, summarize_licenses
from lintel.llm.mixing import Level, Mixture, sample_mixture, text_hash, word_count
from lintel.llm.packing import SEQUENCE_LENGTH, pack_by_hilbert_order
from lintel.llm.pii import find_pii
from lintel.llm.quality import assess_quality
from lintel.llm.sharding import ShardedTable, document_size, reshard
from lintel.llm.simhash import (
    MAX_HAMMING_DISTANCE,
    SHINGLE_WORDS,
    find_near_duplicate_groups,
)
from lintel.llm.url_lists import evaluate_captures
from lintel.storage import materialise

# Target fractions of a training run's tokens. Unlisted languages get a small default weight.
DOMAIN_WEIGHTS = {"long_form": 0.30, "article": 0.65, "snippet": 0.05}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02


def build_default_mixture(
    share: float = 1.0, max_epochs: float = 4.0, seed: int = 0
) -> Mixture:
    """Build a hierarchical mixture over domain, language and source for ``documents``.

    The table has no domain column, so text length is used as a proxy. Sources are weighted by the
    square root of their size so that a very large source does not dominate.
    """
    num_bytes = F.octet_length("text")
    domain = (
        F.when(num_bytes >= 12_000, "long_form")
        .when(num_bytes >= 600, "article")
        .otherwise("snippet")
    )
    levels = [
        Level(domain, DOMAIN_WEIGHTS),
        Level("lang", LANGUAGE_WEIGHTS, default=OTHER_LANGUAGE_WEIGHT),
        Level("source", size_exponent=0.5),
    ]
    return Mixture(levels, share=share, max_epochs=max_epochs, seed=seed)


def simhash_groups(
    spark: SparkSession,
    input_dir: str,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_corpus(spark, input_dir), shingle_words, max_distance
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def secret_scan(
    spark: SparkSession, input_dir: str, *, reach: int = credentials.MAX_PAIR_DISTANCE
) -> DataFrame:
    """Locate secrets and their associated usernames and hosts in each document."""
    spans_df = credentials.find_secrets(read_corpus(spark, input_dir), reach)
    return spans_df.select("doc_id", *span_summary_columns(credentials.BASE_KINDS))


def personal_data_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Locate PII in each document."""
    spans_df = find_pii(read_corpus(spark, input_dir))
    return spans_df.select("doc_id", *span_summary_columns(pii_candidates.BASE_KINDS))


def quality_verdicts(
    spark: SparkSession, input_dir: str, *, host: str = "source"
) -> DataFrame:
    """Return each document's quality metrics, host failure rate and keep/drop decision."""
    return assess_quality(read_corpus(spark, input_dir), host)


def source_mix(
    spark: SparkSession,
    input_dir: str,
    *,
    share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Sample training documents to the target weights, with one row per document and epoch."""
    mixture = build_default_mixture(share, max_epochs, seed)
    domain_level, *lower_levels = mixture.levels
    level_columns = [domain_level.column.alias("domain"), "lang", "source"]
    docs_df = read_corpus(spark, input_dir)
    metadata_df = materialise(
        docs_df.select(
            "doc_id", *level_columns, word_count().alias("tokens"), text_hash()
        )
    )
    levels = [replace(domain_level, column="domain"), *lower_levels]
    sampled_df = sample_mixture(
        metadata_df,
        replace(mixture, levels=levels),
        "tokens",
        identity=["doc_id", "text_hash"],
    )
    return sampled_df.drop("text_hash")


def curve_packing(
    spark: SparkSession,
    input_dir: str,
    *,
    tokenizer_file: str = "",
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack documents into training sequences and return each chunk's position and checksum."""
    chunks_df = pack_by_hilbert_order(
        read_corpus(spark, input_dir), tokenizer_file, sequence_length
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    position_columns = ["sequence_id", "offset", "curve_key"]
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_columns
    )


def nearest_neighbours(
    spark: SparkSession,
    input_dir: str,
    *,
    query_every: int = 100,
    k: int = DEFAULT_NUM_NEIGHBOURS,
) -> DataFrame:
    """Find ``k`` nearest neighbours for each embedding whose id is divisible by ``query_every``."""
    embeddings_df = read_corpus(spark, input_dir, "embeddings")
    return search(
        build_index(embeddings_df),
        embeddings_df.filter(F.col("vec_id") % query_every == 0),
        k,
    )


def reshard_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    shards: int = 8,
) -> DataFrame:
    """Reshard ``documents`` into shards of equal byte size and read back the shard assignments.

    If ``output_dir`` already contains shards, those are resharded to the new count instead.
    """
    table = ShardedTable.load(spark, output_dir) if output_dir else None
    table = table or ShardedTable.of_files(
        spark, resolve_table_path(spark, input_dir, "documents")
    )
    resharded_df = reshard(table, shards, output_dir).rows()
    return resharded_df.select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        # Only key-based sharding can predict a document's shard after one more shard is added.
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate each ``captures`` row against the ``list_changes`` in effect at capture time."""
    captures_df = read_corpus(spark, input_dir, "captures")
    return evaluate_captures(captures_df, read_corpus(spark, input_dir, "list_changes"))


def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the licenses each document mentions or contains, with the strength of the evidence."""
    return summarize_licenses(find_licenses(read_corpus(spark, input_dir)))


JOBS = {
    job.__name__: job
    for job in (
        quality_verdicts,
        simhash_groups,
        personal_data_scan,
        secret_scan,
        license_scan,
        url_verdicts,
        nearest_neighbours,
        source_mix,
        curve_packing,
        reshard_documents,
    )
}

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the
``documents`` schema.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.cli import main
from lintel.llm.corpus import read_corpus
from lintel.llm.jobs import build_default_mixture
from lintel.llm.mixing import sample_mixture
from lintel.llm.packing import pack_by_hilbert_order
from lintel.llm.pii import redact_pii
from lintel.llm.quality import drop_low_quality
from lintel.llm.simhash import drop_near_duplicates
from lintel.storage import Location, materialise

# Fraction of the cleaned tokens to sample. Kept below 1 so the mixture weights can take effect.
TRAIN_FRACTION = 0.8


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and sources with an unusually high failure rate."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders without dropping any documents."""
    return redact_pii(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to the target weights, capped at one epoch to avoid adding duplicates."""
    return sample_mixture(
        docs, build_default_mixture(TRAIN_FRACTION, max_epochs=1), epoch_column=None
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed training sequence segments with their token ids and a CRC32 of the ids."""
    return pack_by_hilbert_order(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, materialising each stage's output as Parquet.

    If ``output_dir`` is set, outputs are stored there by stage name and a rerun resumes after the
    last completed stage. Otherwise they are written to shared scratch space.
    """
    docs = read_corpus(spark, sf_dir)
    output_location = Location(spark, output_dir) if output_dir else None
    for stage_name, stage_fn in STAGES:
        if output_location is None:
            docs = materialise(stage_fn(spark, docs, sf_dir))
            continue
        if not (output_location / stage_name).exists():
            with output_location.replacing(stage_name) as staging:
                stage_fn(spark, docs, sf_dir).write.parquet(staging.path)
        docs = spark.read.parquet((output_location / stage_name).path)
    return docs


if __name__ == "__main__":
    sys.exit(main(jobs={"run": run}))

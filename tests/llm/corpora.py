"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparing import to_tuples

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "bytes",
        "fingerprint",
        "member",
        "host",
        "kept",
        "spans",
        "leaf",
        "tokens",
        "size",
    ),
    *("changed", "path", "ids", "scan", "measures", "_held0", "odd.name"),
)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS]
    )


def generate_text(seed: int, num_words: int = 80) -> str:
    rng = Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sé", "ban", "or", "ü", "the"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, unusual whitespace, and duplicates."""
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "Two WORDS",
        "a\u00a0b\x0bc\x1cd \U0001f600 É é\r\n",
    ]
    texts += [
        generate_text(1),
        generate_text(1),
        generate_text(2, 70_000),
        "x" * 200_000,
    ]
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    duplicate = (20, generate_text(3), "de", "news", 1)
    return [
        *rows,
        duplicate,
        duplicate,
        (None, generate_text(4), "en", "web", 1),
        (21, generate_text(5), None, None, None),
    ]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(table(spark, edge_case_rows(), DOCUMENT_SCHEMA))


def read_sample_rows(sample_dir: str, table_name: str = "documents") -> list[tuple]:
    return to_tuples(pq.read_table(f"{sample_dir}/{table_name}.parquet"))


def write_table(df: DataFrame, directory: object, table_name: str = "documents") -> str:
    df.write.parquet(f"{directory}/{table_name}.parquet")
    return str(directory)


def generate_fuzz_texts(
    fragments: Sequence[str], num_texts: int, max_fragments: int, seed: int = 0
) -> list[str]:
    """Concatenate random fragments into texts that exercise a pattern's edge cases."""
    rng = Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(max_fragments)))
        for _ in range(num_texts)
    ]

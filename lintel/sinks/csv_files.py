"""Read and write report CSVs: RFC 4180, UTF-8, with a header in every part file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lintel.functions.columns import quoted_col
from lintel.functions.numbers import format_plain_number

# By default Spark escapes quotes with a backslash and trims whitespace on write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV to a new directory, preserving row order across part files sorted by name.

    Nulls are written as empty fields and empty strings as ``""``.
    """
    columns = [
        (
            format_plain_number(quoted_col(name)).alias(name)
            if dtype == "double"
            else quoted_col(name)
        )
        for name, dtype in rows.dtypes
    ]
    rows.select(*columns).write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read report CSVs, with or without a BOM. Fail on a header mismatch or malformed field."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    # Use a null sentinel that never occurs in a label, so Spark does not also read "" as null.
    return reader.csv(
        path, multiLine=True, enforceSchema=False, mode="FAILFAST", nullValue="\0"
    )

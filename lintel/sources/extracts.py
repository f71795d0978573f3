"""Wide-format extracts of the approvals cube: one table per vintage, one column per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import APPROVALS, NEW_VINTAGE, OLD_VINTAGE, VINTAGES
from lintel.functions.columns import quoted_col
from lintel.functions.numbers import finite_or_null
from lintel.functions.periods import MONTHLY
from lintel.operators.figures import DELIVERY_ORDER
from lintel.operators.reshape import unpivot_periods, union_by_name
from lintel.sources.tables import read_table

WIDE_EXTRACTS = {OLD_VINTAGE: "approvals_wide_old", NEW_VINTAGE: "approvals_wide_new"}


def read_extract(spark: SparkSession, input_dir: str, vintage: str) -> DataFrame:
    """Read one vintage's extract in wide format, replacing NaN and infinity with null."""
    extract_df = read_table(spark, input_dir, WIDE_EXTRACTS[vintage])
    month_columns = extract_df.drop(*APPROVALS.dimensions).columns
    return extract_df.withColumns(
        {name: finite_or_null(quoted_col(name)) for name in month_columns}
    )


def read_extract_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot both extracts to ``vintage``, codes, ``period`` and ``obs_value``, keeping nulls."""

    def unpivot_extract(vintage: str, table: str) -> DataFrame:
        long_df = unpivot_periods(
            read_table(spark, input_dir, table), APPROVALS.dimensions, MONTHLY
        )
        return long_df.withColumn("vintage", F.lit(vintage))

    return union_by_name(
        unpivot_extract(vintage, table) for vintage, table in WIDE_EXTRACTS.items()
    )


def read_extract_as_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the extract cells as deliveries. Extracts have no timestamps, so vintage sets the order."""
    vintage_rank = F.array_position(F.lit(list(VINTAGES)), F.col("vintage"))
    return read_extract_cells(spark, input_dir).withColumns(
        dict.fromkeys(DELIVERY_ORDER, vintage_rank)
    )

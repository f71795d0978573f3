"""Validate and derive figures using the identity that a total equals the sum of its components."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lintel.operators.reshape import pivot_by_conditions
from lintel.operators.skew import skew_safe_lookup
from lintel.session import register_pickle_by_value
from lintel.storage import checkpoint

register_pickle_by_value(__name__)


def group_components_by_parent(
    parents: Mapping[str, str | None],
) -> dict[str, list[str]]:
    """Invert a code-to-parent mapping into the direct components of each parent."""
    components_by_parent: dict[str, list[str]] = {}
    for code, parent in parents.items():
        if parent is not None:
            components_by_parent.setdefault(parent, []).append(code)
    return components_by_parent


def sum_complete_components(
    figures_df: DataFrame, keys: Sequence[str], dimensions: Sequence[str]
) -> DataFrame:
    """Return ``published_total`` and ``component_sum`` per key for totals with no missing component.

    ``figures_df`` has one row per cell, with an ``obs_value``. For each dimension, ``NAME_total``
    is the code of the figure's total, if any, and ``NAME_components`` is that total's component
    count. Each task holds one batch in memory at a time, whereas ``groupBy`` would hold all of its
    groups twice. Each figure is sent to Python once, however many groups it belongs to.
    """
    cell_keys = [*keys, *dimensions]
    result_ddl = (
        "dimension string, published_total double, components int, component_sum double"
    )
    schema = StructType(
        [*figures_df.select(*cell_keys).schema, *StructType.fromDDL(result_ddl)]
    )

    def aggregate_table(table: pa.Table) -> list[pa.RecordBatch]:
        sums = pa.concat_tables(
            _sum_complete_components(table, ["key", *cell_keys], name)
            for name in dimensions
        )
        return sums.select(schema.names).combine_chunks().to_batches()

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*buffered, batch])
            # Buffer the last key, since its rows may continue in the next batch.
            is_last_key = pc.equal(table["key"], table["key"][-1])
            buffered = table.filter(is_last_key).to_batches()
            yield from aggregate_table(table.filter(pc.invert(is_last_key)))
        if buffered:
            yield from aggregate_table(pa.Table.from_batches(buffered))

    # Prune the many keys with too few components to complete even their smallest total. The window
    # also keeps each key in one partition, and needs no shuffle on input partitioned by ``keys``.
    min_components = F.least(
        F.lit(None), *[f"{name}_components" for name in dimensions]
    )
    key_window = Window.partitionBy(*keys)
    return (
        figures_df.withColumn(
            "_enough",
            F.count(min_components).over(key_window)
            >= F.min(min_components).over(key_window),
        )
        .filter("_enough")
        .sortWithinPartitions(*keys)
        .select(*figures_df.columns, F.xxhash64(*keys).alias("key"))
        .mapInArrow(aggregate_batches, schema)
    )


def derive_missing_values(
    figures_df: DataFrame,
    keys: Sequence[str],
    dimension: str,
    parents: Mapping[str, str | None],
) -> DataFrame:
    """Derive each key's unpublished figures along one dimension from the published ones.

    Adds ``derived_value``, ``step_no`` and ``derived_from``. Each step uses only values known
    before that step. Each key is pivoted to one row with a column per code, so all steps run in
    one task, vectorised over a batch of keys. Partition the input by ``keys`` to avoid shuffling
    these wide, sparse rows.
    """
    components_by_parent = group_components_by_parent(parents)
    # Totals missing from the code list go last: they can be inputs, but are never derived.
    codes = [
        *parents,
        *(total for total in components_by_parent if total not in parents),
    ] or [""]
    component_groups = [
        (codes.index(total), [codes.index(code) for code in components])
        for total, components in components_by_parent.items()
    ]
    pivot_conditions = {
        f"_code_{index}": F.col(dimension) == code for index, code in enumerate(codes)
    }
    pivot_cols = list(pivot_conditions)

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.stack(
                [batch[name].to_numpy(zero_copy_only=False) for name in pivot_cols]
            )
            for step_no, source, derived_mask in _iter_derivation_steps(
                values, component_groups, len(parents)
            ):
                code_idx, row_idx = np.nonzero(derived_mask)
                derived_cols = {
                    dimension: pa.array(codes).take(code_idx),
                    "derived_value": pa.array(values[code_idx, row_idx]),
                    "step_no": pa.repeat(pa.scalar(step_no, pa.int32()), len(row_idx)),
                    "derived_from": pa.repeat(source, len(row_idx)),
                }
                yield pa.record_batch(
                    {**{key: batch[key].take(row_idx) for key in keys}, **derived_cols}
                )

    result_ddl = (
        f"{dimension} string, derived_value double, step_no int, derived_from string"
    )
    schema = StructType(
        [*figures_df.select(*keys).schema, *StructType.fromDDL(result_ddl)]
    )
    matched_df = figures_df.filter(F.col(dimension).isin(codes))
    return pivot_by_conditions(matched_df, keys, pivot_conditions).mapInArrow(
        derive_batches, schema
    )


def derive_missing_values_with_joins(
    figures_df: DataFrame, keys: Sequence[str], dimension: str, codes_df: DataFrame
) -> DataFrame:
    """Like :func:`derive_missing_values`, for a ``(code, parent_code)`` table of any size.

    Avoids pivoting to one column per code, at the cost of shuffling on every step.
    """
    code_id = F.monotonically_increasing_id().alias("mark")
    codes_df = checkpoint(
        codes_df.select("code", F.col("parent_code").alias("family"), code_id)
    )
    groups_df = codes_df.groupBy("family").agg(
        F.count("*").alias("size"), F.bit_xor("mark").alias("all_marks")
    )
    parent_ids_df = codes_df.select(
        F.col("code").alias("family"), F.col("mark").alias("own_mark")
    )
    groups_df = checkpoint(groups_df.dropna().join(parent_ids_df, "family", "left"))

    published_df = figures_df.dropna(subset="obs_value").select(
        *keys,
        F.col(dimension).alias("code"),
        F.lit(0).alias("step_no"),
        F.lit("").alias("derived_from"),
        F.col("obs_value").alias("derived_value"),
    )
    known_df = checkpoint(published_df)
    for step_no in count(1):
        candidates_df = _derive_candidates(
            known_df, keys, codes_df, groups_df
        ).withColumn("step_no", F.lit(step_no))
        # Earlier steps take precedence. Within a step, "children" sorts before "parent".
        earliest = F.min(F.struct("step_no", "derived_from", "derived_value")).alias(
            "first"
        )
        merged_df = (
            known_df.unionByName(candidates_df).groupBy(*keys, "code").agg(earliest)
        )
        known_df = checkpoint(merged_df.select(*keys, "code", "first.*"))
        if known_df.filter(F.col("step_no") == step_no).isEmpty():
            return known_df.filter("step_no > 0").withColumnRenamed("code", dimension)


def _sum_complete_components(
    table: pa.Table, cell_keys: list[str], dimension: str
) -> pa.Table:
    """Return one dimension's totals whose components are all in ``table``, with their sums."""
    total_col = f"{dimension}_total"
    count_col = f"{dimension}_components"
    total_keys = [total_col if name == dimension else name for name in cell_keys]
    components = table.select([*total_keys, count_col, "obs_value"]).filter(
        pc.is_valid(table[total_col])
    )
    components = components.rename_columns([*cell_keys, "components", "part"])
    sums = components.group_by([*cell_keys, "components"], use_threads=False).aggregate(
        [("part", "sum"), ("part", "count")]
    )
    sums = sums.filter(pc.equal(sums["part_count"], sums["components"]))

    may_match = pc.and_(
        *[pc.is_in(table[name], sums[name]) for name in ("key", dimension)]
    )
    totals = table.select([*cell_keys, "obs_value"]).filter(may_match)
    # Match sums to totals with a group-by rather than a join, so that null codes compare equal.
    combined = pa.concat_tables([sums, totals], promote_options="default")
    matched = combined.group_by(cell_keys, use_threads=False).aggregate(
        [("obs_value", "max"), ("components", "max"), ("part_sum", "max")]
    )
    matched = matched.rename_columns(
        [*cell_keys, "published_total", "components", "component_sum"]
    )
    matched = matched.filter(
        pc.and_(
            pc.is_valid(matched["published_total"]), pc.is_valid(matched["components"])
        )
    )
    return matched.append_column(
        "dimension", pa.repeat(dimension.upper(), len(matched))
    )


def _derive_candidates(
    known_df: DataFrame, keys: Sequence[str], codes_df: DataFrame, groups_df: DataFrame
) -> DataFrame:
    """Derive the missing figure of each group (a total and its components) that lacks exactly one.

    XORing the IDs (``mark``) of all components with the known ones yields the missing one's ID.
    """
    value = F.col("derived_value")
    components_df = skew_safe_lookup(known_df, codes_df, ["code"]).select(
        *keys, "family", "mark", value
    )
    totals_df = known_df.select(
        *keys, F.col("code").alias("family"), value.alias("total")
    )
    members_df = components_df.dropna(subset="family").unionByName(
        totals_df, allowMissingColumns=True
    )
    sums_df = members_df.groupBy(*keys, "family").agg(
        F.max("total").alias("total"),
        F.count("mark").alias("parts"),
        F.coalesce(F.sum(value), F.lit(0.0)).alias("sum"),
        F.coalesce(F.bit_xor("mark"), F.lit(0)).alias("marks"),
    )
    has_total = F.col("total").isNotNull()
    missing_component_id = F.col("all_marks").bitwiseXOR(F.col("marks"))
    candidates_df = skew_safe_lookup(checkpoint(sums_df), groups_df, ["family"])
    candidates_df = candidates_df.filter(
        F.col("parts") + has_total.cast("int") == F.col("size")
    ).select(
        *keys,
        F.when(has_total, missing_component_id)
        .otherwise(F.col("own_mark"))
        .alias("mark"),
        F.when(has_total, "parent").otherwise("children").alias("derived_from"),
        F.coalesce(F.col("total") - F.col("sum"), "sum").alias("derived_value"),
    )
    resolved_df = skew_safe_lookup(
        candidates_df.dropna(subset="mark"), codes_df.drop("family"), ["mark"]
    )
    return resolved_df.drop("mark")


def _iter_derivation_steps(
    values: np.ndarray,
    component_groups: list[tuple[int, list[int]]],
    num_listed_codes: int,
) -> Iterator[tuple[int, str, np.ndarray]]:
    """Fill a codes-by-keys matrix in place, yielding a mask of derived cells per step and rule."""
    for step_no in count(1):
        from_children, from_parent = np.full((2, *values.shape), np.nan)
        for total, components in component_groups:
            from_children[total] = values[components].sum(axis=0)
            for component in components:
                siblings = [other for other in components if other != component]
                from_parent[component] = values[total] - values[siblings].sum(axis=0)
        missing_count = np.isnan(values).sum()
        for source, candidates in (
            ("children", from_children),
            ("parent", from_parent),
        ):
            derived_mask = np.isnan(values) & ~np.isnan(candidates)
            derived_mask[num_listed_codes:] = False
            values[derived_mask] = candidates[derived_mask]
            yield step_no, source, derived_mask
        if np.isnan(values).sum() == missing_count:
            return

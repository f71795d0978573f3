"""Sample a corpus to target weights over a hierarchy such as domain, language and source.

The token budget is allocated top-down by weight. Budget that exceeds a node's capacity is
redistributed to its siblings, and to its parent's siblings only once those are all exhausted. Each
leaf then samples its documents in a seeded order, over as many epochs as its budget requires.
Implemented entirely in Spark SQL.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lintel.errors import ParameterError
from lintel.functions.columns import as_column, typed_lit
from lintel.llm.corpus import PassthroughColumns, sanitized_text
from lintel.operators.skew import skew_safe_lookup
from lintel.storage import materialise

_SAMPLE_KEY_BITS = 62


@dataclass(frozen=True)
class Level:
    """One level of the mixture tree: a grouping column and the relative weights of sibling nodes.

    Nodes that are missing from ``weights`` or have a null name use ``default``. Each weight is
    multiplied by the node's token count raised to ``size_exponent``: 0 ignores size, and 1 keeps
    the natural proportions. A weight of zero excludes the node.
    """

    column: str | Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0
    size_exponent: float = 0.0


@dataclass(frozen=True)
class Mixture:
    """A mixture tree and its token budget: ``total_tokens`` if set, else ``share`` of all tokens."""

    levels: Sequence[Level]
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            w for level in self.levels for w in (level.default, *level.weights.values())
        ]
        amounts = [*weights, self.total_tokens or 0, self.share, self.max_epochs]
        if not self.levels or not all(0 <= amount < math.inf for amount in amounts):
            raise ParameterError(
                "a mixture needs a level, and finite amounts of zero or more"
            )


def word_count() -> Column:
    """Count words in ``text``, split on ASCII whitespace, for corpora without a token count."""
    return F.regexp_count(sanitized_text(), F.lit(r"\S+")).cast("long")


def text_hash() -> Column:
    """Hash ``text`` to distinguish documents with null or duplicate ids."""
    return F.xxhash64("text").alias("text_hash")


def sample_mixture(
    docs: DataFrame,
    mixture: Mixture,
    tokens: str | Column | None = None,
    epoch_column: str | None = "epoch",
    identity: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Return the sampled rows with all their columns, once per zero-based epoch that includes them.

    ``tokens`` is the document size and defaults to the word count. Documents are never split. One
    that straddles a leaf's budget is kept with a seeded probability equal to the fraction that
    fits, so that many small leaves do not bias the mixture. If the budget exceeds the tree's total
    capacity, the full capacity is sampled.

    Rows without tokens are never sampled, and a null name is treated as a regular node. The order
    within an epoch is derived from ``identity``, which defaults to ``doc_id`` plus ``text`` if
    present. Ids may therefore be null or duplicated, and only rows with the same identity are
    sampled as a unit. ``epoch_column``, if set, overwrites any existing column of that name.
    ``docs`` is read twice, and is shuffled only if there are too many leaves to broadcast.
    """
    if identity is None:
        identity = ["doc_id", text_hash()] if "text" in docs.columns else ["doc_id"]
    passthrough = _assign_leaves(docs, mixture, tokens, id=F.struct(*identity))
    doc_sizes = materialise(passthrough.rows.select("leaf", "id", "tokens")).filter(
        F.col("tokens") > 0
    )
    leaf_budgets = materialise(_compute_leaf_budgets(doc_sizes, mixture))
    plan = materialise(
        leaf_budgets.join(
            _compute_sample_cutoffs(doc_sizes, leaf_budgets, mixture.seed),
            "leaf",
            "left",
        )
    )

    docs_with_plan = skew_safe_lookup(
        passthrough.rows, plan.select("leaf", "epochs", "last_draw"), ["leaf"]
    )
    in_partial_epoch = F.coalesce(
        _sample_key(mixture.seed) <= F.col("last_draw"), F.lit(False)
    )
    num_copies = F.col("epochs") + in_partial_epoch.cast("int")
    epochs = F.when(
        (num_copies > 0) & (F.col("tokens") > 0), F.sequence(F.lit(0), num_copies - 1)
    )
    extra_columns = {epoch_column: F.col("epoch")} if epoch_column else {}
    return passthrough.restore(
        docs_with_plan.withColumn("epoch", F.explode(epochs)), **extra_columns
    )


def compute_token_budgets(
    docs: DataFrame, mixture: Mixture, tokens: str | Column | None = None
) -> DataFrame:
    """Return the ``sample_mixture`` plan per ``leaf``: ``documents``, token ``supply``, ``budget``."""
    doc_sizes = _assign_leaves(docs, mixture, tokens).rows.filter(F.col("tokens") > 0)
    return _compute_leaf_budgets(doc_sizes, mixture).drop("epochs")


def _assign_leaves(
    docs: DataFrame,
    mixture: Mixture,
    tokens: str | Column | None,
    **extra_columns: Column,
) -> PassthroughColumns:
    """Add each row's tree path as ``leaf``, an array that serves as a null-safe join key."""
    leaf = F.array(
        *[as_column(level.column).cast("string") for level in mixture.levels]
    )
    token_count = word_count() if tokens is None else as_column(tokens).cast("long")
    return PassthroughColumns(docs, leaf=leaf, tokens=token_count, **extra_columns)


def _compute_leaf_budgets(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    leaf_aggs = [F.count("*").alias("documents"), F.sum("tokens").alias("supply")]
    nodes = materialise(doc_sizes.groupBy(F.col("leaf").alias("node")).agg(*leaf_aggs))
    nodes = nodes.withColumn("capacity", F.floor(F.col("supply") * mixture.max_epochs))

    nodes_by_level = []
    for depth, level in reversed(list(enumerate(mixture.levels))):
        nodes_by_level.append(_add_node_weights(nodes, level, depth))
        sums = [F.sum(name).alias(name) for name in ("documents", "supply", "capacity")]
        nodes = nodes_by_level[-1].groupBy(F.col("parent").alias("node")).agg(*sums)

    share_tokens = F.round(F.col("supply") * mixture.share)
    target_tokens = (
        share_tokens if mixture.total_tokens is None else F.lit(mixture.total_tokens)
    )
    nodes = nodes.withColumn("budget", F.least(target_tokens, "capacity"))
    for level_nodes in reversed(nodes_by_level):
        parents = nodes.select(
            F.col("node").alias("parent"), F.col("budget").alias("granted")
        )
        nodes = _allocate_budget(level_nodes, parents)

    leaves = nodes.withColumn("budget", F.round("budget").cast("long"))
    epochs = F.expr("budget div supply").cast("int").alias("epochs")
    return leaves.select(
        F.col("node").alias("leaf"), "documents", "supply", "budget", epochs
    )


def _add_node_weights(nodes: DataFrame, level: Level, depth: int) -> DataFrame:
    weights = typed_lit(dict(level.weights), "map<string, double>")
    weight = F.coalesce(
        F.try_element_at(weights, F.get("node", depth)), F.lit(level.default)
    )
    weight = weight * F.pow("supply", level.size_exponent)
    capacity = F.when(weight > 0, F.col("capacity")).otherwise(0)
    return nodes.withColumns(
        {"parent": F.slice("node", 1, depth), "weight": weight, "capacity": capacity}
    )


def _allocate_budget(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Split each parent's ``granted`` budget by weight, capping every child at its capacity.

    Uses weighted water-filling. Siblings are ordered by saturation point (capacity / weight), and
    each gives a candidate fill level: the budget left after the earlier siblings, divided by the
    remaining weight. The highest candidate is the level that exhausts the budget. Siblings with the
    same saturation point are pre-aggregated, so a long tail of small nodes collapses to a few rows.
    """
    sums = [F.sum(name).alias(name) for name in ("capacity", "weight")]
    saturation_groups = nodes.groupBy(
        "parent", F.try_divide("capacity", "weight").alias("dry_at")
    ).agg(*sums)
    cumulative_capacity = F.sum("capacity").over(
        Window.partitionBy("parent").orderBy("dry_at")
    )
    remaining_weight = F.sum("weight").over(
        Window.partitionBy("parent").orderBy(F.desc("dry_at"))
    )
    candidate_level = F.try_divide(
        F.col("granted") - cumulative_capacity + F.col("capacity"), remaining_weight
    )
    candidates = saturation_groups.join(parents, "parent").select(
        "parent", candidate_level.alias("offer")
    )
    fill_levels = materialise(
        candidates.groupBy("parent").agg(F.max("offer").alias("level"))
    )
    budget = F.least(F.col("level") * F.col("weight"), "capacity")
    return skew_safe_lookup(nodes, fill_levels, ["parent"]).withColumn("budget", budget)


def _sample_key(seed: int) -> Column:
    """Return a document's seeded sort key for the partial epoch after its leaf's full ``epochs``."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "epochs", "id"), 64 - _SAMPLE_KEY_BITS
    )


def _compute_sample_cutoffs(
    doc_sizes: DataFrame, leaf_budgets: DataFrame, seed: int
) -> DataFrame:
    """Return ``(leaf, last_draw)``, the sample key at which each partial epoch meets the budget.

    To avoid sorting a whole leaf, its sample keys are aggregated into ``sqrt(documents)`` range
    buckets, and only the bucket that contains the cutoff is searched key by key.
    """
    bucket_width = F.ceil((1 << _SAMPLE_KEY_BITS) / F.sqrt("documents")).alias("width")
    remaining_budget = (F.col("budget") % F.col("supply")).alias("wanted")
    keyed_docs = skew_safe_lookup(
        doc_sizes,
        leaf_budgets.select("leaf", "epochs", bucket_width, remaining_budget),
        ["leaf"],
    )
    keyed_docs = keyed_docs.withColumn("draw", _sample_key(seed)).withColumn(
        "range", F.expr("draw div width")
    )
    cutoff_buckets = materialise(
        _find_budget_cutoff(keyed_docs, "range").drop("tokens")
    )
    cutoff_docs = skew_safe_lookup(
        keyed_docs.drop("wanted"), cutoff_buckets, ["leaf", "range"]
    )
    is_excluded = F.pmod(F.xxhash64("draw"), "tokens") >= F.col("wanted")
    cutoff_key = F.col("draw") - is_excluded.cast("int")
    return _find_budget_cutoff(cutoff_docs, "draw").select(
        "leaf", cutoff_key.alias("last_draw")
    )


def _find_budget_cutoff(keyed_docs: DataFrame, order_column: str) -> DataFrame:
    """Return, per leaf, the ``order_column`` value at which cumulative tokens reach ``wanted``.

    In the result, ``wanted`` is the number of tokens still needed from that value's rows.
    """
    groups = keyed_docs.filter(F.col("wanted") > 0).groupBy(
        "leaf", "wanted", order_column
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_column)
    ) - F.col("tokens")
    groups = groups.agg(F.sum("tokens").alias("tokens"))
    groups = groups.withColumn("wanted", F.col("wanted") - preceding_tokens)
    return groups.filter(F.col("wanted").between(1, F.col("tokens")))

"""Sample a corpus to match hierarchical target weights, such as by domain, language and source.

The token budget is allocated top-down. A node that cannot fill its share is capped at its capacity, and the
shortfall is redistributed to its siblings in proportion to their weights. A shortfall propagates up the tree
only when an entire subtree is exhausted. Each leaf then fills its budget from a sequence of epochs, each a
seeded permutation of all its documents.

All steps are DataFrame operations, and each leaf's sampling cutoff is found without sorting its documents.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    desc,
    element_at,
    explode,
    expr,
    floor,
    from_json,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from filmloom.operators.joins import lookup_join
from filmloom.operators.reshape import unique_column_name
from filmloom.sources.scratch import materialize

# The cutoff is refined using the top 8, 16 and 24 bits of the sampling hash, and finally the full hash.
NARROWING_SHIFTS = (56, 48, 40, 0)


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: a column and the weight of each of its values relative to its siblings.

    Keys are column values or tuples giving a node's full path; paths take precedence. Unlisted values,
    including null, get the ``default`` weight. A weight of 0 excludes the node and its subtree.
    """

    column: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in (self.default, *self.weights.values())
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def weight(self, path: Column) -> Column:
        """Return the weight of the node identified by ``path``."""
        by_path, by_value = [], []
        for key, weight in self.weights.items():
            if isinstance(key, tuple):
                by_path.append(when(path == lit(list(key)), float(weight)))
            else:
                by_value.append(when(element_at(path, -1) == key, float(weight)))
        return coalesce(*by_path, *by_value, lit(float(self.default)))


@dataclass(frozen=True)
class Mixture:
    """The sampled ``documents`` and a ``plan`` listing each leaf's ``path``, ``tokens`` and ``budget``."""

    documents: DataFrame
    plan: DataFrame


def estimate_token_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, as a fallback when no token count is available."""
    return regexp_count(text, lit(r"\S+"))


def _allocate_parent_budget(children: DataFrame) -> DataFrame:
    """Split ``parent_budget`` by water-filling: each ``node`` gets ``min(capacity, level * weight)``.

    Siblings share one level and saturate in order of capacity per unit weight. Assuming that only the first k
    saturate gives a lower bound on the level, so the true level is the maximum over all k.
    """
    sibling_window = Window.partitionBy("parent")
    saturation_level = col("capacity") / col("weight")
    saturated_capacity = F.sum("capacity").over(
        sibling_window.orderBy(saturation_level, "node")
    ) - col("capacity")
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(desc(saturation_level), desc("node"))
    )
    fill_levels = children.withColumn(
        "level", (col("parent_budget") - saturated_capacity) / remaining_weight
    )
    allocation = least(
        col("capacity").cast("double"),
        F.max("level").over(sibling_window) * col("weight"),
    )
    return fill_levels.select("node", F.round(allocation).cast("long").alias("budget"))


def plan_budgets(
    leaves: DataFrame, levels: Sequence[Level], total_tokens: int, max_epochs: float
) -> DataFrame:
    """Add a ``budget``, rounded to the nearest token, to ``leaves`` (columns ``path`` and ``tokens``)."""
    weights = [
        level.weight(F.slice("path", 1, depth)) for depth, level in enumerate(levels, 1)
    ]
    eligible_leaves = leaves.filter(array_min(array(*weights)) > 0)
    capacity = F.sum(floor(col("tokens") * float(max_epochs))).alias("capacity")
    budgets = None
    for depth, level in enumerate(levels, 1):
        nodes = eligible_leaves.groupBy(F.slice("path", 1, depth).alias("node")).agg(
            capacity
        )
        nodes = nodes.withColumns(
            {
                "parent": F.slice("node", 1, depth - 1),
                "weight": level.weight(col("node")),
            }
        )
        if budgets is None:
            budgets = _allocate_parent_budget(
                nodes.withColumn("parent_budget", lit(total_tokens))
            )
        else:
            budgets = _allocate_parent_budget(
                nodes.join(budgets.toDF("parent", "parent_budget"), "parent")
            )
    return leaves.join(budgets.toDF("path", "budget"), "path", "left").fillna(
        {"budget": 0}
    )


def _sampling_hash(doc_hash: Column, epoch: Column, seed: int) -> Column:
    return xxhash64(lit(seed), epoch.cast("long"), doc_hash)


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, plan: DataFrame, seed: int
) -> DataFrame:
    """Return the ``cut`` for each leaf with a partial epoch: the sampling hash of the first document over budget."""
    candidates = lookup_join(
        doc_sizes, plan.filter(col("rest") > 0).select("leaf", "epochs", "rest"), "leaf"
    )
    candidates = candidates.select(
        "leaf",
        "rest",
        "tokens",
        _sampling_hash(col("identity"), col("epochs"), seed).alias("draw"),
    )
    for shift in NARROWING_SHIFTS:
        candidates = candidates.withColumn("cut", shiftright("draw", shift))
        bins = candidates.groupBy("leaf", "rest", "cut").agg(
            F.sum("tokens").alias("tokens")
        )
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("leaf").orderBy("cut")
        ) - col("tokens")
        cutoff_bins = bins.withColumn("rest", col("rest") - preceding_tokens).filter(
            col("rest").between(0, col("tokens") - 1)
        )
        cutoff_bins = materialize(cutoff_bins.drop("tokens"), "cuts")
        if shift:
            candidates = materialize(
                lookup_join(
                    candidates.drop("rest"),
                    cutoff_bins,
                    ["leaf", "cut"],
                    source=doc_sizes,
                ),
                "near-cut",
            )
    return cutoff_bins.drop("rest")


def build_mixture(
    docs: DataFrame,
    levels: Sequence[Level],
    *,
    total_tokens: int | None = None,
    max_epochs: float = 2.0,
    tokens: Column | None = None,
    key: str = "doc_id",
    seed: int = 0,
) -> Mixture:
    """Sample documents, repeating some if needed, so the token distribution matches the weights in ``levels``.

    ``total_tokens`` defaults to the corpus size, and ``tokens`` to ``estimate_token_count`` of ``text``.
    Each leaf is capped at ``max_epochs`` times its token count, so a small corpus may yield fewer tokens
    than requested. Each leaf contributes the longest prefix of whole documents that fits its budget.

    The output keeps the input columns and adds ``n_tokens``, ``epoch`` (zero-based) and ``draw`` (the seeded
    sort key within the epoch), overwriting columns of the same name. Rows with a null or zero token count are
    never selected. Null is a regular value in a level column or ``key``. Rows in a leaf with the same key and
    token count share a ``draw`` and are selected together. Empty input returns an empty mixture.
    """
    if not levels or not 0 <= max_epochs < math.inf or (total_tokens or 0) < 0:
        raise ValueError(
            "there must be a level, and max_epochs and total_tokens must be finite and not negative"
        )
    tokens = greatest(
        (estimate_token_count(col("text")) if tokens is None else tokens).cast("long"),
        lit(0),
    )
    leaf_key = to_json(array(*(col(level.column).cast("string") for level in levels)))
    leaf_col = unique_column_name(docs, "leaf")
    quota_col = unique_column_name(docs, "quota")
    docs_with_counts = docs.withColumns({leaf_col: leaf_key, "n_tokens": tokens})
    doc_hash = xxhash64(key, "n_tokens")
    doc_sizes = materialize(
        docs_with_counts.select(leaf_col, "n_tokens", doc_hash).toDF(
            "leaf", "tokens", "identity"
        ),
        "sizes",
    )

    leaves = (
        doc_sizes.filter(col("tokens") > 0)
        .groupBy("leaf")
        .agg(F.sum("tokens").alias("tokens"))
    )
    leaves = materialize(
        leaves.withColumn("path", from_json("leaf", "array<string>")), "leaves"
    )
    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("tokens")).first()[0] or 0
    epoch_columns = {
        "epochs": expr("budget div tokens"),
        "rest": col("budget") % col("tokens"),
    }
    plan = materialize(
        plan_budgets(leaves, levels, total_tokens, max_epochs).withColumns(
            epoch_columns
        ),
        "budgets",
    )

    quotas = plan.join(
        _find_sampling_cutoffs(doc_sizes, plan, seed), "leaf", "left"
    ).select("leaf", struct("epochs", "cut"))
    quotas = materialize(quotas.toDF(leaf_col, quota_col), "quotas")
    full_epochs = col(quota_col)["epochs"]
    in_partial_epoch = coalesce(
        _sampling_hash(doc_hash, full_epochs, seed) < col(quota_col)["cut"], lit(False)
    )
    num_copies = when(col("n_tokens") > 0, full_epochs + in_partial_epoch.cast("int"))
    selected = (
        lookup_join(
            docs_with_counts,
            quotas,
            leaf_col,
            source=doc_sizes.withColumnRenamed("leaf", leaf_col),
        )
        .withColumn(
            "epoch", explode(when(num_copies > 0, sequence(lit(0), num_copies - 1)))
        )
        .withColumn("draw", _sampling_hash(doc_hash, col("epoch"), seed))
    )
    return Mixture(
        selected.drop(leaf_col, quota_col), plan.select("path", "tokens", "budget")
    )

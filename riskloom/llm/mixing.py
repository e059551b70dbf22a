"""Sample a corpus to match target weights over a hierarchy, such as domain, language and source.

The token budget is allocated top-down by weight. A branch's shortfall is redistributed to its siblings first, and
moves to higher-level branches only if the siblings cannot cover it. Each leaf then samples its documents in a seeded
order, over as many epochs as it takes to meet its quota.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.corpus import (
    DOC_KEY,
    doc_id,
    doc_key,
    select_keyed_rows,
    with_bitmap_prefilter,
    text_or_empty,
)
from riskloom.operators.ranking import with_running_total
from riskloom.operators.skew import salted_join
from riskloom.storage.workspace import materialize_as_parquet

OTHER = "*"
"""Catch-all branch for nulls and any values not listed in a level."""

Path = tuple[str, ...]

_PLAN_SCHEMA = pa.schema(
    {
        "leaf": pa.list_(pa.string()),
        "leaf_number": "int32",
        "quota": "int64",
        "last_epoch": "int32",
    }
)


@dataclass(frozen=True)
class Recipe:
    """Target mixture weights, each relative to its sibling branches.

    `levels` maps each column, from the root down, to the weights of its values. `OTHER` has zero weight unless it is
    listed. `overrides` sets individual branch weights by path. `max_epochs` caps the number of passes over a leaf.
    """

    levels: Mapping[str, Mapping[str, float]]
    overrides: Mapping[Path, float] = field(default_factory=dict)
    max_epochs: float = 1.0
    seed: int = 0

    def weight(self, path: Path) -> Fraction:
        """Return the weight of a branch, applying any override."""
        default_weight = list(self.levels.values())[len(path) - 1].get(path[-1], 0)
        return Fraction(str(self.overrides.get(path, default_weight)))

    def capacity(self, leaf: Path, n_tokens: int) -> int:
        """Return the maximum tokens a leaf of size `n_tokens` can supply, or 0 if any weight on its path is zero."""
        is_enabled = all(
            self.weight(leaf[: depth + 1]) > 0 for depth in range(len(leaf))
        )
        return (
            math.floor(n_tokens * Fraction(str(self.max_epochs))) if is_enabled else 0
        )

    def leaf(self) -> Column:
        """Return a column with each row's leaf path."""
        level_columns = (
            (F.col(name).cast("string"), list(weights))
            for name, weights in self.levels.items()
        )
        return F.array(
            *(
                F.when(column.isin(values), column).otherwise(OTHER)
                for column, values in level_columns
            )
        )


def allocate_quotas(
    capacities: Mapping[Path, int], recipe: Recipe, budget: int, depth: int = 0
) -> dict[Path, int]:
    """Allocate integer quotas to leaves, summing to the budget or the total capacity, whichever is smaller."""
    if depth == len(recipe.levels):
        return dict.fromkeys(capacities, budget)
    branches = defaultdict(dict)
    for leaf, capacity in capacities.items():
        if capacity:
            branches[leaf[: depth + 1]][leaf] = capacity
    branch_capacities = {
        path: sum(leaves.values()) for path, leaves in branches.items()
    }
    quotas = {}
    remaining_weight = sum(map(recipe.weight, branches))
    # Start with the lowest capacity-to-weight ratio, so any shortfall is shared among branches with spare capacity.
    for path in sorted(
        branches, key=lambda path: (branch_capacities[path] / recipe.weight(path), path)
    ):
        branch_quota = min(
            branch_capacities[path],
            math.ceil(budget * recipe.weight(path) / remaining_weight),
        )
        quotas |= allocate_quotas(branches[path], recipe, branch_quota, depth + 1)
        budget = budget - branch_quota
        remaining_weight = remaining_weight - recipe.weight(path)
    return quotas


def build_token_inventory(
    docs: DataFrame, *columns: str, tokens: Column | None = None
) -> DataFrame:
    """Materialize a table of each document's key, `doc_id`, `n_tokens` and the given columns.

    Counts words split on ASCII whitespace, unless `tokens` supplies the counts. Null counts are treated as 0.
    """
    tokens = (
        F.regexp_count(text_or_empty(), F.lit(r"\S+"))
        if tokens is None
        else F.zeroifnull(tokens)
    )
    inventory = docs.select(
        *doc_key(),
        doc_id().alias("doc_id"),
        tokens.cast("long").alias("n_tokens"),
        *columns
    )
    return materialize_as_parquet(inventory, "token-inventory")


def compute_uniform_weights(
    inventory: DataFrame, column: str, max_values: int = 1000
) -> dict[str, float]:
    """Return equal weights for the top `max_values` values by token count and for `OTHER`, which covers the rest."""
    token_counts = inventory.groupBy(F.col(column).cast("string").alias("value")).agg(
        F.sum("n_tokens").alias("tokens")
    )
    top_rows = token_counts.dropna().orderBy(F.desc("tokens"), "value").head(max_values)
    return dict.fromkeys([*(row.value for row in top_rows), OTHER], 1.0)


def sample_mixture(
    inventory: DataFrame, recipe: Recipe, budget: int | None = None
) -> DataFrame:
    """Sample `budget` tokens (default: the total) from a `build_token_inventory` table with the recipe's columns.

    Returns one row per sample: the key, `doc_id`, `leaf`, its `quota`, the zero-based `epoch`, `n_tokens`, the
    `token_offset` within the leaf's stream, and `tokens_taken`, which is below `n_tokens` only in a leaf's last sample.
    Documents without tokens are never sampled, and duplicate rows are treated as separate documents. The result is
    independent of partitioning, and raising a quota only extends it.

    The number of leaves collected and broadcast is bounded by the recipe, not by the data. Running totals are computed
    over evenly sized ranges.
    """
    leaf_docs = inventory.filter("n_tokens > 0").select(
        *DOC_KEY, "doc_id", "n_tokens", recipe.leaf().alias("leaf")
    )
    leaf_sizes = {
        tuple(leaf): n_tokens
        for leaf, n_tokens in leaf_docs.groupBy("leaf").sum("n_tokens").collect()
    }
    capacities = {
        leaf: recipe.capacity(leaf, n_tokens) for leaf, n_tokens in leaf_sizes.items()
    }
    quotas = sorted(
        allocate_quotas(
            capacities, recipe, sum(leaf_sizes.values()) if budget is None else budget
        ).items()
    )
    plan = [
        {
            "leaf": leaf,
            "leaf_number": leaf_number,
            "quota": quota,
            "last_epoch": (quota - 1) // leaf_sizes[leaf],
        }
        for leaf_number, (leaf, quota) in enumerate(quotas)
        if quota > 0
    ]
    plan = inventory.sparkSession.createDataFrame(
        pa.Table.from_pylist(plan, _PLAN_SCHEMA)
    )

    doc_epochs = leaf_docs.join(F.broadcast(plan), "leaf").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), "last_epoch"))
    )
    doc_epochs = doc_epochs.withColumn(
        "lot", F.xxhash64(F.lit(recipe.seed), "epoch", *DOC_KEY)
    )
    cumulative = with_running_total(
        doc_epochs,
        ["leaf_number"],
        ["epoch", "lot", *DOC_KEY],
        F.col("n_tokens"),
        "token_end",
    )
    samples = cumulative.withColumn(
        "token_offset", F.col("token_end") - F.col("n_tokens")
    ).filter("token_offset < quota")
    tokens_taken = F.least("n_tokens", F.col("quota") - F.col("token_offset")).alias(
        "tokens_taken"
    )
    return samples.select(
        *DOC_KEY,
        "doc_id",
        "leaf",
        "quota",
        "epoch",
        "n_tokens",
        "token_offset",
        tokens_taken
    )


def join_sampled_documents(docs: DataFrame, samples: DataFrame) -> DataFrame:
    """Join each sample to its full document, adding a `draw` struct that replaces any existing column of that name.

    Rows with the same ID and text share a key, so they are deduplicated first. A salted join spreads their samples
    across tasks.
    """
    metadata = F.struct("leaf", "epoch", "token_offset", "tokens_taken")
    samples = materialize_as_parquet(
        samples.select(*DOC_KEY, metadata.alias("draw")), "draws"
    )
    candidates = (
        with_bitmap_prefilter(select_keyed_rows(docs), samples, DOC_KEY)
        .filter("may_match")
        .drop("may_match")
    )
    joined = salted_join(samples, candidates.dropDuplicates(DOC_KEY), DOC_KEY, ["draw"])
    return joined.select(
        F.col("row").withField("draw", F.col("draw")).alias("row")
    ).select("row.*")

"""Gradient-boosted trees for binary classification, trained with Spark aggregations and scored as a SQL expression.

Features are low-cardinality integers. Each tree level requires one aggregation, which sums the gradients and
Hessians of the logistic loss per node, feature and value. Only these histograms are collected to the driver.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, posexplode

from tallyhouse.llm.frames import stored

# Gradients are quantized to integer multiples of this step before summing, so training is independent of row order.
_QUANTIZATION_STEP = 2.0**-20
_LEAF_PENALTY = 1.0
_MIN_GAIN = 1.0

Bin = tuple[int, float, float]


@dataclass
class Tree:
    """Decision tree with heap-indexed nodes. A split is ``(feature, threshold)``; values <= threshold go left."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_values: dict[int, float] | None = None, node: int = 1) -> str:
        """Build a SQL expression for a row's leaf value, or for its leaf index if ``leaf_values`` is omitted."""
        if node not in self.splits:
            return (
                str(node) if leaf_values is None else f"{leaf_values.get(node, 0.0)!r}D"
            )
        feature, threshold = self.splits[node]
        return f"IF(`{feature}` <= {threshold}D, {self.sql(leaf_values, 2 * node)}, {self.sql(leaf_values, 2 * node + 1)})"


def probability(trees: Sequence[Tree]) -> Column:
    """Predict the positive-class probability from columns named after the features; 0.5 if there are no trees."""
    margin = " + ".join(tree.sql(tree.values) for tree in trees) or "0D"
    return F.expr(f"1 / (1 + EXP(-({margin})))")


def _build_histograms(
    train_df: DataFrame, features: Sequence[str], trees: list[Tree], tree: Tree
) -> dict[int, dict]:
    """Build ``(value, gradient, hessian)`` bins, sorted by value, for each leaf of ``tree`` and each feature."""
    prob = col("_chance")
    derivatives = {
        "gradient": col("_yes") - col("_rows") * prob,
        "curvature": col("_rows") * prob * (1 - prob),
    }
    exploded_df = train_df.withColumn("_chance", probability(trees)).select(
        F.expr(tree.sql()).alias("node"),
        *(
            (expr / _QUANTIZATION_STEP).cast("bigint").alias(name)
            for name, expr in derivatives.items()
        ),
        posexplode(array(*features)).alias("feature", "value"),
    )
    bin_sums = (
        exploded_df.groupBy("node", "feature", "value").sum(*derivatives).collect()
    )
    histograms = defaultdict(lambda: defaultdict(list))
    for node, feature_idx, value, gradient, hessian in sorted(bin_sums):
        histograms[node][features[feature_idx]].append(
            (value, gradient * _QUANTIZATION_STEP, hessian * _QUANTIZATION_STEP)
        )
    return histograms


def _newton_step(gradient: float, hessian: float) -> float:
    """Compute the regularized Newton step from a leaf's gradient and Hessian sums."""
    return gradient / (hessian + _LEAF_PENALTY)


def _try_split_leaf(
    tree: Tree, node: int, histograms: dict[str, list[Bin]], learning_rate: float
) -> bool:
    """Set the leaf's value and apply its best split if the gain exceeds ``_MIN_GAIN``. Return whether it was split."""
    best_gain = _MIN_GAIN
    for feature, bins in histograms.items():
        prefix_sums = list(
            accumulate(bins, lambda acc, x: (x[0], acc[1] + x[1], acc[2] + x[2]))
        )
        _, gradient, hessian = prefix_sums[-1]
        tree.values[node] = learning_rate * _newton_step(gradient, hessian)
        for (value, *left), (next_value, *_) in pairwise(prefix_sums):
            right = gradient - left[0], hessian - left[1]
            gain = (
                left[0] * _newton_step(*left)
                + right[0] * _newton_step(*right)
                - gradient * _newton_step(gradient, hessian)
            )
            if gain > best_gain:
                best_gain, tree.splits[node] = gain, (feature, (value + next_value) / 2)
                tree.values.update(
                    {
                        2 * node: learning_rate * _newton_step(*left),
                        2 * node + 1: learning_rate * _newton_step(*right),
                    }
                )
    return node in tree.splits


def fit_trees(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    n_trees: int = 8,
    depth: int = 3,
    learning_rate: float = 0.6,
) -> list[Tree]:
    """Fit up to ``n_trees`` trees on all rows. The features and the boolean label must be non-null.

    Rows with identical features are pre-aggregated into counts. Boosting stops early once a tree has no splits.
    """
    count_exprs = count("*").alias("_rows"), count_if(label).alias("_yes")
    train_df = stored(rows.groupBy(*features).agg(*count_exprs), "tree-examples")
    trees = []
    while len(trees) < n_trees and (not trees or trees[-1].splits):
        tree = Tree()
        for _ in range(depth):
            leaf_histograms = _build_histograms(train_df, features, trees, tree)
            if not sum(
                _try_split_leaf(tree, node, histograms, learning_rate)
                for node, histograms in leaf_histograms.items()
            ):
                break
        trees.append(tree)
    return trees

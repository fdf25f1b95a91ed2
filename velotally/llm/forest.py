"""Random forest (Breiman, 2001) training and inference in pure Spark SQL.

All trees are trained together, one level per pass (Panda et al., 2009). Each pass routes every
example to its node in every tree, aggregates label counts by node, feature and value, and selects
each node's best split using window functions. Only those splits are collected to the driver. The
fitted forest is evaluated as a single column expression.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotally.llm.expressions import nested_literal, let
from velotally.sources.scratch import materialize_with_metrics

_NODES_SCHEMA = "array<array<struct<feature: int, threshold: double, share: double>>>"
# CDF of Poisson(1), the number of times an example is drawn in a bootstrap sample.
_POISSON_BOOTSTRAP_CDF = [
    sum(1 / (math.e * math.factorial(k)) for k in range(n + 1)) for n in range(6)
]


@dataclass(frozen=True)
class RandomForest:
    """A fitted forest. Each tree is a list in which node ``n`` has children ``2n + 1`` and ``2n + 2``.

    Each node stores its fraction of positive examples as ``share``. Internal nodes also store a
    split ``feature`` and the ``threshold`` above which an example goes to the right child.
    """

    trees: list[list[dict | None]]
    depth: int

    def probability(self, features: Column) -> Column:
        """Return the positive rate of the leaf that a feature array reaches, averaged over all trees."""

        def average_trees(values: Column) -> Column:
            def add_prediction(acc: Column, tree: Column) -> Column:
                return acc + tree[_find_leaf_node(tree, values, self.depth)]["share"]

            return F.aggregate(
                nested_literal(self.trees, _NODES_SCHEMA), F.lit(0.0), add_prediction
            ) / len(self.trees)

        return let(features, average_trees)


def fit_random_forest(
    examples: DataFrame, n_trees: int, depth: int, seed: int = 0
) -> RandomForest:
    """Fit a forest by Gini impurity on ``(features, label)``: a numeric array and a boolean.

    Each tree uses its own bootstrap sample, and each node a random half of the features. Sampling
    is hash-based, so the result does not depend on partitioning. Features should be rounded, since
    every distinct value is a split candidate. With no examples, the forest predicts 0.
    """
    example_counts = examples.groupBy("features", "label").agg(
        F.count("*").alias("rows")
    )
    training_df, totals = materialize_with_metrics(
        example_counts.repartition(
            examples.sparkSession.sparkContext.defaultParallelism
        ),
        rows=F.sum("rows"),
        positive=F.sum(F.when(F.col("label"), F.col("rows"))),
    )
    positive_rate = (totals["positive"] or 0) / (totals["rows"] or 1)
    trees = [
        [{"share": positive_rate}, *[None] * (2 ** (depth + 1) - 2)]
        for _ in range(n_trees)
    ]

    uniform_draw = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "tree", "features"), 11
    ) / float(1 << 53)
    bootstrap_count = sum(
        (uniform_draw > bound).cast("int") for bound in _POISSON_BOOTSTRAP_CDF
    )
    samples = (
        training_df.withColumn(
            "tree", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1)))
        )
        .withColumn("weight", F.col("rows") * bootstrap_count)
        .filter(F.col("weight") > 0)
    )
    for level in range(depth):
        node = _find_leaf_node(
            nested_literal(trees, _NODES_SCHEMA)[F.col("tree")],
            F.col("features"),
            level,
        )
        splits = _find_best_splits(
            samples.withColumn("node", node), level, seed
        ).collect()
        for tree, parent, split in splits:
            trees[tree][parent] |= {
                "feature": split.feature,
                "threshold": split.threshold,
            }
            trees[tree][2 * parent + 1] = {"share": split.low_share}
            trees[tree][2 * parent + 2] = {"share": split.high_share}
        if not splits:
            break
    return RandomForest(trees, depth)


def _find_leaf_node(tree: Column, features: Column, depth: int) -> Column:
    def descend(node: Column, _: Column) -> Column:
        goes_right = features[tree[node]["feature"]] > tree[node]["threshold"]
        return F.coalesce(2 * node + 1 + goes_right.cast("int"), node)

    return F.aggregate(F.array_repeat(F.lit(0), depth), F.lit(0), descend)


def _find_best_splits(samples: DataFrame, level: int, seed: int) -> DataFrame:
    """Return ``(tree, node, split)`` for each node at ``level`` with a split that reduces impurity."""
    is_feature_sampled = (
        F.pmod(F.xxhash64(F.lit(seed), "tree", "node", "feature"), F.lit(2)) == 0
    )
    active_features = F.when(F.col("node") >= 2**level - 1, F.col("features"))
    counts = (
        samples.select("*", F.posexplode(active_features).alias("feature", "value"))
        .filter(is_feature_sampled)
        .groupBy("tree", "node", "feature", "value")
        .agg(
            F.sum("weight").alias("rows"),
            F.sum(F.col("weight") * F.col("label").cast("int")).alias("positive"),
        )
    )
    by_value = Window.partitionBy("tree", "node", "feature").orderBy("value")
    full_window = by_value.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    left_count, left_positive = (
        F.sum(name).over(by_value) for name in ("rows", "positive")
    )
    right_count, right_positive = (
        F.sum(name).over(full_window) - F.sum(name).over(by_value)
        for name in ("rows", "positive")
    )
    candidate_splits = counts.select(
        "tree",
        "node",
        "feature",
        ((F.col("value") + F.lead("value").over(by_value)) / 2).alias("threshold"),
        left_count.alias("low"),
        right_count.alias("high"),
        (left_positive / left_count).alias("low_share"),
        F.try_divide(right_positive, right_count).alias("high_share"),
    )
    impurity = sum(
        F.col(side) * F.col(f"{side}_share") * (1 - F.col(f"{side}_share"))
        for side in ("low", "high")
    )
    best_split = F.min(
        F.struct(impurity, "feature", "threshold", "low_share", "high_share")
    )
    valid_splits = candidate_splits.filter(F.col("low_share") != F.col("high_share"))
    return valid_splits.groupBy("tree", "node").agg(best_split.alias("split"))

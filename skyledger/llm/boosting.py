"""Gradient-boosted trees for binary classification (Friedman, 2001), trained with aggregations and scored in SQL.

Features are integers below ``BINS``. One aggregation per tree level sums the gradients by node, feature and bin.
Only these histograms are collected to the driver, and their size does not depend on the number of rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, expr, floor, least, lit

from skyledger.scratch import materialize_measured

BINS = 64

# Fixed-point scale. Gradients are summed as integers so that the result does not depend on row order.
_PRECISION = 2**20


def to_bin(value: Column) -> Column:
    """Bin a non-negative number by flooring it, clamping large values to the last bin."""
    return least(floor(coalesce(value, lit(0))), lit(BINS - 1)).cast("int")


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``shrinkage`` is the L2 penalty on leaf values."""

    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    shrinkage: float = 1.0
    min_gain: float = 0.1
    max_step: float = 4.0


@dataclass(frozen=True)
class Tree:
    """A decision tree rooted at node 1. Node ``n`` routes a row to ``2n`` if feature <= threshold, else ``2n + 1``."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_sql: Callable[[int], str], node: int = 1) -> str:
        """Build a SQL expression that evaluates to ``leaf_sql`` of the leaf a row reaches."""
        if node not in self.splits:
            return leaf_sql(node)
        feature, threshold = self.splits[node]
        return f"IF(`{feature}` <= {threshold}, {self.sql(leaf_sql, 2 * node)}, {self.sql(leaf_sql, 2 * node + 1)})"

    def value_sql(self) -> str:
        """Build a SQL expression for the tree's contribution to a row's log-odds."""
        return self.sql(lambda leaf: f"{self.values[leaf]!r}D")


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble whose positive-class log-odds are the ``prior`` plus one leaf value from each tree."""

    prior: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        """Return the probability of the positive class, computed from the feature columns."""
        log_odds = " + ".join(
            [f"{self.prior!r}D", *(tree.value_sql() for tree in self.trees)]
        )
        return expr(f"1 / (1 + exp(-({log_odds})))")


@dataclass(frozen=True)
class _GradientStats:
    """The gradient and Hessian (``curvature``) of the logistic loss, summed over a set of rows."""

    gradient: float = 0.0
    curvature: float = 0.0

    def __add__(self, other: _GradientStats) -> _GradientStats:
        return _GradientStats(
            self.gradient + other.gradient, self.curvature + other.curvature
        )

    def __sub__(self, other: _GradientStats) -> _GradientStats:
        return _GradientStats(
            self.gradient - other.gradient, self.curvature - other.curvature
        )

    def gain(self, params: BoostingParams) -> float:
        return self.gradient**2 / (self.curvature + params.shrinkage)

    def step(self, params: BoostingParams) -> float:
        newton_step = -self.gradient / (self.curvature + params.shrinkage)
        return params.learning_rate * max(
            -params.max_step, min(params.max_step, newton_step)
        )


_Histograms = Mapping[str, Sequence[tuple[int, _GradientStats]]]


def fit_trees(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    params: BoostingParams = BoostingParams(),
) -> Ensemble:
    """Fit an ensemble to the boolean ``label`` on all rows. Returns only the smoothed prior if a class is missing."""
    grouped = df.groupBy(*features).agg(
        count(label).alias("_rows"), count_if(label).alias("_positives")
    )
    examples, metrics = materialize_measured(
        grouped, "examples", rows=F.sum("_rows"), positives=F.sum("_positives")
    )
    positives = metrics["positives"] or 0
    negatives = (metrics["rows"] or 0) - positives
    model = Ensemble(math.log((positives + 1) / (negatives + 1)))
    while positives and negatives and len(model.trees) < params.trees:
        tree = _grow_tree(examples, features, model, params)
        if not tree.splits:
            break
        model = Ensemble(model.prior, (*model.trees, tree))
    return model


def _grow_tree(
    examples: DataFrame,
    features: Sequence[str],
    model: Ensemble,
    params: BoostingParams,
) -> Tree:
    tree = Tree()
    for level in range(params.depth):
        for node, histograms in _build_histograms(
            examples, features, model, tree, level
        ).items():
            gain, feature, threshold, left, right = _find_best_split(histograms, params)
            if gain > params.min_gain:
                tree.splits[node] = feature, threshold
                tree.values.update(
                    {2 * node: left.step(params), 2 * node + 1: right.step(params)}
                )
        if max(tree.splits, default=0) < 2**level:
            break
    return tree


def _build_histograms(
    examples: DataFrame,
    features: Sequence[str],
    model: Ensemble,
    tree: Tree,
    level: int,
) -> Mapping[int, _Histograms]:
    """Build a gradient histogram, in ascending bin order, for each feature and each node at ``level``."""
    scored = examples.withColumn("_p", model.probability()).selectExpr(
        f"{tree.sql(str)} AS node",
        f"bigint(rint((_p * _rows - _positives) * {_PRECISION})) AS gradient",
        f"bigint(rint(_p * (1 - _p) * _rows * {_PRECISION})) AS curvature",
        f"array({', '.join(f'`{feature}`' for feature in features)}) AS bins",
    )
    exploded = scored.where(f"node >= {2**level}").selectExpr(
        "*", "posexplode(bins) AS (feature, value)"
    )
    bin_sums = exploded.groupBy("node", "feature", "value").sum("gradient", "curvature")
    histograms = defaultdict(lambda: defaultdict(list))
    for node, feature, value, gradient, hessian in sorted(
        bin_sums.coalesce(1).collect()
    ):
        histograms[node][features[feature]].append(
            (value, _GradientStats(gradient / _PRECISION, hessian / _PRECISION))
        )
    return histograms


def _find_best_split(
    histograms: _Histograms, params: BoostingParams
) -> tuple[float, str, int, _GradientStats, _GradientStats]:
    """Return the best split's gain, feature, threshold, and left and right stats. Ties go to the first split."""
    splits = []
    for feature, histogram in histograms.items():
        left = _GradientStats()
        total = sum((stats for _, stats in histogram), _GradientStats())
        for value, stats in histogram:
            left += stats
            gain = left.gain(params) + (total - left).gain(params) - total.gain(params)
            splits.append((gain, feature, value, left, total - left))
    return max(splits, key=lambda split: split[0])

"""Trees whose tuning candidates share their levels, and forests whose candidates share their trees.

A tree grows level by level, so one of depth 3 is the top of one of depth 5. The trees
of a forest are drawn independently of each other, so the first 20 of its 35 trees are
a forest of 20. Such candidates need one fit, the deepest or the one with most trees.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)

from tarmac.operators.shared_fits import SharedFits


def _top(node, depth: int, nodes):
    """The Java tree node ``node`` with at most ``depth`` levels of splits below it."""
    if node.subtreeDepth() <= depth:
        return node
    if depth == 0:
        return nodes.LeafNode(node.prediction(), node.impurity(), node.impurityStats())
    left, right = (_top(child, depth - 1, nodes) for child in (node.leftChild(), node.rightChild()))
    return nodes.InternalNode(
        node.prediction(), node.impurity(), node.gain(), left, right, node.split(), node.impurityStats()
    )


def top_levels(model: DecisionTreeRegressionModel, depth: int) -> DecisionTreeRegressionModel:
    """The tree as it was when it had ``depth`` levels of splits."""
    if model.depth <= depth:
        return model
    ml, full = SparkContext._active_spark_context._jvm.org.apache.spark.ml, model._java_obj
    top = ml.regression.DecisionTreeRegressionModel(full.uid(), _top(full.rootNode(), depth, ml.tree), full.numFeatures())
    return model._copyValues(DecisionTreeRegressionModel(top))._set(maxDepth=depth)


def first_trees(model: RandomForestRegressionModel, count: int) -> RandomForestRegressionModel:
    """The forest of the first ``count`` trees."""
    if count >= model.getNumTrees:
        return model
    gateway, full = SparkContext._active_spark_context._gateway, model._java_obj
    regression = gateway.jvm.org.apache.spark.ml.regression
    chosen, trees = gateway.new_array(regression.DecisionTreeRegressionModel, count), full.trees()
    for i in range(count):
        chosen[i] = trees[i]
    forest = regression.RandomForestRegressionModel(full.uid(), chosen, full.numFeatures())
    smaller = model._copyValues(RandomForestRegressionModel(forest))
    # Predictions are divided by this parameter.
    return smaller._set(numTrees=count)


class SharedLevelsTreeRegressor(DecisionTreeRegressor):
    """``DecisionTreeRegressor`` that fits candidates differing in ``maxDepth`` alone once."""

    def fitMultiple(self, dataset, paramMaps):
        parts = lambda model, wanted: {i: top_levels(model, depth) for i, (depth,) in wanted.items()}
        return SharedFits(self.copy(), dataset, paramMaps, ("maxDepth",), parts)


class SharedTreesForestRegressor(RandomForestRegressor):
    """``RandomForestRegressor`` that fits candidates differing in ``numTrees`` alone once."""

    def fitMultiple(self, dataset, paramMaps):
        parts = lambda model, wanted: {i: first_trees(model, count) for i, (count,) in wanted.items()}
        return SharedFits(self.copy(), dataset, paramMaps, ("numTrees",), parts)

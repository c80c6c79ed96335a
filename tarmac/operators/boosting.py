"""Boosted trees whose tuning candidates share their rounds.

Each round of boosting only adds a tree, so a model of 10 rounds is the first 10
trees of one of 15 rounds with the same settings and seed. Candidates that differ
in ``maxIter`` alone therefore need one fit, the longest.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor

from tarmac.operators.shared_fits import SharedFits


def first_rounds(model: GBTRegressionModel, rounds: int) -> GBTRegressionModel:
    """The model as it was after its first ``rounds`` rounds."""
    if rounds >= model.getNumTrees:
        return model
    gateway, full = SparkContext._active_spark_context._gateway, model._java_obj
    regression = gateway.jvm.org.apache.spark.ml.regression
    trees = gateway.new_array(regression.DecisionTreeRegressionModel, rounds)
    weights = gateway.new_array(gateway.jvm.double, rounds)
    all_trees, all_weights = full.trees(), full.treeWeights()
    for i in range(rounds):
        trees[i], weights[i] = all_trees[i], all_weights[i]
    short = GBTRegressionModel(regression.GBTRegressionModel(full.uid(), trees, weights))
    return model._copyValues(short)


class SharedRoundsGBTRegressor(GBTRegressor):
    """``GBTRegressor`` that fits candidates differing in ``maxIter`` alone once."""

    def fitMultiple(self, dataset, paramMaps):
        parts = lambda model, wanted: {i: first_rounds(model, rounds) for i, (rounds,) in wanted.items()}
        return SharedFits(self.copy(), dataset, paramMaps, ("maxIter",), parts)

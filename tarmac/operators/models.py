"""The four model families: feature pipeline, estimator and tuning grid.

A family is a declarative record. Its grid is the Cartesian product of two
parameter axes, listed with the second axis varying fastest; that order breaks
ties between equally good candidates (earliest wins).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.param import Param

from tarmac.operators.boosting import SharedRoundsGBTRegressor
from tarmac.operators.features import (
    ASSEMBLED,
    FEATURES,
    FOREST_SLOT_NAMES,
    ORIGIN_INDEX,
    ORIGIN_ONE_HOT,
    TREE_SLOT_NAMES,
    UNSCALED,
    at_least_two,
    forest_pipeline,
    linear_pipeline,
    tree_pipeline,
)
from tarmac.operators.forests import SharedLevelsTreeRegressor, SharedTreesForestRegressor
from tarmac.operators.linear import SharedPlainLinearRegression
from tarmac.schema import LABEL, PREDICTION

#: Features up to which linear models are solved by the normal equations.
NORMAL_EQUATION_SLOTS = 4096


@dataclass(frozen=True)
class ModelFamily:
    """What a model family supplies to the training job."""

    name: str
    # Whether rows need integer DepHour and DepMin (they are feature slots).
    needs_clock: bool
    # Feature pipeline for K distinct origins.
    features: Callable[[int], Pipeline]
    # Estimator for K distinct origins and a seed.
    estimator: Callable[[int, int], Estimator]
    # The two tuning axes for K: ((param name, values), (param name, values)).
    axes: Callable[[int], tuple[tuple[str, list], tuple[str, list]]]
    # Scratch columns the feature pipeline adds.
    scratch: tuple[str, ...]
    # Names of the assembled slots, for reports (None: derived from the fitted model).
    slot_names: tuple[str, ...] | None = None
    # For families fitted by least squares: the numeric inputs beside the origin.
    least_squares_inputs: tuple[str, ...] = ()

    def candidates(self, k: int) -> list[tuple[tuple[str, object], tuple[str, object]]]:
        """Grid candidates in order, second axis fastest."""
        (n1, v1), (n2, v2) = self.axes(k)
        return [((n1, a), (n2, b)) for a in v1 for b in v2]

    def param_maps(self, est: Estimator, k: int) -> list[dict[Param, object]]:
        """The candidates as ``pyspark.ml`` param maps for ``est``."""
        return [
            {est.getParam(n1): a, est.getParam(n2): b} for (n1, a), (n2, b) in self.candidates(k)
        ]


def _linear_estimator(k: int, seed: int) -> Estimator:
    return SharedPlainLinearRegression(
        featuresCol=FEATURES, labelCol=LABEL, predictionCol=PREDICTION, maxIter=10
    )


def _tree_estimator(k: int, seed: int) -> Estimator:
    return SharedLevelsTreeRegressor(
        featuresCol=FEATURES, labelCol=LABEL, predictionCol=PREDICTION, seed=seed
    )


def _forest_estimator(k: int, seed: int) -> Estimator:
    return SharedTreesForestRegressor(
        featuresCol=FEATURES,
        labelCol=LABEL,
        predictionCol=PREDICTION,
        maxBins=at_least_two(k),
        bootstrap=True,
        seed=seed,
    )


def _boosted_estimator(k: int, seed: int) -> Estimator:
    return SharedRoundsGBTRegressor(
        featuresCol=FEATURES,
        labelCol=LABEL,
        predictionCol=PREDICTION,
        maxBins=at_least_two(k),
        seed=seed,
    )


LINEAR = ModelFamily(
    name="LinearRegression",
    needs_clock=False,
    features=lambda k: linear_pipeline(),
    estimator=_linear_estimator,
    axes=lambda k: (("elasticNetParam", [0.2, 0.5, 0.8]), ("regParam", [0.0, 0.3, 0.5])),
    scratch=(UNSCALED, ORIGIN_INDEX, ORIGIN_ONE_HOT, FEATURES),
    least_squares_inputs=("DepTime", "DepDelay", "TaxiOut"),
)

DECISION_TREE = ModelFamily(
    name="DecisionTree",
    needs_clock=True,
    features=tree_pipeline,
    estimator=_tree_estimator,
    axes=lambda k: (("maxDepth", [3, 5]), ("maxBins", [32, at_least_two(k // 2), at_least_two(k)])),
    scratch=(ASSEMBLED, UNSCALED, ORIGIN_INDEX, FEATURES),
    slot_names=tuple(TREE_SLOT_NAMES),
)

RANDOM_FOREST = ModelFamily(
    name="RandomForest",
    needs_clock=False,
    features=forest_pipeline,
    estimator=_forest_estimator,
    axes=lambda k: (("maxDepth", [5, 7, 9]), ("numTrees", [20, 30, 35])),
    scratch=(ASSEMBLED, UNSCALED, ORIGIN_INDEX, FEATURES),
    slot_names=tuple(FOREST_SLOT_NAMES),
)

BOOSTED_TREES = ModelFamily(
    name="GBT",
    needs_clock=True,
    features=tree_pipeline,
    estimator=_boosted_estimator,
    axes=lambda k: (("stepSize", [0.3, 0.5, 0.8]), ("maxIter", [10, 15])),
    scratch=(ASSEMBLED, UNSCALED, ORIGIN_INDEX, FEATURES),
    slot_names=tuple(TREE_SLOT_NAMES),
)

FAMILIES = {f.name: f for f in (LINEAR, DECISION_TREE, RANDOM_FOREST, BOOSTED_TREES)}


def family_by_name(name: str) -> ModelFamily:
    """The family of an exact, case-sensitive name; anything else is an error."""
    try:
        return FAMILIES[name]
    except KeyError:
        raise ValueError(f"Unknown model: {name}") from None


def param_text(value) -> str:
    """A parameter value as text: lower-case booleans, Python number formatting."""
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, float):
        return repr(value)
    return str(value)

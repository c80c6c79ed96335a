"""Cross-validated grid search over a family's candidates.

Uses ``pyspark.ml.tuning.CrossValidator`` with a fold column computed from
the stable row key, so the folds (and hence the chosen candidate) repeat
exactly. Each candidate's score is its mean R^2 over the folds; the best is
refitted on all fitting rows. Candidate fits run ``parallelism`` at a time,
each one a distributed MLlib job. Rows may carry weights.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from pyspark.ml import Model
from pyspark.ml.evaluation import Evaluator, RegressionEvaluator
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import functions as F

from tarmac.operators.features import FEATURES
from tarmac.operators.models import ModelFamily, param_text
from tarmac.operators.randomness import FOLD
from tarmac.schema import DEFAULT_SEED, LABEL, PREDICTION


@dataclass
class TuningResult:
    """Scores of every candidate and the refitted best model."""

    candidates: list  # [((name1, value1), (name2, value2)), ...] in grid order
    mean_r2: list[float]
    best_index: int
    best_model: Model

    @property
    def best_params(self) -> dict[str, object]:
        (n1, v1), (n2, v2) = self.candidates[self.best_index]
        return {n1: v1, n2: v2}

    def best_params_text(self) -> str:
        return ",".join(f"{n}={param_text(v)}" for n, v in self.best_params.items())


def r2_evaluator() -> RegressionEvaluator:
    return RegressionEvaluator(metricName="r2", labelCol=LABEL, predictionCol=PREDICTION)


class WeightedR2(Evaluator):
    """R^2 in which a row of weight w counts as w equal rows.

    ``RegressionEvaluator`` measures the label's variance differently once there are weights.
    """

    def __init__(self, weight: str):
        super().__init__()
        self.weight = weight

    def _evaluate(self, dataset) -> float:
        w, y, error = F.col(self.weight), F.col(LABEL), F.col(LABEL) - F.col(PREDICTION)
        sums = dataset.agg(F.sum(w), F.sum(w * y), F.sum(w * y * y), F.sum(w * error * error)).first()
        rows, total, squares, left = map(float, sums)
        spread = squares - total * total / rows
        if spread > 0:
            return 1.0 - left / spread
        return -math.inf if left > 0 else math.nan


def cross_validate(
    fitting_rows,
    family: ModelFamily,
    k: int,
    seed: int = DEFAULT_SEED,
    num_folds: int = 3,
    parallelism: int = 4,
    weight: str | None = None,
) -> TuningResult:
    """Scores each candidate by mean R^2 over the ``fold`` column and refits the best.

    ``fitting_rows`` must carry the family's ``features`` column, the label and
    an integer ``fold`` column in [0, num_folds). ``weight`` names a column that
    says how many rows each one stands for.
    """
    est = family.estimator(k, seed)
    if weight:
        est.setWeightCol(weight)
    maps = family.param_maps(est, k)
    cv = CrossValidator(
        estimator=est,
        estimatorParamMaps=maps,
        evaluator=WeightedR2(weight) if weight else r2_evaluator(),
        numFolds=num_folds,
        foldCol=FOLD,
        parallelism=parallelism,
        seed=seed,
    )
    # The folds are cached with all their columns, so only those in use go in.
    fitting_rows = fitting_rows.select(FEATURES, LABEL, FOLD, *filter(None, [weight]))
    model = cv.fit(fitting_rows)
    scores = [float(m) for m in model.avgMetrics]
    ranked = [s if math.isfinite(s) else -math.inf for s in scores]
    best = max(range(len(ranked)), key=lambda i: (ranked[i], -i))
    best_model = model.bestModel
    if best != int(np.argmax(scores)):
        # An undefined fold score (NaN) must not win; refit the real best.
        best_model = est.fit(fitting_rows, maps[best])
    if weight:
        # The model applies to single rows, which have no weight.
        best_model.clear(best_model.weightCol)
    return TuningResult(family.candidates(k), scores, best, best_model)

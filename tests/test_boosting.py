"""Boosted candidates that differ in rounds share one fit and score as if fitted apart."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tarmac.operators.boosting import SharedRoundsGBTRegressor
from tarmac.operators.models import BOOSTED_TREES
from tarmac.operators.tuning import cross_validate


def _rows(spark):
    x = F.col("id")
    rows = spark.range(600).select(
        (x % 37).cast("double").alias("a"), (x % 11).cast("double").alias("b"), (x % 3).cast("int").alias("fold")
    )
    rows = rows.withColumn("ArrDelay", F.sin("a") * 9 + F.col("b") * F.col("a") / 5)
    return VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows).coalesce(1).cache()


def test_shared_rounds_equal_single_fits(spark, monkeypatch):
    rows = _rows(spark)
    est = BOOSTED_TREES.estimator(40, 7)
    maps = BOOSTED_TREES.param_maps(est, 40)
    apart = {i: est.fit(rows, maps[i]) for i in (0, 1)}
    fitted, fit = [], GBTRegressor._fit
    monkeypatch.setattr(GBTRegressor, "_fit", lambda self, data: fitted.append(self.getMaxIter()) or fit(self, data))
    models = dict(est.fitMultiple(rows, maps))
    assert fitted == [15, 15, 15] and sorted(models) == list(range(6))
    for i, model in apart.items():
        want, got = (m.transform(rows, maps[i]).select("prediction").collect() for m in (model, models[i]))
        assert models[i].getNumTrees == model.getNumTrees and got == want


def test_tuning_scores_stay_the_same(spark, monkeypatch):
    rows = _rows(spark)
    shared = cross_validate(rows, BOOSTED_TREES, 40, 7)
    monkeypatch.setattr(SharedRoundsGBTRegressor, "fitMultiple", GBTRegressor.fitMultiple)
    apart = cross_validate(rows, BOOSTED_TREES, 40, 7)
    assert shared.mean_r2 == apart.mean_r2 and shared.best_index == apart.best_index

"""Linear candidates without a penalty share one fit."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tarmac.operators.models import LINEAR


def test_candidates_without_a_penalty_share_one_fit(spark, monkeypatch):
    x = F.col("id")
    rows = spark.range(300).select((x % 37).cast("double").alias("a"), (x % 11).cast("double").alias("b"))
    rows = rows.withColumn("ArrDelay", F.sin("a") * 9 + F.col("b"))
    rows = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows).coalesce(1).cache()
    est = LINEAR.estimator(40, 7)
    maps = LINEAR.param_maps(est, 40)
    apart = [est.fit(rows, m) for m in maps]
    fitted, fit = [], LinearRegression._fit
    monkeypatch.setattr(LinearRegression, "_fit", lambda self, data: fitted.append(self.getRegParam()) or fit(self, data))
    models = dict(est.fitMultiple(rows, maps))
    assert sorted(fitted) == [0.0, 0.3, 0.3, 0.3, 0.5, 0.5, 0.5] and sorted(models) == list(range(9))
    for i, model in enumerate(apart):
        assert (models[i].coefficients, models[i].intercept) == (model.coefficients, model.intercept)

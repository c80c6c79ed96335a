"""Linear models are tuned on a few weighted points that stand for all rows."""

import pytest
from pyspark.sql import functions as F

from tarmac.operators.features import linear_features, linear_pipeline, origin_labels, scale_stddevs
from tarmac.operators.models import LINEAR
from tarmac.operators.moments import WEIGHT, equivalent_points, group_moments, joint_deviations
from tarmac.operators.tuning import cross_validate
from tarmac.plans import training

INPUTS = ["DepTime", "DepDelay", "TaxiOut"]


def _flights(spark, rows):
    x = F.col("id")
    flights = spark.range(rows).select(
        x.alias("_row_key"), F.concat(F.lit("A"), x % 5).alias("Origin"), (x % 3).cast("int").alias("fold"),
        (x * 37 % 2400).cast("int").alias("DepTime"), (x * 11 % 90 - 10).cast("int").alias("DepDelay"), (x * 7 % 31).cast("int").alias("TaxiOut"),
    )
    return flights.withColumn("ArrDelay", F.col("DepDelay") + F.col("TaxiOut") * 0.8 + F.sin("DepTime") * 5 + F.col("_row_key") % 5)


def test_points_keep_number_means_and_covariances(spark):
    # One group has a single row, and one column is constant.
    rows = _flights(spark, 400).withColumn("TaxiOut", F.lit(9)).withColumn("Origin", F.when(F.col("_row_key") == 7, "B").otherwise(F.col("Origin")))
    points = equivalent_points(rows, ["Origin"], [*INPUTS, "ArrDelay"])
    names = [*INPUTS, "ArrDelay"]
    sums = lambda df, w: df.groupBy("Origin").agg(
        F.sum(w), *[F.sum(w * F.col(a)) for a in names], *[F.sum(w * F.col(a) * F.col(b)) for a in names for b in names]
    ).orderBy("Origin").collect()
    want, got = sums(rows, F.lit(1.0)), sums(points, F.col(WEIGHT))
    assert [r[0] for r in got] == [r[0] for r in want] == ["A0", "A1", "A2", "A3", "A4", "B"]
    for a, b in zip(got, want):
        assert a[1:] == pytest.approx(b[1:], rel=1e-9, abs=1e-6)
    assert [r[0] for r in points.select("TaxiOut").distinct().collect()] == [9.0]


def test_tuning_on_points_equals_tuning_on_rows(spark):
    rows = _flights(spark, 900).cache()
    features = linear_pipeline().fit(rows)
    points = equivalent_points(rows, ["fold", "Origin"], [*INPUTS, "ArrDelay"]).cache()
    want = cross_validate(features.transform(rows), LINEAR, 5)
    got = cross_validate(features.transform(points), LINEAR, 5, weight=WEIGHT)
    assert got.mean_r2 == pytest.approx(want.mean_r2, rel=1e-9) and got.best_index == want.best_index
    predicted = lambda t: [r[0] for r in t.best_model.transform(features.transform(rows)).orderBy("_row_key").select("prediction").collect()]
    assert predicted(got) == pytest.approx(predicted(want), rel=1e-7, abs=1e-7)
    names = lambda t: {p.name for p in t.best_model.extractParamMap()}
    assert names(got) == names(want)


def test_tuned_rows_do_not_grow_with_the_flights(spark, monkeypatch):
    seen, tune = [], training.cross_validate
    monkeypatch.setattr(training, "cross_validate", lambda rows, *a: seen.append(rows.count()) or tune(rows, *a))
    run = training.train_evaluate(_flights(spark, 3000).drop("fold"))
    run.release()
    # Five origins in three folds, two points for each of four columns.
    assert seen == [5 * 3 * 8]
    assert run.train_rows + run.validation_rows == 3000


def test_features_follow_from_the_moments(spark):
    rows = _flights(spark, 700).where("Origin != 'A3' OR fold = 0").cache()
    want = linear_pipeline().fit(rows)
    groups = group_moments(rows, ["fold", "Origin"], INPUTS).collect()
    got = linear_features(spark, {r["Origin"]: r["count"] for r in rows.groupBy("Origin").count().collect()}, joint_deviations(groups))
    assert origin_labels(got) == origin_labels(want)
    assert scale_stddevs(got) == pytest.approx(scale_stddevs(want), rel=1e-12)
    new = rows.limit(20).withColumn("Origin", F.when(F.col("_row_key") == 3, "new").otherwise(F.col("Origin")))
    vectors = lambda model: [r[0].toArray().tolist() for r in model.transform(new).orderBy("_row_key").select("features").collect()]
    for a, b in zip(vectors(got), vectors(want), strict=True):
        assert a == pytest.approx(b, rel=1e-12)


def test_linear_training_reads_the_rows_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    flights = _flights(spark, 500).drop("fold")
    run = training.train_evaluate(flights.mapInArrow(counted, flights.schema))
    run.release()
    assert reads.value == 500 and run.train_rows + run.validation_rows == 500

import math

from tarmac.operators.metrics import regression_metrics


def _metrics(spark, rows):
    df = spark.createDataFrame(rows, "prediction double, ArrDelay double")
    return regression_metrics(df).first()


def test_hand_computed_values(spark):
    m = _metrics(spark, [(2.0, 1.0), (2.0, 3.0), (7.0, 5.0), (9.0, 11.0)])
    assert m["rows"] == 4
    assert math.isclose(m["mse"], 2.5)
    assert math.isclose(m["rmse"], 1.5811388301, rel_tol=1e-9)
    assert math.isclose(m["r2"], 0.8214285714, rel_tol=1e-9)
    assert math.isclose(m["mae"], 1.5)
    assert math.isclose(m["explained_variance"], 9.5)


def test_constant_label_leaves_r2_undefined(spark):
    m = _metrics(spark, [(2.0, 1.0), (3.0, 1.0)])
    assert math.isclose(m["mse"], 2.5)
    assert math.isclose(m["explained_variance"], 2.5)
    assert m["r2"] is None


def test_no_rows_gives_nulls(spark):
    df = spark.createDataFrame([], "prediction double, ArrDelay double")
    m = regression_metrics(df).first()
    assert m["rows"] == 0 and m["mse"] is None and m["r2"] is None


def test_grouped_metrics_match_single_groups(spark):
    rows = [("a", 2.0, 1.0), ("a", 2.0, 3.0), ("b", 7.0, 5.0), ("b", 9.0, 11.0), ("b", 1.0, 0.0)]
    df = spark.createDataFrame(rows, "g string, prediction double, ArrDelay double")
    grouped = {r["g"]: r for r in regression_metrics(df, by=("g",)).collect()}
    for g in ("a", "b"):
        single = regression_metrics(df.where(df.g == g)).first()
        for k in ("mse", "mae", "explained_variance", "r2"):
            assert math.isclose(grouped[g][k], single[k], rel_tol=1e-12)


def test_metrics_match_spark_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator

    rows = [(float(i % 7), float(i % 5) + 0.5 * (i % 3)) for i in range(200)]
    df = spark.createDataFrame(rows, "prediction double, ArrDelay double")
    ours = regression_metrics(df).first()
    for name, key in (("mse", "mse"), ("rmse", "rmse"), ("r2", "r2"), ("mae", "mae"), ("var", "explained_variance")):
        theirs = RegressionEvaluator(labelCol="ArrDelay", metricName=name).evaluate(df)
        assert math.isclose(ours[key], theirs, rel_tol=1e-9, abs_tol=1e-12)
    assert ours["mae"] <= ours["rmse"]

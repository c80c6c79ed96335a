"""Reports over scored rows against brute-force versions; the scored rows are made up for the test."""

import numpy as np
import pandas as pd

from tarmac.plans import modelling


def _scored(spark, n=3001):
    rng = np.random.default_rng(7)
    pred = rng.normal(10, 5, n).round(1)
    pred[: n // 3] = 12.5  # a third of the rows share one prediction
    label = pred + rng.normal(0, 3, n)
    pdf = pd.DataFrame({"_row_key": np.arange(n, dtype=np.int64) * 7919 % 1000003, "prediction": pred, "ArrDelay": label})
    return spark.createDataFrame(pdf), pdf


def test_calibration_bins_have_near_equal_size_and_rising_predictions(spark):
    df, pdf = _scored(spark)
    got = modelling.calibration_by_decile(df.repartition(5)).toPandas().sort_values("decile")
    assert list(got.decile) == list(range(1, 11))
    sizes = got.rows.tolist()
    assert sum(sizes) == len(pdf) and max(sizes) - min(sizes) <= 1
    assert (np.diff(got.min_prediction) >= 0).all() and (np.diff(got.max_prediction) >= 0).all()
    ordered = pdf.sort_values(["prediction", "_row_key"]).reset_index(drop=True)
    bins = np.floor(np.arange(len(ordered)) * 10 / len(ordered)).astype(int) + 1
    expected = ordered.groupby(bins).agg(rows=("prediction", "size"), mean_prediction=("prediction", "mean"),
                                         mean_arr_delay=("ArrDelay", "mean"))
    assert got.rows.tolist() == expected.rows.tolist()
    assert np.allclose(got.mean_prediction, expected.mean_prediction)
    assert np.allclose(got.mean_arr_delay, expected.mean_arr_delay)


def test_residual_outliers_are_the_largest_errors(spark):
    df, pdf = _scored(spark)
    rows = df.withColumn("DepTime", df["_row_key"].cast("int")).withColumn("Origin", df["_row_key"].cast("string"))
    rows = rows.withColumn("DepDelay", rows["DepTime"]).withColumn("TaxiOut", rows["DepTime"])
    got = modelling.residual_outliers(rows, 100).toPandas()
    errors = np.sort(np.abs(pdf.ArrDelay - pdf.prediction).to_numpy())[::-1]
    assert len(got) == 100
    assert np.allclose(np.sort(got.abs_error.to_numpy())[::-1], errors[:100])


def test_error_summary_rows_sum_to_total(spark):
    df, pdf = _scored(spark)
    by = df.withColumn("Origin", (df["_row_key"] % 7).cast("string"))
    got = modelling.validation_error_by(by, "Origin").toPandas()
    assert got.rows.sum() == len(pdf)
    err = pdf.prediction - pdf.ArrDelay
    key = (pdf._row_key % 7).astype(str)
    for r in got.itertuples():
        e = err[key == r.Origin]
        assert np.isclose(r.mae, e.abs().mean()) and np.isclose(r.bias, e.mean()) and np.isclose(r.rmse, np.sqrt((e * e).mean()))

"""Writers fail on existing paths and round-trip; plans push filters and stay JVM-side."""

import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tarmac.operators.ordering import global_row_number
from tarmac.operators.prepare import modelling_table, training_rows
from tarmac.plans import reports
from tarmac.sources.flights import read_flights_parquet
from tarmac.sources.sinks import (
    read_metrics_text,
    read_predictions_csv,
    write_metrics_text,
    write_predictions_csv,
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def flights(spark, sf001):
    return read_flights_parquet(spark, os.path.join(sf001, "flight_records.parquet"))


def test_metrics_file_is_one_part_of_five_lines(spark, flights, scratch):
    path = os.path.join(scratch, "metrics")
    write_metrics_text(reports.naive_forecast_metrics(flights), path)
    assert len(glob.glob(os.path.join(path, "part-*"))) == 1
    back = read_metrics_text(spark, path).collect()
    assert [r["name"] for r in back] == ["MSE", "RMSE", "R-squared", "MAE", "Explained variance"]
    direct = reports.naive_forecast_metrics(flights).first()
    assert back[0]["value"] == direct["mse"] and back[4]["value"] == direct["explained_variance"]
    with pytest.raises(AnalysisException):
        write_metrics_text(reports.naive_forecast_metrics(flights), path)


def test_predictions_round_trip(spark, flights, scratch):
    from tarmac.operators.prepare import scoring_input

    rows = scoring_input(flights).drop("_row_key").withColumn("prediction", F.col("DepDelay") * 1.5)
    path = os.path.join(scratch, "pred")
    write_predictions_csv(rows, path)
    back = read_predictions_csv(spark, path)
    assert back.count() == rows.count()
    numeric = [c for c, t in rows.dtypes if t in ("int", "double", "boolean")]
    assert back.select(*numeric).exceptAll(rows.select(*numeric)).count() == 0
    with pytest.raises(AnalysisException):
        write_predictions_csv(rows, path)


def test_filters_reach_the_scan_and_columns_are_pruned(flights):
    plan = _plan(modelling_table(flights))
    assert "PushedFilters: [IsNotNull(DepTime), IsNotNull(DepDelay), IsNotNull(Origin), IsNotNull(TaxiOut)" in plan
    assert "TailNum" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_reports_stay_in_the_jvm(flights):
    for df in (reports.origin_delay_profile(flights), reports.carrier_month_delay_rollup(flights), training_rows(flights)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_global_row_number_matches_brute_force(spark):
    rows = [(i, float(i % 3 if i % 2 else 7)) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, v double")
    numbered, total = global_row_number(df, ["v"], "k", name="rn")
    got = sorted((r["rn"], r["v"], r["k"]) for r in numbered.collect())
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    assert total == 500
    assert [(v, k) for _, v, k in got] == [(v, k) for k, v in expected]
    assert [rn for rn, _, _ in got] == list(range(500))

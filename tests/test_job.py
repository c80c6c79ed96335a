"""The whole job from CSV files with its settings; made-up CSV rows for the test."""

import glob
import os

import pytest

from tarmac.plans.job import JobArgumentError, run_job, settings_from_args
from tarmac.sources.sinks import read_predictions_csv


def test_settings_from_args(spark):
    s = settings_from_args(spark, ["--trainingModel", "GBT", "--inputFilePaths", "a.csv", "b.csv"])
    assert s.family == "GBT" and s.input_paths == ["a.csv", "b.csv"] and s.predictions_path == "Predicted"
    with pytest.raises(JobArgumentError) as err:
        settings_from_args(spark, ["--trainingModel", "Lasso", "--promptSqlCLI"])
    assert err.value.kind == "unknown_model"


def test_run_job_writes_metrics_and_predictions(spark, sf001, scratch):
    src = spark.read.parquet(os.path.join(sf001, "flight_records.parquet"))
    new = spark.read.parquet(os.path.join(sf001, "scoring_flights.parquet"))
    hist_csv, new_csv = os.path.join(scratch, "hist"), os.path.join(scratch, "new")
    src.write.option("header", "true").csv(hist_csv)
    new.write.option("header", "true").csv(new_csv)
    metrics, pred = os.path.join(scratch, "metrics"), os.path.join(scratch, "pred")
    settings = settings_from_args(
        spark,
        ["--inputFilePaths", os.path.join(hist_csv, "*.csv"), "--saveOutputMeasures", metrics,
         "--predict", os.path.join(new_csv, "*.csv"), "--predictedDfPath", pred],
    )
    run = run_job(spark, settings)
    try:
        assert run.summary().first()["r2"] > 0.9
        assert len(glob.glob(os.path.join(metrics, "part-*"))) == 1
        back = read_predictions_csv(spark, pred)
        assert back.count() > 0 and len(back.columns) == 32
    finally:
        run.release()


def test_command_line_answers_sql_until_quit(spark, sf001, scratch, monkeypatch, capsys):
    import io

    from tarmac.__main__ import main

    hist = os.path.join(scratch, "hist")
    spark.read.parquet(os.path.join(sf001, "flight_records.parquet")).write.option("header", "true").csv(hist)
    statements = "SELECT COUNT(*) AS n FROM data\nSELECT nope FROM missing\n:q\nSELECT 1 AS never\n"
    monkeypatch.setattr("sys.stdin", io.StringIO(statements))
    assert main(["--inputFilePaths", os.path.join(hist, "*.csv"), "--promptSqlCLI"]) == 0
    out = capsys.readouterr()
    assert "LinearRegression" in out.out
    assert any(line.replace(" ", "") == "|n|" for line in out.out.splitlines())
    assert "never" not in out.out
    assert "error:" in out.err
